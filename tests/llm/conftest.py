import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, task int, n int"


def made_up_texts():
    """Invented texts: copies, near copies, shared passages, and odd rows (null, empty, blanks, one word, long)."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéü", k=rng.randint(2, 6))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(5, 120))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=40))
    texts += texts[:5] + [f"{t} {passage}. {u}" for t, u in zip(texts[5:15], texts[20:30], strict=True)]
    for t in texts[:10]:
        w = t.split()
        w[len(w) // 2] = "changed"
        texts.append(" ".join(w))
    return [*texts, None, "", "  \n\t ", "One", "one", "a" * 3_000, "ab " * 2_000, "Two Words", None]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators also use inside."""
    rows = [(k, t, None if k % 7 == 0 else "en", f"s{k % 3}", len(t or ""), k, 1) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
