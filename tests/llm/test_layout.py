"""Shards, packed sequences and fingerprints."""

import itertools
import os
import tempfile
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from caseflow.llm.fingerprints import likeness, signature, with_next
from caseflow.llm.hilbert_shards import curve_shards, hilbert_index, write_shards
from caseflow.llm.packing import best_fill, encoder, fill_plan, pack_texts


def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_curve_visits_neighbours():
    for dims, bits in ((2, 4), (3, 3)):
        points = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        index = hilbert_index(points, bits)
        assert sorted(index) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_written_once(docs, nothing, spark):
    placed = curve_shards(docs, ["lang", "source", "n_chars"], ["doc_id"], 7)
    rows = placed.collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    path = tempfile.mkdtemp(prefix="caseflow-shards-test-") + "/out"
    write_shards(placed, path)
    assert spark.read.parquet(path).count() == len(rows)
    assert curve_shards(nothing, ["lang", "n_chars"], ["doc_id"], 7).count() == 0


def test_best_fill_is_optimal():
    rng = np.random.default_rng(2)
    for _ in range(50):
        lengths = rng.integers(1, 40, 8).tolist()
        sums = {sum(c) for n in range(9) for c in itertools.combinations(lengths, n)}
        room = int(rng.integers(5, 90))
        chosen = best_fill(Counter(lengths), room)
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)
        assert not chosen - Counter(lengths)


def test_plan_uses_every_piece():
    counts = Counter(np.random.default_rng(3).integers(1, 65, 500).tolist())
    used = Counter()
    for pattern, times in fill_plan(counts, 64):
        assert sum(n * k for n, k in pattern.items()) <= 64
        for n, k in pattern.items():
            used[n] += k * times
    assert used == counts


def test_packed_tokens_round_trip(docs, texts, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_texts(docs, ranks_file(), window=256).collect()
    joined = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        joined.setdefault(p["doc_id"], []).extend(np.frombuffer(p["ids"], "<u4").tolist())
    assert joined == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t in texts.items()}
    at = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == at[p["sequence_id"]]
        at[p["sequence_id"]] += p["length"]
    assert max(at.values()) <= 256
    assert pack_texts(nothing, ranks_file()).count() == 0


def test_odd_texts_get_the_ids_of_the_public_tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = encoder(ranks_file())
    for text in ("a <|endoftext|> b", "<|endoftext|><|endoftext|>", "a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "x\t \n" * 90_000):
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_likeness_follows_weighted_jaccard(docs, texts):
    signed = docs.select("doc_id", signature(F.coalesce("text", F.lit(""))).alias("s"))
    pairs = signed.alias("a").join(signed.alias("b"), F.expr("b.doc_id between a.doc_id and a.doc_id + 80")).select(
        F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), likeness(F.col("a.s"), F.col("b.s")).alias("l")).collect()

    def terms(t):
        w = (t or "").lower().split()
        return Counter(zip(w, [*w[1:], None], strict=True)) if w else Counter()

    weights = {k: terms(t) for k, t in texts.items()}
    errors = []
    for p in pairs:
        a, b = weights[p["a"]], weights[p["b"]]
        exact = sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0
        assert p["l"] == 1.0 or a != b
        if exact > 0 and sum(a.values()) > 60 and sum(b.values()) > 60:
            errors.append(p["l"] - exact)
    assert abs(np.mean(errors)) < 0.05 and np.abs(errors).max() < 0.35


def test_next_row_wraps_around(docs, texts):
    found = {r["doc_id"]: r["next"]["text"] for r in with_next(docs.select("doc_id", "text"), "doc_id", ["text"]).collect()}
    assert found == {k: texts[(k - 1) % len(texts)] for k in texts}
