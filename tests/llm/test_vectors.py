"""Vector codes and hard negatives against brute force, on invented vectors with odd rows."""

import random

import numpy as np
import pytest

from caseflow.llm import hard_negatives
from caseflow.llm.hard_negatives import mine_negatives
from caseflow.llm.vector_codes import Codebook, code_text, compress, entries_text, with_label_error

SCHEMA = "vec_id bigint, embedding array<float>, label int, id int, v string, label_error int"
WIDTH = 8


def made_up_vectors():
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(WIDTH)], rng.choice([0, 0, 0, 1, 2])) for i in range(400)]
    rows[7:12] = [(i, rows[6][1], 0) for i in range(7, 12)]  # copies
    rows[20:24] = [(20, None, 1), (21, [0.1] * (WIDTH - 1) + [None], 1), (22, [float("nan")] * WIDTH, 1), (23, [float("inf")] * WIDTH, 0)]
    rows[30:33] = [(30, rows[50][1], None), (31, [], 2), (32, [0.5] * 3, 2)]
    rows[40] = (40, [0.0] * WIDTH, 0)
    rows[41] = (41, [30.0, -30.0] * (WIDTH // 2), 1)
    return rows


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([(*r, 1, "x", 2) for r in made_up_vectors()], SCHEMA).repartition(5)


def usable(scale):
    """Kept rows by id, with whole-number components."""
    rows = [r for r in made_up_vectors() if r[1] and len(r[1]) == WIDTH and None not in r[1] and np.isfinite(r[1]).all()]
    whole = np.floor(np.array([r[1] for r in rows], dtype=np.float32).astype(float) * scale).astype(np.int64)
    return rows, whole


def test_codes_equal_brute_force(vectors):
    rows, whole = usable(1024)
    parts, entries, rounds = 4, 70, 3
    want_codes, want_error, books = [], 0, []
    for part in np.split(whole, parts, axis=1):
        book = part[:entries].copy()
        for done in range(rounds + 1):
            distance = ((part[:, None] - book) ** 2).sum(axis=2)
            nearest = distance.argmin(axis=1)
            for e in set(nearest.tolist()) if done < rounds else ():
                book[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
        want_codes.append(nearest)
        want_error = want_error + distance.min(axis=1)
        books.append(book)
    coded, found_books = compress(vectors, parts=parts, entries=entries, rounds=rounds)
    found = {r["vec_id"]: r for r in with_label_error(coded).withColumn("text", code_text()).collect()}
    assert len(found) == len(rows)
    for i, (key, _, label) in enumerate(rows):
        same = [e for r, e in zip(rows, want_error, strict=True) if r[2] == label]
        assert found[key]["text"] == "".join(f"{c[i]:02x}" for c in want_codes)
        assert (found[key]["error"], found[key]["label_error"]) == (want_error[i], sum(same))
    assert entries_text(found_books) == ",".join(str(x) for b in books for x in b.ravel())


def test_masks_keep_every_entry_within_the_radius():
    rng = np.random.default_rng(2)
    book, rows = Codebook(rng.integers(-50, 50, (130, 5))), rng.integers(-80, 80, (300, 5))
    distance = ((rows[:, None] - book.entries) ** 2).sum(axis=2)
    masks = book.within(rows, np.full(len(rows), 40))
    held = np.stack([masks[:, e // 64] >> np.uint64(e % 64) & np.uint64(1) for e in range(130)], axis=1).astype(bool)
    assert held[distance <= 1600].all() and 0 < held.sum() < held.size
    code, best = book.nearest(rows)
    assert (code == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


@pytest.mark.parametrize("block", [4_096, 16])
def test_negatives_equal_brute_force(vectors, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 20)
    rows, whole = usable(256)
    keep = [i for i, r in enumerate(rows) if r[2] is not None]
    ids, labels, whole = np.array([rows[i][0] for i in keep]), np.array([rows[i][2] for i in keep]), whole[keep]
    want = set()
    for a in np.flatnonzero(ids % 10 == 0):
        score = whole @ whole[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:3]:
            inside = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:4]
            want |= {(ids[a], ids[p], n + 1, ids[i], score[p], score[i]) for n, i in enumerate(inside)}
    found = [tuple(r) for r in mine_negatives(vectors, every=10, positives=3, negatives=4).collect()]
    assert len(found) == len(want) and set(found) == want


def test_repeated_rows_and_empty_tables(spark, vectors):
    nothing = vectors.limit(0)
    coded, books = compress(nothing)
    assert with_label_error(coded).collect() == [] and books == []
    assert mine_negatives(nothing).collect() == []
    twice = vectors.unionByName(vectors)
    assert compress(twice, entries=8)[0].count() == 2 * len(usable(1)[0])
    once, again = (sorted(mine_negatives(v).collect()) for v in (vectors, twice))
    assert once and once == again
