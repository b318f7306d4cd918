"""Similarity groups and repeated-text removal against brute force."""

import random

import pytest

from caseflow.llm import components as components_module
from caseflow.llm import jaccard_join
from caseflow.llm.components import components
from caseflow.llm.repeated_text import remove_repeats


def groups_by_brute_force(texts, size, percent):
    sets = {}
    for k, t in texts.items():
        w = (t or "").lower().split()
        sets[k] = {tuple(w[i: i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    root = {k: k for k in sets}
    links = dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            links[a] += a != b and shared > 0 and 100 * shared >= percent * len(sets[a] | sets[b])
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {k: (len(sets[k]), root[k], links[k]) for k in sets}


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 1_000), (5, 80, 1_000), (2, 60, 2)])
def test_groups_equal_brute_force(docs, texts, monkeypatch, size, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    found = jaccard_join.similar_groups(docs, size=size, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in found} == groups_by_brute_force(texts, size, percent)


@pytest.mark.parametrize("block", [1_000, 7])
def test_all_links_of_a_large_group_are_counted(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rng = random.Random(8)
    text = [f"w{i}" for i in range(80)]
    texts = {}
    for k in range(60):
        changed = {rng.randrange(80) for _ in range(rng.randrange(4))}
        texts[k] = " ".join(f"x{k}" if i in changed else w for i, w in enumerate(text))
    found = jaccard_join.similar_groups(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    expected = groups_by_brute_force(texts, 5, 80)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in found} == expected
    assert len({links for _, _, links in expected.values()}) > 2


def test_rows_with_one_key_keep_their_own_sets(spark):
    rows = [(1, "a b c d e f"), (1, "u v w x y z"), (2, "u v w x y z"), (3, "a b c d e f"), (4, "k l m n o p")]
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51), (7, 7)], "a bigint, b bigint")
    found = {r["node"]: r["root"] for r in components(edges).collect()}
    assert found == {**{i: 0 for i in range(31)}, 50: 50, 51: 50}


def test_components_of_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(components_module, "HELD_NODES", 5)
    rng = random.Random(3)
    for edges_per_node in (0.4, 0.8, 1.2):
        edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(int(200 * edges_per_node))]
        root = {x: x for edge in edges if edge[0] != edge[1] for x in edge}
        for _ in root:
            for a, b in edges:
                if a != b:
                    root[a] = root[b] = min(root[a], root[b])
        found = components(spark.createDataFrame(edges, "a bigint, b bigint").repartition(7)).collect()
        assert sorted((r["node"], r["root"]) for r in found) == sorted(root.items())


def test_removal_equals_brute_force(docs, texts):
    seen, expected = set(), {}
    for k in sorted(texts):
        data = (texts[k] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i: i + 100] in seen:
                gone[i: i + 100] = b"\1" * 100
            seen.add(data[i: i + 100])
        expected[k] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    found = {r["doc_id"]: r for r in remove_repeats(docs, carry=["lang", "n"]).collect()}
    assert {k: bytes(r["kept"]) for k, r in found.items()} == expected
    for k, r in found.items():
        spans = [(s["start"], s["end"]) for s in r["spans"]]
        assert r["n_bytes"] - sum(b - a for a, b in spans) == len(expected[k])
        assert all(b < c for (_, b), (c, _) in zip(spans, spans[1:], strict=False))


def test_repeated_rows_keep_one_copy_of_their_text(spark):
    a, b = "".join(random.Random(1).choices("abcdefgh ", k=300)), "".join(random.Random(2).choices("abcdefgh ", k=260))
    rows = [(1, a), (1, a), (2, b), (2, a + b), (None, b), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    kept = sorted((r["doc_id"] or 0, len(r["kept"]), r["n_bytes"]) for r in remove_repeats(docs).collect())
    assert kept[0] == (0, 260, 260) and kept[1:3] == [(1, 0, 300), (1, 300, 300)]
    # id 2: the sorted order of its two texts decides which part is new, and only the seam is neither a nor b
    assert sum(n for k, n, _ in kept if k == 2) <= 198 and kept[-2:] == [(3, 0, 0), (3, 0, 0)]


def test_most_members_of_a_group_lie_in_few_tasks(spark, monkeypatch):
    """Twice as many near copies send about twice as much to the search tasks, up to a block."""
    sent = []
    find = jaccard_join._find_links

    def measured(tasks, *rest):
        sent.append(tasks.selectExpr("sum(octet_length(t))").first()[0])
        return find(tasks, *rest)

    monkeypatch.setattr(jaccard_join, "_find_links", measured)
    for copies in (300, 600):
        texts = [(k, " ".join(f"x{k}" if i == k % 160 else f"w{i}" for i in range(160))) for k in range(copies)]
        found = jaccard_join.similar_groups(spark.createDataFrame(texts, "doc_id bigint, text string"))
        assert {(r["component_id"], r["n_links"]) for r in found.collect()} == {(0, copies - 1)}
    assert sent[1] < 2.2 * sent[0]


def test_empty_tables(nothing):
    assert jaccard_join.similar_groups(nothing).count() == 0
    assert remove_repeats(nothing).count() == 0
