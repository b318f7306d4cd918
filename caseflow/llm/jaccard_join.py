"""Exact similarity join on sets of word shingles: links per document, and connected groups of documents.

Documents with equal sets form one class, and only classes are compared.

1. Filter.  At most a share of 1 - t of a set can be missing from a set with Jaccard
   similarity of at least t.  Classes with more shingles than that which no other
   class has are linked with nothing.  Counting a hashed part of all shingles is
   enough to rule out most classes, and never rules out a linked one.
2. Candidates.  Each remaining set is ordered from its rarest to its most frequent
   shingle.  Similar sets share one of the first that can be missing plus one, so only
   these are compared; a passage that many texts quote is not among them unless it makes
   up nearly the whole text.  Classes that share one are joined into clusters; a cluster
   contains all links of its members.
3. Links.  Inside a cluster a T-occurrence search finds all sets that reach the needed
   overlap: short inverted lists are counted, and long ones are probed by binary search
   for the sets that can still reach it (DivideSkip), or counted too where these are many.
   A shingle that most sets have is listed by the sets that lack it, so near copies of one
   text cost little more than their differences.  Clusters of more than ``BLOCK`` classes or
   ``BLOCK_BYTES`` of text are searched in pairs of blocks.  Links are counted where they are
   found, each as often as its class has documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.components import components
from caseflow.llm.text_arrays import Slice, blank_words, lower, mix64, span_hash, stored, text_slices

BLOCK = 8_000
BLOCK_BYTES = 16_000_000
# Sets from which on it pays to list the sets without a common shingle.
COMPLEMENT_FROM = 100
# Weight of a binary probe against a merge step when lists are divided into short and long ones.
PROBE_WEIGHT = 0.0085
# Entries of a list that are counted in the time of one binary probe.
PROBE_ENTRIES = 30


def shingle_sets(part: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ordered by text and hash, and their number per text.

    A shingle is ``size`` neighbouring words; a text with fewer words has one shingle of all its words.
    """
    part = lower(part)
    words = blank_words(part)
    h = span_hash(part.prefix_hash(), words.starts, words.ends)
    n = words.per_text
    first = np.cumsum(n) - n
    length = np.minimum(n, size)
    count = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), count)
    start = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + first[text]
    value = np.zeros(len(text), dtype=np.uint64)
    for i in range(size):
        inside = i < length[text]
        value[inside] = mix64(value[inside] * np.uint64(0x9E3779B97F4A7C15) + h[start[inside] + i])
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return value[new], np.bincount(text[new], minlength=len(n))


def group_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums (modulo 2**64) of consecutive runs of the given lengths."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def set_hash(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One signed 64-bit hash per set of shingles."""
    return mix64(group_sums(mix64(values), counts) + counts.astype(np.uint64)).view(np.int64)


def occurrence_links(sets: list[np.ndarray], percent: int, asking: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each set with the later sets it links with; only the first ``asking`` sets ask, and if others follow, only those answer."""
    size = np.array([len(s) for s in sets])
    n = len(sets)
    shingles, number = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(size)
    answering = ends[asking - 1] if asking < n else 0
    postings = np.sort(number[answering:] * n + np.repeat(np.arange(n), size)[answering:])  # inverted lists, one after the other
    bounds = np.searchsorted(postings, np.arange(len(shingles) + 1) * n)
    owner = postings % n
    answers = np.arange(asking if answering else 0, n)
    common_to_most = (np.diff(bounds) * 2 > len(answers)) & (len(answers) >= COMPLEMENT_FROM)
    lists = {s: np.setdiff1d(answers, owner[bounds[s]: bounds[s + 1]], assume_unique=True) for s in np.flatnonzero(common_to_most).tolist()}
    length_of = np.diff(bounds)
    length_of[common_to_most] = len(answers) - length_of[common_to_most]

    def held(some: np.ndarray) -> np.ndarray:
        """How many of some shingles each set has."""
        most = common_to_most[some]
        few = some[~most]
        found = np.bincount(np.concatenate([owner[:0], *[owner[a:b] for a, b in zip(bounds[few], bounds[few + 1], strict=True)]]), minlength=n)
        lacking = [lists[s] for s in some[most].tolist()]
        if lacking:
            found[answers] += len(lacking)
            found -= np.bincount(np.concatenate(lacking), minlength=n)
        return found

    for q in range(asking):
        mine = number[ends[q] - size[q]: ends[q]]
        least = -(-percent * size[q] // 100)  # no similar set shares fewer shingles
        length = length_of[mine]
        order = np.argsort(length, kind="stable")
        long = max(0, min(int(least) - 1, int(least / (PROBE_WEIGHT * np.log2(length.max() + 1) + 1))))
        short, probed = mine[order[: len(mine) - long]], mine[order[len(mine) - long:]]
        common = held(short)
        c = np.flatnonzero(common >= max(1, least - long))
        c = c[(c > q) & (np.minimum(size[c], size[q]) * 100 >= percent * np.maximum(size[c], size[q]))]
        if not len(c):
            continue
        common = common[c]
        if long and len(c) * long * PROBE_ENTRIES < length[order[len(mine) - long:]].sum():
            wanted = probed * n + c[:, None]
            at = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
            common += (postings[at] == wanted).sum(axis=1)
        elif long:
            common += held(probed)[c]
        c = c[100 * common >= percent * (size[c] + size[q] - common)]
        if len(c):
            yield q, c


def _find_links(tasks: DataFrame, size: int, percent: int) -> DataFrame:
    """Linked texts of each task: ``a``, the smallest text ``b`` it is connected with, and its number of ``links``.

    Rows are ``task``, ``node``, ``copies`` (documents with this text's set), ``side`` and the text ``t``.  Texts
    of side 0 are compared with each other, those of side 1 only with those of side 2.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def solve() -> pa.RecordBatch:
            held.sort(key=lambda row: (row[3], row[1]))
            node, copies = (np.array([row[i] for row in held]) for i in (1, 2))
            asking = sum(row[3] < 2 for row in held)
            paired = held[0][3] == 0 or 0 < asking < len(held)
            group, links = np.arange(len(held)), np.zeros(len(held), np.int64)
            for q, c in occurrence_links([row[4] for row in held], percent, asking) if paired else ():
                links[q] += copies[c].sum()
                links[c] += copies[q]
                if (group[c] != group[q]).any():
                    group[np.isin(group, group[c])] = group[q]
            # a star per group, so that most groups need no further contraction
            linked = np.flatnonzero(links)
            least = np.full(len(held), np.iinfo(np.int64).max)
            np.minimum.at(least, group[linked], node[linked])
            return pa.RecordBatch.from_arrays(
                [pa.array(node[linked]), pa.array(least[group[linked]]), pa.array(links[linked])], ["a", "b", "links"])

        for batch in batches:
            names = [batch.column(i).to_pylist() for i in range(4)]
            for part in text_slices(batch.column(4)):
                values, counts = shingle_sets(part, size)
                for i, v in enumerate(np.split(values, np.cumsum(counts)[:-1])):
                    row = tuple(c[part.first + i] for c in names)
                    if held and held[0][0] != row[0]:
                        yield solve()
                        held.clear()
                    held.append((*row, v))
        if held:
            yield solve()

    rows = tasks.select("task", "node", "copies", "side", "t").repartition("task").sortWithinPartitions("task")
    return rows.mapInArrow(search, "a bigint, b bigint, links bigint")


def _linkable(texts: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Classes (``node``, their smallest ``k`` and number of ``copies``) without too many shingles of their own to be linked."""
    # a hashed part of all shingles, twice the share in which linked sets may differ
    limit = np.uint64(min(2 * (100 - percent), 100) * ((1 << 64) // 100 - 1))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                values, counts = shingle_sets(part, size)
                chosen = values <= limit
                node = np.repeat(set_hash(values, counts), counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[chosen].view(np.int64)), pa.array(node[chosen])], ["shingle", "node"])

    owners = texts.mapInArrow(counted, "shingle bigint, node bigint").groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("other"))
    own = owners.where("node = other").groupBy("node").agg(F.count(F.lit(1)).alias("own"))
    classes = members.where("n > 0").groupBy("node").agg(F.min("k").alias("k"), F.first("n").alias("n"), F.count(F.lit(1)).alias("copies"))
    return classes.join(own, "node", "left").where(100 * F.coalesce("own", F.lit(0)) <= (100 - percent) * F.col("n"))


def _with_node(texts: DataFrame, size: int) -> DataFrame:
    """The texts ``t`` with the hash ``node`` of their shingle set."""
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                node = set_hash(*shingle_sets(part, size))
                yield pa.RecordBatch.from_arrays([pa.array(node), batch.column(0).slice(part.first, len(part))], ["node", "t"])

    return texts.select("t").mapInArrow(label, "node bigint, t string")


def _rare_matches(found: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all classes with a common shingle among their rarest ones."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                values, counts = shingle_sets(part, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(np.repeat(set_hash(values, counts), counts)),
                     pa.array(np.repeat(counts, counts).astype(np.int32))], ["shingle", "a", "n"])

    held = found.select("t").mapInArrow(spread, "shingle bigint, a bigint, n int").withColumn(
        "owners", F.count(F.lit(1)).over(Window.partitionBy("shingle")).cast("int"))
    # a set's own shingles are its rarest ones and match nothing, so only their number is needed
    mine = Window.partitionBy("a")
    place = F.col("n") - F.count(F.lit(1)).over(mine) + F.row_number().over(mine.orderBy("owners", "shingle"))
    rare = held.where("owners > 1").withColumn("place", place).where(100 * (F.col("place") - 1) <= (100 - percent) * F.col("n"))
    return rare.select("a", F.min("a").over(Window.partitionBy("shingle")).alias("b")).where("a <> b")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Per text: ``key``, ``n_shingles``, ``component_id`` (the smallest key reachable over links) and ``n_links``.

    Two texts link when 100 * shared shingles >= ``percent`` * all shingles of both.  Texts without
    words (or null) link with nothing.  ``n_links`` counts the other texts that a text links with.  ``key`` is a whole number; rows that share one keep their own sets.
    """
    texts = docs.select(F.col(key).cast("bigint").alias("k"), F.col(text).alias("t"))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                values, counts = shingle_sets(part, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part)), pa.array(counts), pa.array(set_hash(values, counts))],
                    ["k", "n", "node"])

    members = stored(texts.mapInArrow(classify, "k bigint, n bigint, node bigint"), "classes")
    classes = stored(_linkable(texts, members, size, percent).select("k", "node", "copies"), "keys")
    # the keys grow with the corpus, so the join is planned as it has to be on a large one
    linkable = texts.join(classes.select("k").hint("merge"), "k", "left_semi")
    found = stored(_with_node(linkable, size).dropDuplicates(["node"]), "linkable")
    clusters = components(_rare_matches(found, size, percent))
    bytes_of = found.select("node", F.octet_length("t").alias("bytes"))
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("bytes") / BLOCK_BYTES)).cast("int")
    sizes = clusters.join(bytes_of, "node").groupBy("root").agg(blocks.alias("blocks"))
    found = clusters.join(sizes, "root").join(classes.drop("k"), "node").join(found, "node").withColumnRenamed("root", "cluster")

    # every two blocks of a cluster meet in one task
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    meetings = found.withColumn("_b", block).withColumn("_o", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = meetings.withColumn("task", F.xxhash64("cluster", F.least("_b", "_o"), F.greatest("_b", "_o")))
    side = F.when(F.col("_b") == F.col("_o"), 0).when(F.col("_b") < F.col("_o"), 1).otherwise(2)
    links = stored(_find_links(tasks.withColumn("side", side), size, percent), "links")
    linked = components(links).join(links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node")

    joined = members.join(linked, "node", "left").withColumn(
        "_group", F.when(F.col("n") > 0, F.coalesce("root", "node")).otherwise(F.xxhash64("k", F.lit("alone"))))
    least = joined.groupBy("_group").agg(F.min("k").alias("component_id"))
    copies = members.where("n > 0").groupBy("node").agg((F.count(F.lit(1)) - 1).alias("others"))
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce("others", F.lit(0))
    return joined.join(least, "_group").join(copies, "node", "left").select(
        F.col("k").alias(key), F.col("n").alias("n_shingles"), "component_id", n_links.alias("n_links"))
