"""Document fingerprints by consistent weighted sampling.

A text's terms are its pairs of neighbouring words, weighted by how often they
occur.  Each term hashes to one of ``BINS`` bins and draws the gamma-based sample
of consistent weighted sampling:

    r, c ~ Gamma(2, 1),  b ~ U(0, 1),  t = floor(ln(weight) / r + b),  a = c / exp(r (t - b + 1))

The term with the smallest a of a bin, together with its t, is the bin's sample.
Two texts agree in a bin as often as their weights in it overlap, so the share of
agreeing bins estimates the generalised Jaccard similarity sum(min) / sum(max).
All numbers come from hashes of the term, and every step is a Spark SQL function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 64


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _uniform(bits: Column, shift: int) -> Column:
    """A number in (0, 1) from 21 bits."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(0x1FFFFF)) + 0.5) / float(1 << 21)


def _sample(term: Column, weight: Column) -> Column:
    """One bigint per term that sorts by bin and then by a; its low 24 bits identify (term, t)."""
    def draw(h: Column) -> Column:
        one, two = F.get(h, F.lit(0)), F.get(h, F.lit(1))
        r = -F.log(_uniform(one, 0) * _uniform(one, 21))
        c = -F.log(_uniform(one, 42) * _uniform(two, 0))
        b = _uniform(two, 21)

        def placed(rt: Column) -> Column:
            height = F.log(c) - rt["r"] * (rt["t"] - b + 1)
            level = F.floor((F.least(F.greatest(height, F.lit(-60.0)), F.lit(19.0)) + 60) * float(1 << 25))
            mark = F.xxhash64(term, rt["t"]).bitwiseAND(F.lit(0xFFFFFF))
            return F.shiftleft(F.pmod(two, F.lit(BINS)), 56) + F.shiftleft(F.least(level, F.lit((1 << 32) - 1)), 24) + mark

        return bound(bound(r, lambda x: F.struct(x.alias("r"), F.floor(F.log(weight) / x + b).alias("t"))), placed)

    return bound(F.array(F.xxhash64(term, F.lit(1)), F.xxhash64(term, F.lit(2))), draw)


def signature(text: Column) -> Column:
    """The samples of a text: at most one ``bin * 2**24 + mark`` per bin, in bin order; none without words."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    terms = bound(words, lambda w: F.sort_array(F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1)))))

    def weighted(s: Column) -> Column:
        first = F.filter(F.transform(s, lambda x, i: F.when((i == 0) | (x != F.get(s, i - 1)), i)), lambda i: i.isNotNull())
        return bound(first, lambda f: F.transform(f, lambda i, j: _sample(
            F.get(s, i), (F.coalesce(F.get(f, j + 1), F.size(s)) - i).cast("double"))))

    def lowest(v: Column) -> Column:
        new_bin = lambda x, i: (i == 0) | (F.shiftright(x, 56) != F.shiftright(F.get(v, i - 1), 56))
        return F.transform(F.filter(v, new_bin), lambda x: F.shiftleft(F.shiftright(x, 56), 24) + x.bitwiseAND(F.lit(0xFFFFFF)))

    return bound(F.sort_array(bound(terms, weighted)), lowest)


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins used by either signature in which both agree; 1 for two empty signatures."""
    bins = F.size(F.array_union(*[F.transform(s, lambda x: F.shiftright(x, 24)) for s in (a, b)]))
    return F.when(bins == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / bins)


def signature_text(s: Column) -> Column:
    """A signature as text, eight hex digits per sample."""
    return F.array_join(F.transform(s, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next``: the ``columns`` of the row with the next smaller ``key``; the smallest gets those of the largest.

    Rows are grouped by ranges of the key, and the largest row of each range also
    visits the range above it, so that no task sees more than its own range.
    """
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(key, [i / n for i in range(1, n)], 10_000)).first()[0] or []
    splits = [-float("inf"), *sorted({float(c) for c in cuts}), float("inf")]
    number = docs.withColumn("_key", F.col(key).cast("double"))
    ranged = Bucketizer(splits=splits, inputCol="_key", outputCol="_range").transform(number) if len(splits) > 2 else (
        number.withColumn("_range", F.lit(0.0)))
    tops = ranged.groupBy("_range").agg(F.max(key).alias("_top")).orderBy("_range").collect()  # one row per range
    above = {r["_range"]: tops[(i + 1) % len(tops)]["_range"] for i, r in enumerate(tops)}
    visits = docs.sparkSession.createDataFrame(
        [(r["_range"], r["_top"], above[r["_range"]]) for r in tops], f"_range double, _top {docs.schema[key].dataType.simpleString()}, _above double")
    own = F.struct(F.col("_range").alias("at"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("_above").alias("at"), F.lit(True).alias("guest"))
    placed = ranged.join(F.broadcast(visits), "_range").withColumn(
        "_place", F.explode(F.when(F.col(key) == F.col("_top"), F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("_place.at").orderBy("_place.guest", F.col(key).desc())
    following = [F.lead(c).over(order).alias(f"_next_{c}") for c in columns]
    return placed.select(*docs.columns, "_place", *following).where("not _place.guest").select(
        *docs.columns, F.struct(*[F.col(f"_next_{c}").alias(c) for c in columns]).alias("next"))
