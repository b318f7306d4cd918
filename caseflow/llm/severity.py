"""Toxicity severity by cumulative-link (proportional-odds) regression.

A text's grade is ordered: 0 clean, 1 toxic, 2 toxic and worthless as text.  One
weight vector over sparse word shares is common to all thresholds:

    P(grade >= k) = sigmoid(w . x - t_k),   t_1 <= t_2,   x_j = 100 * count_j / (words + EXTRA_WORDS)

so the expected severity is the sum of these probabilities.  Features are words
and word beginnings, which also catch inflected forms.  A feature enters the
model if it tells toxic from clean labelled texts; the others weigh nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.text_arrays import text_words

# Labelled texts the model is fitted on at most, and words that may carry a weight.
MAX_SAMPLE = 10_000
MAX_WORDS = 300
# Plain words added to every text, so that one strong word does not decide a short text.
EXTRA_WORDS = 30
# Standard errors by which a word's share of toxic texts must exceed its share of clean ones.
MIN_SIGNAL = 5.0


def features(word: bytes) -> tuple[bytes, ...]:
    """The word itself and, if it is longer, its first 4 bytes, marked as a beginning."""
    return (word, word[:4] + b"*") if len(word) > 4 else (word,)


class WordWeights(dict):
    """Total feature weight per word, computed once per distinct word and forgotten beyond ``limit`` words."""

    def __init__(self, weights: dict[bytes, float], limit: int = 500_000):
        super().__init__()
        self.weights, self.limit = weights, limit

    def __missing__(self, word: bytes) -> float:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = sum(self.weights.get(f, 0.0) for f in features(word))
        return value


@dataclass(frozen=True)
class SeverityModel:
    """Feature weights and the ascending thresholds of the grades above 0."""

    weights: dict[bytes, float]
    thresholds: tuple[float, ...]

    def chances(self, text: str | None, words_seen: WordWeights) -> list[float]:
        """P(grade >= k) for each k above 0."""
        words = text_words(text)
        score = 100 * sum(map(words_seen.__getitem__, words)) / (len(words) + EXTRA_WORDS)
        return [1 / (1 + np.exp(min(50.0, t - score))) for t in self.thresholds]


def fit_ordinal(x: np.ndarray, grade: np.ndarray, grades: int, l2: float = 1e-5, steps: int = 600,
                rate: float = 0.2) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that minimise the ordinal log loss, by Adam from a zero start."""
    n, d = x.shape
    levels = np.arange(1, grades)
    above = np.array([(grade >= k).mean() for k in levels]).clip(1e-3, 1 - 1e-3)
    first = np.log(1 / above - 1)
    # thresholds are first + cumulative positive gaps, so they stay in order
    p = np.concatenate([np.zeros(d), first[:1], np.log(np.expm1(np.diff(first).clip(1e-2)))])
    m, v = np.zeros_like(p), np.zeros_like(p)
    rows = np.arange(n)
    for step in range(1, steps + 1):
        gaps = np.log1p(np.exp(p[d + 1:]))
        t = p[d] + np.concatenate([[0.0], np.cumsum(gaps)])
        up = 1 / (1 + np.exp(-np.clip(x @ p[:d, None] - t, -40, 40)))
        up = np.hstack([np.ones((n, 1)), up, np.zeros((n, 1))])
        slope = up * (1 - up)
        chance = np.maximum(up[rows, grade] - up[rows, grade + 1], 1e-12)
        g_score = (slope[rows, grade + 1] - slope[rows, grade]) / chance / n
        g_t = np.array([(np.where(grade == k, slope[:, k], 0) - np.where(grade == k - 1, slope[:, k], 0)) @ (1 / chance) / n
                        for k in levels])
        g = np.concatenate([x.T @ g_score + l2 * p[:d], [g_t.sum()], np.cumsum(g_t[::-1])[::-1][1:] / (1 + np.exp(-p[d + 1:]))])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        p = p - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-9)
    return p[:d], p[d] + np.concatenate([[0.0], np.cumsum(np.log1p(np.exp(p[d + 1:])))])


def fit_severity(labelled: DataFrame, text: str = "text", grade: str = "grade", grades: int = 3,
                 max_sample: int = MAX_SAMPLE, max_words: int = MAX_WORDS) -> SeverityModel:
    """Fit the model on at most about ``max_sample`` labelled texts, picked by a hash of the text.

    Rows without a grade are left out.  Only counts per word and the shares of
    the chosen words reach the driver.  Without a toxic and a clean example no
    word gets a weight and every text is clean.
    """
    rows = labelled.where(F.col(grade).isNotNull()).select(
        F.coalesce(F.col(text), F.lit("")).alias("t"), F.col(grade).cast("int").alias("g"))
    total = rows.count()
    if total > max_sample:
        rows = rows.where(F.pmod(F.xxhash64("t"), F.lit(1_000_000)) < int(1e6 * max_sample / total))

    def words_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for t, g in zip(batch["t"], batch["g"], strict=True):
                (toxic if g > 0 else clean).update({f for w in set(text_words(t)) for f in features(w)})
            names = list(toxic | clean)
            yield pd.DataFrame({"word": names, "toxic": [toxic[w] for w in names], "clean": [clean[w] for w in names]})

    sizes = {r["g"]: r["n"] for r in rows.groupBy((F.col("g") > 0).alias("g")).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_clean:
        return SeverityModel({}, tuple([50.0] * (grades - 1)))
    rate = F.col("toxic") / n_toxic - F.col("clean") / n_clean
    pooled = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    signal = rate / F.sqrt(pooled * (1 - pooled + 1e-9) * (1 / n_toxic + 1 / n_clean))
    chosen = (
        rows.mapInPandas(words_of, "word binary, toxic bigint, clean bigint")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") + F.col("clean") >= 3) & (signal > MIN_SIGNAL))
        .orderBy(signal.desc(), "word").limit(max_words).collect()
    )
    names = [bytes(r["word"]) for r in chosen]
    place = {w: i for i, w in enumerate(names)}

    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for t in batch["t"]:
                words = text_words(t)
                seen = Counter(place[f] for w in words for f in features(w) if f in place)
                out.append((list(seen), [100 * c / (len(words) + EXTRA_WORDS) for c in seen.values()]))
            yield pd.DataFrame({"g": batch["g"], "i": [o[0] for o in out], "x": [o[1] for o in out]})

    sample = rows.mapInPandas(shares, "g int, i array<int>, x array<float>").toPandas()
    x = np.zeros((len(sample), len(names)), dtype=np.float64)
    for row, (i, values) in enumerate(zip(sample["i"], sample["x"], strict=True)):
        x[row, np.asarray(i, dtype=int)] = values
    w, t = fit_ordinal(x, sample["g"].to_numpy().clip(0, grades - 1), grades)
    return SeverityModel({n: float(v) for n, v in zip(names, w, strict=True)}, tuple(map(float, t)))


def score_severity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """Add ``severity`` (expected grade) and ``p_toxic`` (chance of a grade above 0) to every row.

    A null or empty text has no words and scores like a text without any listed word.
    """
    @F.pandas_udf("struct<severity: double, p_toxic: double>")
    def score(texts: pd.Series) -> pd.DataFrame:
        seen = WordWeights(model.weights)
        chances = [model.chances(t, seen) for t in texts]
        return pd.DataFrame({"severity": [sum(c) for c in chances], "p_toxic": [c[0] for c in chances]})

    kept = [c for c in docs.columns if c not in ("severity", "p_toxic")]
    return docs.withColumn("_s", score(F.col(text))).select(*kept, "_s.severity", "_s.p_toxic")
