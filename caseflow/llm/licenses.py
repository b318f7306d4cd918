"""Licence detection with ordered signature rules.

A text is reduced to lower-case words, and the words are joined by single
blanks.  A rule runs only where all of its gate words occur, so nearly every
text skips every regular expression.  Overlapping detections are resolved by
rank: a detection inside the span of an equally or better ranked one is
suppressed.  Suppressed detections stay in the result with ``kept`` false.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.license_rules import RULES
from caseflow.llm.text_arrays import text_words

# How sure a detection of each rank makes us that the text states its licence.
CONFIDENCE = {1: 0.99, 2: 0.9, 3: 0.7, 4: 0.3}

@dataclass(frozen=True)
class Rule:
    label: str
    rank: int
    gate: frozenset[bytes]
    pattern: str


def parse_rules(text: str = RULES) -> list[Rule]:
    """Rules from lines of ``label | rank | gate words | regular expression``."""
    rules = []
    for line in filter(None, map(str.strip, text.splitlines())):
        label, rank, gate, pattern = (part.strip() for part in line.split(" | ", 3))
        rules.append(Rule(label, int(rank), frozenset(gate.encode().split()), pattern))
    return rules


def matcher(rules: list[Rule]) -> Callable[[list[bytes]], list[dict]]:
    """A function from the words of a text to its detections, ordered by position."""
    compiled = [(r, re.compile(b"(?<= )(?:" + r.pattern.encode() + b")(?= )")) for r in rules]
    gates = frozenset().union(*(r.gate for r in rules)) if rules else frozenset()

    def find(words: list[bytes]) -> list[dict]:
        present = gates.intersection(words)
        due = [(r, p) for r, p in compiled if r.gate <= present] if present else []
        if not due:
            return []
        joined = b" " + b" ".join(words) + b" "
        found = []
        for rule, pattern in due:
            at = start = 0
            for m in pattern.finditer(joined):
                start += joined.count(b" ", at, m.start())
                at = m.start()
                n = m.group().strip().count(b" ") + 1
                found.append({"label": rule.label, "rank": rule.rank, "rule": rule.pattern,
                              "start": start - 1, "end": start - 1 + n})
        kept: list[dict] = []
        for d in sorted(found, key=lambda d: (d["rank"], d["start"] - d["end"], d["start"], d["rule"])):
            d["kept"] = not any(k["start"] <= d["start"] and d["end"] <= k["end"] for k in kept)
            if d["kept"]:
                kept.append(d)
        return sorted(found, key=lambda d: (d["start"], d["end"], d["rank"], d["rule"]))

    return find


DETECTION = "array<struct<label: string, rank: int, rule: string, start: bigint, end: bigint, kept: boolean>>"


def scan_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id", rules: str = RULES) -> DataFrame:
    """``key``, ``n_words``, ``detections`` and ``score`` of every text.

    ``start`` and ``end`` count words from 0.  ``score`` is the chance that at
    least one kept detection is right, taking detections as independent.  A
    null or empty text has no words, no detections and score 0.
    """
    parsed = parse_rules(rules)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = matcher(parsed)
        for batch in batches:
            words = [text_words(t) for t in batch["t"]]
            found = [find(w) for w in words]
            doubt = []
            for ds in found:
                p = 1.0
                for d in ds:
                    p *= 1 - CONFIDENCE[d["rank"]] * d["kept"]
                doubt.append(p)
            yield pd.DataFrame({"k": batch["k"], "n_words": [len(w) for w in words], "detections": found,
                                "score": [1 - p for p in doubt]})

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t"))
    schema = f"k {kind}, n_words bigint, detections {DETECTION}, score double"
    return rows.mapInPandas(scan, schema).withColumnRenamed("k", key)
