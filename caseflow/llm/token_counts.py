"""Token counts of a unigram tokenizer without building the tokens.

A unigram tokenizer splits a text into the vocabulary pieces with the largest
total score.  Here an Aho-Corasick automaton lists all pieces that end at each
character, and a forward pass keeps only the best score and its piece count per
position.  Of equal scores the split whose last piece starts first wins, as in
the tokenizer.  No piece crosses the start of a word, so each distinct word is
solved once per task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Units that no piece crosses: a line break, a word with the blanks before it, or blanks alone.
UNITS = re.compile(r"\n| *[^ \n]+| +")
# Points by which an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10_000


def unigram_vocabulary(model_file: str) -> dict[str, int]:
    """Pieces of a SentencePiece model with whole-number scores, -1000 ln(rank + 2) by their order in the file."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
    return {sp.id_to_piece(i): -round(1000 * math.log(rank + 2)) for rank, i in enumerate(plain)}


class PieceCounts(dict):
    """Number of pieces per unit of text, solved at the first request and forgotten beyond ``limit`` units."""

    def __init__(self, vocabulary: dict[str, int], limit: int = 300_000):
        import ahocorasick

        super().__init__()
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in vocabulary):
            raise ValueError("a piece crosses the start of a word")
        self.limit = limit
        self.characters = {p for p in vocabulary if len(p) == 1}
        self.unknown = min(vocabulary.values(), default=0) - UNKNOWN_PENALTY
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()

    def __missing__(self, unit: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[unit] = count = self.count(unit.replace(" ", SPACE))
        return count

    def count(self, text: str) -> int:
        """Pieces of the best split; an unknown character counts as its UTF-8 bytes."""
        n = len(text)
        best: list[float] = [0, *[-math.inf] * n]
        pieces = [0] * (n + 1)
        at = 0

        def unknown_until(end: int) -> None:
            nonlocal at
            for i in range(at, end):
                if text[i] not in self.characters and best[i] + self.unknown > best[i + 1]:
                    best[i + 1], pieces[i + 1] = best[i] + self.unknown, pieces[i] + len(text[i].encode())
            at = max(at, end)

        for last, (length, score) in self.matches.iter(text) if len(self.matches) else ():
            unknown_until(last)  # positions before this end are final
            total = best[last + 1 - length] + score
            if total > best[last + 1]:
                best[last + 1], pieces[last + 1] = total, pieces[last + 1 - length] + 1
        unknown_until(n)
        return pieces[n]


def count_tokens(docs: DataFrame, vocabulary: dict[str, int], text: str = "text") -> DataFrame:
    """Add ``n_tokens`` to every row; a null or empty text has 0 tokens.  A blank is put before each text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("bigint")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = PieceCounts(shared.value)
        for texts in batches:
            yield pd.Series([sum(map(counts.__getitem__, UNITS.findall(" " + t))) if t else 0 for t in texts])

    return docs.withColumn("n_tokens", tokens(F.col(text)))
