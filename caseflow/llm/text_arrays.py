"""Whole texts as byte arrays: words, word hashes and byte-window hashes with numpy.

Tasks read texts as Arrow batches.  A batch's texts already lie back to back in
one UTF-8 buffer, so words are found and hashed with a few array operations per
megabyte instead of one Python call per word.  Batches are cut into slices of
about ``SLICE_BYTES`` so that memory stays flat; a longer text is its own slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from caseflow.session import checkpoint_dir, scratch_path

SLICE_BYTES = 1_000_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Bytes that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Bytes outside ASCII letters, digits and non-ASCII characters, for words without punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

_BASE = 0x9E3779B97F4A7C15
_BASE_INV = pow(_BASE, -1, 1 << 64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power(n: int, sign: int) -> np.ndarray:
    """The first ``n`` powers of the hash base (sign 1) or of its inverse (sign -1), modulo 2**64."""
    if len(_powers[sign]) < n:
        size = max(n, SLICE_BYTES + 4096)
        steps = np.full(size, _BASE if sign > 0 else _BASE_INV, dtype=np.uint64)
        steps[0] = 1
        _powers[sign] = np.cumprod(steps, dtype=np.uint64)
    return _powers[sign][:n]


def text_words(text: str | None) -> list[bytes]:
    """Lower-case runs of letters and digits; every non-ASCII character belongs to a word."""
    return (text or "").encode("utf-8").translate(_WORD_BYTES).split()


@dataclass
class Slice:
    """Consecutive texts of a batch: ``data`` holds their bytes, text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefix_hash(self) -> np.ndarray:
        """Running polynomial hash; ``span_hash`` turns two of its entries into the hash of the bytes between."""
        out = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power(len(self.data), 1), dtype=np.uint64, out=out[1:])
        return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end), equal for equal bytes wherever they stand."""
    h = (prefix[ends] - prefix[starts]) * _power(len(prefix), -1)[starts]
    return mix64(h + (ends - starts).astype(np.uint64))


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Slices of a string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        end = min(end, n)
        yield Slice(at, data[offsets[at]: offsets[end]], offsets[at: end + 1] - offsets[at])
        at = end


@dataclass
class Words:
    """Blank-separated words of a slice in text order; ``text`` is each word's text within the slice."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    per_text: np.ndarray


def blank_words(part: Slice, blanks: np.ndarray = BLANKS) -> Words:
    """The maximal runs of bytes outside ``blanks`` of each text."""
    n = len(part.data)
    solid = ~blanks[part.data]
    first = np.zeros(n + 1, dtype=bool)
    first[part.offsets] = True
    before = np.empty(n, dtype=bool)
    before[:1] = False
    before[1:] = solid[:-1]
    starts = np.flatnonzero(solid & (first[:-1] | ~before))
    after = np.zeros(n, dtype=bool)
    after[:-1] = solid[1:]
    ends = np.flatnonzero(solid & (first[1:] | ~after)) + 1
    bounds = np.searchsorted(starts, part.offsets)
    per_text = np.diff(bounds)
    return Words(starts, ends, np.repeat(np.arange(len(part)), per_text), per_text)


def lower(part: Slice) -> Slice:
    """The slice with A-Z in lower case; other letters keep their case."""
    return Slice(part.first, LOWER[part.data], part.offsets)


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """An Arrow list column from flat values and the length of each list."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it from there.

    Later steps then start from compressed, column-pruned files that every
    executor can read, and a lost executor never recomputes what led to them.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
