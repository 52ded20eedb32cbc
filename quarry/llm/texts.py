"""Whole texts as arrays: split and hash the words of a batch of texts without a Python loop.

Operators that read every word of a corpus share this module. Spark hands a task its rows
as Arrow batches; the UTF-8 bytes of a batch are cut into slices of about two megabytes
(never inside a text), and numpy finds and hashes all words of a slice at once. Memory
follows the slice, or the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20240131).integers(1, 2**63, 256, dtype=np.uint64)

# ASCII letters in lower case, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes that belong to a word: all but ASCII white space, or only letters, digits and
# non-ASCII characters (after lower-casing).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTER_OR_DIGIT = np.zeros(256, bool)
LETTER_OR_DIGIT[0x30:0x3A] = LETTER_OR_DIGIT[0x61:0x7B] = LETTER_OR_DIGIT[0x80:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:n]


@dataclass
class Texts:
    """Consecutive texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of some texts, in order; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    stem: np.ndarray | None = None

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(texts: Texts, word_bytes: np.ndarray, lower: bool, stem_bytes: int = 0) -> Words:
    """Find the longest runs of ``word_bytes`` in each text and hash them to 64 bits.

    With ``stem_bytes``, also hash each word's first so many bytes, as ``stem``.
    """
    data = LOWER[texts.data] if lower else texts.data
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = word_bytes[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < n)]
    opens[edges] |= inside[1:-1][edges]
    closes[edges - 1] |= inside[1:-1][edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, n), out=sums[1:])
    unshift = _power_table(pow(_BASE, -1, 2**64), n + 1)[start]
    stem = mix((sums[np.minimum(end, start + stem_bytes)] - sums[start]) * unshift) if stem_bytes else None
    return Words(np.searchsorted(start, texts.offsets), start, end, mix((sums[end] - sums[start]) * unshift), stem)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; shorter input has none."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i:i + n]
    return mix(total)


def as_texts(column: pa.Array) -> Texts:
    """A string or binary Arrow column as byte arrays; null counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def slices(texts: Texts, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut ``texts`` into runs of whole texts of about ``max_bytes``, one text at least."""
    lo = 0
    while lo < len(texts):
        fits = np.searchsorted(texts.offsets, texts.offsets[lo] + max_bytes, "right") - 1
        hi = min(max(int(fits), lo + 1), len(texts))
        begin = texts.offsets[lo]
        yield Texts(texts.data[begin:texts.offsets[hi]], texts.offsets[lo:hi + 1] - begin)
        lo = hi


def with_text_results(df: DataFrame, text: str, added: str,
                      prepare: Callable[[], Callable[[Texts], list]],
                      keep: list[str] | None = None) -> DataFrame:
    """``df`` with the columns ``added`` (a DDL schema) computed from its column ``text``.

    ``prepare`` runs once per task and returns the function that maps a slice of texts to
    one Arrow array (or list) per added column. ``keep`` names the input columns to pass on
    (all by default); an added column replaces an input column of the same name.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("_text_in"))
    schema = StructType([*(f for c in kept for f in [source.schema[c]]), *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = prepare()
        types = [to_arrow_type(f.dataType) for f in new.fields]
        for batch in batches:
            parts = [compute(part) for part in slices(as_texts(batch.column(len(kept))))]
            columns = [
                pa.concat_arrays([pa.array(p[i], type=t) if not isinstance(p[i], pa.Array) else p[i].cast(t)
                                  for p in parts]) if parts else pa.array([], type=t)
                for i, t in enumerate(types)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *columns], names=schema.names)

    return source.mapInArrow(run, schema)
