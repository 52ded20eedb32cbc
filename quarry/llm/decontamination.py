"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

Every run of ten consecutive words of a benchmark item is a test string. Texts are scanned
left to right through a window of that length: a shift table, indexed by a hash of the
window's last two words, tells how far the window can move without passing over an
occurrence. Where the shift is zero, the hash of those words selects a bucket of test
strings, which are compared with the window word by word. Most of a clean text is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import LETTER_OR_DIGIT, as_texts, mix, split_words, with_text_results

WINDOW_WORDS = 10

# Benchmark words that one broadcast search table may hold (about 50 MB of tables). A
# larger benchmark is searched in several passes over the documents.
MAX_TABLE_WORDS = 500_000

# Window starts that one scanning lane covers; a long text is scanned by many lanes at once.
LANE = 256


@dataclass
class SearchTable:
    """Test strings of one length: ``strings`` holds their word hashes, sorted by suffix hash."""

    length: int
    strings: np.ndarray
    items: np.ndarray
    suffixes: np.ndarray
    shifts: np.ndarray

    @property
    def block(self) -> int:
        return min(2, self.length)


def _blocks(words: np.ndarray, block: int) -> np.ndarray:
    """Hash of the ``block`` words that end at each word (the first has only itself)."""
    if block == 1 or not len(words):
        return words
    return mix(words + np.concatenate([words[:1], words[:-1]]) * np.uint64(0x9FB21C651E98DF25))


def build_tables(items: list[np.ndarray], window: int = WINDOW_WORDS) -> list[SearchTable]:
    """Search tables for the windows of ``items`` (word hashes per item), one per string length."""
    by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
    for number, words in enumerate(items):
        n = min(window, len(words))
        if n:
            rows = np.lib.stride_tricks.sliding_window_view(words, n)
            by_length.setdefault(n, []).append((rows, number))
    tables = []
    for length, found in sorted(by_length.items()):
        strings = np.concatenate([rows for rows, _ in found])
        numbers = np.concatenate([np.full(len(rows), number, np.int32) for rows, number in found])
        block = min(2, length)
        bits = max(12, int(strings.size).bit_length() + 3)
        shifts = np.full(1 << bits, length - block + 1, np.uint8 if length < 255 else np.int32)
        for end in range(block - 1, length):
            ends = _blocks(strings[:, end - block + 1:end + 1].ravel(), block)[block - 1::block]
            np.minimum.at(shifts, ends & np.uint64(len(shifts) - 1), length - 1 - end)
        order = np.argsort(ends, kind="stable")
        tables.append(SearchTable(length, strings[order], numbers[order], ends[order], shifts))
    return tables


def search(table: SearchTable, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences in texts whose words start at ``first``: window starts and rows of ``table``."""
    length, last = table.length, len(table.shifts) - 1
    ends = _blocks(words, table.block)
    starts = np.maximum(np.diff(first) - length + 1, 0)
    lanes = -(-starts // LANE)
    text = np.repeat(np.arange(len(starts)), lanes)
    lane = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    at = first[text] + lane * LANE
    stop = np.minimum(at + LANE, first[text] + starts[text])
    shifts = table.shifts[(ends & np.uint64(last)).astype(np.int64)].astype(np.int64)
    places = []
    while len(at):
        shift = shifts[at + length - 1]
        places.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    places = np.concatenate(places) if places else np.zeros(0, np.int64)
    # The bucket of test strings with the window's suffix hash, then word by word.
    suffix = ends[places + length - 1]
    low = np.searchsorted(table.suffixes, suffix, "left")
    size = np.searchsorted(table.suffixes, suffix, "right") - low
    hit_places, hit_rows = [], []
    while len(places := places[keep := size > 0]):
        low, size = low[keep], size[keep]
        same = np.ones(len(places), bool)
        for i in range(length):
            same[same] = words[places[same] + i] == table.strings[low[same], i]
        hit_places.append(places[same])
        hit_rows.append(low[same])
        low, size = low + 1, size - 1
    if not hit_places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hit_places), np.concatenate(hit_rows)


def _scan(shared):
    def prepare():
        tables, ids = shared.value

        def compute(texts):
            words = split_words(texts, LETTER_OR_DIGIT, lower=True)
            covered = np.zeros(len(words.hash) + 1, np.int64)
            pairs = [np.zeros((0, 2), np.int64)]
            for table in tables:
                place, row = search(table, words.hash, words.first)
                np.add.at(covered, place, 1)
                np.add.at(covered, place + table.length, -1)
                doc = np.searchsorted(words.first, place, "right") - 1
                pairs.append(np.column_stack([doc, table.items[row]]))
            hit = np.concatenate([[0], np.cumsum(covered[:-1]) > 0, [0]]).astype(np.int8)
            edge = np.diff(hit)
            start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
            # A run may join the end of one text with the start of the next: cut it there.
            cuts = words.first[1:-1]
            inner = cuts[(hit[cuts] > 0) & (hit[cuts + 1] > 0)] if len(cuts) else cuts
            start, end = np.union1d(start, inner), np.union1d(end, inner)
            span = pa.StructArray.from_arrays(
                [pa.array(start - words.first[(d := np.searchsorted(words.first, start, "right") - 1)]),
                 pa.array(end - words.first[d])], ["first", "end"])
            pairs = np.unique(np.concatenate(pairs), axis=0)
            lists = lambda owner, values: pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)), values)
            return [pa.array(words.counts()), lists(d, span), lists(pairs[:, 0], ids.take(pa.array(pairs[:, 1])))]
        return compute
    return prepare


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id",
                            item_text: str = "text", window: int = WINDOW_WORDS,
                            keep: list[str] | None = None, max_table_words: int = MAX_TABLE_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` and ``hit_items``: where benchmark text occurs.

    Words are runs of ASCII letters and digits and of non-ASCII characters, ASCII letters
    lower-cased. ``hit_spans`` lists the stretches of words (``first`` up to but not
    including ``end``) inside any occurrence of ``window`` consecutive words of an item; an
    item with fewer words counts whole. ``hit_items`` holds the items found, as sorted
    strings. Null and empty texts have no words and no hits; benchmark rows without words
    or with a null key match nothing; repeated rows count once. ``keep`` names the columns
    of ``docs`` to pass on (all by default); result columns replace columns of their name.

    Every text is read whole. The benchmark is packed into search tables of bounded size,
    each broadcast for one pass over the documents, so no document is shuffled.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "hit_spans", "hit_items")]
    found = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").cast("string").alias("_searched"))
    packs = list(_packs(benchmark, item_key, item_text, window, max_table_words))
    earlier = []
    for number, pack in enumerate(packs, 1):
        found = with_text_results(
            found, "_searched", "n_words long, hit_spans array<struct<first: long, end: long>>, hit_items array<string>",
            _scan(pack), keep=[*kept, *earlier, *["_searched"] * (number < len(packs))])
        if len(packs) > 1:
            for new in ("hit_spans", "hit_items"):
                found = found.withColumn(f"_{new}", F.concat(f"_{new}", new) if earlier else F.col(new))
            earlier = ["_hit_spans", "_hit_items"]
    if earlier:
        found = found.withColumns({"hit_spans": _merged("_hit_spans"), "hit_items": F.col("_hit_items")})
    return found.select(*(F.col(f"`{c}`") for c in kept), "n_words", "hit_spans",
                        F.array_sort(F.array_distinct("hit_items")).alias("hit_items"))


def _packs(benchmark: DataFrame, key: str, text: str, window: int, max_words: int) -> Iterator[Broadcast]:
    """Broadcast search tables over at most ``max_words`` benchmark words each (one item at least)."""
    share = benchmark.sparkSession.sparkContext.broadcast
    rows = benchmark.select(F.col(key).cast("string").alias("k"), F.col(text).cast("string").alias("t")) \
        .dropna().distinct()
    ids, items, n = [], [], 0
    for row in rows.toLocalIterator():
        words = split_words(as_texts(pa.array([row.t])), LETTER_OR_DIGIT, lower=True).hash
        if items and n + len(words) > max_words:
            yield share((build_tables(items, window), pa.array(ids)))
            ids, items, n = [], [], 0
        ids.append(row.k)
        items.append(words)
        n += len(words)
    yield share((build_tables(items, window), pa.array(ids, pa.string())))


def _merged(spans: str) -> Column:
    """Spans in order, overlapping and touching ones joined."""
    def add(done, span):
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["first"].alias("first"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(last["end"] >= span["first"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))) \
            .otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.expr("cast(array() as array<struct<first: bigint, end: bigint>>)"), add)
