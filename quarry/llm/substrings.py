"""Removal of passages that repeat earlier documents, found with compressed FM-indexes.

Which passages can repeat is settled by anchors: of the four-word runs in each window of
words, the one with the smallest hash. Equal windows have equal anchors, so only windows
whose anchor occurs in several documents need a search. Those stretches are dealt to shards
by their anchor; each shard indexes its stretches and streams them through backward search,
which yields for every window the smallest document that has it.

Tasks exchange packed arrays, a few rows for megabytes of words. A task settles repeats among
its own documents at once and passes on each distinct stretch once. Around a very common
passage stretches also hold each document's own words and differ; there, the single windows
are dealt by all their words. So a passage shared by any number of documents never gathers in
one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.fm_index import FmIndex
from quarry.llm.texts import NOT_SPACE, Texts, as_texts, mix, shingle_hashes, slices, split_words, with_text_results
from quarry.session import materialize, new_output_dir

WINDOW_WORDS = 13
GRAM = 4

# Anchors and indexed words of one shard, on average.
SHARD_ANCHORS = 2_000_000
SHARD_WORDS = 2_000_000
# An anchor whose stretches have more than this part of a shard's words is a common one.
COMMON_PART = 8
# Words of the documents whose findings one task gathers, on average.
PART_WORDS = 10_000_000

_PACK = "shard long, docs binary, at binary, anchors binary, sizes binary"
_STRETCHES = "shard long, docs binary, at binary, start binary, length binary, words binary"
_FOUND = "part long, docs binary, at binary, found binary"
_DOCUMENT = "doc long, row_hash long, found binary"
# The part that holds the common anchors.
_COMMON = -1


def _stretches(words, window: int) -> tuple[np.ndarray, ...]:
    """``text, first word, end word, anchor`` of every run of windows with one anchor."""
    n = len(words.hash) - window + 1
    empty = np.zeros(0, np.int64)
    if n <= 0:
        return empty, empty, empty, np.zeros(0, np.uint64)
    least, width = shingle_hashes(words.hash, GRAM), 1
    span = window - GRAM + 1
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    ends = np.repeat(words.first[1:], words.counts())[:n]
    window_at = np.flatnonzero(ends - np.arange(n) >= window)
    anchor = least[window_at]
    if not len(window_at):
        return empty, empty, empty, anchor
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(window_at) != 1)])
    first = window_at[new]
    last = window_at[np.append(np.flatnonzero(new)[1:] - 1, len(window_at) - 1)]
    return np.searchsorted(words.first, first, "right") - 1, first, last + window, anchor[new]


def _plain_results():
    """Size and hash of each text's words, joined by one space."""
    def compute(texts):
        words = split_words(texts, NOT_SPACE, lower=False)
        return [pa.array(words.counts()), pa.array(_kept_hashes(texts, words, np.ones(len(words.hash), bool)))]
    return compute


def _kept_hashes(texts: Texts, words, keep: np.ndarray) -> list[str]:
    """SHA-256 of each text's words marked by ``keep``, joined by one space."""
    spaced = np.insert(texts.data, texts.offsets[1:], 32)  # so that a byte follows every word
    moved = np.searchsorted(texts.offsets, words.start, "right") - 1
    start, end = (words.start + moved)[keep], (words.end + moved)[keep]
    spaced[end] = 32
    change = np.zeros(len(spaced) + 1, np.int8)
    change[start] += 1
    change[end + 1] -= 1
    chosen = np.cumsum(change[:-1], dtype=np.int8) > 0
    ends = np.concatenate([[0], np.cumsum(chosen)])[texts.offsets + np.arange(len(texts) + 1)]
    out = spaced[chosen].tobytes()
    return [hashlib.sha256(out[a:max(a, b - 1)]).hexdigest() for a, b in zip(ends[:-1], ends[1:])]


def _columns(batch: pa.RecordBatch) -> Iterator[tuple[Texts, np.ndarray, pa.RecordBatch]]:
    """Slices of the batch's last column with the document numbers and rows they belong to."""
    at = 0
    for part in slices(as_texts(batch.column(batch.num_columns - 1))):
        rows = batch.slice(at, len(part))
        at += len(part)
        yield part, np.column_stack([rows.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]), rows


def _by_shard(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order])) + 1
    for own in np.split(order, cuts):
        if len(own):
            yield int(shard[own[0]]), own


def _local(docs: np.ndarray) -> int:
    """A key of its own, below zero, for what a task has settled already."""
    return -1 - int(mix(docs[:1, 1].astype(np.uint64))[0] >> np.uint64(2))


def _send_anchors(shards: int, window: int):
    """Pack each slice's distinct anchors by shard; those in several of its documents are settled."""
    def run(batches):
        for batch in batches:
            out = []
            for texts, docs, _ in _columns(batch):
                text, start, end, anchor = _stretches(split_words(texts, NOT_SPACE, lower=False), window)
                order = np.lexsort((text, anchor))
                text, anchor, length = text[order], anchor[order], (end - start)[order]
                begin = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])[:len(text)])
                total = np.add.reduceat(length, begin) if len(begin) else length
                new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])[:len(text)]
                text, anchor = text[new], anchor[new]
                first = np.concatenate([[True], anchor[1:] != anchor[:-1]])[:len(text)]
                group = np.cumsum(first) - 1
                # Of an anchor in several documents, two speak for it elsewhere.
                place = np.arange(len(text)) - np.flatnonzero(first)[group]
                shared = (np.bincount(group)[group] > 1) if len(group) else np.zeros(0, bool)
                # The first of them tells how many words the anchor's stretches have here.
                size = np.where(first, total[group], 0)
                pack = lambda key, own: (key, docs.tobytes(), text[own].astype(np.int32).tobytes(), anchor[own].tobytes(),
                                         size[own].tobytes() if key >= 0 else bytes(8 * len(own)))
                asked = np.flatnonzero(place < 2)
                out += [pack(s, asked[own]) for s, own in _by_shard((anchor[asked] % np.uint64(shards)).astype(np.int64))]
                if shared.any():
                    out.append(pack(_local(docs), np.flatnonzero(shared)))
            yield _rows(out, _PACK)
    return run


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[k]) for i, (_, k) in enumerate(fields)],
                                      names=[n for n, _ in fields])


def _unpack(table: pa.Table, name: str, kind) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in table[name].to_pylist()]


def _packed(parts: int, docs: np.ndarray, values: np.ndarray) -> pa.Table:
    """One row for each part of the documents, with the ``values`` found for them."""
    key = (mix(docs[:, 1].astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
    rows = []
    for part, own in _by_shard(key):
        _, first, at = np.unique(docs[own, 1], return_index=True, return_inverse=True)
        rows.append((part, docs[own[first]].tobytes(), at.astype(np.int32).tobytes(), values[own].tobytes()))
    return pa.Table.from_batches([_rows(rows, _FOUND)])


def _per_document(width: int):
    """All that shards found for each document of a part: ``width`` numbers a finding.

    Common anchors pass through, without a document.
    """
    def run(table: pa.Table) -> pa.Table:
        if table["part"][0].as_py() == _COMMON:
            return pa.table({"doc": pa.array([None] * len(table), pa.int64()), "row_hash": pa.array([None] * len(table), pa.int64()),
                             "found": table["found"]})
        docs = np.concatenate([d.reshape(-1, 2)[a] for d, a in zip(_unpack(table, "docs", np.int64), _unpack(table, "at", np.int32))])
        values = np.concatenate(_unpack(table, "found", np.int64)).reshape(-1, width)
        order = np.lexsort((docs[:, 1], docs[:, 0]))
        docs, values = docs[order], values[order]
        cuts = np.flatnonzero((docs[1:] != docs[:-1]).any(axis=1)) + 1
        first = np.concatenate([[0], cuts])
        return pa.table({"doc": docs[first, 0], "row_hash": docs[first, 1],
                         "found": pa.array([v.tobytes() for v in np.split(values, cuts)], pa.binary())})
    return run


def _repeated_anchors(parts: int, common: int):
    """The anchors of a shard that occur in several documents, for each of these.

    Those whose stretches have more than ``common`` words also come in a part of their own,
    with that number.
    """
    def run(table: pa.Table) -> pa.Table:
        at = _unpack(table, "at", np.int32)
        docs = np.concatenate([np.frombuffer(d, np.int64).reshape(-1, 2)[a] for d, a in zip(table["docs"].to_pylist(), at)])
        anchor = np.concatenate(_unpack(table, "anchors", np.uint64))
        size = np.concatenate(_unpack(table, "sizes", np.int64))
        order = np.argsort(anchor, kind="stable")
        docs, anchor, size = docs[order], anchor[order], size[order]
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        several = np.minimum.reduceat(docs[:, 0], first) < np.maximum.reduceat(docs[:, 0], first)
        keep = np.repeat(several, np.diff(np.append(first, len(anchor))))
        found = _packed(parts, docs[keep], anchor[keep])
        total = np.add.reduceat(size, first)
        large = total > common
        if not large.any():
            return found
        pairs = np.column_stack([anchor[first][large].view(np.int64), total[large]])
        return pa.concat_tables([found, pa.Table.from_batches([_rows([(_COMMON, b"", b"", pairs.tobytes())], _FOUND)])])
    return run


def _send_stretches(shards: int, window: int, common: np.ndarray):
    """Pack the stretches of repeated anchors by shard, each distinct one once.

    Stretches of the sorted ``common`` anchors are cut into single windows, and these go to
    shards by the hash of their words instead of their anchor's.
    """
    def run(batches):
        for batch in batches:
            out = []
            for texts, docs, rows in _columns(batch):
                words = split_words(texts, NOT_SPACE, lower=False)
                text, start, end, anchor = _stretches(words, window)
                found = [np.unique(np.frombuffer(x, np.uint64)) for x in rows.column(2).to_pylist()]
                bounds = np.searchsorted(text, np.arange(len(found) + 1))
                keep = np.concatenate([np.isin(anchor[a:b], f) for a, b, f in zip(bounds[:-1], bounds[1:], found)] or [np.zeros(0, bool)])
                text, start, end, anchor = text[keep], start[keep], end[keep], anchor[keep]
                if not len(text):
                    continue
                length = end - start
                inner = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                content = words.hash[np.repeat(start, length) + inner]
                whole = np.add.reduceat(mix(content + mix(inner.astype(np.uint64))), np.cumsum(length) - length)
                route = anchor
                cut = np.isin(anchor, common)
                if cut.any():
                    windows = length[cut] - window + 1
                    each = np.repeat(start[cut] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
                    hashes = shingle_hashes(words.hash, window)[each]
                    text = np.concatenate([text[~cut], np.repeat(text[cut], windows)])
                    start = np.concatenate([start[~cut], each])
                    length = np.concatenate([length[~cut], np.full(len(each), window)])
                    whole, route = np.concatenate([whole[~cut], hashes]), np.concatenate([anchor[~cut], hashes])
                # The smallest document speaks for a stretch; it is repeated in the larger ones.
                number = docs[text, 0]
                order = np.lexsort((number, whole))
                new = np.concatenate([[True], whole[order][1:] != whole[order][:-1]])
                least = np.empty(len(order), np.int64)
                least[order] = number[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
                sent = np.zeros(len(order), bool)
                sent[order[new]] = True
                offset = start - words.first[text]

                def pack(key, own, with_words=True):
                    taken = np.arange(length[own].sum()) - np.repeat(np.cumsum(length[own]) - length[own], length[own])
                    data = words.hash[np.repeat(start[own], length[own]) + taken].astype(np.uint32).tobytes() if with_words else b""
                    return (key, docs.tobytes(), text[own].astype(np.int32).tobytes(), offset[own].astype(np.int32).tobytes(),
                            length[own].astype(np.int32).tobytes(), data)

                # An equal stretch of the same document waits for the same answer.
                asked = np.flatnonzero(sent | (number == least))
                out += [pack(s, asked[own]) for s, own in _by_shard((route[asked] % np.uint64(shards)).astype(np.int64))]
                settled = np.flatnonzero(number > least)
                if len(settled):
                    out.append(pack(_local(docs), settled, with_words=False))
            yield _rows(out, _STRETCHES)
    return run


def _repeated_spans(parts: int, window: int):
    """Index a shard's stretches and report the spans that repeat a smaller document."""
    def run(table: pa.Table) -> pa.Table:
        at = _unpack(table, "at", np.int32)
        docs = np.concatenate([np.frombuffer(d, np.int64).reshape(-1, 2)[a] for d, a in zip(table["docs"].to_pylist(), at)])
        start, length = (np.concatenate(_unpack(table, c, np.int32)).astype(np.int64) for c in ("start", "length"))
        if table["shard"][0].as_py() < 0:
            return _packed(parts, docs, np.column_stack([start, start + length]))
        words = np.concatenate(_unpack(table, "words", np.uint32))
        symbols = np.unique(words, return_inverse=True)[1] + 1
        first = np.cumsum(length) - length
        text = np.insert(symbols, first + length, 0)
        first = first + np.arange(len(first))
        # Equal stretches need one place in the index: that of the smallest document.
        inner = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        whole = np.add.reduceat(mix(symbols.astype(np.uint64) + mix(inner.astype(np.uint64))), np.cumsum(length) - length)
        order = np.lexsort((docs[:, 0], whole))
        new = np.concatenate([[True], whole[order][1:] != whole[order][:-1]])
        lead = np.empty(len(order), np.int64)
        lead[order] = order[new][np.cumsum(new) - 1]
        own = order[new]
        size = length[own] + 1
        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        index = FmIndex(text[np.repeat(first[own], size) + step])

        windows = length[own] - window + 1
        piece = np.repeat(np.arange(len(own)), windows)
        offset = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
        low, high = index.ranges((np.cumsum(size) - size)[piece] + offset, window)
        owner = np.append(np.repeat(docs[own, 0], size)[index.suffixes], 0)
        least = docs[own, 0][piece]
        several = np.flatnonzero(high - low > 1)
        if len(several):
            lows, group = np.unique(low[several], return_inverse=True)
            highs = np.zeros(len(lows), np.int64)
            highs[group] = high[several]
            least[several] = np.minimum.reduceat(owner, np.column_stack([lows, highs]).ravel())[::2][group]

        # Every document's windows with a smaller document among those that have them.
        place = np.empty(len(order), np.int64)
        place[own] = np.arange(len(own))
        place = place[lead]
        count = windows[place]
        each = np.repeat(np.arange(len(place)), count)
        offset = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
        hit = least[np.repeat((np.cumsum(windows) - windows)[place], count) + offset] < docs[each, 0]
        begin = start[each[hit]] + offset[hit]
        return _packed(parts, docs[each[hit]], np.column_stack([begin, begin + window]))
    return run


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, hashes = [], []
        for texts, _, rows in _columns(batch):
            words = split_words(texts, NOT_SPACE, lower=False)
            change = np.zeros(len(words.hash) + 1, np.int64)
            for first, found in zip(words.first, rows.column(2).to_pylist()):
                spans = np.frombuffer(found, np.int64).reshape(-1, 2) + first
                np.add.at(change, spans[:, 0], 1)
                np.add.at(change, spans[:, 1], -1)
            gone = np.cumsum(change[:-1]) > 0
            removed += np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first]).tolist()
            hashes += _kept_hashes(texts, words, ~gone)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(removed, pa.int64()), pa.array(hashes, pa.string())],
                                         names=["doc", "row_hash", "n_removed", "kept_sha256"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``key, n_words, n_removed, kept_sha256``: each text without passages of earlier documents.

    Words are what ASCII white space separates. A word goes if some ``window`` consecutive
    words around it also stand in a document with a smaller ``key``, an integer. The hash is
    the SHA-256 of the kept words joined by one space. Null and empty texts have no words.
    Rows with a null key keep all their words and take none from others; rows that repeat a
    key do not count as earlier than each other. Other columns are not read. ``window`` is
    8 to 16 words.
    """
    root = new_output_dir(docs.sparkSession, "repeats")
    own = docs.select(F.col(key).cast("long").alias("doc"), F.xxhash64(key, text).alias("row_hash"), F.col(text).cast("string").alias("text"))
    plain = materialize(with_text_results(own, "text", "n_words long, kept_sha256 string", _plain_results, keep=["doc", "row_hash"]),
                        f"{root}/plain")
    named = own.where("doc is not null")
    total = plain.agg(F.sum("n_words")).first()[0] or 0
    parts = total // PART_WORDS + 1
    packs = named.mapInArrow(_send_anchors(total // (5 * SHARD_ANCHORS) + 1, window), _PACK)
    anchors = packs.groupBy("shard").applyInArrow(_repeated_anchors(parts, SHARD_WORDS // COMMON_PART), _FOUND) \
        .groupBy("part").applyInArrow(_per_document(1), _DOCUMENT)
    anchors = materialize(anchors, f"{root}/anchors")

    # Few: each has a good part of a shard's words.
    common = [np.frombuffer(r.found, np.int64).reshape(-1, 2) for r in anchors.where("doc is null").select("found").collect()]
    common = np.concatenate([np.zeros((0, 2), np.int64), *common])
    # Stretches have about 20 words, and their single windows together five times as many.
    expected = (anchors.where("doc is not null").agg(F.sum(F.octet_length("found"))).first()[0] or 0) // 8 * 20 \
        + 5 * int(common[:, 1].sum())
    common = np.sort(common[:, 0].copy().view(np.uint64))
    touched = anchors.join(named, ["doc", "row_hash"]).select("doc", "row_hash", "found", "text")
    stretches = touched.mapInArrow(_send_stretches(expected // SHARD_WORDS + 1, window, common), _STRETCHES)
    spans = stretches.groupBy("shard").applyInArrow(_repeated_spans(parts, window), _FOUND) \
        .groupBy("part").applyInArrow(_per_document(2), _DOCUMENT)
    cut = spans.join(named, ["doc", "row_hash"]).select("doc", "row_hash", "found", "text") \
        .mapInArrow(_without_spans, "doc long, row_hash long, n_removed long, kept_sha256 string").dropDuplicates(["doc", "row_hash"]) \
        .withColumnRenamed("kept_sha256", "cut_sha256")
    return plain.join(cut, ["doc", "row_hash"], "left").select(
        F.col("doc").alias(key), "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("cut_sha256", "kept_sha256").alias("kept_sha256"))
