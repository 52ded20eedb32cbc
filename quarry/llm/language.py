"""Language identification by cross-parsing entropy.

For each language, a suffix automaton of some labelled text recognises every piece of that
text. A new text is parsed from left to right into the longest pieces the automaton knows:
text in the same language falls into few long pieces, foreign text into many short ones.
The language with the fewest pieces wins, each piece weighed by the bits that point to a
place in that language's labelled text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import LOWER, Texts, as_texts, with_text_results
from quarry.session import materialize, new_output_dir

# Bytes of labelled text that one language, and all languages of one table, learn from at most,
# and the languages of a table. Further languages go into tables of their own.
MAX_LANGUAGE_BYTES = 40_000
MAX_TOTAL_BYTES = 400_000
TABLE_LANGUAGES = 200

# Texts are parsed in blocks of this many bytes, many at once; a piece ends with its block.
BLOCK = 512

# Letters and non-ASCII bytes count; everything else reads as a space.
_SYMBOL = np.where((LOWER >= 97) & (LOWER <= 122) | (LOWER >= 128), LOWER, 32).astype(np.uint8)


def suffix_automaton(symbols: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p, last = last, new
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p < 0:
            continue
        q = moves[p][c]
        if length[q] != length[p] + 1:
            copy = len(moves)
            moves.append(dict(moves[q]))
            length.append(length[p] + 1)
            link.append(link[q])
            link[q] = copy
            while p >= 0 and moves[p].get(c) == q:
                moves[p][c] = copy
                p = link[p]
            q = copy
        link[new] = q
    return moves


def build_parser(samples: dict[str, bytes]) -> tuple:
    """``languages, bits per piece, symbol codes, table`` for :func:`count_pieces`.

    The table holds the next state for each state and symbol. Where the automaton has no
    move, a piece ends: the entry is the state after starting anew with that symbol,
    inverted to mark it.
    """
    languages = sorted(samples)
    automata = [suffix_automaton(samples[x]) for x in languages]
    used = sorted(set().union(*(samples[x] for x in languages)))
    codes = np.ones(256, np.uint8)
    codes[used] = np.arange(2, len(used) + 2)
    codes = codes[_SYMBOL]
    width, table, starts = len(used) + 2, [], []
    for moves in automata:
        start = sum(map(len, table))
        starts.append(start)
        part = np.full((len(moves), width), -1, np.int64)
        for state, out in enumerate(moves):
            for symbol, to in out.items():
                part[state, codes[symbol]] = to
        anew = ~(np.maximum(part[0], 0) + start)
        part = np.where(part >= 0, part + start, anew)
        part[:, 0] = np.arange(len(moves)) + start  # padding: stay
        table.append(part)
    bits = np.array([np.log2(len(samples[x]) + 1) for x in languages])
    return languages, bits, codes, np.concatenate(table).astype(np.int32), np.array(starts, np.int32)


def count_pieces(parser: tuple, texts: Texts) -> np.ndarray:
    """Number of pieces of each text (rows) in each language (columns)."""
    languages, _, codes, table, starts = parser
    size = np.diff(texts.offsets)
    blocks = -(-size // BLOCK)
    owner = np.repeat(np.arange(len(texts)), blocks)
    begin = texts.offsets[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK
    stop = np.minimum(begin + BLOCK, texts.offsets[owner + 1])
    symbols = np.append(codes[texts.data], np.zeros(BLOCK, np.uint8))
    width, flat = table.shape[1], table.ravel()
    state = np.repeat(starts[:, None], len(owner), axis=1)
    pieces = np.ones(state.shape, np.int32)
    for i in range(int((stop - begin).max(initial=0))):
        at = begin + i
        step = flat[state * width + np.where(at < stop, symbols[at], 0)]
        ended = step >> 31
        pieces -= ended
        state = step ^ ended
    return np.stack([np.bincount(owner, p, len(texts)) for p in pieces], axis=1)


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> list[dict[str, bytes]] | None:
    """Labelled text of every language, from whole texts with a non-null one; None if there are none.

    Each language learns from at most ``MAX_LANGUAGE_BYTES`` (``MAX_TOTAL_BYTES`` for all of a
    table): its documents in hash order of their keys, as far as they fit, or the shortest one
    sampled if none fits. Each part of the result has at most ``TABLE_LANGUAGES`` languages.
    """
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).cast("string").alias("l")) \
        .where("l is not null and t rlike '[^\\\\s]'").withColumn("n", F.octet_length("t"))
    sizes = rows.groupBy("l").agg(F.count("*").alias("docs"), F.sum("n").alias("total")).collect()
    if not sizes:
        return None
    most = min(MAX_LANGUAGE_BYTES, MAX_TOTAL_BYTES // min(len(sizes), TABLE_LANGUAGES))
    shares = docs.sparkSession.createDataFrame(
        [(r.l, min(1.0, max(4 * most / r.total, 40 / r.docs))) for r in sizes], "l string, share double")
    sample = rows.join(F.broadcast(shares), "l").withColumn("h", F.xxhash64("k", "t")) \
        .where(F.pmod("h", F.lit(1 << 30)) < F.col("share") * (1 << 30))
    first = sample.groupBy("l").agg(F.min("n").alias("least"))
    fitting = sample.join(F.broadcast(first), "l").where((F.col("n") <= most) | (F.col("n") == F.col("least")))
    samples: dict[str, bytes] = {}
    for r in sorted(fitting.select("l", "h", "t").toLocalIterator(), key=lambda r: (r.l, r.h)):
        data = _SYMBOL[as_texts(pa.array([r.t])).data].tobytes() + b" "
        if r.l not in samples or len(samples[r.l]) + len(data) <= most:
            samples[r.l] = samples.get(r.l, b"") + data
    names = sorted(samples)
    return [{x: samples[x] for x in names[i:i + TABLE_LANGUAGES]} for i in range(0, len(names), TABLE_LANGUAGES)] or None


def _identify(shared):
    def prepare():
        parser = shared.value

        def compute(texts):
            cost = count_pieces(parser, texts) * parser[1]
            best = cost.argmin(axis=1)
            ranked = np.sort(cost, axis=1)
            runner_up = ranked[:, 1] if cost.shape[1] > 1 else np.full(len(texts), np.inf)
            return [pa.array(parser[0]).take(pa.array(best)), pa.array(ranked[:, 0]), pa.array(runner_up)]
        return compute
    return prepare


def with_language(docs: DataFrame, samples: list[dict[str, bytes]] | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``language`` and ``language_score`` of the whole text, by what ``learn_languages`` found.

    The score says how much cheaper the winner is than the next language, from 0 (a tie,
    which goes to the first name) to 1. Texts that are null or without a letter, and all
    texts if nothing was learnt, are ``und`` with score 0. ``keep`` names the columns to
    pass on (all by default); input columns with the names of results are replaced.

    An executor holds the table of one part of ``samples`` at a time. Between parts, rows are
    stored in the shared scratch folder with the best two costs so far.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("language", "language_score")]
    if samples is None:
        return docs.select(*(F.col(f"`{c}`") for c in kept), F.lit("und").alias("language"), F.lit(0.0).alias("language_score"))
    own = {c: f"own_column_{i}" for i, c in enumerate(kept)}
    rows = docs.select(*(F.col(f"`{c}`").alias(name) for c, name in own.items()), F.col(f"`{text}`").alias("text"),
                       F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False)).alias("readable"))
    passed, spark = [*own.values(), "readable"], docs.sparkSession
    for part, learnt in enumerate(samples):
        last = part == len(samples) - 1
        before = ["best", "cost", "next"] if part else []
        table = spark.sparkContext.broadcast(build_parser(learnt))
        rows = with_text_results(rows, "text", "found string, found_cost double, found_next double", _identify(table),
                                 keep=[*passed, *before, *([] if last else ["text"])])
        best, cost, runner_up = F.col("found"), F.col("found_cost"), F.col("found_next")
        if part:
            better = cost < F.col("cost")
            runner_up = F.when(better, F.least("cost", runner_up)).otherwise(F.least("next", cost))
            best, cost = F.when(better, best).otherwise(F.col("best")), F.least("cost", cost)
        rows = rows.select(*passed, *([] if last else ["text"]), best.alias("best"), cost.alias("cost"), runner_up.alias("next"))
        if not last:
            rows = materialize(rows, new_output_dir(spark, "languages"))
            table.unpersist()
    sure = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - F.col("cost") / F.greatest("next", F.lit(1.0))))
    return rows.select(*(F.col(name).alias(c) for c, name in own.items()),
                       F.when(F.col("readable"), F.col("best")).otherwise("und").alias("language"),
                       F.when(F.col("readable"), sure).otherwise(0.0).alias("language_score"))
