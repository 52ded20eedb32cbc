"""A hidden Markov language model: latent states that pass on from word to word and emit the words.

Baum-Welch trains it: every task runs forward and backward over its texts and adds up
expected counts, Spark sums them, and the driver turns them into the next model. The scaled
forward recursion then gives the exact probability of a whole text.

Frequent words have an emission of their own in each state, so the model has a fixed size.
All others share one emission, times the word's share among them, which comes from exact
counts over the whole corpus. Those counts may outgrow any memory: a table of bounded size
with the more frequent words goes to every executor, and the rest is looked up by a join,
where no word can be frequent enough to burden a task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import NOT_SPACE, Texts, as_texts, slices, split_words, with_text_results
from quarry.session import materialize, new_output_dir

STATES = 16

# Frequent words with emissions of their own.
OWN_WORDS = 8191

# Most words in the table that every executor loads (16 bytes each).
TABLE_WORDS = 1 << 20

PASSES = 6

# Texts are cut into runs of so many tokens for learning; scores always follow whole texts.
SEGMENT = 128
CHUNK_TOKENS = 1 << 17

# The token after the last word of every text, in place of a word's hash.
END = 0

# Words' worth of the overall frequencies that is mixed into each state's emissions.
SMOOTHING = 50.0


@dataclass
class Vocabulary:
    """Exact word counts: a stored table of all words, and the frequent ones in memory.

    ``word`` is sorted, with ``n`` occurrences and the symbol ``symbol`` of each. Symbol 0 is
    the end of a text, the last symbol stands for all words without one of their own.
    """

    stored: DataFrame
    least: int
    tokens: int
    words: int
    word: np.ndarray
    n: np.ndarray
    symbol: np.ndarray
    symbol_tokens: np.ndarray
    rare_words: int


def count_words(docs: DataFrame, text: str = "text", own_words: int = OWN_WORDS, table_words: int = TABLE_WORDS) -> Vocabulary:
    """Count the words of all ``docs`` in ASCII lower case, and one end for each text."""
    def run(batches):
        for batch in batches:
            for part in slices(as_texts(batch.column(0)), 4 << 20):
                words, n = np.unique(split_words(part, NOT_SPACE, lower=True).hash, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(words.view(np.int64), END)), pa.array(np.append(n, len(part)))],
                                                 names=["word", "n"])

    counts = docs.select(F.col(text).cast("string")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    stored = materialize(counts.where("n > 0"), new_output_dir(docs.sparkSession, "words"))
    # The table takes all words with at least ``least`` occurrences, a power of two.
    sizes = stored.groupBy(F.length(F.bin("n")).alias("digits")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    least, held = 1 << 63, 0
    for r in sorted(sizes, key=lambda r: -r.digits):
        held += r.words
        if held > table_words:
            break
        least = 1 << (r.digits - 1)
    else:
        least = 1
    table = stored.where(F.col("n") >= min(least, 2**63 - 1)).toArrow()
    word, n = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(word)
    word, n = word[order], n[order]
    frequent = np.lexsort((word, -n))
    frequent = frequent[word[frequent] != END][:own_words]
    symbol = np.full(len(word), len(frequent) + 1, np.uint16)
    symbol[frequent] = np.arange(1, len(frequent) + 1)
    symbol[word == END] = 0
    tokens, words = sum(r.n for r in sizes), sum(r.words for r in sizes)
    ends = next((r.n for r in stored.where(F.col("word") == END).collect()), 0)
    own = np.append(ends, n[frequent]).astype(np.int64)
    return Vocabulary(stored, least, tokens, words, word, n, symbol, np.append(own, tokens - own.sum()),
                      words - len(frequent) - int(ends > 0))


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` as stored sequences of symbols, with what word counts say about each text.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those the vocabulary has), the sums of
    ``log10(n + 1)`` over all tokens and over those without a symbol of their own
    (``log_all``, ``log_rare``), their number ``n_rare``, and ``symbols``. Null texts are empty.
    """
    table = (vocabulary.word, np.log10(vocabulary.n + 1.0), vocabulary.symbol)
    shared, rare = docs.sparkSession.sparkContext.broadcast(table), len(vocabulary.symbol_tokens) - 1
    end_log = float(np.log10(vocabulary.symbol_tokens[0] + 1.0))

    def prepare():
        table_word, table_log, table_symbol = shared.value

        def compute(texts: Texts) -> list:
            words = split_words(texts, NOT_SPACE, lower=True)
            owner, counts = np.repeat(np.arange(len(texts)), words.counts()), words.counts()
            at = np.minimum(np.searchsorted(table_word, words.hash), max(len(table_word) - 1, 0))
            known = table_word[at] == words.hash if len(table_word) else np.zeros(len(at), bool)
            log = np.zeros(len(at))
            symbol = np.full(len(at), rare, np.uint16)
            log[known], symbol[known] = table_log[at[known]], table_symbol[at[known]]
            is_rare = symbol == rare
            total = lambda values: np.bincount(owner, values, len(texts))
            sequence = np.zeros(len(at) + len(texts), np.uint16)
            sequence[np.arange(len(at)) + owner] = symbol
            offsets = np.append(0, np.cumsum(counts + 1)) * 2
            missing = np.flatnonzero(~known)
            cuts = np.searchsorted(missing, words.first)
            return [pa.array(counts + 1), pa.array((total(known) + (end_log > 0)).astype(np.int64)), pa.array(total(log) + end_log),
                    pa.array(total(log * is_rare)), pa.array(total(is_rare).astype(np.int64)),
                    pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(sequence)]),
                    pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(words.hash[missing].view(np.int64)))]
        return compute

    added = ("n_tokens long, n_known long, log_all double, log_rare double, n_rare long, symbols binary, _missing array<bigint>")
    spark = docs.sparkSession
    found = with_text_results(docs, text, added, prepare, keep).withColumn("_row", F.monotonically_increasing_id())
    found = materialize(found, new_output_dir(spark, "symbols"))
    if vocabulary.least == 1:
        return found.drop("_missing", "_row")
    # Words below the table's least count: their counts come by a join.
    scarce = vocabulary.stored.where(F.col("n") < vocabulary.least).select("word", "n")
    rest = found.select("_row", F.explode("_missing").alias("word")).groupBy("_row", "word").agg(F.count("*").alias("times")) \
        .join(scarce, "word").groupBy("_row") \
        .agg(F.sum("times").alias("_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("_log"))
    more = lambda name, by: (F.col(name) + F.coalesce(by, F.lit(0))).alias(name)
    replaced = {"n_known": "_known", "log_all": "_log", "log_rare": "_log"}
    return found.join(rest, "_row", "left").select(
        *(more(c, replaced[c]) if c in replaced else F.col(f"`{c}`") for c in found.columns if c not in ("_row", "_missing")))


@dataclass
class Model:
    """Chances of the first state, of a state at any place, of the next state (by row), and of symbols (rows) in states."""

    first: np.ndarray
    share: np.ndarray
    follow: np.ndarray
    emit: np.ndarray


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    stored = as_texts(column)
    return np.frombuffer(stored.data, np.uint16), stored.offsets // 2


def _by_length(length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences from long to short, and how many of them reach each place."""
    order = np.argsort(-length, kind="stable")
    return order, np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")


def log_likelihood(model: Model, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The exact log10 chance of every sequence, by the scaled forward recursion over all at once."""
    order, reach = _by_length(np.diff(offsets))
    start, total = offsets[:-1][order], np.zeros(len(order))
    state, ones = np.broadcast_to(model.first, (len(order), len(model.first))), np.ones((len(model.first), 1))
    for t, n in enumerate(reach):
        state = (state[:n] @ model.follow if t else state[:n]) * model.emit.take(symbols.take(start[:n] + t).astype(np.int64), axis=0)
        scale = state @ ones
        state /= scale
        total[:n] += np.log10(scale[:, 0])
    found = np.empty(len(order))
    found[order] = total
    return found


def expected_counts(model: Model, symbols: np.ndarray, start: np.ndarray, length: np.ndarray,
                    is_first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected counts of first states, of steps between states, and of symbols in states.

    One forward and one backward pass over runs of symbols, each ``is_first`` in its text or not.
    """
    order, reach = _by_length(length)
    start, is_first = start[order], is_first[order]
    first, share, follow, emit = (x.astype(np.float32) for x in (model.first, model.share, model.follow, model.emit))
    state, ones, seen, states, ahead = np.where(is_first[:, None], first, share), np.ones((len(first), 1), np.float32), [], [], []
    for t, n in enumerate(reach):
        seen.append(symbols.take(start[:n] + t).astype(np.int64))
        emitted = emit.take(seen[t], axis=0)
        state = (state[:n] @ follow if t else state[:n]) * emitted
        scale = state @ ones
        state /= scale
        states.append(state)
        ahead.append(emitted / scale)
    steps, after = np.zeros(follow.shape), np.ones_like(state)
    for t in range(len(reach) - 1, -1, -1):
        chances = states[t] * after
        if t:
            coming = after * ahead[t]
            steps += states[t - 1][:reach[t]].T @ coming
            after = np.ones((reach[t - 1], len(first)), np.float32)
            after[:reach[t]] = coming @ follow.T
        states[t] = chances
    symbol, chances = np.concatenate(seen), np.ascontiguousarray(np.concatenate(states).T)
    emissions = np.stack([np.bincount(symbol, c, len(emit)) for c in chances], axis=1)
    return states[0][is_first].sum(axis=0), steps * model.follow, emissions


def _chunks(offsets: np.ndarray):
    """All texts in runs of ``SEGMENT`` symbols, so many at a time that they fit in memory."""
    pieces = -(-np.diff(offsets) // SEGMENT)
    opens = np.repeat(np.cumsum(pieces) - pieces, pieces)
    place = np.arange(len(opens)) - opens
    start = np.repeat(offsets[:-1], pieces) + place * SEGMENT
    length = np.minimum(start + SEGMENT, np.repeat(offsets[1:], pieces)) - start
    step = CHUNK_TOKENS // SEGMENT
    for i in range(0, len(start), step):
        yield start[i:i + step], length[i:i + step], place[i:i + step] == 0


def train(sequences: DataFrame, vocabulary: Vocabulary, states: int = STATES, passes: int = PASSES, seed: int = 1) -> Model:
    """Baum-Welch over the column ``symbols`` of all ``sequences``, ``passes`` times.

    Each pass sends the model to the tasks and gets back one row of counts for each symbol
    and state. Without sequences, the model keeps its first, nearly uniform guess.
    """
    spark, rng = sequences.sparkSession, np.random.default_rng(seed)
    usual = (vocabulary.symbol_tokens + 1.0) / (vocabulary.symbol_tokens + 1.0).sum()
    size, even = len(usual), np.full(states, 1 / states)
    emit = usual[:, None] * np.exp(rng.normal(size=(size, states)))
    model = Model(even, even, (np.eye(states) + even) / 2, emit / emit.sum(axis=0))
    names = [f"s{k}" for k in range(states)]

    def count(shared):
        def run(batches):
            own, total = shared.value, np.zeros((size + states + 1, states))
            for batch in batches:
                symbols, offsets = _sequences(batch.column(0))
                for chunk in _chunks(offsets):
                    first, steps, emissions = expected_counts(own, symbols, *chunk)
                    total[:size] += emissions
                    total[size:-1] += steps
                    total[-1] += first
            rows = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, total[rows].T)], names=["row", *names])
        return run

    for _ in range(passes):
        counted = sequences.select("symbols").mapInArrow(count(spark.sparkContext.broadcast(model)), f"row long, {', '.join(f'{c} double' for c in names)}") \
            .groupBy("row").agg(*(F.sum(c).alias(c) for c in names)).toArrow()
        if not len(counted):
            break
        total = np.zeros((size + states + 1, states))
        total[counted["row"].to_numpy()] = np.stack([counted[c].to_numpy() for c in names], axis=1)
        emissions, steps, first = total[:size], total[size:-1] + 1, total[-1] + 1
        mixed = emissions + SMOOTHING * usual[:, None]
        model = Model(first / first.sum(), emissions.sum(axis=0) / emissions.sum(), steps / steps.sum(axis=1, keepdims=True), mixed / mixed.sum(axis=0))
    return model


def score(sequences: DataFrame, model: Model, vocabulary: Vocabulary) -> DataFrame:
    """``sequences`` (from :func:`encode`) with log10 chances of whole texts in place of ``symbols``.

    ``score`` is the model's. ``base_score`` is that of single words by their counts, each
    with one more, and one more word that was never seen.
    """
    shared = sequences.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in sequences.columns if c not in ("symbols", "_states")]
    source = sequences.select(*(F.col(f"`{c}`") for c in kept), "symbols")

    def run(batches):
        for batch in batches:
            found = log_likelihood(shared.value, *_sequences(batch.column(len(kept))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], names=[*kept, "_states"])

    rare = math.log10(vocabulary.symbol_tokens[-1] + vocabulary.rare_words + 1)
    base = math.log10(vocabulary.tokens + vocabulary.words + 1)
    return source.mapInArrow(run, source.drop("symbols").withColumn("_states", F.lit(0.0)).schema) \
        .withColumn("base_score", F.col("log_all") - F.col("n_tokens") * base) \
        .withColumn("score", F.col("_states") + F.col("log_rare") - F.col("n_rare") * rare).drop("_states")
