"""How alike common raters score every two movies, without storing or shuffling pairs by rater.

A rater of n movies makes n * n / 2 pairs, far more than there are pairs with enough raters in
common. So movies are dealt into blocks, each with the list of its raters, and every two
blocks meet in one task, which sums up their pairs on the spot and lets only those with enough
common raters out. What travels are lists of raters, half as often as there are blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small

# Scores in a block, which one task holds in memory, and the fewest blocks (an odd number).
BLOCK_SCORES = 8_000_000
LEAST_BLOCKS = 25

# Raters in one list; the list of a movie with more is cut into parts.
LIST_RATERS = 250_000

# Pairs of movies, and scores of common raters, that are summed up at a time.
CELLS = 1 << 20
MATCHES = 1 << 21

SUMS = ("sa", "sb", "saa", "sbb", "sab")
PAIRS = "movie_a long, movie_b long, raters long, " + ", ".join(f"{s} double" for s in SUMS) \
    + ", one_a double, one_b double, differ_a boolean, differ_b boolean"


def meet_once(rows: DataFrame, key: str, blocks: int) -> DataFrame:
    """Copies of ``rows`` in ``blocks`` partitions, so that every two blocks of keys meet in just one.

    ``blocks`` is odd. Each partition starts with the rows of its own block, at ``step`` 0;
    those of half of the other blocks follow.
    """
    block = F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
    copies = rows.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(blocks // 2))))
    return copies.repartitionById(blocks, F.pmod(block - F.col("step"), F.lit(blocks))).sortWithinPartitions("step")


def common_rater_sums(scores: DataFrame, counts: DataFrame, least: int) -> DataFrame:
    """Sums over the common raters of every two movies that have at least ``least`` of them.

    ``scores`` has distinct ``user_id, movie_id`` with a score ``x``; ``counts`` has ``movie_id, n``
    for the movies to compare. ``differ_a`` and ``differ_b`` tell whether the raters' scores differ.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    blocks = max(LEAST_BLOCKS, -(-total // BLOCK_SCORES)) | 1
    parts = counts.select("movie_id", F.ceil(F.col("n") / LIST_RATERS).cast("int").alias("parts"))
    lists = scores.join(broadcast_if_small(parts), "movie_id") \
        .groupBy("movie_id", "parts", F.pmod(F.xxhash64("user_id"), F.col("parts")).alias("part")) \
        .agg(F.collect_list("user_id").alias("users"), F.collect_list("x").alias("scores")) \
        .select("movie_id", "users", "scores", F.when(F.col("parts") == 1, least).otherwise(1).alias("least"))
    found = meet_once(lists, "movie_id", blocks).mapInArrow(_sum_pairs(), PAIRS)
    # Movies whose lists were cut have a row for each part.
    differ = lambda side: (F.max(f"differ_{side}") | (F.min(f"one_{side}") < F.max(f"one_{side}"))).alias(f"differ_{side}")
    return found.groupBy("movie_a", "movie_b").agg(
        F.sum("raters").alias("raters"), *(F.sum(s).alias(s) for s in SUMS), differ("a"), differ("b")).where(F.col("raters") >= least)


class _Lists:
    """Movies with their raters, as flat arrays with one entry for each score."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches)
        column = lambda name: table[name].to_numpy()
        flat = lambda name: np.concatenate([c.flatten().to_numpy() for c in table[name].chunks])
        self.movies, self.least = column("movie_id"), column("least")
        self.users, self.scores = flat("users"), flat("scores")
        lengths = np.concatenate([c.value_lengths().to_numpy() for c in table["users"].chunks])
        self.rows = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)

    def by_user(self) -> _Lists:
        order = np.argsort(self.users, kind="stable")
        self.users, self.scores, self.rows = self.users[order], self.scores[order], self.rows[order]
        self.known, self.first = np.unique(self.users, return_index=True)
        self.count = np.diff(self.first, append=len(self.users))
        return self


def _sum_pairs() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, home = [], None
        for batch in batches:
            mine = int(np.count_nonzero(batch["step"].to_numpy() == 0))
            if mine:
                own.append(batch.slice(0, mine))
            if mine < batch.num_rows and own:
                if home is None:
                    home = _Lists(own).by_user()
                yield from _meet(home, _Lists([batch.slice(mine)]))
        if own:
            home = home or _Lists(own).by_user()
            for batch in own:
                yield from _meet(home, _Lists([batch]), within=True)
    return run


def _meet(home: _Lists, guests: _Lists, within: bool = False) -> Iterator[pa.RecordBatch]:
    """Sums for every movie of ``guests`` with every one of ``home``; ``within`` a block, each pair once."""
    place = np.minimum(np.searchsorted(home.known, guests.users), len(home.known) - 1)
    met = np.flatnonzero(home.known[place] == guests.users)
    place, rows, scores = place[met], guests.rows[met], guests.scores[met]
    width = len(home.movies)
    upto = np.concatenate([[0], np.cumsum(home.count[place])])
    starts = np.searchsorted(rows, np.arange(len(guests.movies) + 1))
    row = 0
    while row < len(guests.movies):
        # As many movies as the limits allow, one at least.
        last = int(np.searchsorted(upto[starts], upto[starts[row]] + MATCHES, "right")) - 1
        last = min(max(last, row + 1), row + max(CELLS // width, 1), len(guests.movies))
        part = slice(starts[row], starts[last])
        count = home.count[place[part]]
        # The scores of each common rater in the home block stand side by side.
        at = np.repeat(home.first[place[part]] - upto[part], count) + np.arange(upto[part.start], upto[part.stop])
        cells = np.repeat((rows[part] - row).astype(np.int64) * width, count) + home.rows[at]
        raters = np.bincount(cells, minlength=(last - row) * width)
        found = np.flatnonzero(raters >= min(home.least.min(), guests.least.min()))
        g, h = found // width + row, found % width
        ids, others = guests.movies[g], home.movies[h]
        wanted = (raters[found] >= np.minimum(guests.least[g], home.least[h])) & ((ids < others) if within else (ids != others))
        found, ids, others = found[wanted], ids[wanted], others[wanted]
        if len(found):
            number = np.full(len(raters), -1, np.int32)
            number[found] = np.arange(len(found))
            pair = number[cells]
            used = np.flatnonzero(pair >= 0)
            yield _summed(pair[used], np.repeat(scores[part], count)[used], home.scores[at[used]], ids, others, raters[found])
        row = last


def _summed(pair: np.ndarray, x: np.ndarray, y: np.ndarray, ids: np.ndarray, others: np.ndarray, raters: np.ndarray) -> pa.RecordBatch:
    total = lambda values: np.bincount(pair, values, len(ids))

    def alike(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        one = np.empty(len(ids))
        one[pair] = values
        return one, np.bincount(pair[values != one[pair]], minlength=len(ids)) > 0

    (one_x, differ_x), (one_y, differ_y) = alike(x), alike(y)
    sx, sy, sxx, syy, sxy = total(x), total(y), total(x * x), total(y * y), total(x * y)
    low = ids < others
    first = lambda a, b: np.where(low, a, b)
    return pa.RecordBatch.from_pydict({
        "movie_a": first(ids, others), "movie_b": first(others, ids), "raters": raters,
        "sa": first(sx, sy), "sb": first(sy, sx), "saa": first(sxx, syy), "sbb": first(syy, sxx), "sab": sxy,
        "one_a": first(one_x, one_y), "one_b": first(one_y, one_x),
        "differ_a": first(differ_x, differ_y), "differ_b": first(differ_y, differ_x)})
