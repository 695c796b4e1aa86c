"""Hard-negative mining with rotated one-bit codes.

Every vector is rotated at random and replaced by the signs of its components. The stored
alignment, the vector's projection on its signs, makes a good estimate of inner products out
of the count of agreeing signs. What the signs miss has a known length, so by Cauchy-Schwarz
the estimate is off by no more than that length times the other vector's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import stored

#: Each code but the first holds the signs of what those before it missed.
CODES = 4
#: Bits to which a rotated anchor's components are rounded, so that signs are compared by counting bits.
ANCHOR_BITS = 8
#: Anchors compared with all rows at once; so many are sent to every task.
ANCHOR_BATCH = 4096
#: Rows compared with the anchors at once in a task.
ROW_BLOCK = 512

CODED = "vec_id long, label long, vector array<long>, codes array<long>, alignments array<double>, missed double"
SCORED = "goal long, vec_id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@lru_cache
def rotation(length: int) -> np.ndarray:
    """A fixed random rotation of vectors of the given length."""
    q, r = np.linalg.qr(np.random.default_rng(0).standard_normal((length, length)))
    return q * np.sign(np.diag(r))


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words, the last one filled up with zeros."""
    whole = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    whole[..., : bits.shape[-1]] = bits
    return np.packbits(whole, axis=-1, bitorder="little").view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (rows x ``CODES`` x words), alignments (rows x ``CODES``) and length of what they miss."""
    rest = vectors @ rotation(vectors.shape[1])
    codes, alignments = [], []
    for _ in range(CODES):
        signs = rest >= 0
        alignment = np.abs(rest).mean(axis=1)
        rest = rest - np.where(signs, alignment[:, None], -alignment[:, None])
        codes.append(packed(signs))
        alignments.append(alignment)
    return np.stack(codes, axis=1), np.stack(alignments, axis=1), np.linalg.norm(rest, axis=1)


class Anchors:
    """Rotated anchors as planes of bits, ready to be compared with codes."""

    def __init__(self, vectors: np.ndarray):
        turned = vectors @ rotation(vectors.shape[1])
        self.low = turned.min(axis=1)
        self.step = np.maximum((turned.max(axis=1) - self.low) / (2**ANCHOR_BITS - 1), 1e-9)
        steps = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = [packed((steps >> bit & 1).astype(bool)) for bit in range(ANCHOR_BITS)]
        self.total = steps.sum(axis=1)
        self.off = np.abs(turned - self.low[:, None] - self.step[:, None] * steps).sum(axis=1)
        self.norm = np.linalg.norm(vectors, axis=1)
        self.length = vectors.shape[1]
        self.vectors = vectors

    def signed_sums(self, code: np.ndarray) -> np.ndarray:
        """For each row and anchor, the sum of the rounded components with the row's signs."""
        shared = np.zeros((len(code), len(self.low)), np.int32)
        for bit, plane in enumerate(self.planes):
            for word in range(code.shape[1]):
                shared += np.left_shift(np.bitwise_count(code[:, word, None] & plane[:, word]), bit, dtype=np.int32)
        positive = np.bitwise_count(code).sum(axis=1, dtype=np.int64)[:, None]
        return self.low * (2 * positive - self.length) + self.step * (2 * shared - self.total)

    def interval(self, codes: np.ndarray, alignments: np.ndarray, missed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of each row with each anchor.

        What the last code misses is at right angles to its signs, so only the part of the
        anchor at right angles to them counts. Rounding of the anchors widens the interval.
        """
        estimate = 0.0
        for k in range(CODES):
            sums = self.signed_sums(codes[:, k])
            estimate = estimate + alignments[:, k, None] * sums
        along = np.maximum(np.abs(sums) - self.off, 0)
        across = np.sqrt(np.maximum(self.norm**2 - along**2 / self.length, 0))
        reach = missed[:, None] * across + alignments.sum(axis=1)[:, None] * self.off
        reach += 1e-9 * (np.abs(estimate) + reach) + 1e-6
        return estimate - reach, estimate + reach


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch's rows, apart for each length of vector and in blocks."""
    lengths = pc.list_value_length(batch.column("vector"))
    for length in pc.unique(lengths).to_pylist():
        rows = batch.filter(pc.equal(lengths, length))
        for start in range(0, rows.num_rows, ROW_BLOCK):
            yield rows.slice(start, ROW_BLOCK)


def coded(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` (whole numbers) with every vector's codes."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows in _by_length(batch)):
            codes, alignments, missed = encode(_matrix(rows.column("vector")).astype(float))
            columns = [pa.array(list(codes.reshape(len(codes), -1).view(np.int64))), pa.array(list(alignments)), pa.array(missed)]
            yield pa.record_batch([*rows.columns, *columns], names=[*rows.schema.names, "codes", "alignments", "missed"])

    return vectors.select("vec_id", "label", "vector").mapInArrow(work, CODED)


def first_of_each(goal: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` rows of each goal with the highest scores, ties to smaller ids; repeated rows count once."""
    order = np.lexsort((ids, -scores, goal))
    goal, ids, scores = goal[order], ids[order], scores[order]
    new = np.ones(len(goal), bool)
    new[1:] = (goal[1:] != goal[:-1]) | (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1])
    goal, ids, scores = goal[new], ids[new], scores[new]
    place = np.arange(len(goal)) - np.searchsorted(goal, goal)
    return goal[place < k], ids[place < k], scores[place < k]


def best_in_range(rows: DataFrame, anchors: list, same_label: bool, goals: np.ndarray, least: np.ndarray, most: np.ndarray, k: int) -> DataFrame:
    """``goal, place, vec_id, score``: for each goal the ``k`` highest-scoring rows from ``least`` to ``most``.

    A goal belongs to the anchor at its position in ``anchors``. Rows have the anchor's label
    or another one, as ``same_label`` says, and not its id. Only rows whose interval reaches
    into a goal's range, above the ``k``-th best score so far, are scored.
    """
    ids, labels = (np.array([row[name] for row in anchors], np.int64) for name in ("vec_id", "label"))
    of_length: dict[int, list[int]] = {}
    for at, row in enumerate(anchors):
        of_length.setdefault(len(row.vector), []).append(at)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = {n: (np.array(at), Anchors(np.array([anchors[k].vector for k in at], np.int64))) for n, at in of_length.items()}
        best, floor = (np.zeros(0, np.int64),) * 3, least.copy()
        for rows in (rows for batch in batches for rows in _by_length(batch)):
            vectors = _matrix(rows.column("vector"))
            if vectors.shape[1] not in sides:
                continue
            at, side = sides[vectors.shape[1]]
            lowest, highest = np.full(len(anchors), np.inf), np.full(len(anchors), -np.inf)
            np.minimum.at(lowest, goals, floor)
            np.maximum.at(highest, goals, most)
            codes = _matrix(rows.column("codes")).view(np.uint64).reshape(len(vectors), CODES, -1)
            low, high = side.interval(codes, _matrix(rows.column("alignments")), rows.column("missed").to_numpy())
            own, label = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
            able = (high >= lowest[at]) & (low <= highest[at])
            able &= ((label[:, None] == labels[at]) == same_label) & (own[:, None] != ids[at])
            row, anchor = np.nonzero(able)
            scores = np.einsum("ij,ij->i", vectors[row], side.vectors[anchor])
            # Every scored pair counts for each of its anchor's goals whose range it is in.
            first, last = np.searchsorted(goals, at[anchor]), np.searchsorted(goals, at[anchor], side="right")
            pair = np.repeat(np.arange(len(row)), last - first)
            goal = np.arange(len(pair)) - np.repeat(np.cumsum(last - first) - last, last - first)
            fit = (scores[pair] >= floor[goal]) & (scores[pair] <= most[goal])
            found = goal[fit], own[row[pair[fit]]], scores[pair[fit]]
            best = first_of_each(*(np.concatenate(both) for both in zip(best, found)), k)
            full, count = np.unique(best[0], return_counts=True)
            last_of_full = np.cumsum(count)[count == k] - 1
            floor[full[count == k]] = best[2][last_of_full]
        yield pa.record_batch(list(best), names=["goal", "vec_id", "score"])

    order = Window.partitionBy("goal").orderBy(F.desc("score"), "vec_id")
    placed = rows.mapInArrow(work, SCORED).distinct().withColumn("place", F.row_number().over(order))
    return placed.where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Rows of other labels that score almost as high with an anchor as rows of its own label.

    Both tables have ``vec_id`` (BIGINT), ``label`` (a whole number) and ``vector`` (array of
    BIGINT); other columns are not looked at. A score is the inner product with the anchor,
    and ties go to the smaller id. An anchor's positives are its ``positives`` highest-scoring
    other rows of the same label. For each of them, the ``negatives`` highest-scoring rows of
    other labels are returned whose score is at most the positive's and at least ``percent``
    percent of it: ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``.

    Rows with a null id, label or vector take no part, nor do vectors of another length than
    the anchor's. Repeated rows count once. Positives without such negatives, and empty
    tables, give no rows.

    Anchors are taken in batches of bounded size, which are sent to all tasks; the rows stay
    where they are.
    """
    known = "vec_id is not null and label is not null and size(vector) > 0"
    columns = ["vec_id", F.col("label").cast("long").alias("label"), "vector"]
    rows = stored(coded(vectors.where(known).select(*columns)))
    asked = stored(anchors.where(known).select(*columns).distinct())
    batches = -(-asked.count() // ANCHOR_BATCH)
    spark, found = vectors.sparkSession, []
    for batch in range(batches):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(batches)) == batch).orderBy("vec_id").collect()
        limit = np.full(len(own), np.iinfo(np.int64).max)
        best = best_in_range(rows, own, True, np.arange(len(own)), -limit, limit, positives).collect()
        if not best:
            continue
        goals = sorted({(row.goal, row.score) for row in best})
        anchor, score = (np.array(side, np.int64) for side in zip(*goals))
        near = best_in_range(rows, own, False, anchor, -(-percent * score // 100), score, negatives)
        number = {goal: k for k, goal in enumerate(goals)}
        pairs = [(number[row.goal, row.score], own[row.goal].vec_id, row.vec_id, row.score) for row in best]
        pairs = spark.createDataFrame(pairs, "goal long, anchor_id long, positive_id long, positive_score long")
        found.append(near.join(pairs, "goal"))
    if not found:
        return spark.createDataFrame([], RESULT)
    return reduce(DataFrame.union, found).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
