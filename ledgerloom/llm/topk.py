"""Exact top-k search by inner product, reading sorted lists and keeping score bounds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 512
ROW_BLOCK = 4096


def best_rows(queries: np.ndarray, rows: np.ndarray, barred: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows that can be among the ``k`` best of each query, with their exact scores.

    ``queries`` and ``rows`` are integer matrices; a query's barred rows take no part.
    Ties at the last place are all returned.

    Every component has a list of the rows, sorted by value; a query reads it from the end
    that suits its own sign. All lists are read to the same depth. What has been read of
    a row gives its known score. Two bounds hold for the rest: each unread component lies
    between the value at which reading stopped and the far end of its list, and together
    they are no longer than the row's length leaves them. Once at most a quarter of the
    rows can still reach the k-th best lower bound, their scores are worked out in full;
    until then reading goes on. It starts with half of each list, since shorter parts
    exclude hardly any row of vectors with many components of similar size.
    """
    n = len(rows)
    order = np.argsort(-rows, axis=0, kind="stable")
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(n)[:, None], axis=0)
    lists = np.take_along_axis(rows, order, axis=0).astype(float)
    squares = rows.astype(float) ** 2
    lengths = squares.sum(axis=1) * (1 + 1e-12)  # rounding must not make a bound too tight
    values, up, down = rows.astype(float), np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
    found: list = [None] * len(queries)
    open_queries, depth = np.arange(len(queries)), max(k, n // 2)
    while len(open_queries):
        depth = min(depth, n)
        high, low = place < depth, place >= n - depth
        p, m = up[open_queries], down[open_queries]
        known = p @ (values * high).T + m @ (values * low).T
        if depth < n:
            upper = known + (p * lists[depth]) @ (~high).T + (m * lists[n - 1 - depth]) @ (~low).T
            lower = known + (p * lists[-1]) @ (~high).T + (m * lists[0]) @ (~low).T
            read = (p > 0) @ (squares * high).T + (m < 0) @ (squares * low).T
            rest = np.sqrt(np.maximum(lengths - read, 0) * (p**2 @ (~high).T + m**2 @ (~low).T))
            upper, lower = np.minimum(upper, known + rest), np.maximum(lower, known - rest)
        else:
            upper, lower = known, known.copy()
        lower[barred[open_queries]] = -np.inf
        least = np.partition(lower, max(n - k, 0), axis=1)[:, max(n - k, 0)]
        able = (upper >= least[:, None] - 1e-9 * np.abs(upper)) & ~barred[open_queries]
        done = (able.sum(axis=1) <= max(4 * k, n // 4)) | (depth == n)
        for at in np.flatnonzero(done):
            chosen = np.flatnonzero(able[at])
            found[open_queries[at]] = chosen, rows[chosen] @ queries[open_queries[at]]
        open_queries, depth = open_queries[~done], depth + max(1, n // 8)
    return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def whole_numbers(vector: Column | str, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def usable(vector: Column | str) -> Column:
    """Whether a vector has components, none of them null, NaN or infinite."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~wrong, F.lit(False))


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query.

    Both tables have ``vec_id`` (BIGINT) and ``vector`` (array of BIGINT). A query's own
    id is no candidate, and only vectors of equal length are compared. Returns ``query_id,
    rank, vec_id, score``, ranks from 1, ties to the smaller id, and fewer than ``k`` rows
    where there are no more. Empty tables give an empty result. Rows with a null vector or
    id take no part; other columns are not looked at.

    Where ids are repeated, each row is a candidate of its own. Queries of one id get a
    result for each of their different vectors.

    Blocks of queries meet blocks of rows, each pair in one task, so any number of either
    is dealt evenly; each pair of blocks passes on only what can be among the best.
    """
    sides = []
    for table, size in ((queries, QUERY_BLOCK), (rows, ROW_BLOCK)):
        side = table.select("vec_id", "vector").where("vec_id is not null and vector is not null")
        blocks = max(1, -(-side.count() // size))
        own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        sides.append((side.withColumn("own", own).withColumn("length", F.size("vector")), blocks))
    (asked, asked_blocks), (held, held_blocks) = sides
    asked = asked.withColumn("asked", F.xxhash64("vector")).dropDuplicates(["vec_id", "asked"])
    left = asked.withColumnRenamed("own", "a").withColumn("b", F.explode(F.sequence(F.lit(0), F.lit(held_blocks - 1))))
    right = held.withColumnRenamed("own", "b").withColumn("a", F.explode(F.sequence(F.lit(0), F.lit(asked_blocks - 1))))

    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        out = {"query_id": [], "asked": [], "vec_id": [], "score": []}
        if some.num_rows and others.num_rows:
            ids, own = others["vec_id"].to_numpy(), some["vec_id"].to_numpy()
            found = best_rows(_matrix(some["vector"]), _matrix(others["vector"]), own[:, None] == ids, k)
            for query, asked_as, (chosen, scores) in zip(own.tolist(), some["asked"].to_pylist(), found):
                best = np.lexsort((ids[chosen], -scores))[:k]
                out["query_id"] += [query] * len(best)
                out["asked"] += [asked_as] * len(best)
                out["vec_id"] += ids[chosen][best].tolist()
                out["score"] += scores[best].tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    keys = ["a", "b", "length"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "query_id long, asked long, vec_id long, score long")
    order = Window.partitionBy("query_id", "asked").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
