"""Comparing the rows of a bucket with each other, in tiles of bounded size.

A bucket of any size is cut into blocks, and every pair of blocks is one tile, worked off
by one task. Tiles return links summed up by row, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import stored

TILE = ["tile_key", "tile_a", "tile_b"]
#: So many rows of each block are compared at once.
PIECE_ROWS = 1024


def tiled(items: DataFrame, key: str, id_column: str, block_rows: int) -> DataFrame:
    """Copy each row of ``items`` to the tiles it takes part in, sorted by tile.

    Buckets are the groups of equal ``key`` (BIGINT); those of one row are left out.
    Adds ``tile_key, tile_a, tile_b`` and ``tile_block``, the row's own block, which is
    one of the latter two.
    """
    # Stored, so that the planner knows when they are few and leaves the items where they are.
    blocks = stored(
        items.groupBy(key)
        .agg(F.ceil(F.count("*") / block_rows).cast("int").alias("tile_blocks"), F.count("*").alias("tile_rows"))
        .where("tile_rows > 1")
        .drop("tile_rows")
    )
    own = F.pmod(F.xxhash64(id_column), F.col("tile_blocks")).cast("int")
    dealt = (
        items.join(blocks, key)
        .withColumn("tile_block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tile_blocks") - 1)))
        .withColumn("tile_key", F.col(key))
        .withColumn("tile_a", F.least("tile_block", "other"))
        .withColumn("tile_b", F.greatest("tile_block", "other"))
        .drop("other", "tile_blocks", key)
    )
    return dealt.repartition(*TILE).sortWithinPartitions(*TILE)


def _columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Columns as arrays; lists, all of one length, as the rows of a matrix."""
    out = {}
    for name, column in zip(batch.schema.names, batch.columns):
        if pa.types.is_list(column.type):
            values = column.flatten().to_numpy(zero_copy_only=False)
            out[name] = values.reshape(len(column), len(values) // max(len(column), 1))
        else:
            out[name] = column.to_numpy(zero_copy_only=False)
    return out


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The runs of equal tile columns in a sorted stream of batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in TILE], axis=1)
        starts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        if held:
            last = [held[-1].column(c)[held[-1].num_rows - 1].as_py() for c in TILE]
            if last != keys[0].tolist():
                starts = np.concatenate([[0], starts])
        elif not len(starts):
            held = [batch]
            continue
        if not len(starts):
            held.append(batch)
            continue
        first = pa.Table.from_batches([*held, batch.slice(0, starts[0])]).combine_chunks()
        yield _columns(first.to_batches()[0])
        whole = _columns(batch.slice(starts[0], starts[-1] - starts[0]))
        for i, j in zip(starts[:-1] - starts[0], starts[1:] - starts[0]):
            yield {name: values[i:j] for name, values in whole.items()}
        held = [batch.slice(starts[-1])]
    if held:
        yield _columns(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest position linked to each of ``n`` positions by the pairs ``i, j``."""
    root = np.arange(n)
    while len(i):
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, before[i])
        root = root[root]
        if (root == before).all():
            break
    return root


def _pieces(rows: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pieces of a tile's two blocks that are to be compared."""
    left = rows["tile_block"] == rows["tile_a"]
    a, b = ([x[k : k + PIECE_ROWS] for k in range(0, len(x), PIECE_ROWS)] for x in (np.flatnonzero(left), np.flatnonzero(~left)))
    if rows["tile_a"][0] == rows["tile_b"][0]:
        return combinations_with_replacement(a, 2)
    return product(a, b)


def link_tiles(
    dealt: DataFrame,
    id_column: str,
    pairs: Callable[[dict[str, np.ndarray], dict[str, np.ndarray]], tuple[np.ndarray, np.ndarray]],
    weight: str | None = None,
) -> DataFrame:
    """Find links in every tile with ``pairs``, and sum them up by row.

    ``pairs`` gets the columns of two pieces of blocks and returns the positions of linked
    rows in each; a piece also meets itself. Returns ``id, links, root`` for
    each linked row of a tile: the sum of ``weight`` over its partners there (their number
    without it) and the id of a row of the tile that it is connected with.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, links, tops = [], [], []

        def flush() -> pa.RecordBatch:
            out = pa.record_batch([np.concatenate(x) for x in (ids, links, tops)], names=["id", "links", "root"])
            for x in (ids, links, tops):
                x.clear()
            return out

        for rows in _groups(batches):
            own = rows[id_column]
            heavy = rows[weight] if weight else np.ones(len(own), np.int64)
            total, ends = np.zeros(len(own)), []
            for at, to in _pieces(rows):
                i, j = pairs({k: v[at] for k, v in rows.items()}, {k: v[to] for k, v in rows.items()})
                if at is to:
                    i, j = i[i < j], j[i < j]
                if not len(i):
                    continue
                total[at] += np.bincount(i, heavy[to][j], len(at))
                total[to] += np.bincount(j, heavy[at][i], len(to))
                # One link to the root of each row says as much about the groups as all pairs.
                both = at if at is to else np.concatenate([at, to])
                ends.append((both, both[roots(len(both), i, j if at is to else j + len(at))]))
            if not ends:
                continue
            linked = np.flatnonzero(total)
            ids.append(own[linked])
            links.append(total[linked].astype(np.int64))
            top = roots(len(own), *(np.concatenate(side) for side in zip(*ends)))
            tops.append(own[top[linked]])
            if len(ids) > 1000:
                yield flush()
        if ids:
            yield flush()

    return dealt.mapInArrow(work, "id long, links long, root long")
