"""Merchant segmentation with k-means on standardised monthly features."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators import standardize
from ledgerloom.sources.store import cut_lineage

FEATURES = ["transactions_per_month", "volume_per_month", "commission_per_month"]


def standardized_features(features: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """Z-scores of the features with the population deviation (constant columns become 0)."""
    return standardize(features.select("customer_id", *cols), cols)


#: The starts are looked for on a summary of at most so many weighted points.
SUMMARY_POINTS = 4096

#: Between two passes over all rows, the centres are moved on at most about so many weighted points.
MOVING_POINTS = 65536


def _means(points: DataFrame, cols: list[str], cell: list[Column]) -> tuple[np.ndarray, np.ndarray]:
    """Mean and number of the points in each cell."""
    found = points.groupBy(*[c.alias(f"cell_{k}") for k, c in enumerate(cell)]).agg(F.count(F.lit(1)), *[F.avg(c) for c in cols])
    table = np.array(sorted(tuple(row)[len(cell) :] for row in found.collect()), float).reshape(-1, 1 + len(cols))
    return table[:, 1:], table[:, 0]


def _finest(points: DataFrame, grids: list[list[Column]], most: int) -> list[Column]:
    """The last of ever finer grids that leaves at most ``most`` cells."""
    cells = points.agg(*[F.approx_count_distinct(F.struct(*grid)) for grid in grids]).first()
    return grids[max((k for k, n in enumerate(cells) if n <= most), default=0)]


def _summary(points: DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray, bool]:
    """Distinct points with their numbers or, if they are too many, the means of the cells of a grid.

    The grid is the finest that leaves few enough cells. Every point counts, so that rare far
    ones keep a cell of their own, and nothing depends on how the rows are dealt out. The last
    value tells whether these are the distinct points.
    """
    cell = [F.col(c) for c in cols]
    whole = points.select(*cols).distinct().count() <= SUMMARY_POINTS
    if not whole:
        bounds = points.agg(*[f(c) for c in cols for f in (F.min, F.max)]).first()
        spans = [(low, (high - low) or 1.0) for low, high in zip(bounds[::2], bounds[1::2])]
        grids = [[F.floor((F.col(c) - low) / width * 2**fine) for c, (low, width) in zip(cols, spans)] for fine in range(24)]
        cell = _finest(points, grids, SUMMARY_POINTS)
    return *_means(points, cols, cell), whole


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum((points[:, None, d] - centres[None, :, d]) ** 2 for d in range(points.shape[1]))


def _starting_centres(points: np.ndarray, weights: np.ndarray, k: int, seed: int, tries: int) -> np.ndarray:
    """Centres of the best of many k-means runs on weighted points, each started by k-means++."""
    best, least = points[:k], np.inf
    for attempt in range(tries):
        rng = np.random.default_rng([seed, attempt])
        centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
        while len(centres) < k:
            far = weights * _distances(points, centres).min(axis=1)
            centres = np.vstack([centres, points[rng.choice(len(points), p=far / far.sum())]])
        cost = np.inf
        while True:
            apart = _distances(points, centres)
            own = apart.argmin(axis=1)
            now = weights @ apart[np.arange(len(points)), own]
            if now >= cost * (1 - 1e-9):
                break
            cost, size = now, np.bincount(own, weights, k)
            sums = np.stack([np.bincount(own, weights * x, k) for x in points.T], axis=1)
            centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1e-300)[:, None], centres)
        if now < least:
            best, least = centres, now
    return best


def _widths(centres: np.ndarray) -> np.ndarray:
    """Distance from each centre to the nearest one elsewhere."""
    apart = np.sqrt(_distances(centres, centres))
    width = np.where(apart > 0, apart, np.inf).min(axis=1)
    return np.where(np.isfinite(width), width, 1.0)


def _standing(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of each point, and how far all centres can move before another may be nearer.

    That slack is a share of each centre's own width, so that the centres of wide clusters can
    move further than those of narrow ones.
    """
    width, own, slack = _widths(centres), np.zeros(len(points), int), np.zeros(len(points))
    for start in range(0, len(points), 512):
        part = slice(start, start + 512)
        apart = np.sqrt(_distances(points[part], centres))
        rows, own[part] = np.arange(len(apart)), apart.argmin(axis=1)
        lead = (apart - apart[rows, own[part], None]) / (width[own[part], None] + width)
        lead[rows, own[part]] = np.inf
        slack[part] = lead.min(axis=1)
    return own, slack


def _drift(centres: np.ndarray, before: np.ndarray) -> float:
    """Furthest move of a centre, as a share of its width before."""
    return (np.sqrt(((centres - before) ** 2).sum(axis=1)) / _widths(before)).max()


def _move(points: np.ndarray, weights: np.ndarray, centres: np.ndarray, room: float = np.inf) -> tuple[np.ndarray, bool]:
    """Move centres to the means of their points until they stay, or have drifted by ``room``.

    The second value tells whether they stay.
    """
    first = seen = centres
    own, slack = np.zeros(len(points), int), np.zeros(len(points))
    while True:
        # Points are in order of slack: only the first of them can have a new nearest centre.
        due = np.searchsorted(slack, _drift(centres, seen), "right")
        if due > len(points) // 8:
            own, slack = _standing(points, centres)
            order = slack.argsort(kind="stable")
            points, weights, own, slack, seen = points[order], weights[order], own[order], slack[order], centres
        else:
            own[:due] = _distances(points[:due], centres).argmin(axis=1)
        size = np.bincount(own, weights, len(centres))[:, None]
        sums = np.stack([np.bincount(own, weights * x, len(centres)) for x in points.T], axis=1)
        moved = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
        if np.abs(moved - centres).max() <= 1e-9:
            return centres, True
        if _drift(moved, first) >= room:
            return moved, False
        centres = moved


def _nearest(cols: list[str], centres: np.ndarray) -> Column:
    """Number of the centre nearest to a row."""

    @F.pandas_udf("int")
    def column(*values: pd.Series) -> pd.Series:
        return pd.Series(_distances(np.stack(values, axis=1), centres).argmin(axis=1))

    return column(*cols)


def _with_standing(points: DataFrame, cols: list[str], centres: np.ndarray) -> DataFrame:
    """Rows with the number and width of their nearest centre, and their slack."""

    @F.pandas_udf("cluster int, width double, slack double")
    def column(*values: pd.Series) -> pd.DataFrame:
        own, slack = _standing(np.stack(values, axis=1), centres)
        return pd.DataFrame({"cluster": own, "width": _widths(centres)[own], "slack": slack})

    return points.select(*cols, column(*cols).alias("near")).select(*cols, "near.*")


def kmeans_segments(features: DataFrame, cols: list[str], k: int = 10, seed: int = 42, tries: int = 10) -> DataFrame:
    """One cluster per merchant from k-means on ``cols``.

    ``k`` is lowered to the number of distinct points when there are fewer. The starts are
    the best of ``tries`` runs on a small summary of all points, so the result doesn't depend
    on how the rows are partitioned. From there, all rows are assigned to their nearest
    centre and the centres moved to the means of their rows, until none moves by over 1e-9.

    Most rows lie so far inside a cluster that small moves of the centres leave them there.
    Each pass over all rows merges those of a cluster into one weighted point and keeps the
    others, so that many exact moves follow from one pass.
    """
    # Every pass and the result read the points: store them, so that the features are computed once.
    points = cut_lineage(features.select("customer_id", *cols).na.drop(subset=cols))
    kept = points.persist()
    summary, weights, whole = _summary(kept, cols)
    k = min(k, len(summary))
    if k == 0:
        return points.select("customer_id", F.lit(0).alias("cluster"))
    centres = _starting_centres(summary, weights, k, seed, tries)
    if not whole:
        # Cells as fine as each cluster needs bring the centres close to their places.
        near = _with_standing(kept, cols, centres).persist()
        grids = [[F.col("cluster"), *[F.floor(F.col(c) / F.col("width") * 2**fine) for c in cols]] for fine in range(16)]
        centres, _ = _move(*_means(near, cols, _finest(near, grids, MOVING_POINTS)), centres)
        near.unpersist()
    share, stay = min(1.0, MOVING_POINTS / kept.count()), False
    while not stay:
        near, room = _with_standing(kept, cols, centres).persist(), np.inf
        if share < 1:
            room = near.agg(F.percentile_approx("slack", share, 100_000)).first()[0]
        # A cluster is convex: the mean of rows that stay in it stays in it too.
        loose = [F.when(F.col("slack") < room, F.col(c)) for c in cols]
        centres, stay = _move(*_means(near, cols, [F.col("cluster"), *loose]), centres, room)
        near.unpersist()
    kept.unpersist()
    return points.select("customer_id", _nearest(cols, centres).alias("cluster"))


def cluster_sizes(segments: DataFrame, k: int | None = None) -> DataFrame:
    """Merchants per cluster, rank 1 for the largest (ties by smaller label); top ``k`` if given."""
    per = segments.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"))
    # One row per cluster reaches this window.
    ranked = per.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("customers").desc(), F.col("cluster"))).cast("int")
    )
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def largest_cluster_members(segments: DataFrame, k: int = 10) -> DataFrame:
    """The merchants of the ``k`` largest clusters, with the cluster's rank."""
    top = cluster_sizes(segments, k).select("cluster", "rank")
    return segments.join(top, "cluster").select("customer_id", "cluster", "rank")
