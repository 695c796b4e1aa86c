"""Statistics that stay distributed: exact quantiles, histograms, scaling,
trailing means and kernel densities."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Relative rank error of the approximate quantiles that narrow the search for an exact one.
RANK_ERROR = 1e-4
#: So many values are looked at one by one for each rank.
FEW_VALUES = 100_000


@dataclass
class _Rank:
    """A rank to be found, and what is known of it: it lies between two values, among ``inside``, after ``below`` others."""

    column: str
    rank: int
    inside: int
    below: int = 0
    low: float | None = None
    high: float | None = None

    def values(self) -> Column:
        x = F.col(self.column).cast("double")
        bounds = [x > self.low if self.low is not None else None, x < self.high if self.high is not None else None]
        return reduce(lambda found, bound: F.when(bound, found), [b for b in bounds if b is not None], x)

    def edges(self) -> Column:
        """Two values with the rank between them, most likely."""
        at = (self.rank - self.below + 0.5) / self.inside
        around = [min(1.0, max(0.0, at + d * RANK_ERROR)) for d in (-2, 2)]
        return F.percentile_approx(self.values(), around, round(1 / RANK_ERROR))

    def counts(self, low: float, high: float) -> Column:
        """How many values lie below, at, between and above the edges, and those between if they are few."""
        x = self.values()
        between = (x > low) & (x < high)
        few = self.inside * 4 * RANK_ERROR <= FEW_VALUES
        listed = F.collect_list(F.when(between & F.lit(few), x))
        return F.struct(F.count_if(x < low), F.count_if(x == low), F.count_if(between), F.count_if((x == high) & F.lit(high != low)), listed)

    def narrowed(self, low: float, high: float, counts) -> float | _Rank:
        """The value at the rank, or a smaller range that holds it."""
        under, at_low, between, at_high, listed = counts
        place = self.rank - self.below
        if place < under:
            return replace(self, high=low, inside=under)
        if place < under + at_low:
            return low
        if place < under + at_low + between:
            if len(listed) == between:
                return sorted(listed)[place - under - at_low]
            return replace(self, low=low, high=high, below=self.below + under + at_low, inside=between)
        upto = under + at_low + between + at_high
        return high if place < upto else replace(self, low=high, below=self.below + upto, inside=self.inside - upto)


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Exact, linearly interpolated quantiles of numeric columns, NULL for a column without values.

    All columns and quantiles are found together, and no value is shuffled. Approximate
    quantiles give two values close to each wanted rank; counting what lies below, at and
    between them gives exact ranks, and the few values between them hold the answer. Only if
    they are still too many, the search goes on among them. ``df`` is read about three times.
    """
    sizes = df.agg(*[F.count(F.col(c).cast("double")) for c in columns]).first()
    places = {c: [p * (n - 1) for p in probs] for c, n in zip(columns, sizes) if n}
    wanted = {(c, r) for c, own in places.items() for p in own for r in (math.floor(p), math.ceil(p))}
    number = dict(zip(columns, sizes))
    found = {key: _Rank(*key, inside=number[key[0]]) for key in sorted(wanted)}
    while open_ranks := {key: r for key, r in found.items() if isinstance(r, _Rank)}:
        edges = df.agg(*[r.edges() for r in open_ranks.values()]).first()
        counts = df.agg(*[r.counts(*e) for r, e in zip(open_ranks.values(), edges)]).first()
        found |= {key: r.narrowed(*e, c) for (key, r), e, c in zip(open_ranks.items(), edges, counts)}

    def at(column: str, place: float) -> float:
        low, high = found[column, math.floor(place)], found[column, math.ceil(place)]
        return low if low == high else low + (high - low) * (place - math.floor(place))

    return {c: [at(c, p) for p in places[c]] if c in places else [None] * len(probs) for c in columns}


def equal_width_histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max, empty bins included.

    Bin ``i`` (1-based) covers ``[lo, hi)``; the last bin also holds the
    maximum. When every value is equal, bin 1 holds them all.
    """
    spark = df.sparkSession
    v = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    lo = v.select(F.min("v")).scalar()
    hi = v.select(F.max("v")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - lo) / width).cast("int") + 1, F.lit(bins))
    )
    counts = v.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lo"),
        F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * width).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
    return out


def minmax_scale(df: DataFrame, keys: list[str], cols: dict[str, str]) -> DataFrame:
    """Add ``(x - min) / (max - min)`` within each key group for ``{source: target}``.

    0 when max equals min; NULL where x is NULL. Group bounds are computed by
    an aggregate and joined back, so no group is gathered into one task.
    """
    aggs = []
    for src in cols:
        aggs += [F.min(src).alias(f"_min_{src}"), F.max(src).alias(f"_max_{src}")]
    bounds = df.groupBy(*keys).agg(*aggs)
    out = df.join(bounds, keys, "left") if keys else df
    for src, dst in cols.items():
        lo, hi = (F.col(b) if keys else bounds.select(b).scalar() for b in (f"_min_{src}", f"_max_{src}"))
        x = F.col(src).cast("double")
        out = out.withColumn(
            dst,
            F.when(x.isNull(), F.lit(None).cast("double"))
            .when(hi == lo, F.lit(0.0))
            .otherwise((x - lo) / (hi - lo)),
        )
    return out.drop(*[c for c in out.columns if c.startswith("_min_") or c.startswith("_max_")])


def standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    """Z-scores with the population standard deviation; a constant column becomes 0."""
    out = df
    for c in cols:
        stats = df.agg(F.avg(c).alias("m"), F.stddev_pop(c).alias("s"))
        m = stats.select("m").scalar()
        s = stats.select("s").scalar()
        x = F.col(c).cast("double")
        out = out.withColumn(c, F.when((s == 0) | s.isNull(), F.lit(0.0)).otherwise((x - m) / s))
    return out


def trailing_mean(df: DataFrame, keys: list[str], order: str, col: str, out: str, n: int) -> DataFrame:
    """Mean of ``col`` over each row and its ``n - 1`` predecessors within the key,
    counting rows, not calendar days; NULL until ``n`` rows are available."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - n, 0)
    return df.withColumn(
        out,
        F.when(F.count(F.lit(1)).over(w) == n, F.avg(F.col(col).cast("double")).over(w)),
    )


def gaussian_kde(df: DataFrame, col: str, points: int) -> DataFrame:
    """Gaussian kernel density of ``col`` on ``points`` grid points from min to max.

    Bandwidth is Scott's rule: sample standard deviation times n^(-1/5). Every
    observation emits its kernel value at each grid point (a generator, not a
    join) and the values are averaged per point.
    """
    v = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = v.agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.stddev_samp("x").alias("sd"), F.count("x").alias("n")
    )
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    h = stats.select(F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).scalar()
    step = F.when(F.lit(points) > 1, (hi - lo) / F.lit(float(max(points - 1, 1)))).otherwise(F.lit(0.0))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = v.select("x", F.explode(grid).alias("point")).select(
        "point",
        (lo + F.col("point") * step).alias("grid_value"),
        F.exp(-F.pow((lo + F.col("point") * step - F.col("x")) / h, 2) / 2)
        / (h * F.lit(math.sqrt(2 * math.pi))),
    )
    dens = contrib.toDF("point", "grid_value", "k").groupBy("point", "grid_value").agg(F.avg("k").alias("density"))
    return dens.select(
        F.col("point").cast("int"),
        "grid_value",
        F.when((h == 0) | h.isNull(), F.lit(None).cast("double")).otherwise(F.col("density")).alias("density"),
    )
