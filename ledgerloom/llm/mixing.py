"""Mixing sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: No source, and so no document, is taken more often on average.
MOST_REPEATS = 3
#: So many draws are compared for each source; the one that comes nearest to the target counts.
DRAWS = 32


def word_count(text: Column | str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row a source: ``source, source_size``. Sources are weighted in order
    of their names by code point, null last, and share the sum of all sizes by weight.
    No target exceeds ``most_repeats`` times its source's size: what is above is shared
    anew among the others. Adds ``target`` (0 for sources without words).

    The end of that sharing is one level for all: each source gets its weight times the
    level, or its limit if that is less. Ordered by limit over weight, the limited
    sources come first, so running sums give the level: what the limited ones leave, at the
    first source that it does not fill. The windows run over one row a
    source, not over documents.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int") + 1).cast("double"))
    limit = F.col("source_size") * float(most_repeats)
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    every = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    free = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.col("left") / F.col("free")
    fits = level * F.col("weight") <= limit
    return (
        weighted.withColumn("left", left)
        .withColumn("free", free)
        .withColumn("level", F.first(F.when(fits, level), ignorenulls=True).over(every))
        .withColumn("target", F.coalesce(F.least(F.col("level") * F.col("weight"), limit), limit))
        .select("source", "source_size", "target")
    )


def copies(id_column: str, plan: str, draw: Column | int | None = None, seed: int = 0) -> Column:
    """How often the mix takes a document, from its id and its source's ``plan`` (a struct column).

    The whole part of the source's rate, and one more with the rest as probability,
    decided by a hash of the id, the seed and the source's draw.
    """
    rate = F.col(f"{plan}.rate")
    draw = F.col(f"{plan}.draw") if draw is None else F.lit(draw)
    number = F.pmod(F.xxhash64(id_column, F.lit(seed), draw), F.lit(1 << 52)) / float(1 << 52)
    return F.floor(rate) + (number < rate - F.floor(rate)).cast("long")


def mixing_plan(
    sized: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """How to mix the sources of ``sized`` (``doc_id, source, size``) by weight.

    Returns one row a source: ``source`` and a struct ``plan`` of ``source_size``,
    ``target``, ``rate`` (target over size, 0 for sources without words) and ``draw``. A
    single long document can move a small source away from its target, so several draws
    are tried for each source in one pass, and the one that comes nearest is used.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sizes, weights, most_repeats).select(
        F.col("source").alias("name"), F.struct("source_size", "target", rate.alias("rate")).alias("plan")
    )
    targets = stored(targets)
    tried = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("name")))
        .groupBy("name", "plan")
        .agg(*(F.sum(F.col("size") * copies("doc_id", "plan", k, seed)).alias(f"taken_{k}") for k in range(DRAWS)))
    )
    misses = (F.struct(F.abs(F.col(f"taken_{k}") - F.col("plan.target")), F.lit(k).alias("draw")) for k in range(DRAWS))
    return stored(
        tried.select(F.col("name").alias("source"), F.col("plan").withField("draw", F.array_min(F.array(*misses))["draw"]).alias("plan"))
    )


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document.

    ``docs`` has ``doc_id, source, text``. Returns ``doc_id, source, size, source_size,
    target, copies`` for every row. Reruns agree, and equal ids of one source are decided
    alike. Null texts have size 0; an empty table gives an empty result.
    """
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")))
    plan = mixing_plan(sized).withColumnRenamed("source", "name")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "plan.source_size", "plan.target", copies("doc_id", "plan").alias("copies")
    )


def mixed(docs: DataFrame) -> DataFrame:
    """The documents in the proportions of the mix, each repeated as often as it is taken.

    The columns are those of ``docs``; see ``mixed_sizes``.
    """
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")))
    plan = mixing_plan(sized).select(F.col("source").alias("mix_source"), F.col("plan").alias("mix_plan"))
    taken = docs.join(plan, docs["source"].eqNullSafe(plan["mix_source"]))
    each = taken.withColumn("mix_copy", F.explode(F.array_repeat(F.lit(0), copies("doc_id", "mix_plan").cast("int"))))
    return each.select(*(docs[c] for c in docs.columns))
