"""Shared steps of the training-data operators: table reading, stored tables, graph components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.store import checkpoint_dir, cut_lineage


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def scratch_folder(spark: SparkSession) -> str:
    """A new folder name under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Later jobs read the files instead of repeating the work, also after executors are
    lost, and the planner knows the table's size. The files stay with the folder's
    other checkpoints.
    """
    path = scratch_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node of an undirected graph.

    ``edges`` has two BIGINT columns, the ends of a link; self-links, repeated links and
    rows with a null end are ignored. Returns ``node, component`` for every linked node
    but the components' smallest ones. An empty graph gives an empty table.

    Alternates two steps until nothing changes: every node's larger neighbours are hung
    on its smallest neighbour, then every node and its smaller neighbours are. Each step
    keeps at most one row a link, and the smallest neighbour is a partial aggregate, so a
    node with very many links is no burden to one task.
    """
    a, b = (F.col(c) for c in edges.columns)
    now = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a != b).distinct()
    now, seen = cut_lineage(now), None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or state[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        both = now.union(now.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (
            both.join(lowest, "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
            .distinct()
        )
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = cut_lineage(small.union(lowest).distinct())
