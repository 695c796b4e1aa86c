"""Where reports write their tables, and how tables are kept current.

Output tables live under one root folder, which should be shared storage on
a cluster. The root is the session setting ``spark.ledgerloom.store.dir`` when
given, else a ``ledgerloom`` folder inside the SQL warehouse. Each report's
table is keyed by a short digest of the input folder and the library
version, so runs over different inputs never overwrite each other.

Lineage is cut with reliable checkpoints in ``spark.checkpoint.dir``; the
setting is read from the session and only filled in (under the store root)
when the session has none.
"""

from __future__ import annotations

import hashlib
import os
import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORE_CONF = "spark.ledgerloom.store.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def store_root(spark: SparkSession) -> str:
    root = _conf(spark, STORE_CONF)
    if root is None:
        warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        root = warehouse.rstrip("/") + "/ledgerloom"
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, set under the store root if missing.

    Sessions without a local SparkContext (Spark Connect) use the folder the
    server is configured with; ``None`` is returned then.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        return _conf(spark, "spark.checkpoint.dir")
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    target = configured or store_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and return the re-read frame."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def input_tag(data_dir: str) -> str:
    """Short stable digest of an input folder and the library version, used to key output tables.

    Streams and keyed merges resume from their stored state; keying by
    version keeps a new release from resuming state written by an older one.
    """
    from ledgerloom import __version__

    norm = os.path.normpath(str(data_dir))
    return hashlib.sha1(f"{norm}|{__version__}".encode("utf-8")).hexdigest()[:12]


class Store:
    """Output tables of the reports run over one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.tag = input_tag(data_dir)

    def path(self, name: str) -> str:
        return f"{store_root(self.spark)}/{name}/{self.tag}"

    def stream_checkpoint(self, name: str) -> str:
        return f"{store_root(self.spark)}/_streams/{name}/{self.tag}"

    def exists(self, name: str) -> bool:
        return _path_exists(self.spark, self.path(name))

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the table as stored."""
        path = self.path(name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.read(name)

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Table ``name`` as stored; with a ``schema``, also if no files were written yet."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def write_csv(self, df: DataFrame, name: str) -> str:
        """Replace CSV folder ``name`` (with a header row) by ``df``; returns its path."""
        from ledgerloom.sources.csv import csv_sink

        return csv_sink(df, self.path(name))


def _path_exists(spark: SparkSession, path: str) -> bool:
    try:
        sc = spark.sparkContext
        hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
        return bool(hpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hpath))
    except Exception:
        # No JVM handle (Spark Connect): a table exists when its files can be listed.
        try:
            spark.read.parquet(path).schema
            return True
        except Exception:
            return False


#: Partition column that numbers the merges of a keyed table.
MERGE = "merge_batch"


def add_rows(store: Store, name: str, rows: DataFrame, batch: int | None = None) -> None:
    """Write ``rows`` to table ``name`` as a batch of their own, which touches no other.

    Writing a batch of the same number again replaces it, so a stopped stream can repeat
    its last batch. Without a number the batch gets the current time, so it is the newest.
    """
    number = time.time_ns() if batch is None else batch
    rows.write.mode("overwrite").parquet(f"{store.path(name)}/{MERGE}={number}")


def latest_rows(rows: DataFrame, key: list[str], order_by: list[Column]) -> DataFrame:
    """The row of each key that sorts first by ``order_by``; of equals, the one merged last."""
    w = Window.partitionBy(*key).orderBy(*order_by, F.col(MERGE).desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", MERGE)


def upsert_latest(
    store: Store, name: str, updates: DataFrame, key: list[str], order_by: list[Column], batch: int | None = None
) -> DataFrame:
    """Merge ``updates`` into keyed table ``name`` and return the latest row per key.

    Merges only add files, and the rows that count are chosen on reading, so a stop halfway
    loses nothing that was there. Within a key the row that sorts first by ``order_by``
    wins, then the one merged last. Without a ``batch`` number, rows that the table
    already has are not written again. NULL key components are a key of their own.
    """
    path = store.path(name)
    # The schema is given, since a first merge that was stopped leaves a folder without files.
    schema = T.StructType([*updates.schema.fields, T.StructField(MERGE, T.LongType())])
    if batch is None and store.exists(name):
        stored = store.spark.read.schema(schema).parquet(path)
        updates = updates.subtract(latest_rows(stored, key, order_by))
    add_rows(store, name, updates, batch)
    return latest_rows(store.spark.read.schema(schema).parquet(path), key, order_by)
