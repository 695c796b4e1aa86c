"""From raw documents to training tokens: filter, remove near-duplicates, mix and encode.

Each stage takes ``(spark, docs, data_dir)``. All but the last return documents with the
columns they came with. ``run`` writes what each stage keeps and reads it again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import bpe, language, mixing, quality, simhash
from ledgerloom.llm.frames import read, stored
from ledgerloom.llm.jobs import RANKS


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train_quality(docs, read(spark, data_dir, "labels"))
    return docs.where(quality.quality_score("text", model) >= quality.ACCEPT)


def name_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the predicted language in ``lang``; drop documents in no language.

    Where no document names its language, there is nothing to predict from. Then only
    documents without a letter are dropped, and ``lang`` stays as it is.
    """
    model = language.train_language(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The document's own columns stay inside a struct, so that none can clash with the new one.
    found = docs.select(F.struct("*").alias("document"), language.language("text", model).alias("found"))
    named = found.where(F.col("found.lang") != language.UNKNOWN)
    return named.select(F.col("document").withField("lang", F.col("found.lang")).alias("document")).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, if any has one.

    Rows are told apart by a number of their own, as ids may be missing or repeated.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("document")))
    texts = rows.select("row_id", F.col("document.text").alias("text"))
    groups = simhash.near_duplicates(texts, "row_id").select(F.col("doc_id").alias("row_id"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    first = rows.select("row_id", "document.doc_id").join(groups, "row_id").groupBy("component_id").agg(F.min(order).alias("first"))
    # The rows to drop are few, so the texts needn't be shuffled.
    dropped = stored(rows.select("row_id").join(first.select("first.row_id"), "row_id", "left_anti"))
    return rows.join(dropped, "row_id", "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target weights."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text again."""
    vocabulary = bpe.Vocabulary(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS)))
    tokens = docs.select("doc_id", "lang", "source", "text", bpe.encoded("text", vocabulary).alias("tokens"))
    same = F.col("tokens.decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return tokens.select("doc_id", "lang", "source", "tokens.n_tokens", "tokens.token_ids", same.alias("round_trip"))


STAGES = [
    ("quality", keep_good),
    ("language", name_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
