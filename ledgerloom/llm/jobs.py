"""Training-data jobs over the text, page and embedding tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import bpe, language, lexical, lines, mixing, negatives, quality, simhash, topk, vectors, webtext
from ledgerloom.llm.frames import read

RANKS = "byte_bpe_multi_50k.tiktoken"


def _fold(folds: int) -> Column:
    """Fold of a document by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out from learning."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = quality.train_quality(docs, labels.where(_fold(4) != 2))
    scored = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPT).cast("int"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning."""
    docs = read(spark, data_dir, "documents")
    model = language.train_language(docs.where(_fold(3) != 1))
    found = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), language.language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    return mixing.mixed_sizes(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digests of every document's tokens, and a digest of the text decoded from them."""
    vocabulary = bpe.Vocabulary(bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)))
    encoded = bpe.encoded("text", vocabulary, keep_ids=False).alias("tokens")
    return read(spark, data_dir, "documents").select("doc_id", encoded).select("doc_id", "tokens.*")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", webtext.extracted("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best matches by inner product for every hundredth vector id, among all vectors."""
    known = read(spark, data_dir, "embeddings").where(topk.usable("embedding"))
    whole = known.select("vec_id", topk.whole_numbers("embedding").alias("vector"))
    return topk.top_k(whole.where("vec_id % 100 = 0"), whole)


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal label: links and group of every vector."""
    return vectors.near_duplicates(read(spark, data_dir, "embeddings"))


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty documents that match each benchmark item's words best, among all documents."""
    return lexical.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, those dropped because an earlier document has them, and a digest of the rest."""
    kept = lines.drop_shared_lines(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def vector_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector id, among all vectors."""
    known = embeddings.where(topk.usable("embedding"))
    whole = known.select("vec_id", "label", topk.whole_numbers("embedding", 256).alias("vector"))
    return negatives.hard_negatives(whole, whole.where("vec_id % 100 = 0"))
