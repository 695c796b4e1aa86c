"""Stages of the corpus pipeline on rows made up for these tests."""

from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline
import tiktoken
from pyspark.sql import functions as F

from ledgerloom.llm import bpe
from ledgerloom.llm.jobs import RANKS

SCHEMA = "doc_id long, text string, lang string"


def test_one_document_of_each_group_stays(spark):
    rows = [(7, "one text here", "a"), (7, "one text here", "b"), (None, "one text here", "c"), (9, "another text there", "d")]
    rows += [(None, "no id at all", "e"), (None, "no id at all", "f"), (3, "later and smaller", "g"), (4, "later and smaller", "h")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [
        ("another text there", 9),
        ("later and smaller", 3),
        ("no id at all", None),
        ("one text here", 7),
    ]


def test_documents_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "слова", None), (3, "12 + 3", None), (4, None, None)], SCHEMA)
    kept = corpus_pipeline.name_language(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, None), (2, None)]


def test_stages_keep_all_columns_of_the_documents(spark, tmp_path):
    """Also columns with the names that a stage uses for itself."""
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    own = ("row_id", "found_language", "found", "document", "component_id", "size", "copies", "target", "n", "score")
    rows = [(1, "the dog and the cat", "en", "a"), (2, "der Hund und die Katze", "de", "a"), (3, "the cat and the dog", None, None)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, source string").select("*", *(F.lit(name).alias(name) for name in own))
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        assert all(r[name] == name for r in kept.collect() for name in own)
    assert corpus_pipeline.keep_good(spark, docs, str(tmp_path)).columns == docs.columns


def test_bad_documents_go(spark, tmp_path):
    texts = {1: "fine words about the garden in spring", 0: "@@ ## !! buy $$ now >> click"}
    docs = spark.createDataFrame([(k, f"{texts[k % 2]} {k}", None) for k in range(60)] + [(60, None, None)], SCHEMA)
    spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.keep_good(spark, docs, str(tmp_path)).collect()}
    assert kept - {60} == set(range(1, 60, 2))


def test_mixing_repeats_documents_of_a_small_source(spark):
    rows = [(k, "ten words are in this text and here they are", None, "a" if k < 90 else "b") for k in range(100)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, source string")
    taken = Counter(r.source for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    # "b" would get two thirds of all, but at most three times its own size.
    assert taken["b"] == 30 and abs(taken["a"] - 70) <= 5


def test_encoded_documents_decode_to_their_text(spark):
    texts = ["two words", "", None, "naïve 中文 🙂 " * 500]
    docs = spark.createDataFrame([(k, t, "x", "s") for k, t in enumerate(texts)], f"{SCHEMA}, source string").withColumn("tokens", F.lit(1))
    rows = {r.doc_id: r for r in corpus_pipeline.encode(spark, docs, "").collect()}
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    encoding = tiktoken.Encoding("own", pat_str=r".", mergeable_ranks=ranks, special_tokens={})
    for k, text in enumerate(texts):
        assert rows[k].round_trip and encoding.decode(rows[k].token_ids) == (text or "")


def test_all_stages_on_the_smallest_tables(spark, data_root):
    data = str(data_root / "sf0.001")
    out = corpus_pipeline.run(spark, data)
    assert out.columns == ["doc_id", "lang", "source", "n_tokens", "token_ids", "round_trip"]
    rows = out.collect()
    known = {r.doc_id for r in spark.read.parquet(f"{data}/documents.parquet").select("doc_id").collect()}
    assert rows and all(r.round_trip and r.lang and r.n_tokens == len(r.token_ids) for r in rows)
    assert {r.doc_id for r in rows} <= known
