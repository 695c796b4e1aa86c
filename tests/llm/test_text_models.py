"""Quality, language and tokens: held-out accuracy, exact round trips and odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerloom.llm import bpe, language, quality
from ledgerloom.llm.frames import read
from ledgerloom.llm.jobs import RANKS, document_language, document_quality

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS)))


@pytest.fixture(scope="module")
def reference_encoding(vocabulary):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_quality_on_held_out_labels(spark, data_root):
    data = str(data_root / "sf0.1")
    labels = read(spark, data, "labels").select("doc_id", "quality")
    rows = document_quality(spark, data).where("held_out").join(labels, "doc_id").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 and 0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.98


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (3, "")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train_quality(docs, nothing)
    assert [r[0] for r in docs.select(quality.quality_score("text", model)).collect()] == [0.5] * 3
    model = quality.fit_quality(["fine words here"] * 9 + ["@@ ## @@"] * 9, [True] * 9 + [False] * 9)
    extra = docs.union(spark.createDataFrame([(4, "fine words here " * 20_000)], docs.schema)).withColumn("Score", F.lit("x"))
    scores = [r.score for r in extra.withColumn("score", quality.quality_score("text", model)).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[1] == scores[2]
    assert model.score("fine words here") > 0.5 > model.score("@@ ## @@")


def test_language_on_held_out_documents(spark, data_root):
    data = str(data_root / "sf0.01")
    docs = read(spark, data, "documents").where("lang is not null").select("doc_id", "lang")
    rows = document_language(spark, data).where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.97


def test_language_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "the the and", "en"), (3, "der Hund und die Katze der", "de"), (4, "und der", "de"), (5, "x", None), (6, None, "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language(docs)
    assert model.languages == ["de", "en"]
    texts = spark.createDataFrame([("THE",), ("hundert",), (None,), ("",), ("12 + 3_4",), ("中文",)], "text string")
    found = [r[0] for r in texts.select(language.language("text", model)).collect()]
    assert [f.lang for f in found] == ["en", "de", "und", "und", "und", "de"]
    assert [f.score for f in found[2:5]] == [0, 0, 0] and found[5].score == pytest.approx(0.5)
    empty = language.train_language(docs.limit(0))
    assert texts.select(language.language("text", empty).alias("l")).select("l.lang").distinct().collect()[0][0] == "und"


def test_quality_learns_whole_texts_of_repeated_documents(spark):
    # Made up: what tells good from bad stands at the end of long texts, and ids are repeated.
    rng = random.Random(2)
    letters = lambda: "".join(rng.choice("abcdefgh ") for _ in range(17_000))
    rows = [(k % 6, letters() + ("\nfine words in a row" if k % 2 else "\n@@ ## !! buy") * 40) for k in range(12)]
    docs = spark.createDataFrame(rows + [(None, "no id"), (1, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(6)] + [(None, 1)], "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    assert model.score("fine words in a row") > model.score("@@ ## !! buy")
    assert quality.train_quality(docs, labels, sample_rows=0) == quality.fit_quality([], [])


def test_evidence_of_an_unseen_word_is_the_mean_of_all_its_longest_known_sequences():
    model = language.LanguageModel({"a": Counter({"storing": 5}), "b": Counter({"stolen": 5})})
    for word in ("restoring", "stole", "ring", "zzz", "xo"):
        padded, want = f" {word} ", [0.0, 0.0]
        for size in (5, 4, 3, 2, 1):
            text = padded if size > 1 else word
            known = [model.grams[size][text[k : k + size]] for k in range(len(text)) if text[k : k + size] in model.grams[size]]
            if known:
                want = [sum(x) / len(known) for x in zip(*known)]
                break
        assert model.word(word) == pytest.approx(want)


def test_language_of_long_texts_with_clashing_columns(spark):
    # Made up: "de" only shows after 20,000 characters, and one document is there many times.
    rows = [(1, "12345 " * 4000 + "der Hund und die Katze " * 5, "de"), (2, "the dog and the cat " * 5000, "en")] + [(3, "the dog", "en")] * 50
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language(docs.withColumn("draw", F.lit("x")).withColumn("below", F.lit(1)), sample_rows=20)
    assert model.languages == ["de", "en"]
    found = docs.withColumn("score", F.lit(1)).select("lang", language.language("text", model).alias("found"))
    assert all(r.found.lang == r.lang for r in found.collect())


def test_tokens_equal_the_usual_encoder(vocabulary, reference_encoding):
    rng = random.Random(5)
    alphabets = ("ab", "the and in", "é ñüß", "0123 .", "\n\t  a", "!?#-'s", "日本語の中", "🙂a ")
    texts = ["".join(rng.choice(a) for _ in range(rng.randint(0, 60))) for a in alphabets for _ in range(300)]
    texts += ["a" * 20_000, " " * 3000 + "x", "", "'re it's \x1c\x85  ½"]
    known: dict[str, bytes] = {}
    for text, ids in zip(texts, vocabulary.encode(texts, known)):
        assert ids.tolist() == reference_encoding.encode_ordinary(text)
        assert vocabulary.decode(ids) == text.encode()


def test_a_pair_of_lower_rank_that_comes_up_late_goes_first():
    # Made up: "xy" + "z" ranks below "xy" itself, so the second "xy" has to wait.
    ranks = {bytes([k]): k for k in range(256)} | {b"xyz": 300, b"xy": 301, b"zx": 302}
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("xyzxy", "xyzxyzxy", "zxyzxxyz"):
        assert bpe.Vocabulary(ranks).encode([text], {})[0].tolist() == encoding.encode_ordinary(text)


def test_token_columns(spark, vocabulary):
    docs = spark.createDataFrame([("two words",), (None,), ("",)], "text string").withColumn("token_ids", F.lit(1))
    found = docs.select("text", bpe.encoded("text", vocabulary).alias("t")).select("text", "t.*")
    rows = found.withColumn("back", bpe.decoded("token_ids", vocabulary)).collect()
    assert [bytes(r.back) for r in rows] == [b"two words", b"", b""]
    assert [r.n_tokens for r in rows] == [len(r.token_ids) for r in rows]
    assert [r.decoded_sha256 for r in rows] == [hashlib.sha256((r.text or "").encode()).hexdigest() for r in rows]
    short = docs.select(bpe.encoded("text", vocabulary, keep_ids=False).alias("t")).select("t.*")
    assert [r.ids_sha256 for r in short.collect()] == [r.ids_sha256 for r in rows]


def test_rank_file(tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    assert bpe.read_ranks(str(tmp_path / "ranks")) == {b"a": 0}
