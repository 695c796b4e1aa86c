"""Removal of lines that several documents share."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import stored

#: At most so many lines are so frequent that their share of all lines is broadcast.
FREQUENT_LINES = 10_000


def line_digest(line: bytes, least_chars: int = 10) -> bytes | None:
    """128-bit digest of a line without outer ASCII white space and with A-Z lower-cased.

    None if fewer than ``least_chars`` characters are left.
    """
    key = line.strip().lower()
    if len(key) < least_chars or (len(key) < 4 * least_chars and len(key.decode("utf-8", "replace")) < least_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def exploded_lines(documents: DataFrame, least_chars: int = 10) -> DataFrame:
    """``doc_id, line``: the digest of every different line of a document that is long enough."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, lines = [], []
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = {line_digest(line, least_chars) for line in text.as_py().split(b"\n")} - {None}
                owners += [owner] * len(found)
                lines += found
            yield pa.record_batch([pa.array(owners, pa.int64()), pa.array(lines, pa.binary())], names=["doc_id", "line"])

    known = documents.where("doc_id is not null and text is not null")
    return known.select("doc_id", F.col("text").cast("binary")).mapInArrow(digests, "doc_id long, line binary")


def shared_lines(lines: DataFrame, least_documents: int = 2) -> DataFrame:
    """``doc_id, line`` of the lines found in ``least_documents`` or more, but not of a line's smallest id.

    A few lines can stand in a large part of all documents. Lines that make up more than one
    in ``FREQUENT_LINES`` of all rows are fewer than that number, however large the input,
    so these are broadcast; the others are spread evenly enough to be joined by digest.
    """
    counted = stored(
        lines.groupBy("line")
        .agg(F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("first"))
        .where(F.col("documents") >= least_documents)
    )
    limit = lines.count() // FREQUENT_LINES
    frequent = F.broadcast(counted.where(F.col("documents") > limit))
    rare = lines.join(frequent, "line", "left_anti").join(counted.where(F.col("documents") <= limit), "line")
    return lines.join(frequent, "line").union(rare).where("doc_id != first").select("doc_id", "line")


def without_lines(text: Column, dropped: Column, least_chars: int = 10) -> Column:
    """``text, n_dropped``: the text's lines in their order, without those of the given digests."""

    @F.pandas_udf("text binary, n_dropped long")
    def column(texts: pd.Series, digests: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, digests):
            if text is None:
                out.append((None, 0))
                continue
            lines, found = text.split(b"\n"), set(found)
            kept = [line for line in lines if line_digest(line, least_chars) not in found]
            out.append((b"\n".join(kept), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_dropped"])

    return column(text.cast("binary"), dropped)


def drop_shared_lines(documents: DataFrame, least_documents: int = 2, least_chars: int = 10) -> DataFrame:
    """Drop lines that ``least_documents`` or more share, except from the smallest ``doc_id`` that has them.

    ``documents`` has ``doc_id`` (BIGINT) and ``text``; other columns are not looked at.
    Lines end at ``\\n`` and are compared without outer ASCII white space and with A-Z
    lower-cased; those under ``least_chars`` characters always stay. A line repeated within
    one document counts once, and goes or stays with all its repeats. Returns for every row
    ``doc_id``, ``text`` (the kept lines, joined by ``\\n``), ``n_lines`` (before dropping)
    and ``n_dropped``.

    A null or empty text is one empty line. Rows with equal ids are one document: they
    share no lines with each other, and lose the same ones. Rows without an id keep all
    their lines and count for no other. An empty table gives an empty result.

    Only digests of lines are counted and joined. The texts move once, to meet the digests
    of the lines they lose.
    """
    lines = stored(exploded_lines(documents, least_chars))
    lost = shared_lines(lines, least_documents).groupBy("doc_id").agg(F.collect_list("line").alias("lost"))
    changed = F.col("lost").isNotNull()
    text = F.coalesce("text", F.lit(""))
    return (
        documents.select("doc_id", text.alias("text"))
        .join(lost, "doc_id", "left")
        .withColumn("kept", without_lines(F.when(changed, F.col("text")), F.col("lost"), least_chars))
        .select(
            "doc_id",
            F.when(changed, F.col("kept.text").cast("string")).otherwise(F.col("text")).alias("text"),
            (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
            F.when(changed, F.col("kept.n_dropped")).otherwise(0).cast("long").alias("n_dropped"),
        )
    )
