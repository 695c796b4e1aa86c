"""Conversion of legacy ARC web archives into WARC, and reading WARC archives back."""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
from collections.abc import Iterator
from gzip import GzipFile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of an ARC record's header line, by version of the format.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "mime", "length"),
    "2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
WARC_END = "\r\n\r\n"


def _opened(content: bytes) -> io.BufferedIOBase:
    """The bytes of an archive, unpacked while they are read if it is compressed."""
    raw = io.BytesIO(content)
    return io.BufferedReader(GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each document of an ARC archive.

    The first record describes the archive; its second line starts with the version of
    the format, which decides what fields a header line has. The declared length, not the
    text, says where a record ends. A cut-off last record comes with what there is.
    """
    archive = _opened(content)
    fields = ARC_FIELDS["1"]
    while line := archive.readline():
        parts = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        if parts == [""]:
            continue
        if parts[0].startswith("filedesc://"):
            about = archive.read(int(parts[-1]))
            version = about.split(b" ", 1)[0].decode("ascii", "replace")
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
            fields = ARC_FIELDS[version]
            continue
        if len(parts) < len(fields) or not parts[-1].isdigit():
            raise ValueError(f"not an ARC header line: {line[:200]!r}")
        spare = len(parts) - len(fields)  # blanks that a URL holds
        header = dict(zip(fields, [" ".join(parts[: spare + 1]), *parts[spare + 1 :]]))
        yield header, archive.read(int(header["length"]))


def http_parts(block: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """Head of a stored HTTP response with its blank line, its fields in lower case, and the payload."""
    if not block.startswith(b"HTTP/"):
        return b"", {}, block
    head, mark, payload = block.partition(b"\r\n\r\n")
    lines = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    return head + mark, {name.strip().lower(): value.strip() for name, _, value in lines}, payload


def _iso(date: str) -> str:
    """``YYYYMMDDhhmmss``, cut short in some archives, as an ISO time."""
    full = date + "00000101000000"[len(date) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def record_id(url: str, date: str, key: str, digest: str) -> str:
    """The same identifier for the same capture, however often it is converted.

    Captures of one page and second that differ in their payload get different ones.
    """
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {key} {digest}')}>"


def warc_record(header: dict[str, str], block: bytes, key: str, original: dict | None = None) -> bytes:
    """A WARC record for an ARC record, without the line ends that follow each record.

    With ``original`` (``url, date, key`` of an earlier capture of the same payload) it is
    a revisit record, which keeps the HTTP head and refers to the other for the payload.
    """
    head, _, payload = http_parts(block)
    digest = payload_digest(payload)
    if original:
        kind, block = "revisit", head
    else:
        kind = "response" if head or header["url"].startswith(("http://", "https://")) else "resource"
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id(header["url"], header["date"], key, digest),
        "WARC-Date": _iso(header["date"]),
        "WARC-Target-URI": header["url"],
        "WARC-IP-Address": header["ip"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
    }
    if original:
        fields |= {
            "WARC-Profile": SAME_PAYLOAD,
            "WARC-Refers-To": record_id(original["url"], original["date"], original["key"], digest),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": _iso(original["date"]),
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response" if head else header["mime"],
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.0\r\n{lines}\r\n".encode() + block


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields in lower case and block of each record of a WARC archive."""
    archive = _opened(content)
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"not the start of a WARC record: {line[:200]!r}")
            continue
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, archive.read(int(fields["content-length"]))


def convert_arc(archives: DataFrame, folder: str, key_field: str, file_bytes: int = 64_000_000) -> None:
    """Write the documents of ARC archives as WARC archives into ``folder``.

    ``archives`` has a column ``content`` with whole archives, plain or gzipped, as Spark's
    ``binaryFile`` source reads them. ``key_field`` names the HTTP field that holds a
    document's number. Of documents with equal payloads, also empty ones, the one with the
    largest number is written in full and the others as revisits of it; documents without
    a number are all written in full, and so are repeats of the largest number. Null
    archives are left out.

    The files are gzipped WARC archives under the names that Spark's writer gives them.
    Each is closed once its records exceed ``file_bytes`` before compression, since
    readers take a file as one value.
    """
    schema = "key string, url string, ip string, date string, mime string, digest string, block binary"

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [x.split()[0] for x in schema.split(", ")]
        for batch in batches:
            for content in batch["content"].dropna():
                rows, size = [], 0
                for header, block in arc_records(content):
                    _, http, payload = http_parts(block)
                    rows.append((http.get(key_field.lower()), *(header[k] for k in ("url", "ip", "date", "mime")), payload_digest(payload), block))
                    size += len(block)
                    if size > 8_000_000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns)

    # Numbers travel as text, since pandas turns a column with nulls into floats.
    found = archives.select("content").mapInPandas(documents, schema).withColumn("key", F.col("key").try_cast("long"))
    # Most payloads occur once; only for the others is there something to refer to.
    first = (
        found.where("key is not null")
        .groupBy("digest")
        .agg(F.max(F.struct("key", "url", "date")).alias("first"), F.min("key").alias("least"))
        .where("least < first.key")
    )

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records, size = [], 0
        for batch in batches:
            for r in batch.to_dict("records"):
                original = None
                if r["first_key"] not in (None, r["key"]) and r["key"] is not None:
                    original = {"url": r["first_url"], "date": r["first_date"], "key": r["first_key"]}
                records.append(warc_record(r, r["block"], r["key"] or r["digest"], original))
                size += len(records[-1])
                if size >= file_bytes:
                    yield pd.DataFrame({"value": [WARC_END.encode().join(records)]})
                    records, size = [], 0
        if records:
            yield pd.DataFrame({"value": [WARC_END.encode().join(records)]})

    joined = found.join(first, "digest", "left").select(
        F.col("key").cast("string").alias("key"),
        *("url", "ip", "date", "mime", "digest", "block"),
        F.col("first.key").cast("string").alias("first_key"),
        F.col("first.url").alias("first_url"),
        F.col("first.date").alias("first_date"),
    )
    written = joined.mapInPandas(files, "value binary").select(F.col("value").cast("string"))
    # The line separator is what ends each WARC record; a row holds the records of one file.
    written.write.option("maxRecordsPerFile", 1).text(folder, compression="gzip", lineSep=WARC_END)


def read_warc(spark: SparkSession, folder: str, key_field: str) -> DataFrame:
    """Records of the WARC archives in ``folder``.

    Returns ``key, url, record_type, record_id, payload_bytes, payload_digest,
    refers_to``: the number in the HTTP field ``key_field``, the payload's full size and
    SHA-1 (for revisits those of the record that they refer to), and the number of that
    record, null for others. Every record gives one row, also where several are copies of
    one capture and share their identifier.
    """
    schema = "key string, url string, record_type string, record_id string, refers_to_id string, payload_bytes long, payload_digest string"

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [x.split()[0] for x in schema.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in warc_records(content):
                    _, http, payload = http_parts(block)
                    whole = fields["warc-type"] != "revisit"
                    rows.append(
                        (
                            http.get(key_field.lower()),
                            fields["warc-target-uri"],
                            fields["warc-type"],
                            fields["warc-record-id"],
                            fields.get("warc-refers-to"),
                            len(payload) if whole else None,
                            payload_digest(payload) if whole else None,
                        )
                    )
                yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    found = files.select("content").mapInPandas(records, schema).withColumn("key", F.col("key").try_cast("long"))
    whole = found.where("refers_to_id is null").select(
        F.col("record_id").alias("refers_to_id"),
        F.col("key").alias("refers_to"),
        F.col("payload_bytes").alias("whole_bytes"),
        F.col("payload_digest").alias("whole_digest"),
    )
    whole = whole.dropDuplicates(["refers_to_id"])
    return found.join(whole, "refers_to_id", "left").select(
        "key",
        "url",
        "record_type",
        "record_id",
        F.coalesce("payload_bytes", "whole_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "whole_digest").alias("payload_digest"),
        "refers_to",
    )
