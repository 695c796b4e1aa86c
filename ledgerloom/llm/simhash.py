"""Near-duplicate documents by SimHash fingerprints and tables of distances to references."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import connected_components, stored
from ledgerloom.llm.tiles import link_tiles, tiled

#: Fingerprints to which distances are kept: zero, then one for each two neighbouring bits.
REFERENCES = np.array([0, *(3 << k for k in range(0, 64, 2))], dtype=np.uint64)
#: The references after the first are dealt into so many groups; see ``pivot_keys``.
GROUPS = 4
BLOCK_ROWS = 1024


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    Words are split at ASCII white space after lower-casing A-Z. Each run of
    ``shingle_words`` words counts, repeats included, joined by one space; a shorter text
    is one shingle. A bit is 1 if it is set in over half of the shingles' XXH64 values
    (seed 42). Null and blank texts give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65536):
        part = hashes[k : k + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(text: Column | str, shingle_words: int = 3) -> Column:
    """``fingerprint`` of a text column, as BIGINT."""

    @F.pandas_udf("long")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return column(text)


def pivot_keys(fp: Column, max_bits: int = 2) -> Column:
    """Join keys that any two fingerprints within ``max_bits`` bits share at least one of.

    The distances to zero and to a reference of two bits tell how many of these two bits
    are set. One differing bit changes one such number, so at least ``GROUPS - max_bits``
    of the groups of references show equal distances on both sides.
    """
    step = -(-(len(REFERENCES) - 1) // GROUPS)
    to_zero = F.bit_count(fp)
    off = [to_zero - F.bit_count(fp.bitwiseXOR(F.lit(int(r.astype(np.int64))))) for r in REFERENCES[1:]]
    parts = [F.xxhash64(F.lit(k), *off[k * step : (k + 1) * step]) for k in range(GROUPS)]
    return F.array(*(F.xxhash64(*chosen) for chosen in combinations(parts, GROUPS - max_bits)))


def close_pairs(max_bits: int = 2):
    """Compare two blocks of fingerprints: by their distance tables first, then bit by bit."""

    def pairs(a: dict[str, np.ndarray], b: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x, y = a["fp"].astype(np.uint64), b["fp"].astype(np.uint64)
        left, right = (np.bitwise_count(v[:, None] ^ REFERENCES).astype(np.int8) for v in (x, y))
        found = []
        step = max(1, 65536 // len(y))
        for k in range(0, len(x), step):
            apart = np.abs(left[k : k + step, None] - right[None]).max(axis=2)
            i, j = np.nonzero(apart <= max_bits)
            near = np.bitwise_count(x[i + k] ^ y[j]) <= max_bits
            found.append((i[near] + k, j[near]))
        return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])

    return pairs


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits.

    Returns ``doc_id, fingerprint, component_id`` for every row with an id: 16 hexadecimal
    digits, and the smallest id reachable over such links. Null and blank texts have
    fingerprint zero and are linked like any other; repeated ids give repeated rows. An
    empty table gives an empty result. Other columns are not looked at.

    Equal fingerprints are one node. Nodes that agree on enough of their distances to the
    reference fingerprints meet in a bucket; there, pairs with any two distances further
    apart than ``max_bits`` are discarded and the rest is verified.
    """
    if not 0 <= max_bits < GROUPS:
        raise ValueError(f"max_bits must be from 0 to {GROUPS - 1}")
    known = docs.where(F.col(id_column).isNotNull())
    prints = stored(
        known.select(F.col(id_column).cast("long").alias("doc_id"), fingerprints(F.col(text_column), shingle_words).alias("fp"))
    )
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    keyed = nodes.withColumn("key", F.explode(F.array_distinct(pivot_keys(F.col("fp"), max_bits))))
    links = link_tiles(tiled(keyed, "key", "first", BLOCK_ROWS), "first", close_pairs(max_bits))
    components = connected_components(links.select("id", "root"))
    named = nodes.join(components, F.col("first") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
