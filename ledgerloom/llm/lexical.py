"""Ranked lexical search over bit-sliced Bloom signatures.

Documents are kept in blocks. A block's signature is a table of bits with a column for each
document; every term sets a few rows of its document's column. The rows of a term, ANDed,
tell which documents may hold it: some too many, none too few. Summed up with the terms'
weights they bound every document's score from above, without a look at its text.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import stored

#: A term is entered once for each of these counts that it reaches in a document.
LEVELS = (1, 2, 4, 8)
#: Rows that a term sets for each level, and rows of a block for each entry of its fullest document.
ROWS_PER_TERM = 6
ROWS_PER_ENTRY = 12
#: Documents in a block, and bits in its table, unless one document needs more.
BLOCK_DOCUMENTS = 1024
BLOCK_BITS = 1 << 25
#: Most query texts searched for at once, in bytes and in number; so much is sent to every task.
BATCH_BYTES = 8_000_000
BATCH_ITEMS = 4096
#: Query terms looked up at once in a block's table.
TERM_BLOCK = 4096

_SPREAD = np.random.default_rng(0).integers(0, 2**63, (len(LEVELS), ROWS_PER_TERM), dtype=np.uint64) * 2 + 1
_FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

#: Columns of an index: a block's documents and their numbers of terms, its table, and counts of documents by term.
INDEX = "ids array<long>, lengths array<long>, width long, signature binary, terms array<binary>, held_by array<long>"
TABLE = ["ids", "lengths", "width", "signature"]


def split_terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return text.translate(_FOLDED).split()


def table_rows(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """Rows of a table of ``width`` rows that stand for each term at a level."""
    mixed = (hashes[:, None] * _SPREAD[level]) >> np.uint64(32)
    return ((mixed * np.uint64(width)) >> np.uint64(32)).astype(np.int64)


def signature(hashes: list[np.ndarray], counts: list[np.ndarray], width: int) -> np.ndarray:
    """Table of bits for documents with the given term hashes and counts, eight documents a byte."""
    bits = np.zeros((width, -(-len(hashes) // 8) * 8), bool)
    for column, (own, often) in enumerate(zip(hashes, counts)):
        for level, least in enumerate(LEVELS):
            bits[table_rows(own[often >= least], level, width), column] = True
    return np.packbits(bits, axis=1)


def _blocks(entries: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of the documents of each block; documents of like size share one."""
    order = np.argsort(-entries, kind="stable")
    start = 0
    while start < len(order):
        most = int(entries[order[start]])
        size = max(1, min(BLOCK_DOCUMENTS, BLOCK_BITS // (ROWS_PER_ENTRY * most)))
        block = order[start : start + size]
        block = block[2 * entries[block] >= most]
        yield block
        start += len(block)


def build_index(documents: DataFrame) -> DataFrame:
    """Blocks of signatures over ``doc_id`` and ``text``, with the number of terms of every document.

    Each block also brings counts of the documents that hold a term; the sum over all blocks
    is exact. Documents without an id, without a text or without terms aren't indexed.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes, counts, held_by = [], [], [], Counter()
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = Counter(split_terms(text.as_py()))
                if found:
                    ids.append(owner)
                    hashes.append(np.fromiter(map(zlib.crc32, found), np.uint64, len(found)))
                    counts.append(np.fromiter(found.values(), np.int64, len(found)))
                    held_by.update(found.keys())
            entries = np.array([sum(int((c >= least).sum()) for least in LEVELS) for c in counts], np.int64)
            for block in _blocks(entries):
                width = ROWS_PER_ENTRY * int(entries[block[0]])
                table = signature([hashes[k] for k in block], [counts[k] for k in block], width)
                columns = [[ids[k] for k in block], [int(counts[k].sum()) for k in block], width, table.tobytes()]
                columns += [list(held_by), list(held_by.values())]
                held_by = Counter()
                numbers = pa.list_(pa.int64())
                types = [numbers, numbers, pa.int64(), pa.binary(), pa.list_(pa.binary()), numbers]
                arrays = [pa.array([value], kind) for value, kind in zip(columns, types)]
                yield pa.record_batch(arrays, names=[*TABLE, "terms", "held_by"])

    known = documents.where("doc_id is not null and text is not null")
    return known.select("doc_id", F.col("text").cast("binary")).mapInArrow(build, INDEX)


@dataclass
class Scoring:
    """Scores by term weight, occurrences and document length, all in whole numbers."""

    documents: int
    terms: int

    def weight(self, held_by: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * held_by + 1)))

    def length_share(self, length):
        return 75 + 25 * length * self.documents // self.terms

    def part(self, occurrences, length):
        """What one occurrence in the query adds for each unit of the term's weight."""
        return 1_000_000_000 * occurrences // (1000 * occurrences + 12 * self.length_share(length))


@dataclass
class Queries:
    """Query ids with their terms' repeats, and the weight of each term that any document holds."""

    ids: list[int]
    terms: list[Counter]
    weights: dict[bytes, int]

    def __post_init__(self):
        self.terms = [Counter({t: n for t, n in own.items() if t in self.weights}) for own in self.terms]

    def score(self, query: int, found: dict[bytes, int], length: int, scoring: Scoring) -> int:
        both = [(t, n) for t, n in self.terms[query].items() if t in found]
        return sum(n * self.weights[t] * scoring.part(found[t], length) for t, n in both)

    def blocks(self) -> list[tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]]:
        """Hashes of some terms at a time, with the queries that have them: number, places and weights."""
        pairs = [(q, t, n * self.weights[t]) for q, own in enumerate(self.terms) for t, n in own.items()]
        out = []
        for start in range(0, len(pairs), TERM_BLOCK):
            block = pairs[start : start + TERM_BLOCK]
            place = {t: k for k, t in enumerate(dict.fromkeys(t for _, t, _ in block))}
            asked = []
            for query, own in groupby(block, key=lambda pair: pair[0]):
                places, weights = zip(*((place[t], weight) for _, t, weight in own))
                asked.append((query, np.array(places), np.array(weights, float)))
            out.append((np.fromiter(map(zlib.crc32, place), np.uint64, len(place)), asked))
        return out


def upper_bounds(block: dict, asked: list, queries: int, scoring: Scoring) -> np.ndarray:
    """For each query and document of a block, a score that the document can't exceed.

    A document that may hold a term at one level but not at the next holds it fewer times
    than the next level asks for. So every level adds the step from one such count to the
    following one, for the documents whose bits are set.
    """
    lengths = np.array(block["lengths"], np.int64)
    table = np.frombuffer(block["signature"], np.uint8).reshape(block["width"], -1)
    most = [np.minimum(least - 1, lengths) for least in LEVELS[1:]] + [lengths]
    steps = np.diff([scoring.part(n, lengths) for n in most], axis=0, prepend=0).astype(float)
    bounds = np.zeros((queries, len(lengths)))
    for hashes, own in asked:
        parts = np.zeros((len(hashes), len(lengths)))
        for level, step in enumerate(steps):
            held = np.bitwise_and.reduce(table[table_rows(hashes, level, block["width"])], axis=1)
            parts += np.unpackbits(held, axis=1, count=len(lengths)) * step
        for query, places, weights in own:
            bounds[query] += weights @ parts[places]
    return bounds


def _with_bounds(batches: Iterator[pa.RecordBatch], queries: Queries, scoring: Scoring) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Document ids and bounds of every block."""
    asked = queries.blocks()
    for batch in batches:
        for block in batch.to_pylist():
            yield np.array(block["ids"], np.int64), upper_bounds(block, asked, len(queries.ids), scoring)


def most_promising(index: DataFrame, queries: Queries, scoring: Scoring, k: int) -> DataFrame:
    """``query, doc_id``: the ``k`` documents with the highest bounds for each query."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(queries.ids)
        for ids, bounds in _with_bounds(batches, queries, scoring):
            for query, own in enumerate(bounds):
                values, owners = np.concatenate([best[query][0], own]), np.concatenate([best[query][1], ids])
                top = np.argsort(-values, kind="stable")[:k]
                best[query] = values[top], owners[top]
        number = np.repeat(np.arange(len(best)), [len(values) for values, _ in best])
        bound, owner = (np.concatenate([pair[side] for pair in best]) for side in (0, 1))
        yield pa.record_batch([number, owner, bound], names=["query", "doc_id", "bound"])

    chosen = index.select(TABLE).mapInArrow(choose, "query long, doc_id long, bound double")
    order = Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id")
    ranked = chosen.where("bound > 0").withColumn("place", F.row_number().over(order))
    return ranked.where(F.col("place") <= k).select("query", "doc_id")


def not_excluded(index: DataFrame, queries: Queries, scoring: Scoring, least: np.ndarray) -> DataFrame:
    """``query, doc_id``: every document whose bound reaches the query's least score."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bounds in _with_bounds(batches, queries, scoring):
            query, document = np.nonzero(bounds >= least[:, None])
            yield pa.record_batch([query, ids[document]], names=["query", "doc_id"])

    return index.select(TABLE).mapInArrow(choose, "query long, doc_id long")


def exact_scores(documents: DataFrame, picked: DataFrame, queries: Queries, scoring: Scoring) -> DataFrame:
    """``query, item_id, doc_id, score`` of the picked pairs with a score above 0, from the whole texts."""

    def rescore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for owner, text, asked in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                terms = split_terms(text.as_py())
                length, found = len(terms), Counter(filter(queries.weights.__contains__, terms))
                scores = ((q, queries.score(q, found, length, scoring)) for q in asked)
                out += [(q, queries.ids[q], owner, score) for q, score in scores if score > 0]
            columns = zip(*out) if out else [()] * 4
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["query", "item_id", "doc_id", "score"])

    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    picked_texts = texts.join(picked, "doc_id").select("doc_id", "text", "asked")
    return picked_texts.mapInArrow(rescore, "query long, item_id long, doc_id long, score long")


def _search_batch(documents: DataFrame, index: DataFrame, asked: list, scoring: Scoring, k: int) -> DataFrame:
    """``query, item_id, doc_id, score`` of all documents that can be among the ``k`` best, for a bounded number of queries."""
    spark = documents.sparkSession
    terms = [Counter(split_terms(row.text.encode("utf-8", "replace"))) for row in asked]
    wanted = spark.createDataFrame([(bytearray(t),) for t in set().union(*terms)], "term binary")
    entry = F.explode(F.arrays_zip("terms", "held_by")).alias("entry")
    held = index.select(entry).select(F.col("entry.terms").alias("term"), "entry.held_by")
    counted = held.join(F.broadcast(wanted), "term").groupBy("term").agg(F.sum("held_by").alias("held_by"))
    weights = {bytes(row.term): scoring.weight(row.held_by) for row in counted.collect()}
    queries = Queries([row.item_id for row in asked], terms, weights)

    asking = F.collect_list("query").alias("asked")
    first = most_promising(index, queries, scoring, k).distinct().groupBy("doc_id").agg(asking)
    known = exact_scores(documents, F.broadcast(first), queries, scoring)
    kth = F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(k - 1)).alias("kth")
    least = np.ones(len(asked))
    for row in known.groupBy("query").agg(kth).where("kth is not null").collect():
        least[row["query"]] = row.kth
    picked = stored(not_excluded(index, queries, scoring, least).distinct().groupBy("doc_id").agg(asking))
    return exact_scores(documents, picked, queries, scoring)


def search(documents: DataFrame, items: DataFrame, k: int = 20, index: DataFrame | None = None) -> DataFrame:
    """The ``k`` documents with the highest scores for every item's text.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text`` (ids are
    BIGINT); other columns are not looked at. ``index`` is what ``build_index`` made of the
    same documents; it is built if not given. Returns ``item_id, rank, doc_id, score`` for
    scores above 0, ranks from 1, ties to the smaller id.

    A term that few documents hold weighs more, repeats within a document count less and
    less, and long documents need more of them (see ``Scoring``). Documents without an id
    or without terms take no part; rows with equal document ids are each ranked on their
    own. Items without an id, a text or a known term find nothing; equal rows of ``items``
    are one item, and different texts of one id are searched for together. Empty tables
    give an empty result.

    The documents with the highest bounds are scored first. Their scores exclude all
    documents with lower bounds, and every other document is scored from its whole text.
    Items are taken in batches of bounded size, which are sent to all tasks.
    """
    spark = documents.sparkSession
    index = index or stored(build_index(documents))
    totals = index.agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    texts = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    asked = stored(texts.groupBy("item_id").agg(F.concat_ws("\n", F.sort_array(F.collect_list("text"))).alias("text")))
    number, size = asked.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    found = []
    if totals[0] and number:
        scoring, batches = Scoring(*totals), max(-(-number // BATCH_ITEMS), -(-size // BATCH_BYTES))
        for batch in range(batches):
            own = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(batches)) == batch).orderBy("item_id").collect()
            if any(split_terms(row.text.encode("utf-8", "replace")) for row in own):
                found.append(_search_batch(documents, index, own, scoring, k))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
