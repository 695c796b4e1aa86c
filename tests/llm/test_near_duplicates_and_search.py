"""SimHash groups, embedding groups, graph components and top-k search against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ledgerloom.llm import simhash, tiles, topk
from ledgerloom.llm.frames import connected_components


def groups(ids, linked) -> dict[int, int]:
    """Smallest reachable id, by repeated passes over all pairs."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_fingerprint_of_few_words():
    for text, shingles in (("A b\tC", ["a b c"]), ("x y", ["x y"]), ("É a b c", ["É a b", "a b c"])):
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % 2**64 == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_close_fingerprints_always_share_a_key(spark):
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(300):
        a = int(rng.integers(0, 2**64, dtype=np.uint64))
        b = a ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64)))
        rows.append(tuple(int(np.uint64(x).astype(np.int64)) for x in (a, b)))
    df = spark.createDataFrame(rows, "a long, b long")
    from pyspark.sql import functions as F

    shared = F.arrays_overlap(simhash.pivot_keys(F.col("a")), simhash.pivot_keys(F.col("b")))
    assert df.where(~shared).count() == 0


def test_near_duplicate_documents(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 8)  # several tiles for a small group
    base = [f"w{k}" for k in range(400)]
    rows = [(k, " ".join(base[:k] + ["other"] + base[k + 1 :])) for k in range(60)]
    rows += [(100, None), (101, " "), (102, "alone"), (103, "ALONE"), (104, "long " * 50_000), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS fp", "2 AS component_id")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.fingerprint(t) % 2**64 for i, t in rows if i is not None}
    want = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in got.items()} == want and len(set(want.values())) < 50
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(0, 50)] + [(200, k) for k in range(100, 140)] + [(7, 7), (None, 3), (100, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 51)} | {k: 100 for k in [*range(101, 140), 200]}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_tiles_are_read_whole_wherever_batches_end():
    """A batch may hold the end of one tile and the beginning of the next, and no tile between."""
    rows = [(0, 0, 0)] * 5 + [(0, 0, 1)] * 4 + [(7, 0, 0)] * 3
    for size in range(1, len(rows) + 1):
        batches = [
            pa.record_batch(
                [*(pa.array(c) for c in zip(*part)), pa.array([[k, -k] for k in range(at, at + len(part))])],
                [*tiles.TILE, "vector"],
            )
            for at in range(0, len(rows), size)
            for part in [rows[at : at + size]]
        ]
        assert [g["vector"][:, 0].tolist() for g in tiles._groups(iter(batches))] == [[0, 1, 2, 3, 4], [5, 6, 7, 8], [9, 10, 11]]


@pytest.mark.parametrize("count", [0, 3, 400])
def test_top_k(spark, monkeypatch, count):
    monkeypatch.setattr(topk, "ROW_BLOCK", 90)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(4)
    rows = [(k, rng.integers(-3, 4, 8).tolist()) for k in range(count)] + [(1000, None), (None, [1] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").selectExpr("*", "0 AS rank", "'x' AS score")
    got = sorted(tuple(r) for r in topk.top_k(df.where("vec_id % 20 = 0"), df, 10).collect())
    want = []
    for q, v in rows[:count:20]:
        scores = sorted((-int(np.dot(v, w)), i) for i, w in rows[:count] if i != q)[:10]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert got == want


def test_top_k_with_repeated_ids(spark):
    """Every row is a candidate of its own, and a query's id has a result for each different vector."""
    rng = np.random.default_rng(6)
    rows = [(k % 40, rng.integers(-9, 10, 4).tolist()) for k in range(60)]
    rows += rows[:10]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in topk.top_k(df.where("vec_id < 5"), df, 10).collect())
    want = []
    for q, v in {(i, tuple(v)) for i, v in rows if i < 5}:
        scores = sorted((-int(np.dot(v, w)), i) for i, w in rows if i != q)[:10]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert got == sorted(want)


def test_bounds_keep_every_row_that_can_be_among_the_best():
    rng = np.random.default_rng(8)
    for spread in (0.0, 1.0, 3.0):
        centres = rng.normal(size=(8, 48)) * spread
        rows = np.floor(1024 * (centres[rng.integers(0, 8, 900)] + rng.normal(size=(900, 48)))).astype(np.int64)
        barred = np.eye(900, dtype=bool)[:30]
        for at, (chosen, scores) in enumerate(topk.best_rows(rows[:30], rows, barred, 10)):
            every = rows @ rows[at]
            every[at] = np.iinfo(np.int64).min
            assert (every[chosen] == scores).all()
            assert set(np.flatnonzero(every >= np.sort(every)[-10])) <= set(chosen)


def test_roots():
    assert tiles.roots(6, np.array([4, 2]), np.array([2, 1])).tolist() == [0, 1, 1, 3, 1, 5]
