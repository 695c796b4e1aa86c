"""Shared lines, ranked search and hard negatives against brute force, on rows made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import lexical, lines, negatives

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def without_shared_lines(rows, least_documents=2):
    """Every row's kept lines, by looking each line up in all documents."""
    owners = {}
    for i, text in rows:
        for line in (text or "").split("\n") if i is not None else []:
            owners.setdefault(line.strip(WHITE).translate(LOWER), set()).add(i)
    out = []
    for i, text in rows:
        all_lines = (text or "").split("\n")
        gone = lambda key: i is not None and len(key) >= 10 and len(owners[key]) >= least_documents and min(owners[key]) != i
        kept = [line for line in all_lines if not gone(line.strip(WHITE).translate(LOWER))]
        out.append((i, "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("frequent, least_documents", [(10_000, 2), (10, 2), (10, 3)])
def test_shared_lines(spark, monkeypatch, frequent, least_documents):
    monkeypatch.setattr(lines, "FREQUENT_LINES", frequent)
    rng = np.random.default_rng(0)
    rows = [(k, "\n".join(f"line number {n}" for n in rng.integers(0, 40, 6)) + "\nCookies and Terms ") for k in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "short\nÉÉÉÉÉÉÉÉÉ\nÉÉÉÉÉÉÉÉÉÉ"), (104, "short\nÉÉÉÉÉÉÉÉÉ\n éééééééééé\nÉÉÉÉÉÉÉÉÉÉ\t")]
    rows += [(105, "twice loaded row\ncookies and terms"), (105, "twice loaded row\ncookies and terms"), (None, "cookies and terms"), (106, None)]
    rows += [(107, "one very long line " * 20_000), (108, "\n".join(f"line number {n}" for n in range(30_000)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS line", "2 AS lost", "'x' AS n_lines")
    got = lines.drop_shared_lines(docs, least_documents)
    assert sorted((tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_dropped").collect()), key=repr) == without_shared_lines(rows, least_documents)
    assert lines.drop_shared_lines(docs.limit(0)).count() == 0


def search(rows, items, k):
    """Scores of all documents for all items."""
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
    docs = [(i, found) for i, text in rows if i is not None and (found := terms(text))]
    total, size = len(docs), sum(found.total() for _, found in docs)
    out = []
    for item, text in items:
        scores = []
        for i, found in docs:
            m, score = 75 + 25 * found.total() * total // size, 0
            for term, n in terms(text).items():
                if term in found:
                    weight = math.floor(1000 * math.log((2 * total + 2) / (2 * sum(term in f for _, f in docs) + 1)))
                    score += n * weight * (1_000_000_000 * found[term] // (1000 * found[term] + 12 * m))
            scores += [(-score, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("batch_items, term_block", [(4096, 4096), (3, 7)])
def test_search(spark, monkeypatch, batch_items, term_block):
    monkeypatch.setattr(lexical, "BATCH_ITEMS", batch_items)
    monkeypatch.setattr(lexical, "TERM_BLOCK", term_block)
    monkeypatch.setattr(lexical, "BLOCK_DOCUMENTS", 16)
    rng = np.random.default_rng(1)
    text = lambda size: " ".join(f"w{n}" for n in rng.zipf(1.4, size) % 500)
    rows = [(k, text(rng.integers(1, 60))) for k in range(150)] + [(200 + k, "same Words, here_twice") for k in range(9)]
    rows += [(300, None), (301, ""), (302, "?!"), (303, "Été été ÉTÉ w1"), (304, "w1 " * 50_000), (None, "w1 w2"), (7, "w3 w9 w27")]
    items = [(k, text(8)) for k in range(6)] + [(10, "same words été"), (11, None), (12, ""), (13, "nowhere"), (14, "w1 w1 w1 w2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS asked", "2 AS score")
    asked = spark.createDataFrame([*items, items[0], (None, "w1")], "item_id long, text string").selectExpr("*", "3 AS doc_id")
    got = sorted(tuple(r) for r in lexical.search(docs, asked, 5).collect())
    assert got == search(rows, items, 5) and len(got) > 30
    for some, others in ((docs.limit(0), asked), (docs, asked.limit(0))):
        assert lexical.search(some, others).count() == 0


def test_most_pairs_are_excluded_without_their_text():
    rng = np.random.default_rng(2)
    texts = [Counter(f"w{n}".encode() for n in rng.zipf(1.3, 200) % 5000) for _ in range(64)]
    hashes = [np.array([hash(t) % 2**32 for t in own], np.uint64) for own in texts]
    table = lexical.signature(hashes, [np.array(list(own.values())) for own in texts], 12 * 300)
    for level, least in enumerate(lexical.LEVELS):
        every = np.unique(np.concatenate(hashes))
        held = np.unpackbits(np.bitwise_and.reduce(table[lexical.table_rows(every, level, len(table))], axis=1), axis=1)
        true = np.array([[t in {h for h, n in zip(own, texts[k].values()) if n >= least} for k, own in enumerate(hashes)] for t in every])
        assert (held[true] == 1).all() and held[~true].mean() < 0.02


def mined(rows, anchors, k=5):
    """Hard negatives from all inner products."""
    fit = list(dict.fromkeys((i, label, tuple(v)) for i, label, v in rows if None not in (i, label, v) and len(v)))
    out = []
    for a, label, vector in fit:
        if a in anchors:
            scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in fit if i != a and len(v) == len(vector))
            for score, positive, _ in [s for s in scored if s[2] == label][:k]:
                near = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:k]
                out += [(a, positive, rank, n, -score, -s) for rank, (s, n, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("batch, block, width", [(4096, 512, 8), (3, 16, 8), (4096, 50, 70)])
def test_hard_negatives(spark, monkeypatch, batch, block, width):
    monkeypatch.setattr(negatives, "ANCHOR_BATCH", batch)
    monkeypatch.setattr(negatives, "ROW_BLOCK", block)
    rng = np.random.default_rng(3)
    rows = [(k, int(rng.integers(3)), rng.integers(-6, 9, width).tolist()) for k in range(300)]
    rows += [(400, None, [1] * width), (401, 1, None), (402, 1, []), (None, 1, [1] * width), (403, 1, [3, 4]), (404, 2, [3, 4]), (405, 1, [4, 3])]
    rows += [(k, 2, [0] * width) for k in (406, 407)] + [rows[5], rows[20]]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").selectExpr("*", "1 AS score", "2 AS codes")
    asked = table.where("vec_id % 20 = 0 OR vec_id IN (403, 406)")
    got = sorted(tuple(r) for r in negatives.hard_negatives(table, asked).collect())
    assert got == mined(rows, {*range(0, 300, 20), 400, 403, 406}) and len(got) > 100
    assert negatives.hard_negatives(table.limit(0), asked).count() == negatives.hard_negatives(table, asked.limit(0)).count() == 0


def test_intervals_hold_every_inner_product():
    rng = np.random.default_rng(4)
    rows, asked = rng.integers(-200, 200, (500, 70)), rng.integers(-200, 200, (40, 70))
    low, high = negatives.Anchors(asked).interval(*negatives.encode(rows.astype(float)))
    true = rows @ asked.T
    assert (low <= true).all() and (true <= high).all() and (high - low).mean() < 3 * true.std()
