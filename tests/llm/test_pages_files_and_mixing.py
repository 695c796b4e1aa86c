"""Page text, archives, licences and mixing on rows made up for these tests."""

from __future__ import annotations

import gzip
import math
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import archives, licenses, mixing
from ledgerloom.llm.frames import scratch_folder
from ledgerloom.llm.webtext import main_text

STORY = "This is the first long paragraph of the story that was written for this test, and it has many words in it."


def test_main_text_of_an_article():
    page = f"""<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy the best of it and be happy.</div>
    <article><h1>A &amp; B</h1><p><b>{STORY}<br><p>So it is.</p><div id="comments"><p>{STORY}</p></div>
    <p>The\n end&nbsp;.</p></article><aside>{STORY}</aside><form><p>{STORY}</p></form><footer>&copy; x</footer>"""
    assert main_text(page) == f"A & B\n{STORY}\nSo it is.\nThe end ."


def test_main_text_without_an_article():
    assert main_text(f"<div class='cookie-notice'>Yes?</div><p>{STORY}</p><p>Short.</p>") == f"{STORY}\nShort."
    assert main_text(None) == main_text("") == main_text("<p> </p>") == ""
    assert main_text("just text") == "just text"
    assert len(main_text(f"<article>{'<p>word</p>' * 20_000}</article>")) == 5 * 20_000 - 1


def test_a_link_does_not_drop_an_article_without_known_words():
    story = "Это первый длинный абзац рассказа, который был написан для этой проверки, и в нём много слов."
    assert main_text(f"<article><p>{story}</p><p><a href='/'>Читать далее</a></p><p>Конец.</p></article>") == f"{story}\nКонец."
    assert main_text("<article><p>It rained.</p><p><a href='/'>Read more</a></p></article>") == "It rained."


@pytest.mark.parametrize(
    "start, end",
    [
        ('<div class="content has-sidebar">', "</div>"),
        ('<div id="page" class="no-sidebar">', "</div>"),
        ('<article class="post comments-open">', "</article>"),
        ('<form id="all">', "</form>"),
        ('<form id="all"><article>', "</article></form>"),
        ('<div class="sidebar"><main>', "</main></div>"),
    ],
)
def test_elements_around_the_text_are_no_asides(start, end):
    beside = f'<div class="sidebar-left"><p>{STORY}</p></div><div id="comments"><article><p>{STORY * 3}</p></article></div>'
    assert main_text(f"{start}<nav>Home</nav><p>{STORY * 2}</p><p>So it is.</p>{end}{beside}") == f"{STORY * 2}\nSo it is."


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<html><head><title>T</title><body><p>{STORY}", STORY),
        (f"<head><meta charset='utf-8'><title>T</title><p>{STORY}", STORY),
        (f"<head><title>T</title>{STORY}", STORY),
        (f"<div><p class='ad'>Buy it.<p>{STORY}<p>End.</div>", f"{STORY}\nEnd."),
        (f"<ul><li class='share'>Share<ul><li>here</ul><li>{STORY}<li>End.</ul>", f"{STORY}\nEnd."),
        (f"<dl><dt class='ad'>Buy<dd>{STORY}</dl>", STORY),
        (f"<table><tr class='ad'><td>Buy<tr><td class='ad'>it<td>{STORY}</table>", STORY),
        (f"<p class='ad'>Buy<table><tr><td>{STORY}</table>", STORY),
    ],
)
def test_end_tags_may_be_left_out(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<article><h1><a href='/a'>Headline</a></h1><p>{STORY}</p></article>", f"Headline\n{STORY}"),
        (f"<article><header><h1>Headline</h1></header><p>{STORY}</p></article>", f"Headline\n{STORY}"),
        (f"<a name='top'><p>{STORY}</p>", STORY),
        (f"<article><a name='x'><p>{STORY}</p></a></article>", STORY),
        (f"<a href='#main'>Skip<div><p>{STORY}</p></div>", STORY),
        (f"<article><p>{STORY}</p><p>Short one.</p><p>Short two.</p><p><a href='/m'>See the map</a></p><p>Short three.</p></article>", f"{STORY}\nShort one.\nShort two.\nShort three."),
        (f"<article><p>{STORY}</p><p style='color: red; display : none'>{STORY}</p></article>", STORY),
        (f"<div><p>{STORY}</p><p>Short.</p><p><a href='/1'>One</a></p><p>More</p><p><a href='/2'>Two</a></p></div>", f"{STORY}\nShort."),
    ],
)
def test_nothing_of_the_article_is_lost(page, text):
    assert main_text(f"<html><body>{page}</body></html>") == text


def test_a_story_outside_the_articles_stays():
    cards = "<article><h2>More</h2></article>" * 2
    assert main_text(f"{cards}<div><p>{STORY}</p><p>End.</p></div>{cards}") == f"More\nMore\n{STORY}\nEnd.\nMore\nMore"
    story = "Это первый длинный абзац рассказа, который был написан для этой проверки, и в нём много слов."
    assert main_text(f"<div><p>{story}</p></div><article><p>Ещё.</p></article>") == f"{story}\nЕщё."
    assert main_text(f"<p>Log in</p><article><p>{STORY}</p></article><p>Top</p>") == STORY


def arc(version: str, documents: list[tuple[str, bytes]]) -> bytes:
    """A made-up ARC archive."""
    about = f"{version} 0 test\nfields\n".encode()
    out = b"filedesc://t.arc 0.0.0.0 2008 text/plain %d\n%s\n" % (len(about), about)
    for url, block in documents:
        extra = "" if version == "1" else " 200 - - 0 t.arc"
        out += f"{url} 192.0.2.1 20080102030405 text/html{extra} {len(block)}\n".encode() + block + b"\n"
    return out


def test_arc_to_warc_and_back(spark):
    head = lambda n: b"HTTP/1.1 200 OK\r\nX-Key: %d\r\n\r\n" % n
    tricky = b"a\r\n\r\nWARC/1.0\r\n\r\n\xff\x00\n"  # not UTF-8, and looks like a record's end and start
    first = arc("1", [("http://a/ b", head(1) + tricky), ("http://b/", head(2)), ("dns:c", b"no http")])
    second = gzip.compress(arc("2", [("http://c/", head(3) + tricky), ("http://d/", head(4)), ("http://e/", head(5) + b"x")]))
    folder = scratch_folder(spark)
    table = spark.createDataFrame([(first, 1), (second, 2), (None, 3)], "content binary, url int")
    archives.convert_arc(table, folder, "X-Key", file_bytes=500)
    rows = archives.read_warc(spark, folder, "X-Key").collect()
    got = {(r.key, r.url): (r.record_type, r.payload_bytes, r.payload_digest, r.refers_to) for r in rows}
    digest = archives.payload_digest
    assert got == {
        (1, "http://a/ b"): ("revisit", len(tricky), digest(tricky), 3),
        (2, "http://b/"): ("revisit", 0, digest(b""), 4),
        (None, "dns:c"): ("resource", 7, digest(b"no http"), None),
        (3, "http://c/"): ("response", len(tricky), digest(tricky), None),
        (4, "http://d/"): ("response", 0, digest(b""), None),
        (5, "http://e/"): ("response", 1, digest(b"x"), None),
    }


def test_archives_with_repeated_and_missing_numbers(spark):
    """Against a plain version of the rule: one row for each document, whatever repeats."""
    rng = random.Random(3)
    big = 2**53 + 1
    payloads = [b"", b"same", b"x" * 3000, "é中".encode()]
    pages = [(rng.choice([None, 1, 2, 3, big]), rng.choice(payloads)) for _ in range(60)]
    head = lambda n: b"HTTP/1.1 200 OK\r\n%s\r\n" % (b"" if n is None else b"X-Key: %d\r\n" % n)
    content = [(arc("1", [("http://a/", head(n) + p) for n, p in pages[k : k + 20]]),) for k in range(0, 60, 20)]
    folder = scratch_folder(spark)
    archives.convert_arc(spark.createDataFrame(content, "content binary"), folder, "X-Key", file_bytes=4000)
    found = archives.read_warc(spark, folder, "X-Key")
    assert spark.read.format("binaryFile").load(folder).count() > 5
    largest = {p: max(n for n, q in pages if q == p and n is not None) for p in payloads}
    want = Counter()
    for n, p in pages:
        whole = n in (None, largest[p])
        want[n, len(p), archives.payload_digest(p), "response" if whole else "revisit", None if whole else largest[p]] += 1
    got = found.select("key", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert Counter(map(tuple, got)) == want


def test_no_archives(spark):
    folder = scratch_folder(spark)
    archives.convert_arc(spark.createDataFrame([], "content binary"), folder, "X-Key")
    assert archives.read_warc(spark, folder, "X-Key").count() == 0


def test_broken_arc_fails():
    with pytest.raises(ValueError):
        list(archives.arc_records(b"http://a/ only three\n"))
    with pytest.raises(ValueError):
        list(archives.arc_records(arc("7", [])))


def test_licenses_are_found_and_passed_on(spark):
    rows = [
        ("a/LICENSE", "Some words\nReleased under the MIT License.\nmore"),
        ("a/b/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        ("a/x.py", "code"),
        ("a/b/c/d/y.py", None),
        ("a/b/z.py", "# Licensed under the Apache License, Version 2.0."),
        ("a/bc/q.py", ""),
        ("other/w.py", "the license of the version"),
        ("top.py", "x"),
        ("top.py", "x"),
        (None, "Released under the MIT License."),
    ]
    files = spark.createDataFrame(rows, "path string, text string").selectExpr("*", "1 AS license", "2 AS folder")
    got = sorted(((r.path or "", r.license, r.license_path) for r in licenses.scan_licenses(files).collect()), key=str)
    assert got == sorted(
        [
            ("a/LICENSE", "MIT", "a/LICENSE"),
            ("a/b/COPYING.txt", "GPL-3.0", "a/b/COPYING.txt"),
            ("a/x.py", "MIT", "a/LICENSE"),
            ("a/b/c/d/y.py", "GPL-3.0", "a/b/COPYING.txt"),
            ("a/b/z.py", "Apache-2.0", "a/b/z.py"),
            ("a/bc/q.py", "MIT", "a/LICENSE"),
            ("other/w.py", None, None),
            ("top.py", None, None),
            ("top.py", None, None),
            ("", None, None),
        ],
        key=str,
    )
    assert licenses.scan_licenses(files.limit(0)).count() == 0


def test_every_notice_is_recognised(spark):
    files = spark.createDataFrame([(f"f{k}", x.text) for k, x in enumerate(licenses.NOTICES)], "path string, text string")
    got = {r.path: r.license for r in licenses.own_licenses(files).collect()}
    assert got == {f"f{k}": x.license for k, x in enumerate(licenses.NOTICES)}


SHORT_FORMS = {
    "Released under the License.": None,
    "Released under license.": None,
    "MIT License": "MIT",
    "Licensed under the MIT license": "MIT",
    "SPDX-License-Identifier: MIT": "MIT",
    "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
    "Distributed under the terms of the GNU General Public License v2": "GPL-2.0",
    "This module is released under GPLv3.": "GPL-3.0",
    "The license of the lab at MIT was renewed in spring after a long debate.": None,
    "Das Programm kommt mit einer license.": None,
}


def test_short_forms(spark):
    files = spark.createDataFrame([(line, f"first\n{line}\nlast") for line in SHORT_FORMS], "path string, text string")
    found = {r.path: r.license for r in licenses.own_licenses(files).collect()}
    assert {line: found.get(line) for line in SHORT_FORMS} == SHORT_FORMS


def cosines(passage: str) -> dict[str, float]:
    """Cosine of a line with each licence's nearest notice, by dictionaries."""
    counts = [Counter(licenses.notice_words(x.text)) for x in licenses.NOTICES]
    seen = Counter(word for own in counts for word in own)
    weigh = lambda own: {w: n * (math.log((1 + len(counts)) / (1 + seen[w])) + 1) for w, n in own.items()}
    line, best = weigh(Counter(licenses.notice_words(passage))), {}
    for notice, own in zip(licenses.NOTICES, map(weigh, counts)):
        if set(notice.needs.split()) <= set(line):
            dot = sum(line.get(w, 0) * v for w, v in own.items())
            score = dot / math.hypot(*line.values()) / math.hypot(*own.values())
            best[notice.license] = max(score, best.get(notice.license, 0))
    return best


def test_scores_equal_cosines_computed_one_by_one(spark):
    rng = random.Random(3)
    rows = []
    for k in range(200):
        words = rng.choice(licenses.NOTICES).text.split()
        words = [w for w in words if rng.random() > 0.15] + rng.choices(["river", "software", "license", "2"], k=rng.randrange(4))
        rows.append((f"f{k}", " ".join(words)))
    got = {r.path: r for r in licenses.own_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    for path, line in rows:
        best = max(cosines(line).values(), default=0) if re.search(licenses.TELLING, line) else 0
        # A part of the line may be more similar than the whole.
        if best >= licenses.LEAST_COSINE:
            assert got[path].score >= best - 1e-8
    assert sum(abs(r.score - max(cosines(dict(rows)[p]).values(), default=0)) < 1e-8 for p, r in got.items()) > 100


def test_wrapped_headers_and_whole_licenses(spark):
    whole = {x.license: x.text for x in licenses.full_texts()}
    wrap = lambda text, width: "\n".join(" * " + line for line in textwrap.wrap(text, width))
    notices = [(x.license, x.text) for x in licenses.NOTICES if not x.whole_line and not x.text.startswith("Redistribution")]
    rows = [(f"src/{k}-{width}.c", f"/* Copyright 2020 A. Person\n{wrap(text, width)}\n */\nint main;", name) for k, (name, text) in enumerate(notices) for width in (30, 70)]
    rows += [(f"{name}/COPYING", text, name) for name, text in whole.items()]
    rows += [(f"src/{name}.c", f"/*\n{wrap(whole[name], 70)}\n*/\nint main;", name) for name in ("BSD-2-Clause", "BSD-3-Clause")]
    found = licenses.own_licenses(spark.createDataFrame(rows, "path string, text string, license string").drop("license")).collect()
    assert {r.path: r.license for r in found} == {path: name for path, _, name in rows}


def test_an_unknown_license_is_not_replaced_by_one_from_above(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("a/LICENSE", "All rights reserved."), ("a/b/x.c", ""), ("c/NOTICE", "By us."), ("c/x.c", ""), ("d/license.py", "x = 1"), ("d/x.c", "")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: (r.license, r.license_path) for r in found if r.path.endswith("x.c")} == {
        "a/b/x.c": (None, None),
        "c/x.c": ("MIT", "LICENSE"),
        "d/x.c": ("MIT", "LICENSE"),
    }


def shared_out(sizes: list[int], weights: list[int], most: int) -> list[float]:
    """Targets by resharing the excess until none is above its limit."""
    target, capped = [0.0] * len(sizes), set()
    while True:
        left = sum(sizes) - sum(most * sizes[k] for k in capped)
        free = sum(w for k, w in enumerate(weights) if k not in capped)
        target = [most * s if k in capped else left * w / free for k, (s, w) in enumerate(zip(sizes, weights))]
        above = {k for k, t in enumerate(target) if t > most * sizes[k]}
        if not above:
            return target
        capped |= above


def test_source_targets(spark):
    sizes = [500, 3, 40, 0, 77, 5, 900]
    names = ["B", "a", "b", "c", "é", "\U0001f642", None]
    table = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    want = shared_out(sizes, [1, 2, 3, 1, 2, 3, 1], 3)
    assert [got[n] for n in names] == pytest.approx(want)


def test_mix(spark):
    rows = [(k, ["x", "y", None][k % 3], "word " * (k % 50)) for k in range(3000)] + [(5000, "z", None), (5001, "y", "w " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "7 AS size", "8 AS plan")
    sizes = mixing.mixed_sizes(docs).collect()
    assert sizes and sorted(sizes) == sorted(mixing.mixed_sizes(docs.repartition(3)).collect())
    for source in ("x", "y", None, "z"):
        own = [r for r in sizes if r.source == source]
        taken = sum(r["size"] * r["copies"] for r in own)
        assert taken == pytest.approx(own[0].target, rel=0.02) and all(0 <= r["copies"] <= 3 for r in own)
    out = mixing.mixed(docs)
    assert out.columns == docs.columns
    copies = {r.doc_id: r["count"] for r in out.groupBy("doc_id").agg(F.count("*").alias("count")).collect()}
    assert copies == {r.doc_id: r["copies"] for r in sizes if r["copies"]}
    assert mixing.mixed(docs.limit(0)).count() == 0 and mixing.mixed_sizes(docs.limit(0)).count() == 0
