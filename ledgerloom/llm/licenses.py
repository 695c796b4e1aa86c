"""Licences of files: their own by similarity to known notices, or that of the nearest folder."""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import stored
from ledgerloom.llm.webtext import STOP_WORDS

#: How the licences are called in a sentence, and the words that tell each from all others.
SPOKEN = (
    ("MIT", "MIT License", "mit"),
    ("Apache-2.0", "Apache License, Version 2.0", "apache"),
    ("GPL-3.0", "GNU General Public License, version 3", "general 3"),
    ("GPL-3.0", "GPL version 3", "gpl 3"),
    ("GPL-2.0", "GNU General Public License, version 2", "general 2"),
    ("GPL-2.0", "GPL version 2", "gpl 2"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3", "lesser 3"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1", "lesser 2"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3", "affero 3"),
    ("BSD-3-Clause", "BSD 3-Clause License", "bsd 3"),
    ("BSD-2-Clause", "BSD 2-Clause License", "bsd 2"),
    ("MPL-2.0", "Mozilla Public License, version 2.0", "mozilla"),
    ("ISC", "ISC License", "isc"),
    ("CC-BY-4.0", "CC BY 4.0", "cc by 4"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0", "cc sa 4"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0", "cc nc 4"),
    ("CC0-1.0", "CC0 1.0", "cc0"),
)
#: Notices by which licences are recognised, as their publishers word them.
HEADERS = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright under CC0 1.0."),
)
LEAST_COSINE = 0.7
#: For whole licences, which share much of their wording.
LEAST_FULL_COSINE = 0.9
LICENSE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying|notice)[^/]*$"
#: Files that state the licence of their folder even if it isn't known: no notices of authors, no program code.
STATES_LICENSE = r"(?i)(^|/)(un)?(licen[cs]e|copying)(?![^/]*\.(c|cc|cpp|cs|css|go|h|hpp|html|java|js|json|jsx|kt|php|pl|py|rb|rs|scala|sh|swift|tsx?|xml|ya?ml)$)[^/]*$"
#: BSD licences begin alike, so where one stands in a file it is compared as a whole.
BSD_TEXT = r"(?is)redistribution and use in source.{0,3000}?such\W+damage"
#: No passage without one of these is about a licence.
TELLING = r"(?i)licen[cs]e|permission|redistribution|copyright|gpl|(?<![a-z])cc(0|[ -]by)"
#: Rewritten before words are compared: ways to say the same.
SAME = (
    ("(?<![a-z0-9])v[. ]{0,2}(?=[0-9])|(?<=gpl)v(?=[0-9])", " version "),
    ("(?:available|distributed|licen[cs]ed|published|released)[^a-z0-9]+under(?:[^a-z0-9]+the[^a-z0-9]+terms[^a-z0-9]+of)?(?![a-z0-9])", "licensed under"),
    ("licence", "license"),
)
NO_WORD = "[^a-z0-9]+"
#: Words that tell no licence from another. "MIT" and "BY" are function words elsewhere.
FUNCTION_WORDS = sorted(STOP_WORDS - {"mit", "by"})


class Notice(NamedTuple):
    """A wording that stands for a licence."""

    license: str
    text: str
    needs: str = ""  # words without which a passage means another licence or none
    whole_line: bool = False  # counts only where it fills a line


NOTICES = (
    *(Notice(*header) for header in HEADERS),
    *(Notice(name, f"Licensed under the {spoken}.", needs) for name, spoken, needs in SPOKEN),
    *(Notice(name, spoken, needs, True) for name, spoken, needs in SPOKEN),
    *(
        Notice(name, f"SPDX-License-Identifier: {name}", " ".join(["spdx", *re.split("[^a-z0-9]+", name.lower())]), True)
        for name in sorted({name for name, *_ in SPOKEN})
    ),
)


def full_texts() -> tuple[Notice, ...]:
    """Whole licences by name."""
    files = [f for f in resources.files("ledgerloom.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files}
    # But for one section it is the GPL under another name.
    texts["AGPL-3.0"] = re.sub(r"(?i)GNU General Public", "GNU Affero General Public", texts["GPL-3.0"])
    return tuple(Notice(*x) for x in sorted(texts.items()))


def terms(text: Column) -> Column:
    """Words of a passage without function words."""
    text = F.lower(text)
    for pattern, same in SAME:
        text = F.regexp_replace(text, pattern, same)
    return F.filter(F.split(text, NO_WORD), lambda word: ~word.isin("", *FUNCTION_WORDS))


def notice_words(text: str) -> list[str]:
    """``terms`` of a notice, for building expressions."""
    text = text.lower()
    for pattern, same in SAME:
        text = re.sub(pattern, same, text)
    return [word for word in re.split(NO_WORD, text) if word and word not in FUNCTION_WORDS]


def least_shared(notices: tuple[Notice, ...], least: float) -> list[int]:
    """How many different words of each notice a passage must hold to have a cosine of ``least``.

    What a notice shares with a passage bounds their cosine, so its heaviest words are
    counted until they reach it.
    """
    counts = [Counter(notice_words(x.text)) for x in notices]
    seen = Counter(word for own in counts for word in own)
    found = []
    for own in counts:
        squares = sorted(((n * (math.log((1 + len(counts)) / (1 + seen[w])) + 1)) ** 2 for w, n in own.items()), reverse=True)
        enough, total = 0.999 * least**2 * sum(squares), 0.0
        for k, square in enumerate(squares, 1):
            total += square
            if total >= enough:
                break
        found.append(k)
    return found


def candidates(passages: Column, notices: tuple[Notice, ...], least: float, by_length: bool = False) -> Column:
    """The notices that each passage may be similar enough to, with the passage's words.

    ``by_length`` takes as many words as the notice has, and leaves out those for whole lines.
    """
    shared = least_shared(notices, least)

    def fitting(words: Column) -> Column:
        found = []
        for n, notice in enumerate(notices):
            own = notice_words(notice.text)
            if by_length and notice.whole_line:
                continue
            part = F.slice(words, 1, len(own)) if by_length else words
            fits = F.size(F.array_intersect(part, F.split(F.lit(" ".join(sorted(set(own)))), " "))) >= shared[n]
            for word in notice.needs.split():
                fits = F.array_contains(part, word) & fits
            found.append(F.when(fits, F.struct(F.lit(n).alias("n"), part.alias("words"))))
        return F.array_compact(F.array(*found))

    # Words are taken first, or each notice would take them anew.
    return F.flatten(F.transform(F.transform(passages, terms), fitting))


def starts(text: Column) -> Column:
    """The words that follow each start of a line or sentence, as many as the longest notice has."""
    longest = max(len(re.findall("[a-z0-9]+", x.text.lower())) for x in NOTICES)
    # The look-ahead takes the words without moving on, so that passages may overlap.
    following = rf"(?m)(?:^|(?<=[.:;])\s)(?=((?:[^A-Za-z0-9]{{0,200}}+[A-Za-z0-9]++){{1,{longest}}}+))"
    return F.array_distinct(F.regexp_extract_all(text, F.lit(following), F.lit(1)))


def notice_terms(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """TF-IDF weights of the notices' words, each notice of length one: ``term, idf, notices``."""
    known = F.array(*(F.struct(F.lit(k).alias("n"), F.lit(name).alias("license"), F.lit(text).alias("text")) for k, (name, text, *_) in enumerate(notices)))
    counted = (
        spark.range(1)
        .select(F.inline(known))
        .select("n", "license", F.explode(terms(F.col("text"))).alias("term"))
        .groupBy("n", "license", "term")
        .count()
    )
    idf = F.log(F.lit(1.0 + len(notices)) / (1 + F.count("*"))) + 1
    weighted = counted.join(counted.groupBy("term").agg(idf.alias("idf")), "term").withColumn("weight", F.col("count") * F.col("idf"))
    lengths = weighted.groupBy("n").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return (
        weighted.join(lengths, "n")
        .groupBy("term", "idf")
        .agg(F.collect_list(F.struct("n", "license", (F.col("weight") / F.col("length")).alias("weight"))).alias("notices"))
    )


def similar(passages: DataFrame, notices: tuple[Notice, ...], least: float) -> DataFrame:
    """Best notice of each path, with score and licence: ``path, best``.

    ``passages`` has ``path, line, n, words``: a passage's number, and the notice that it is compared with.
    """
    passage = ["path", "line", "n"]
    words = passages.select(*passage, F.explode("words").alias("term")).groupBy(*passage, "term").count()
    unseen = F.lit(math.log(1.0 + len(notices)) + 1)
    own = F.get(F.filter("notices", lambda x: x.n == F.col("n")), 0)
    # One row for each word of the notices, so always small.
    weighted = words.join(F.broadcast(notice_terms(passages.sparkSession, notices)), "term", "left").select(
        *passage, (F.col("count") * F.coalesce("idf", unseen)).alias("weight"), own.alias("own")
    )
    scored = weighted.groupBy(*passage).agg(
        F.round(F.sum(F.col("weight") * F.col("own.weight")) / F.sqrt(F.sum(F.col("weight") ** 2)), 9).alias("score"),
        F.max("own.license").alias("license"),
    )
    return scored.where(F.col("score") >= least).groupBy("path").agg(F.max(F.struct("score", "license")).alias("best"))


def own_licenses(files: DataFrame) -> DataFrame:
    """Licence of each file that holds a notice: ``path, license, score``.

    Every line is compared with the notices, and so is every run of words as long as a
    notice that begins with a line or sentence, as headers are wrapped. Licence files are
    also compared as a whole, with the notices and with whole licences; the latter count
    first. The score is the highest cosine of TF-IDF vectors, at least ``LEAST_COSINE``;
    of equal scores the last licence by name counts. Words are only weighed for passages
    that share enough words with a notice to reach that.
    """
    text, is_license = F.col("text"), F.col("path").rlike(LICENSE_FILE)
    known = files.where(F.col("path").isNotNull() & text.rlike(TELLING))

    def telling(passages: Column) -> Column:
        return F.filter(passages, lambda x: x.rlike(TELLING))

    lines = F.split(text, "\n")
    lines = candidates(telling(F.when(is_license, F.array_append(lines, text)).otherwise(lines)), NOTICES, LEAST_COSINE)
    runs = candidates(telling(starts(text)), NOTICES, LEAST_COSINE, by_length=True)
    short = known.select("path", F.posexplode(F.array_distinct(F.concat(lines, runs))).alias("line", "found"))
    whole = known.select("path", F.when(is_license, text).otherwise(F.regexp_extract("text", BSD_TEXT, 0)).alias("passage")).where("passage != ''")
    licenses = full_texts()
    full = whole.select(
        "path", F.monotonically_increasing_id().alias("line"), F.explode(candidates(F.array("passage"), licenses, LEAST_FULL_COSINE)).alias("found")
    )
    found = similar(short.select("path", "line", "found.*"), NOTICES, LEAST_COSINE).select("path", F.lit(0).alias("whole"), "best")
    found = found.union(similar(full.select("path", "line", "found.*"), licenses, LEAST_FULL_COSINE).select("path", F.lit(1), "best"))
    return found.groupBy("path").agg(F.max_by("best", "whole").alias("best")).select("path", "best.license", "best.score")


def folder(path: Column) -> Column:
    """Folder of a path without the last slash; the topmost is an empty text."""
    return F.regexp_replace(F.regexp_replace(path, "[^/]*$", ""), "/$", "")


def folder_licenses(folders: DataFrame, own: DataFrame) -> DataFrame:
    """Licence that each folder passes on: that of the nearest folder upwards with a licence file.

    Of several licence files in a folder the one with the highest score counts, then the
    first by name. One without a known licence (null) counts last. Returns ``folder, license, license_path``.
    """
    declared = (
        own.where(F.col("path").rlike(LICENSE_FILE))
        .groupBy(folder(F.col("path")).alias("above"))
        .agg(F.min(F.struct((-F.coalesce("score", F.lit(0.0))).alias("order"), F.when(F.col("license").isNotNull(), F.col("path")).alias("path"), F.col("license"))).alias("found"))
    )
    parts = F.split("folder", "/")
    upwards = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    return (
        folders.select("folder", F.explode(F.array_distinct(upwards)).alias("above"))
        .join(declared, "above")
        .groupBy("folder")
        .agg(F.max_by("found", F.length("above")).alias("found"))
        .select("folder", F.col("found.license").alias("license"), F.col("found.path").alias("license_path"))
    )


def scan_licenses(files: DataFrame) -> DataFrame:
    """Licence of every file: its own, else that of the nearest folder upwards.

    ``files`` has ``path`` (parts divided by slashes) and ``text``. Returns for each row
    ``path, license, score, license_path``: a file with a notice names itself as
    ``license_path``; one that inherits has no score; one without any licence has nulls.
    Below a licence file with words of an unknown licence, nothing is inherited from above it.
    Null texts hold no notice; a null path has no licence. Repeated rows stay; an empty
    table gives an empty result. Other columns are not looked at.
    """
    own = stored(own_licenses(files))
    placed = files.select("path", folder(F.col("path")).alias("folder"))
    unknown = files.where(F.col("path").rlike(STATES_LICENSE) & F.col("text").rlike(r"\w")).select("path").join(own, "path", "left_anti")
    declared = own.unionByName(unknown, allowMissingColumns=True)
    passed_on = folder_licenses(placed.where("folder is not null").select("folder").distinct(), declared)
    named = own.select("path", F.struct("license", "score").alias("own"))
    given = passed_on.select("folder", F.struct("license", "license_path").alias("given"))
    return (
        placed.join(named, "path", "left")
        .join(given, "folder", "left")
        .select(
            "path",
            F.coalesce("own.license", "given.license").alias("license"),
            "own.score",
            F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("given.license_path")).alias("license_path"),
        )
    )
