"""Language of a text: known words first, then ever shorter letter sequences."""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import stored

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
#: Letter sequences for words that weren't learned, tried from the longest.
GRAM_SIZES = (5, 4, 3, 2, 1)
UNKNOWN = "und"


def words(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def grams(word: str, size: int) -> list[str]:
    """All letter sequences of a word; its ends count as a blank."""
    padded = f" {word} " if size > 1 else word
    return [padded[k : k + size] for k in range(len(padded) - size + 1)]


def _log_frequencies(counts: dict[str, Counter], languages: list[str], least: int) -> dict[str, list[float]]:
    """Log frequency in each language of all items seen ``least`` times or more."""
    total = Counter()
    for own in counts.values():
        total.update(own)
    kept = [x for x, n in total.items() if n >= least]
    table = np.array([[counts[lang][x] for lang in languages] for x in kept], dtype=float).reshape(len(kept), len(languages))
    table = np.log((table + 0.1) / (table.sum(axis=0) + 0.1 * (len(kept) + 1)))
    return dict(zip(kept, table.tolist()))


class LanguageModel:
    """Log frequencies of words and letter sequences in every learned language."""

    def __init__(self, found: dict[str, Counter], least: int = 2):
        """``found`` counts the words of each language; rarer words than ``least`` are left to the sequences."""
        self.languages = sorted(found)
        self.words = _log_frequencies(found, self.languages, least)
        self.grams = {}
        for size in GRAM_SIZES:
            counts: dict[str, Counter] = defaultdict(Counter)
            for lang in self.languages:
                for word, n in found[lang].items():
                    for gram in grams(word, size):
                        counts[lang][gram] += n
            self.grams[size] = _log_frequencies(counts, self.languages, least)

    def word(self, word: str) -> list[float]:
        """Evidence of one word for each language: its own, or the mean of its longest known sequences."""
        if word in self.words:
            return self.words[word]
        for size in GRAM_SIZES:
            table = self.grams[size]
            known = [row for g in grams(word, size) if (row := table.get(g))]
            if known:
                return [sum(x) / len(known) for x in zip(*known)]
        return [0.0] * len(self.languages)

    def predict(self, text: str | None, seen: Evidence) -> tuple[str, float]:
        """Most likely language and its probability. ``seen`` keeps the evidence of earlier words."""
        counts = Counter(words(text))
        if not counts or not self.languages:
            return UNKNOWN, 0.0
        total = np.fromiter(counts.values(), float, len(counts)) @ seen.rows(counts, self)
        odds = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


class Evidence:
    """Evidence of the words met so far, kept for the next texts."""

    def __init__(self, most_words: int = 200_000):
        self.most_words = most_words
        self.place: dict[str, int] = {}
        self.values = array("d")

    def rows(self, wanted: Collection[str], model: LanguageModel) -> np.ndarray:
        """One row for each word, one column for each language."""
        if len(self.place) > self.most_words:
            self.place, self.values = {}, array("d")
        place = self.place
        for word in wanted:
            if word not in place:
                place[word] = len(place)
                self.values.extend(model.word(word))
        chosen = np.fromiter(map(place.__getitem__, wanted), np.int64, len(wanted))
        return np.frombuffer(self.values).reshape(len(place), -1)[chosen]


def train_language(docs: DataFrame, sample_rows: int = 500) -> LanguageModel:
    """Learn the languages of ``docs`` (``doc_id, text, lang``).

    It learns from the whole texts of at most ``sample_rows`` documents of each language,
    taken by a hash of their id and text. Rows with a null text or language are ignored.
    """
    known = docs.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("doc_id", "text").alias("draw"))
    # Rows below a threshold that about twice the wanted number pass, so that few texts meet in the window.
    sizes = known.groupBy("lang").agg((F.lit(2.0**64) * 2 * sample_rows / F.count("*") - F.lit(2.0**63)).alias("below"))
    # Stored, so that the planner knows how small it is and needn't shuffle the texts.
    near = known.join(stored(sizes), "lang").where("draw <= below")
    order = Window.partitionBy("lang").orderBy("draw", "text")
    chosen = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_rows)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                # The empty word names languages of which no text has a word.
                found = Counter({"": 0})
                for text in texts:
                    found.update(words(text))
                yield pd.DataFrame({"lang": lang, "word": list(found), "n": list(found.values())})

    counts = chosen.select("lang", "text").mapInPandas(counted, "lang string, word string, n long")
    found: dict[str, Counter] = defaultdict(Counter)
    for row in counts.groupBy("lang", "word").agg(F.sum("n").alias("n")).toLocalIterator():
        found[row.lang][row.word] = row.n
    return LanguageModel(found)


def language(text: Column | str, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for a text column.

    ``und`` with score 0 stands for null texts and texts without a letter. Letters that no
    learned language has give the first language in order, with a score of one share.
    """

    @F.pandas_udf("lang string, score double")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        seen = Evidence()
        for texts in batches:
            yield pd.DataFrame([model.predict(t, seen) for t in texts], columns=["lang", "score"])

    # Else a filter on the result would have Spark work it out twice.
    return column.asNondeterministic()(text)
