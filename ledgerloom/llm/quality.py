"""Text quality from compression: which of two zstandard dictionaries makes a text smaller."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At 0.7 and above a text counts as good.
ACCEPT = 0.7
DICTIONARY_BYTES = 110_000
#: Every text counts as so many bytes longer, with the usual difference of a labelled text there,
#: since a few words cannot be compressed and would tell nothing.
USUAL_BYTES = 32
#: Texts are compressed in pieces, or a long text would soon need no dictionary.
PIECE_BYTES = 1024


def _pieces(text: str) -> Iterator[bytes]:
    raw = text.encode("utf-8", "replace")
    return (raw[k : k + PIECE_BYTES] for k in range(0, len(raw), PIECE_BYTES))


def build_dictionary(texts: list[str]) -> bytes:
    """A zstandard dictionary of what is common in ``texts``; their own bytes if they are too few for one."""
    samples = [piece for text in texts for piece in _pieces(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(samples)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor()
    prepared = zstandard.ZstdCompressionDict(dictionary)
    prepared.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=prepared, write_content_size=False, write_dict_id=False)


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries, and the logistic curve that turns a size difference into a score."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0
    usual: float = 0.0

    @cached_property
    def _compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        return _compressor(self.good), _compressor(self.bad)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    def difference(self, text: str | None) -> float:
        """Bytes that the good dictionary saves over the bad one, per byte of text."""
        good, bad = self._compressors
        saved, size = self.usual * USUAL_BYTES, USUAL_BYTES
        for piece in _pieces(text or ""):
            saved += len(bad.compress(piece)) - len(good.compress(piece))
            size += len(piece)
        return saved / size

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-min(max(self.slope * self.difference(text) + self.offset, -500), 500)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a slight pull to zero."""
    scale = float(np.abs(x).mean()) or 1.0
    rows, weights = np.stack([x / scale, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -500, 500)))
        slope = rows.T @ (y - p) - 0.01 * weights
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0] / scale), float(weights[1])


def fit_quality(texts: list[str], good: list[bool]) -> QualityModel:
    """Build the dictionaries from labelled texts and calibrate their difference.

    Lines that stand in both good and bad texts tell nothing and are left out of the
    dictionaries. The curve is fitted to differences under dictionaries built from the
    other half of the texts, since a dictionary flatters the texts that it was built from.
    """
    if not texts:
        return QualityModel(b"", b"")
    labels = np.array(good, dtype=bool)

    def dictionaries(rows: np.ndarray) -> tuple[bytes, bytes]:
        sides = [[texts[k].split("\n") for k in rows if labels[k] == side] for side in (True, False)]
        common = set.intersection(*({line for lines in side for line in lines} for side in sides))
        return tuple(build_dictionary(["\n".join(x for x in lines if x not in common) for lines in side]) for side in sides)

    every = np.arange(len(texts))
    differences = np.zeros(len(texts))
    # Every other text of each label, so that both halves hold both.
    halves = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 2
    for half in (0, 1):
        model = QualityModel(*dictionaries(every[halves != half]))
        for k in every[halves == half]:
            differences[k] = model.difference(texts[k])
    usual = float(differences.mean())
    return QualityModel(*dictionaries(every), *_logistic(differences, labels.astype(float)), usual)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
) -> QualityModel:
    """Fit the classifier to labelled documents.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id`` and ``quality`` (1 good,
    0 bad; others are ignored). It learns from the whole texts of at most ``sample_rows``
    labelled documents, taken by a hash of their id, also where ids are repeated. Without
    any labels every text scores 0.5.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample_rows)
    )
    rows = (
        docs.select("doc_id", "text")
        .where("text is not null")
        .join(F.broadcast(chosen), "doc_id")
        .orderBy(F.xxhash64("doc_id", "text"), "doc_id", "quality", "text")
        .limit(sample_rows)
        .collect()
    )
    rows.sort(key=lambda r: (r.doc_id, r.quality, r.text))
    return fit_quality([r.text for r in rows], [r.quality == 1 for r in rows])


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Score from 0 to 1 of a text column, higher for better text; null counts as empty."""

    @F.pandas_udf("double")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return column(text)
