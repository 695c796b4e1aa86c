"""Byte-level byte-pair encoding: every merge is replayed over all words of a batch at once."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import cache, cached_property
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F


def _members(category: str) -> str:
    """A Unicode category as the ranges of a character class."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    runs = regex.findall(rf"\p{{{category}}}+", every)
    return "".join(f"\\U{ord(a):08x}-\\U{ord(b):08x}" for run in runs for a, b in [(run[0], run[-1])])


@cache
def splitter() -> re.Pattern:
    """How a text is split before merging; no merge crosses a border.

    The usual pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``,
    with its categories spelt out, which the standard library matches several times faster.
    """
    letter, number, space = map(_members, ("L", "N", "White_Space"))
    return re.compile(
        f" ?[{letter}]+| ?[{number}]+|'(?:[stmd]|re|ve|ll)| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Ranks of a byte-level vocabulary, with encoding and decoding."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @cached_property
    def _tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def digest(self) -> str:
        return hashlib.sha256(repr(sorted(self.ranks.items())).encode()).hexdigest()

    def __getstate__(self):
        return {"ranks": self.ranks, "digest": self.digest}

    @cached_property
    def _bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each single byte, and of each two bytes together (-1: no token)."""
        single = np.array([self.ranks.get(bytes([a]), -1) for a in range(256)])
        double = np.array([[self.ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)])
        return single, double

    @cached_property
    def _pairs(self) -> dict[int, int]:
        """Rank of two tokens together, as far as met, by both ids (-1: no token)."""
        return {}

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as little-endian unsigned 32-bit integers; no word is empty.

        All words stand in one row of tokens. An index holds the places of every pair of
        neighbours that forms a token. The pair with the lowest rank goes first, at all
        its places from left to right; each merge touches only the pairs on its two sides.
        """
        text = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1]).astype(int)
        single, double = self._bytes
        first = np.full(len(text), -1)
        first[:-1] = double[text[:-1], text[1:]]
        first[ends] = -1
        order = np.argsort(first, kind="stable")[np.count_nonzero(first < 0) :]
        ranks, cuts = np.unique(first[order], return_index=True)
        waiting = ranks.tolist()
        places = {r: part.tolist() for r, part in zip(waiting, np.split(order, cuts[1:]))}

        row = single[text].tolist()  # token ids; -1 where a token went into its left neighbour
        pair = first.tolist()  # rank of a token with its right neighbour; -1 if that is no token
        after, before = np.arange(1, len(text) + 1), np.arange(-1, len(text) - 1)
        after[ends], before[starts] = -1, -1  # next and last place of the same word
        after, before = after.tolist(), before.tolist()

        pairs, tokens = self._pairs, self._tokens

        def renew(left: int, right: int) -> int:
            """Look up a pair that a merge has made, and add it to the index."""
            a, b = row[left], row[right]
            new = pairs.get(a << 32 | b)
            if new is None:
                new = pairs[a << 32 | b] = self.ranks.get(tokens[a] + tokens[b], -1)
            pair[left] = new
            if new >= 0:
                if new in places:
                    places[new].append(left)
                else:
                    places[new] = [left]
                    heappush(waiting, new)
            return new

        while waiting:
            rank = heappop(waiting)
            held = -1  # up to here, a pair of lower rank has come up in the same word and goes first
            for at in sorted(places.pop(rank)):
                if pair[at] != rank:
                    continue
                if at <= held:
                    if rank not in places:
                        places[rank] = []
                        heappush(waiting, rank)
                    places[rank].append(at)
                    continue
                right = after[at]
                beyond = after[at] = after[right]
                row[at], row[right], pair[at], pair[right] = rank, -1, -1, -1
                lowest = rank
                if beyond >= 0:
                    before[beyond] = at
                    new = renew(at, beyond)
                    lowest = new if 0 <= new < lowest else lowest
                if before[at] >= 0:
                    new = renew(before[at], at)
                    lowest = new if 0 <= new < lowest else lowest
                if lowest < rank:
                    held = int(ends[np.searchsorted(ends, at)])
        row = np.array(row)
        kept = row >= 0
        cuts = np.concatenate([[0], np.cumsum(kept)[ends] * 4]).tolist()
        ids = row[kept].astype("<u4").tobytes()
        return [ids[i:j] for i, j in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str], known: dict[str, bytes]) -> list[np.ndarray]:
        """Token ids of each text. ``known`` keeps the words of earlier batches.

        A word that is itself a token is taken whole; the others are merged together.
        """
        split = [splitter().findall(text) for text in texts]
        new = {w: w.encode("utf-8", "replace") for w in set(chain.from_iterable(split)) if w not in known}
        known.update({w: self.ranks[raw].to_bytes(4, "little") for w, raw in new.items() if raw in self.ranks})
        rest = [w for w in new if w not in known]
        if rest:
            known.update(zip(rest, self.merge([new[w] for w in rest])))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4") for words in split]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids.tolist()))


#: What a Python worker keeps from one task to the next: vocabularies by digest, with the words met so far.
_KEPT: dict[str, tuple[Vocabulary, dict[str, bytes]]] = {}


def _batches(texts: pd.Series, most_chars: int) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``most_chars`` characters; null as empty."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= most_chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def decoded(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Bytes that an array of token ids stands for."""

    @F.pandas_udf("binary")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([None if r is None else vocabulary.decode(r) for r in rows], dtype=object)

    return column(ids)


def encoded(
    text: Column | str,
    vocabulary: Vocabulary,
    keep_ids: bool = True,
    most_chars: int = 500_000,
    most_words: int = 500_000,
) -> Column:
    """Encode a text column, and decode the ids again to check them.

    A struct of ``token_ids``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded bytes). Without
    ``keep_ids`` the first is left out. Null texts count as empty.

    Merges run over about ``most_chars`` characters at once, and a Python worker remembers
    about ``most_words`` words at most, over all its tasks; neither changes the result.
    """
    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string"

    def row(ids: np.ndarray, vocabulary: Vocabulary) -> tuple:
        digests = (hashlib.sha256(x).hexdigest() for x in (ids.tobytes(), vocabulary.decode(ids)))
        return (*([ids.astype("int32")] if keep_ids else []), len(ids), *digests)

    @F.pandas_udf(f"token_ids array<int>, {fields}" if keep_ids else fields)
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        kept, known = _KEPT.setdefault(vocabulary.digest, (vocabulary, {}))
        names = ["token_ids"] * keep_ids + ["n_tokens", "ids_sha256", "decoded_sha256"]
        for texts in batches:
            if not len(texts):
                yield pd.DataFrame(columns=names)
            for some in _batches(texts, most_chars):
                if len(known) > most_words:
                    known.clear()
                    kept._pairs.clear()
                # Passed on bit by bit, so that a task never holds the tokens of a whole batch.
                yield pd.DataFrame([row(ids, kept) for ids in kept.encode(some, known)], columns=names)

    return column(text)
