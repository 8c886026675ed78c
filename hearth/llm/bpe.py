"""Byte-level BPE: texts to token ids and back, for any ranked vocabulary.

A text is split by the vocabulary's pattern.  Each *distinct* piece is merged
once: starting from single bytes, the adjacent pair with the lowest rank is
joined (leftmost first) until no pair has a rank.  Ids travel as packed
little-endian unsigned 32-bit integers, a quarter of the size of an array.

Edge cases: a null or empty text gives no ids; null ids decode to no bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces remembered per Python worker; longer pieces are rare and merged anew.
MEMO_PIECES = 200_000
MEMO_LENGTH = 48
# Pieces up to this many bytes are merged by looking through all their pairs.
SHORT = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file with one ``base64-token rank`` per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


def default_ranks_path(folder: str | None = None) -> str:
    """The multilingual vocabulary in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    return (_merge_short if len(piece) <= SHORT else _merge_long)(piece, ranks)


def _merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Look through all pairs for each merge; the quickest way for ordinary words."""
    rank, none = ranks.get, len(ranks)
    cut = list(range(len(piece) + 1))
    pairs = [rank(piece[i : i + 2], none) for i in cut[:-2]]
    while pairs and (lowest := min(pairs)) < none:
        i = pairs.index(lowest)
        del cut[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = rank(piece[cut[i] : cut[i + 2]], none)
        if i:
            pairs[i - 1] = rank(piece[cut[i - 1] : cut[i + 1]], none)
    return [ranks[piece[i:j]] for i, j in zip(cut, cut[1:])]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Keep pairs in a queue: n bytes cost n log n, so one endless run of a character doesn't hold up a task."""
    n = len(piece)
    end = list(range(1, n + 1))  # end[i]: where the part that starts at i stops; 0 once it is merged away
    before = list(range(-1, n - 1))  # start of the part to the left
    pairs = [(r, i) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(pairs)
    while pairs:
        rank, left = heapq.heappop(pairs)
        right = end[left]
        if not right or right >= n or ranks.get(piece[left : end[right]]) != rank:
            continue  # one of the two parts has changed since
        end[left], end[right] = end[right], 0
        after = end[left]
        if after < n:
            before[after] = left
            if (r := ranks.get(piece[left : end[after]])) is not None:
                heapq.heappush(pairs, (r, left))
        if (first := before[left]) >= 0 and (r := ranks.get(piece[first:after])) is not None:
            heapq.heappush(pairs, (r, first))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class _Pieces(dict):
    """Packed ids by piece, filled on first use and emptied when full."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(merge_piece(piece.encode(), self.ranks), dtype="<u4").tobytes()
        if len(piece) <= MEMO_LENGTH:
            if len(self) >= MEMO_PIECES:
                self.clear()
            self[piece] = ids
        return ids


# Pieces seen by earlier tasks of this worker, for the vocabulary used last.
_seen: dict[int, _Pieces] = {}


def _pieces(ranks: dict[bytes, int]) -> _Pieces:
    key = hash(frozenset(ranks.items()))
    if key not in _seen:
        _seen.clear()
        _seen[key] = _Pieces(ranks)
    return _seen[key]


def encode(text: Column, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Column:
    """Packed token ids of a text column."""

    @F.pandas_udf("binary")
    def packed_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces, split = _pieces(ranks), regex.compile(pattern).findall
        for texts in batches:
            yield texts.map(lambda t: b"".join(map(pieces.__getitem__, split(t))) if t else b"")

    return packed_ids(text)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that packed token ids stand for."""

    @F.pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = {rank: piece for piece, rank in ranks.items()}.__getitem__
        for packed in batches:
            yield packed.map(lambda b: b"".join(map(token, np.frombuffer(b, dtype="<u4").tolist())) if b else b"")

    return joined(ids)


def count(ids: Column) -> Column:
    """Number of packed token ids."""
    return F.shiftright(F.coalesce(F.length(ids), F.lit(0)).cast("long"), 2)
