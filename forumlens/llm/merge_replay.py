"""Byte-level BPE by replaying the merges over many words at once, and decoding.

The words that a batch of texts brings in are laid out side by side.  An inverted index leads from each
mergeable token pair to the positions where it stands; merges are applied in rank order, and each
one updates only the pairs of its two neighbours.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.frames import map_texts
from forumlens.llm.token_chunks import REMEMBERED, ChunkEncoder

#: Stands for "joins to nothing"; greater than every pair of ids.
NO_PAIR = np.iinfo(np.int64).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank from a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class MergeReplay:
    """Applies a rank table's merges to collections of words."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([value])] for value in range(256)], np.int64)
        joined = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        #: Pairs of ids, as one number each and in order, and the ids of the tokens that they join to.
        self.pairs = np.array([*sorted(joined), NO_PAIR], np.int64)
        self.results = np.array([*map(joined.__getitem__, self.pairs[:-1].tolist()), NO_PAIR], np.int64)
        #: Tokens that are part of a pair with a lower rank than their own: that pair comes before their further places.
        self.overtaken = {part for pair, rank in joined.items() for part in (pair >> 32, pair & 0xFFFFFFFF) if rank < part}

    def _join(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        """The ids that pairs of ids join to, or NO_PAIR; the id -1 joins with nothing."""
        wanted = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.results[at], NO_PAIR)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit numbers: lowest rank first, leftmost among equal ranks."""
        whole = list(map(self.ranks.get, words))
        split = [n for n, rank in enumerate(whole) if rank is None]
        sizes = np.array([len(words[n]) for n in split], np.int64)
        tokens = self._merge(self.single[np.frombuffer(b"".join(words[n] for n in split), np.uint8)], sizes)
        edges = np.concatenate([[0], np.cumsum(tokens >= 0)])[np.concatenate([[0], np.cumsum(sizes)])] * 4
        data = tokens[tokens >= 0].astype("<u4").tobytes()
        ids = [b"" if rank is None else rank.to_bytes(4, "little") for rank in whole]
        for n, start, stop in zip(split, edges.tolist(), edges[1:].tolist()):
            ids[n] = data[start:stop]
        return ids

    def _merge(self, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Merge the tokens of words laid side by side; a token that joins the one before it leaves -1."""
        size = len(tokens)
        tokens = np.append(tokens, -1)  # stands before and after every word
        word = np.repeat(np.arange(len(sizes)), sizes)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        stops = np.cumsum(sizes[sizes > 0])
        after[stops - 1] = before[stops[:-1]] = before[:1] = after[size] = size
        joins = self._join(tokens, tokens[after])  # what the pair that starts at each place joins to
        places: dict[int, list[int]] = {}
        ranks: list[int] = []

        def note(at: np.ndarray) -> None:
            found = joins[at]
            usable = found != NO_PAIR
            for rank, place in zip(found[usable].tolist(), at[usable].tolist()):
                if rank in places:
                    places[rank].append(place)
                else:
                    places[rank] = [place]
                    heappush(ranks, rank)

        note(np.arange(size))
        while ranks:
            rank = heappop(ranks)
            at = np.array(places.pop(rank))
            at = at[joins[at] == rank]
            following = after[at]
            if rank in self.overtaken or (joins[following] == rank).any():
                at = np.unique(at)
                chosen = apart(at, after)
                later, at = at[~chosen], at[chosen]
                if rank in self.overtaken:
                    ends = after[at]
                    left = np.where(before[at] == np.append(-1, ends[:-1]), rank, tokens[before[at]])
                    lower = np.minimum(self._join(left, rank), self._join(np.full(len(at), rank), tokens[after[ends]])) < rank
                    chosen = up_to_first(lower, word[at])
                    later, at = np.append(later, at[~chosen]), at[chosen]
                if len(later):
                    places[rank] = later.tolist()
                    heappush(ranks, rank)
                following = after[at]
            beyond = after[following]
            tokens[at], tokens[following], joins[following] = rank, -1, NO_PAIR
            after[at], before[beyond] = beyond, at
            touched = np.concatenate([at, before[at]])
            joins[touched] = self._join(tokens[touched], tokens[after[touched]])
            note(touched)
        return tokens[:size]


def up_to_first(marked: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Which entries to take so that each word's stop with its first marked one; entries of a word stand together."""
    earlier = np.cumsum(marked) - marked
    starts = np.diff(word, prepend=-1) != 0
    return earlier == np.maximum.accumulate(np.where(starts, earlier, 0))


def apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Which of the ascending places to take from the left so that no two share a token."""
    index = np.arange(len(at))
    linked = np.concatenate([[False], after[at[:-1]] == at[1:]])
    return (index - np.maximum.accumulate(np.where(linked, 0, index))) % 2 == 0


@lru_cache(maxsize=1)
def merge_replay(path: str) -> MergeReplay:
    """The merges of a rank file, which a worker keeps."""
    return MergeReplay(read_ranks(path))


def replay_encoder(path: str, pattern: str) -> ChunkEncoder:
    """An encoder for one task; what it remembers of the texts goes with it."""
    import regex

    split, replay = regex.compile(pattern), merge_replay(path)

    def encode(chunks: list[str]) -> list[bytes]:
        pieces = [split.findall(chunk) for chunk in chunks]
        distinct = list(set().union(*pieces))
        ids = dict(zip(distinct, replay.encode([word.encode() for word in distinct])))
        return [b"".join(map(ids.__getitem__, found)) for found in pieces]

    return ChunkEncoder(encode, REMEMBERED // 2)


def encode_texts(docs: DataFrame, ranks: str, pattern: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every document: little-endian unsigned 32-bit token ids.

    ``ranks`` is the path of a rank file, and each match of ``pattern`` is encoded by itself.  A null or
    empty text has no ids; null ids and repeated rows pass through.
    """

    def make():
        encoder = replay_encoder(ranks, pattern)
        return lambda texts: {"ids": encoder.encode(texts)}

    return map_texts(docs, make, "ids binary", id_col=id_col, text_col=text_col)


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` of ``encode_texts`` stand for."""

    @F.pandas_udf("binary")
    def decode(ids):
        tokens = token_table(ranks)
        return ids.map(lambda value: b"".join(map(tokens.__getitem__, np.frombuffer(value, "<u4").tolist())))

    return encoded.withColumn("decoded", decode("ids"))


def round_trips(docs: DataFrame, ranks: str, pattern: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every document as ``encode_texts`` does and decode it again, keeping digests only.

    Returns ``doc_id, n_tokens``, the SHA-256 of the decimal ids joined by commas and that of the decoded bytes.  Ids and
    decoded texts never leave the task that made them.
    """

    def make():
        encoder, tokens, names = replay_encoder(ranks, pattern), token_table(ranks), decimal_names()

        def compute(texts: list[str]) -> dict:
            found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
            return {
                "n_tokens": [len(ids) for ids in found],
                "ids_sha256": [hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest() for ids in found],
                "decoded_sha256": [hashlib.sha256(b"".join(map(tokens.__getitem__, ids))).hexdigest() for ids in found],
            }

        return compute

    return map_texts(docs, make, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", id_col=id_col, text_col=text_col)


@lru_cache(maxsize=2)
def token_table(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


class _Names(dict):
    """Decimal text of numbers, kept once made."""

    def __missing__(self, number: int) -> str:
        self[number] = name = str(number)
        return name


@lru_cache(maxsize=1)
def decimal_names() -> dict[int, str]:
    return _Names()
