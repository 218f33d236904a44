"""Token ids of whole texts.

Byte-level tokenizers and lower-casing word tokenizers encode a text in one go.  For others, each distinct stretch between spaces is
encoded once per task: they never join characters across a space that stands between two other characters, so a text's ids are the ids of
its stretches in a row.  Where white space runs together, the run stays inside one stretch.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import islice

#: A space that is no part of a longer run of white space.
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: A word with marks behind it, which tokenizers split there.
WORD_AND_MARKS = re.compile(r"([^\W\d_]++)([^\w\s]++)")
#: How byte-level tokenizers split texts.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct stretches that a task remembers, in two generations, and their mean length at most: stretches of
#: text without spaces may be long.
REMEMBERED, MEAN_LENGTH = 500_000, 16


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class ChunkEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids through a bounded memory of stretches."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], remembered: int = REMEMBERED):
        self._encode = encode
        self._limit = remembered // 2
        self._characters = 0
        self._new: dict[str, bytes | None] = {}
        self._old: dict[str, bytes | None] = {}
        self._marks: dict[str, bytes] = {}

    def _learn(self, wanted: set[str], leading: str) -> None:
        """Make ``wanted`` available in the newer generation; stretches that start blank get None."""
        missing = wanted.difference(self._new)
        self._characters += sum(map(len, missing))
        if len(self._new) + len(missing) > self._limit or self._characters > self._limit * MEAN_LENGTH:
            self._old, self._new = self._new, {}
            missing = wanted
            self._characters = sum(map(len, missing))
        kept = missing & self._old.keys()
        self._new.update((chunk, self._old[chunk]) for chunk in kept)
        fresh, marked = [], {}
        for chunk in missing - kept:
            if chunk.isalpha():
                fresh.append(chunk)
            elif not chunk or chunk[0].isspace():
                self._new[chunk] = None
            elif (parts := WORD_AND_MARKS.fullmatch(chunk)) and parts[1].isalpha():
                marked[chunk] = parts.groups()
            else:
                fresh.append(chunk)
        words = {word for word, _ in marked.values()}.difference(self._new, fresh)
        self._new.update((word, self._old[word]) for word in words if word in self._old)
        fresh += words.difference(self._new)
        self._new.update(zip(fresh, self._encode([leading + chunk for chunk in fresh])))
        marks = list({mark for _, mark in marked.values()}.difference(self._marks))
        self._marks.update(zip(marks, self._encode(marks)))
        self._new.update((chunk, self._new[word] + self._marks[mark]) for chunk, (word, mark) in marked.items())
        if len(self._marks) > self._limit:
            self._marks.clear()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        pieces = [text.split(" ") for text in texts]
        self._learn(set().union(*(islice(p, 1, None) for p in pieces)), " ")
        heads = self._encode([p[0] for p in pieces])
        ids: list[bytes | None] = []
        known = self._new.__getitem__
        for head, rest in zip(heads, pieces):
            try:
                ids.append(head + b"".join(map(known, islice(rest, 1, None))))
            except TypeError:
                ids.append(None)
        if runs := [n for n, found in enumerate(ids) if found is None]:
            for n, found in zip(runs, self._encode_runs([texts[n] for n in runs])):
                ids[n] = found
        return ids

    def _encode_runs(self, texts: list[str]) -> list[bytes]:
        """Texts with runs of white space: cut only at lone spaces."""
        pieces = [LONE_SPACE.split(text) for text in texts]
        flat = [" " * (n > 0) + piece for p in pieces for n, piece in enumerate(p)]
        distinct = list(dict.fromkeys(flat))
        known = dict(zip(distinct, self._encode(distinct)))
        parts = iter(flat)
        return [b"".join(known[chunk] for chunk in islice(parts, len(p))) for p in pieces]


class WholeTextEncoder:
    """Encodes texts with a byte-level tokenizer's merges, without any memory of words."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self._encode = tiktoken.Encoding("merges", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        return [id_bytes(self._encode(text)) for text in texts]


class WordEncoder:
    """Encodes texts with the merges of a tokenizer that lower-cases words and marks their ends.

    Words go to the merges with a space behind each, which stands for the end mark.  Texts with characters that this
    Python's Unicode tables lack are left to ``fallback``, since libraries disagree on what such characters are.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str, fallback: Callable[[list[str]], list[bytes]]):
        import regex
        import tiktoken

        self._words = regex.compile(pattern).findall
        self._encode = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._fallback = fallback

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        return [self._encode_known(text) if all_assigned(text) else self._fallback([text])[0] for text in texts]

    def _encode_known(self, text: str) -> bytes:
        # Python alone has a small sigma of its own for word ends.
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        return id_bytes(self._encode(" ".join([*self._words(text), ""])))


def all_assigned(text: str) -> bool:
    """Whether Unicode defines every character of the text."""
    return text.isascii() or all(unicodedata.category(character) != "Cn" for character in set(text))


def byte_names() -> dict[str, int]:
    """The bytes by the characters that stand for them in the vocabularies of byte-level tokenizers.

    Visible Latin-1 characters stand for themselves and the other bytes, in order, for the characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


def merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Token bytes to id of a tokenizer file whose merges follow the order of ids and which alters no text, else None."""
    model, split = definition["model"], definition["pre_tokenizer"] or {}
    plain = (split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True)) == ("ByteLevel", False, True)
    if not plain or definition["normalizer"] or model["type"] != "BPE" or model.get("end_of_word_suffix"):
        return None
    merged = ["".join(merge) if isinstance(merge, list) else merge.replace(" ", "", 1) for merge in model["merges"]]
    order = [model["vocab"][token] for token in merged]
    if order != sorted(order):
        return None
    names = byte_names()
    return {bytes(names[c] for c in token): model["vocab"][token] for token in [*names, *merged]}


def word_ranks(definition: dict) -> tuple[dict[bytes, int], str] | None:
    """Token bytes to id, with a space for the end mark, and the pattern of words; None unless the file is of that kind."""
    model, normalizer, split = (definition[part] or {} for part in ("model", "normalizer", "pre_tokenizer"))
    changes = [(step["type"], step.get("content")) for step in normalizer.get("normalizers", [])]
    steps = split.get("pretokenizers", [])
    if changes != [("NFC", None), ("Replace", " "), ("Lowercase", None)] or [step["type"] for step in steps] != ["Split", "ByteLevel"]:
        return None
    words, to_bytes = steps
    # Matches are the words, and what lies between them is dropped.
    kept = (words["behavior"], words["invert"], to_bytes["add_prefix_space"], to_bytes["use_regex"]) == ("Removed", True, False, False)
    mark, names = model.get("end_of_word_suffix"), byte_names()
    merged = ["".join(merge) if isinstance(merge, list) else merge.replace(" ", "", 1) for merge in model["merges"]]
    order = [model["vocab"][token] for token in [name + (mark or "") for name in names] + merged]
    first_merge = len(names)
    if not kept or not mark or max(order[:first_merge]) > min(order[first_merge:]) or order[first_merge:] != sorted(order[first_merge:]):
        return None
    ranks = {}
    for token in [*names, *(name + mark for name in names), *merged]:
        body = token.removesuffix(mark)
        ranks[bytes(names[c] for c in body) + b" " * (body != token)] = model["vocab"][token]
    return ranks, words["pattern"]["Regex"]


@lru_cache(maxsize=2)
def _load(path: str) -> tuple[WholeTextEncoder | WordEncoder | None, Callable[[list[str]], list[bytes]] | None]:
    """What a worker keeps of a tokenizer file; it doesn't grow with the texts."""
    with open(path, encoding="utf-8") as file:
        definition = json.load(file)
    if ranks := merge_ranks(definition):
        return WholeTextEncoder(ranks), None
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(chunks: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return [id_bytes(item.ids) for item in found]

    words = word_ranks(definition)
    return WordEncoder(*words, encode) if words else None, encode


def library_encoder(path: str) -> WholeTextEncoder | WordEncoder | ChunkEncoder:
    """An encoder for one task that gives the ids of a tokenizer file of the tokenizers library.

    Workers outlive their tasks, so the memory of words belongs to the encoder and goes with it.
    """
    whole, encode = _load(path)
    return whole or ChunkEncoder(encode)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
