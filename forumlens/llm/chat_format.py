"""Conversations as token ids with a loss mask, assembled from separately encoded segments.

A turn is a start mark, the role, a line feed, the text, an end mark and a line feed.  The marks are ids beyond the
tokenizer's vocabulary, so no text can produce them.  Where a text holds a mark's characters, they are escaped
reversibly; the ids then also read back unambiguously once they are written out as text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forumlens.llm.frames import let_workers_import, row_batch, slices

START, END = "<|im_start|>", "<|im_end|>"
#: The beginning of a control string, or one that has been escaped already: each gets one more backslash.
OPENING = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    return OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def role_line(role: str) -> str:
    """A role as the first line of a turn: one line, whatever the role holds."""
    return escape(role.encode("unicode_escape").decode()) + "\n"


def role_of(line: str) -> str:
    return unescape(line).encode().decode("unicode_escape")


class TurnFormatter:
    """Encodes turns with a tokenizer and reads them back."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.start = self.tokenizer.get_vocab_size()
        self.end = self.start + 1

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, roles: list[str], texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All turns' ids in a row, which of them are trained on, and where each turn ends."""
        names = list({*roles})
        heads = dict(zip(names, self._ids([role_line(name) for name in names])))
        (line_feed,) = self._ids(["\n"])
        bodies = self._ids([escape(text) for text in texts])
        ids: list[int] = []
        edges: list[int] = []
        stops: list[int] = []
        for role, body in zip(roles, bodies):
            ids += self.start, *heads[role]
            edges.append(len(ids))
            ids += body
            edges.append(len(ids))
            ids += self.end, *line_feed
            stops.append(len(ids))
        trained = np.array([role == TRAINED_ROLE for role in roles], np.int64)
        # The mask is 1 between a trained text's first id and the one after its last.
        change = np.zeros(len(ids) + 1, np.int64)
        np.add.at(change, edges[::2], trained)
        np.add.at(change, edges[1::2], -trained)
        return np.array(ids, "<u4"), np.cumsum(change[:-1]).astype(np.uint8), np.array(stops, np.int64)

    def decode(self, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, int]:
        """A turn's role, its text, its text under the mask, and the characters that the turn takes when written out."""
        start, end = np.flatnonzero(ids == self.start)[0], np.flatnonzero(ids == self.end)[0]
        head, rest, trained = self._texts([ids[start + 1 : end], ids[end + 1 :], ids[mask == 1]])
        role, _, text = head.partition("\n")
        return role_of(role), unescape(text), unescape(trained), len(START) + len(head) + len(END) + len(rest)

    def _texts(self, parts: list[np.ndarray]) -> list[str]:
        return self.tokenizer.decode_batch([part.tolist() for part in parts], skip_special_tokens=False)


@lru_cache(maxsize=1)
def turn_formatter(path: str) -> TurnFormatter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TurnFormatter(path)


def format_turns(conversations: DataFrame, tokenizer: str, *, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every turn as training tokens: ``conv_id, turn, ids, mask``.

    ``ids`` are little-endian unsigned 32-bit numbers.  ``mask`` has a byte for each id: 1 for the text of an
    assistant's turn, else 0.  A conversation is its turns' ids in a row, in the order of ``turn``; turns stay apart,
    because a conversation may be longer than a row can be.  ``tokenizer`` is a file of the tokenizers library.

    A null role or text counts as empty, null ids and turns pass through, and repeated rows are turns of their own.
    """
    let_workers_import(conversations.sparkSession)
    texts = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(kind) for name, kind in ((role_col, "role"), (text_col, "text"))]
    rows = conversations.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), *texts)
    schema = StructType([rows.schema["conv_id"], rows.schema["turn"], *StructType.fromDDL("ids binary, mask binary").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatter, arrow = turn_formatter(tokenizer), to_arrow_schema(schema)
        for part in (part for batch in batches for part in slices(batch)):
            ids, mask, stops = formatter.encode(part.column("role").to_pylist(), part.column("text").to_pylist())
            edges = [*zip([0, *stops.tolist()], stops.tolist())]
            made = [[array[start:stop].tobytes() for start, stop in edges] for array in (ids, mask)]
            given = [part.column(n).cast(arrow.field(n).type) for n in range(2)]
            yield pa.RecordBatch.from_arrays([*given, *(pa.array(values, pa.binary()) for values in made)], schema=arrow)

    return rows.mapInArrow(run, schema)


def read_turns(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What ``format_turns`` wrote: ``conv_id, turn, role, text``, the text under the mask, and the characters as text."""
    let_workers_import(formatted.sparkSession)
    rows = formatted.select("conv_id", "turn", "ids", "mask")
    made = StructType.fromDDL("role string, text string, trained_text string, written_chars bigint").fields
    schema = StructType([*rows.schema.fields[:2], *made])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatter, arrow = turn_formatter(tokenizer), to_arrow_schema(schema)
        for part in (part for batch in batches for part in slices(batch, "ids")):
            found = [
                formatter.decode(np.frombuffer(ids, "<u4"), np.frombuffer(mask, np.uint8))
                for ids, mask in zip(part.column("ids").to_pylist(), part.column("mask").to_pylist())
            ]
            given = [part.column(n).cast(arrow.field(n).type) for n in range(2)]
            yield pa.RecordBatch.from_arrays([*given, *row_batch(found, pa.schema(list(arrow)[2:])).columns], schema=arrow)

    return rows.mapInArrow(run, schema)


class _Conversation:
    """Running checksums of one conversation."""

    def __init__(self):
        self.turns, self.trained = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.trained_chars = self.written_chars = 0

    def add(self, role: str, text: str, trained_text: str, written_chars: int) -> None:
        self.turns.update(f"{role}\n{text}\n".encode())
        self.trained.update(trained_text.encode())
        self.n_turns += 1
        self.trained_chars += len(trained_text)
        self.written_chars += written_chars

    def result(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.trained_chars, self.trained.hexdigest(), self.written_chars


def conversation_checksums(turns: DataFrame) -> DataFrame:
    """Per conversation of ``read_turns``: its turns, and the lengths and SHA-256 digests of all text and of trained text.

    Returns ``conv_id, n_turns, turns_sha256, trained_chars, trained_sha256, written_chars``.  Turns count in the order of
    ``turn``, null first, then of role and text.  A digest needs its conversation's turns in a row, so they stream through
    one task, which holds one turn at a time.
    """
    let_workers_import(turns.sparkSession)
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.repartition("conv_id").sortWithinPartitions(*order).select(*order, "trained_text", "written_chars")
    made = "n_turns bigint, turns_sha256 string, trained_chars bigint, trained_sha256 string, written_chars bigint"
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(made).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        current, state, done = None, None, []
        for part in (part for batch in batches for part in slices(batch)):
            for conv_id, _, *turn in zip(*(column.to_pylist() for column in part.columns)):
                if state is None or conv_id != current:
                    done += [(current, *state.result())] if state else []
                    current, state = conv_id, _Conversation()
                state.add(*turn)
            if done:
                yield row_batch(done, arrow)
                done = []
        if state:
            yield row_batch([(current, *state.result())], arrow)

    return rows.mapInArrow(run, schema)

