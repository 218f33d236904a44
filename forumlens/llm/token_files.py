"""Token-id files: flat unsigned integers with 64-bit document offsets.

A data set is a folder of file triples and a manifest table that lists them in order:

* ``<name>.bin``: the ids of the documents one after another, unsigned 16- or 32-bit;
* ``<name>.idx``: where each document starts, and the end, as signed 64-bit counts of ids;
* ``<name>.doc``: the documents' ids, signed 64-bit.

Files are named by task attempt and only those of the manifest count, so a repeated or lost task
leaves no half-written part in the data set.  The manifest's prefix sums give each file's
first position in the whole data set.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.frames import let_workers_import, slices, stage
from forumlens.llm.token_chunks import library_encoder


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    *,
    end_id: int = 2,
    id_bytes: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every document, append ``end_id`` and write the files below ``folder`` in ascending id order.

    ``folder`` is a path or URI that all executors reach, and must be new.  ``id_bytes`` is
    2 for vocabularies of up to 65,536 ids, else 4; an id that does not fit is an error.  Rows with a null id come first, and
    rows that share an id are ordered by their text's hash; a null or empty text is its end id alone.

    Returns the manifest, one row per file in order: ``part, file, folder, id_bytes, documents,
    null_ids, tokens, first_token``.  No documents give an empty manifest.
    """
    let_workers_import(docs.sparkSession)
    order = [F.col("doc_id").asc_nulls_first(), F.col("tie")]
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    end = np.array([end_id], "<u4").tobytes()
    kind = f"<u{id_bytes}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"tokens-{uuid.uuid4().hex}"
        sizes, ids, nulls = [], [], 0
        with store.open_output_stream(f"{root}/{name}.bin") as out:
            for batch in batches:
                for part in slices(batch):
                    nulls += part.column("doc_id").null_count
                    ids.append(part.column("doc_id").fill_null(0).to_numpy())
                    for found in encoder.encode([text or "" for text in part.column("text").to_pylist()]):
                        tokens = np.frombuffer(found + end, "<u4")
                        if tokens.max() >> 8 * id_bytes:
                            raise ValueError(f"token id {tokens.max()} needs more than {id_bytes} bytes")
                        sizes.append(len(tokens))
                        out.write(tokens.astype(kind).tobytes())
        offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype("<i8")
        for suffix, values in (("idx", offsets), ("doc", np.concatenate([*ids, np.zeros(0, np.int64)]).astype("<i8"))):
            with store.open_output_stream(f"{root}/{name}.{suffix}") as out:
                out.write(values.tobytes())
        if sizes:
            row = {"part": TaskContext.get().partitionId(), "file": name, "documents": len(sizes), "null_ids": nulls}
            yield pa.RecordBatch.from_pylist([row | {"tokens": int(offsets[-1])}], schema=manifest)

    manifest = pa.schema(
        [("part", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("null_ids", pa.int64()), ("tokens", pa.int64())]
    )
    fields = "part int, file string, documents bigint, null_ids bigint, tokens bigint"
    written = stage(rows.mapInArrow(write, fields), "token-manifest")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return written.select(
        "*",
        F.lit(folder).alias("folder"),
        F.lit(id_bytes).alias("id_bytes"),
        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first_token"),
    )


def map_file(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """The numbers of a file, memory-mapped where it is on a local or mounted disk."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read(), kind)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """The documents of a data set: ``doc_id``, ``start`` (ids before it) and ``ids`` as unsigned 32-bit."""
    let_workers_import(manifest.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, root = fs.FileSystem.from_uri(row["folder"])
            tokens, offsets, doc_ids = (
                map_file(store, f"{root}/{row['file']}.{suffix}", kind)
                for suffix, kind in (("bin", f"<u{row['id_bytes']}"), ("idx", "<i8"), ("doc", "<i8"))
            )
            block = offsets[:-1] >> 20  # about a million ids at a time
            edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(doc_ids)]
            for a, b in zip(edges, edges[1:]):
                ids = [tokens[offsets[n] : offsets[n + 1]].astype("<u4").tobytes() for n in range(a, b)]
                missing = np.arange(a, b) < row["null_ids"]
                starts = offsets[a:b] + row["first_token"]
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids[a:b], mask=missing), pa.array(starts), pa.array(ids)], schema=schema)

    files = manifest.repartition(F.col("part"))
    return files.mapInArrow(read, "doc_id bigint, start bigint, ids binary")
