"""Exact deduplication that shuffles only rows whose text may occur twice.

Texts are equal when they match after white space is deleted.  A first pass over the texts' digests fills a Bloom
filter with those met before; its size is bounded, whatever the corpus size.  A second pass asks
the filter: rows that it rules out pass straight through, the others meet by digest.  A false alarm costs the
shuffle of a short row and never a wrong result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.frames import address, addressable, map_texts, stage, without_rows
from forumlens.llm.repeat_filter import with_repeat_flag

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def text_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row its address, the text's length in code points and the SHA-256 of the text without white space."""

    def compute(texts: list[str]) -> dict:
        digests = [hashlib.sha256(text.encode().translate(None, WHITE_SPACE)).digest() for text in texts]
        keys = [int.from_bytes(digest[:8], "little", signed=True) for digest in digests]
        return {"n_chars": [len(text) for text in texts], "digest": digests, "key": keys}

    keep = list(zip(("row_file", "row_index"), address()))
    return map_texts(docs, lambda: compute, "n_chars bigint, digest binary, key bigint", id_col=id_col, text_col=text_col, keep=keep)


def mark_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every row whether it stays: of equal texts, the longest original, then the smallest id.

    Returns ``doc_id, keep_id, group_size, kept, digest, row_file, row_index``.  A null text counts as
    empty, null ids come last, and of fully identical rows exactly one stays.  ``docs``
    should be a Parquet scan; anything else is staged first (see ``frames.addressable``).
    """
    digests = stage(text_digests(addressable(docs, "exact-dedup"), id_col, text_col), "digests")
    asked = stage(with_repeat_flag(digests, digests, "asked"), "digests-asked")
    alone = asked.where(~F.col("asked")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "digest", "row_file", "row_index"
    )
    together = asked.where("asked")
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_file", "row_index"))
    groups = together.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
    here = (F.col("row_file") == F.col("best.row_file")) & (F.col("row_index") == F.col("best.row_index"))
    met = together.join(groups, "digest").select(
        together["doc_id"], F.col("best.doc_id").alias("keep_id"), "group_size", here.alias("kept"), "digest", "row_file", "row_index"
    )
    return alone.unionByName(met)


def drop_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that ``mark_copies`` keeps, with all their columns."""
    docs = addressable(docs, "exact-dedup")
    return without_rows(docs, mark_copies(docs, id_col=id_col, text_col=text_col).where("not kept"))
