"""Training corpus pipeline: from the documents table to packed token sequences.

Each stage's result must be written before the next stage begins, which removes the tables that the one before
staged along the way.  Null and empty texts pass the quality rules' limits or fail them like any other text, repeated rows
are copies, rows without an id stay, other columns may have any name, and no documents give no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from forumlens.llm import exact_dedup, near_dedup, packing, passages, quality_rules
from forumlens.llm.frames import STAGED
from forumlens.llm.token_chunks import tokenizer_file
from forumlens.session import staged
from forumlens.sources.fs import remove_tree


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Tables that the last stage staged along the way.
LEFTOVERS: list[str] = []


def remove_leftovers(spark: SparkSession) -> None:
    while LEFTOVERS:
        remove_tree(spark, LEFTOVERS.pop())


def tidy(apply: Stage) -> Stage:
    """Make a stage remove what the one before it has left."""

    @wraps(apply)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_leftovers(spark)
        before = len(STAGED)
        result = apply(spark, docs, sf_dir)
        LEFTOVERS.extend(STAGED[before:])
        del STAGED[before:]
        return result

    return run_stage


@tidy
def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality rules accept; the labels calibrate them."""
    return quality_rules.drop_rejected(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


@tidy
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each set of documents whose texts differ in white space at most."""
    return exact_dedup.drop_copies(docs)


@tidy
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


@tidy
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too."""
    return passages.cut_repeats(docs)


@tidy
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("passage deduplication", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a data folder; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = staged(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    remove_leftovers(spark)
    return docs
