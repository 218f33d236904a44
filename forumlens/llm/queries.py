"""The corpus operators applied to the documents table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm import (
    byte_network,
    exact_dedup,
    filter_audit,
    language_id,
    licences,
    merge_replay,
    near_dedup,
    packing,
    passages,
    quality_rules,
    token_files,
)
from forumlens.llm.frames import held_out
from forumlens.llm.token_chunks import tokenizer_file
from forumlens.session import scratch_path

#: How the ranks of byte_bpe_multi_50k.tiktoken expect texts to be split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fold."""
    docs = read_documents(spark, folder)
    model = language_id.learn_languages(docs.where("doc_id is not null").where(~held_out(F.col("doc_id"))))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document, and whether it stays."""
    judged = quality_rules.judge_documents(read_documents(spark, folder), read_labels(spark, folder))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly"
    )


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out fold."""
    labels = read_labels(spark, folder).where(~held_out(F.col("doc_id")))
    scored = byte_network.score_quality(read_documents(spark, folder), labels)
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def run_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document."""
    found = near_dedup.group_near_copies(read_documents(spark, folder))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that a document shares with an earlier one."""
    return passages.find_repeats(read_documents(spark, folder)).drop("row_file", "row_index")


def run_licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, labels and expressions of every document."""
    return licences.scan_licences(read_documents(spark, folder))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens."""
    return packing.pack_documents(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files; per document, what the files hold of it."""
    target = scratch_path(spark, "token-files")
    manifest = token_files.write_token_files(read_documents(spark, folder), target, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(manifest).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def run_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with equal text stays."""
    marked = exact_dedup.mark_copies(read_documents(spark, folder))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def run_merge_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with byte-level BPE and decoded again, as digests."""
    return merge_replay.round_trips(read_documents(spark, folder), tokenizer_file("byte_bpe_multi_50k.tiktoken"), SPLIT_PATTERN)


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove in every order, per language."""
    return filter_audit.audit_filters(read_documents(spark, folder), read_labels(spark, folder))
