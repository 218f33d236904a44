"""Multi-output report jobs: the keyword filter report, the sentiment report and the volume report.

Each job returns its headline frame and, where asked, writes its other outputs
below a folder given by the caller (or a new folder below the shared
checkpoint folder).  Outputs are computed from one plan per table, so the
stored tables are scanned once per output rather than once per keyword.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.functions.keywords import CONFLICT_KEYWORDS, TREND_KEYWORDS, mentions, mentions_any, normalise_keywords
from forumlens.operators import keywords as kw
from forumlens.operators import sentiment as sen
from forumlens.operators import volume as vol
from forumlens.operators.items import items_of
from forumlens.plans.common import round_doubles, side, stored
from forumlens.session import scratch_path, staged
from forumlens.sources.exports import (
    board_export_rows,
    comment_export_rows,
    export_board_matches,
    export_submission_matches,
    export_text,
    submission_export_rows,
    write_export,
)
from forumlens.sources.tables import StoredTables


@dataclass(frozen=True)
class KeywordReport:
    stats: DataFrame
    totals: DataFrame
    export_dir: str

    def export_path(self, kind: str) -> str:
        return f"{self.export_dir}/{EXPORT_FOLDERS[kind]}"


EXPORT_FOLDERS = {
    schemas.KIND_BOARD_POST: "board_posts",
    schemas.KIND_SUBMISSION: "submissions",
    schemas.KIND_COMMENT: "comments",
}


def keyword_filter_report(tables: StoredTables, export_dir: str, keywords: Sequence[str] | None = None,
                          write_tables: bool = True) -> KeywordReport:
    """Write the three keyword exports to ``export_dir`` and return the counts and totals.

    Each stored table is scanned once: its matching rows, with one flag per
    keyword, are staged below the shared checkpoint folder; the export, the per-keyword counts
    and the any-keyword totals are all read from that subset, which holds every
    row that any count could include.  With ``write_tables`` the counts and
    totals are also written beside the exports as ``keyword_stats`` and
    ``match_totals`` CSV files.
    """
    kws = normalise_keywords(keywords, CONFLICT_KEYWORDS)
    spark = tables.board_posts.sparkSession
    exporters = {
        schemas.KIND_BOARD_POST: (tables.board_posts, board_export_rows),
        schemas.KIND_SUBMISSION: (tables.submissions, submission_export_rows),
        schemas.KIND_COMMENT: (tables.comments, comment_export_rows),
    }
    staging = scratch_path(spark, "keyword-matches")
    per_kind = []
    for kind, (table, to_export) in exporters.items():
        lowered = F.lower(F.col("data"))
        flagged = table.filter(mentions_any(lowered, kws)).select(
            "*", *[mentions(lowered, k).alias(f"kw{i}") for i, k in enumerate(kws)]
        )
        stage = f"{staging}/{EXPORT_FOLDERS[kind]}"
        flagged.write.parquet(stage)
        matched = spark.read.schema(flagged.schema).parquet(stage)
        write_export(to_export(matched), f"{export_dir}/{EXPORT_FOLDERS[kind]}")
        per_kind.append(
            matched.agg(
                F.count(F.lit(1)).alias("any_n"), *[F.count_if(F.col(f"kw{i}")).alias(f"k{i}") for i in range(len(kws))]
            ).withColumn("kind", F.lit(kind))
        )
    counts = per_kind[0].unionByName(per_kind[1]).unionByName(per_kind[2])
    stats = _keyword_rows(counts, kws).filter(F.col("total") > F.lit(0))
    totals = _total_rows(counts)
    report = KeywordReport(stats, totals, export_dir)
    if write_tables:
        report.stats.orderBy("position").coalesce(1).write.option("header", "true").csv(f"{export_dir}/keyword_stats")
        report.totals.coalesce(1).write.option("header", "true").csv(f"{export_dir}/match_totals")
    return report


def _keyword_rows(counts: DataFrame, kws: Sequence[str]) -> DataFrame:
    """Per keyword, the matches of each table from the three-row per-table counts."""
    def of(kind: str, i: int):
        return F.sum(F.when(F.col("kind") == F.lit(kind), F.col(f"k{i}")).otherwise(F.lit(0)))

    aggs = []
    for i in range(len(kws)):
        aggs += [of(kind, i).alias(f"{kind}{i}") for kind in schemas.KINDS]
    wide = counts.agg(*aggs)
    structs = [
        F.struct(
            F.lit(k).alias("keyword"),
            F.lit(i + 1).alias("position"),
            F.col(f"board_post{i}").cast("bigint").alias("board_n"),
            F.col(f"submission{i}").cast("bigint").alias("submission_n"),
            F.col(f"comment{i}").cast("bigint").alias("comment_n"),
            (F.col(f"board_post{i}") + F.col(f"submission{i}") + F.col(f"comment{i}")).cast("bigint").alias("total"),
        )
        for i, k in enumerate(kws)
    ]
    return wide.select(F.inline(F.array(*structs)))


def _total_rows(counts: DataFrame) -> DataFrame:
    """Rows matching any keyword per table and overall, from the per-table counts."""
    aggs = [F.sum(F.when(F.col("kind") == F.lit(k), F.col("any_n")).otherwise(F.lit(0))).alias(k) for k in schemas.KINDS]
    wide = counts.agg(*aggs, F.sum("any_n").alias("all_kinds"))
    structs = [F.struct(F.lit(k).alias("kind"), F.col(k).cast("bigint").alias("n")) for k in schemas.KINDS]
    structs.append(F.struct(F.lit("all").alias("kind"), F.col("all_kinds").cast("bigint").alias("n")))
    return wide.select(F.inline(F.array(*structs)))


def run_keyword_filter_report(spark: SparkSession, root: str) -> DataFrame:
    report = keyword_filter_report(stored(spark, root), scratch_path(spark, "keyword-report"))
    return report.stats


def _write_tables(frames: dict[str, DataFrame], out_dir: str, mode: str) -> None:
    for name, df in frames.items():
        df.write.mode(mode).parquet(f"{out_dir}/{name}")


@dataclass(frozen=True)
class SentimentReport:
    shares: DataFrame
    by_keyword: DataFrame
    common: DataFrame

    def write(self, out_dir: str, mode: str = "errorifexists") -> None:
        """Store the three tables as Parquet folders under ``out_dir``."""
        _write_tables({"shares": self.shares, "by_keyword": self.by_keyword, "common": self.common}, out_dir, mode)


def sentiment_report(spark: SparkSession, board_export: str, submission_export: str, lexicon: DataFrame) -> SentimentReport:
    """Compound sentiment of the board and submission exports: shares, per keyword, and common keywords."""
    texts = export_text(spark, board_export, schemas.KIND_BOARD_POST).unionByName(
        export_text(spark, submission_export, schemas.KIND_SUBMISSION)
    )
    report = sen.ExportSentiment(texts, lexicon)
    report.totals = staged(report.totals, "text-sentiment")
    return SentimentReport(report.shares(), report.by_keyword(), report.common())


def run_sentiment_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the three tables of the report over new exports of the data folder, and return the class shares."""
    tables = stored(spark, root)
    export_dir = scratch_path(spark, "sentiment-exports")
    board = f"{export_dir}/{EXPORT_FOLDERS[schemas.KIND_BOARD_POST]}"
    subs = f"{export_dir}/{EXPORT_FOLDERS[schemas.KIND_SUBMISSION]}"
    write_export(export_board_matches(tables.board_posts), board)
    write_export(export_submission_matches(tables.submissions), subs)
    report = sentiment_report(spark, board, subs, side(spark, root, "lexicon"))
    out = scratch_path(spark, "sentiment-report")
    report.write(out)
    return round_doubles(spark.read.schema(report.shares.schema).parquet(f"{out}/shares"))


@dataclass(frozen=True)
class VolumeReport:
    hourly: DataFrame
    cumulative: DataFrame
    keyword_trend: DataFrame
    table_counts: DataFrame

    def write(self, out_dir: str, mode: str = "errorifexists") -> None:
        """Store the four tables as Parquet folders under ``out_dir``."""
        _write_tables(
            {"hourly": self.hourly, "cumulative": self.cumulative, "keyword_trend": self.keyword_trend,
             "table_counts": self.table_counts},
            out_dir, mode,
        )


def volume_report(items: DataFrame, keywords: Sequence[str] | None = None) -> VolumeReport:
    """Hourly series and running totals of both platforms, the daily keyword trend and table sizes."""
    kws = normalise_keywords(keywords, TREND_KEYWORDS)
    return VolumeReport(
        vol.align_hourly_volume(items),
        vol.cumulative_volume(items),
        kw.keyword_daily_trend(items, kws),
        vol.table_counts(items),
    )


def run_volume_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the four tables of the report, and return the running totals."""
    report = volume_report(items_of(stored(spark, root)))
    out = scratch_path(spark, "volume-report")
    report.write(out)
    return spark.read.schema(report.cumulative.schema).parquet(f"{out}/cumulative")


def _export_job(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Write one keyword export as CSV and return its rows.

    The matching rows are staged below the shared checkpoint folder first, so
    the table is scanned once and the returned rows are read from that subset.
    """
    tables = stored(spark, root)
    table, to_export = {
        schemas.KIND_BOARD_POST: (tables.board_posts, board_export_rows),
        schemas.KIND_SUBMISSION: (tables.submissions, submission_export_rows),
        schemas.KIND_COMMENT: (tables.comments, comment_export_rows),
    }[kind]
    base = scratch_path(spark, "export")
    matches = table.filter(mentions_any(F.lower(F.col("data")), CONFLICT_KEYWORDS))
    matches.write.parquet(f"{base}/_matches")
    export = to_export(spark.read.schema(matches.schema).parquet(f"{base}/_matches"))
    write_export(export, f"{base}/{EXPORT_FOLDERS[kind]}")
    return export


def run_export_board_matches(spark: SparkSession, root: str) -> DataFrame:
    return _export_job(spark, root, schemas.KIND_BOARD_POST)


def run_export_submission_matches(spark: SparkSession, root: str) -> DataFrame:
    return _export_job(spark, root, schemas.KIND_SUBMISSION)


def run_export_comment_matches(spark: SparkSession, root: str) -> DataFrame:
    return _export_job(spark, root, schemas.KIND_COMMENT)


def run_read_export_text(spark: SparkSession, root: str) -> DataFrame:
    """Write the three exports, read them back and pick each row's sentiment text."""
    report = keyword_filter_report(stored(spark, root), scratch_path(spark, "exports"), write_tables=False)
    parts = [export_text(spark, report.export_path(k), k) for k in schemas.KINDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
