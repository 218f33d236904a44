"""Presentation form of the report tables: thousands separators, ISO dates, capitalised keywords.

* The collection summary is transposed into seven metric rows, one column per
  table.  Comments show ``N/A`` for start, end and duration, as the original
  report did.
* The daily activity table has ``Date, Total Posts, New Threads Created``.
* The keyword table has ``Keyword, 4chan, Reddit Posts, Reddit Comments,
  Total``, in list order.

Counts carry thousands separators, coverage one decimal and the mean three,
rounded half to even on the binary value (``format_number``; ``format_string``
would round 0.25 up to 0.3).
Values are strings; ``write_report`` writes them as a CSV file with a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.operators import keywords as kw
from forumlens.operators import volume as vol
from forumlens.plans.common import items

SUMMARY_COLUMNS = {schemas.KIND_BOARD_POST: "4chan", schemas.KIND_SUBMISSION: "Reddit Posts", schemas.KIND_COMMENT: "Reddit Comments"}
SUMMARY_METRICS = (
    "Total Posts/Comments",
    "Collection Start",
    "Collection End",
    "Duration (days)",
    "Posts with Toxicity",
    "Toxicity Coverage (%)",
    "Avg Toxicity Score",
)


def thousands(col) -> F.Column:
    return F.format_number(col, 0)


def capitalise(col) -> F.Column:
    """First character upper-cased, the rest lower-cased (``initcap`` would capitalise every word)."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def format_summary(summary: DataFrame) -> DataFrame:
    """``Metric`` plus one string column per table, seven rows."""
    def pick(kind: str, col: str):
        return F.max(F.when(F.col("kind") == F.lit(kind), F.col(col)))

    cols = []
    for kind in schemas.KINDS:
        for c in ("n_rows", "first_at", "last_at", "duration_days", "n_scored", "coverage_pct", "mean_toxicity"):
            cols.append(pick(kind, c).alias(f"{kind}_{c}"))
    wide = summary.agg(*cols)

    def values(kind: str) -> list:
        def c(name):
            return F.col(f"{kind}_{name}")

        dated = kind != schemas.KIND_COMMENT
        na = F.lit("N/A")
        return [
            thousands(c("n_rows")),
            F.coalesce(F.date_format(c("first_at"), "yyyy-MM-dd"), na) if dated else na,
            F.coalesce(F.date_format(c("last_at"), "yyyy-MM-dd"), na) if dated else na,
            F.coalesce(c("duration_days").cast("string"), na) if dated else na,
            thousands(c("n_scored")),
            F.when(c("n_rows") > F.lit(0), F.format_number(c("coverage_pct"), 1)).otherwise(F.lit("0")),
            F.format_number(c("mean_toxicity"), 3),
        ]

    per_kind = {kind: values(kind) for kind in schemas.KINDS}
    rows = []
    for i, metric in enumerate(SUMMARY_METRICS):
        rows.append(F.struct(F.lit(metric).alias("Metric"), *[per_kind[k][i].alias(SUMMARY_COLUMNS[k]) for k in schemas.KINDS]))
    return wide.select(F.inline(F.array(*rows)))


def format_daily_activity(daily: DataFrame) -> DataFrame:
    return daily.orderBy("day").select(
        F.date_format("day", "yyyy-MM-dd").alias("Date"),
        thousands(F.col("total_posts")).alias("Total Posts"),
        thousands(F.col("new_threads")).alias("New Threads Created"),
    )


def format_keyword_counts(counts: DataFrame) -> DataFrame:
    return counts.orderBy("position").select(
        capitalise(F.col("keyword")).alias("Keyword"),
        thousands(F.col("board_n")).alias("4chan"),
        thousands(F.col("submission_n")).alias("Reddit Posts"),
        thousands(F.col("comment_n")).alias("Reddit Comments"),
        thousands(F.col("total")).alias("Total"),
    )


def write_report(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One CSV file with a header; the reports are a few dozen rows at most."""
    report.coalesce(1).write.mode(mode).option("header", "true").option("escape", '"').csv(path)


def run_summary_table(spark: SparkSession, root: str) -> DataFrame:
    return format_summary(vol.collection_summary(items(spark, root)))


def run_daily_post_counts_table(spark: SparkSession, root: str) -> DataFrame:
    return format_daily_activity(vol.daily_board_activity(items(spark, root)))


def run_keyword_frequency_table(spark: SparkSession, root: str) -> DataFrame:
    return format_keyword_counts(kw.keyword_counts(items(spark, root)))
