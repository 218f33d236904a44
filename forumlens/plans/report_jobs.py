"""Keyword, timeline and volume reports over a data folder, with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import keywords as kw
from forumlens.operators import timeline as tl
from forumlens.operators import volume as vol
from forumlens.plans.common import items, round_doubles


def run_keyword_contrast(spark: SparkSession, root: str) -> DataFrame:
    return round_doubles(kw.keyword_contrast(items(spark, root)))


def run_keyword_shift(spark: SparkSession, root: str) -> DataFrame:
    return round_doubles(kw.keyword_shift(items(spark, root)))


def run_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    return kw.keyword_counts(items(spark, root))


def run_keyword_stats(spark: SparkSession, root: str) -> DataFrame:
    return kw.keyword_stats(items(spark, root))


def run_match_totals(spark: SparkSession, root: str) -> DataFrame:
    return kw.match_totals(items(spark, root))


def run_keyword_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return kw.keyword_daily_trend(items(spark, root))


def run_platform_peak_day(spark: SparkSession, root: str) -> DataFrame:
    return tl.platform_peak_day(items(spark, root))


def run_peak_window(spark: SparkSession, root: str) -> DataFrame:
    return tl.peak_window(items(spark, root))


def run_peak_window_toxicity(spark: SparkSession, root: str) -> DataFrame:
    return round_doubles(tl.peak_window(items(spark, root), metric="toxicity"))


def run_anchor_peak_day(spark: SparkSession, root: str) -> DataFrame:
    return tl.anchor_peak_day(items(spark, root))


def run_event_response(spark: SparkSession, root: str) -> DataFrame:
    return round_doubles(tl.event_response(items(spark, root)))


def run_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    return vol.hourly_volume(items(spark, root))


def run_align_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    return vol.align_hourly_volume(items(spark, root))


def run_cumulative_volume(spark: SparkSession, root: str) -> DataFrame:
    return vol.cumulative_volume(items(spark, root))


def run_daily_board_activity(spark: SparkSession, root: str) -> DataFrame:
    return vol.daily_board_activity(items(spark, root))


def run_daily_new_threads(spark: SparkSession, root: str) -> DataFrame:
    return vol.daily_new_threads(items(spark, root))


def run_hourly_board_posts(spark: SparkSession, root: str) -> DataFrame:
    return vol.hourly_board_posts(items(spark, root))


def run_table_counts(spark: SparkSession, root: str) -> DataFrame:
    return vol.table_counts(items(spark, root))


def run_collection_summary(spark: SparkSession, root: str) -> DataFrame:
    return round_doubles(vol.collection_summary(items(spark, root)))
