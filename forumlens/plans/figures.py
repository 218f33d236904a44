"""The data behind the eight report figures, computed in one run.

1. polarity classes per platform; 2. fifty-bin toxicity histograms; 3. toxicity
CDFs, one point per distinct score; 4. keyword shift between toxicity groups; 5. attribute means and ratios;
6. the event response timeline; 7. daily new threads on one board; 8. hourly
posts on that board.  Each figure is a DataFrame; ``long_form`` stacks them as
``(figure, row)`` with each row as JSON text, for storage in one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import distribution as dist
from forumlens.operators import keywords as kw
from forumlens.operators import sentiment as sen
from forumlens.operators import timeline as tl
from forumlens.operators import volume as vol
from forumlens.plans.common import items, side


def analysis_figures(items_df: DataFrame, lexicon: DataFrame, board: str = "pol") -> dict[str, DataFrame]:
    ratio = dist.attribute_ratio(items_df, fill_zero=True)
    return {
        "1_polarity": sen.polarity_summary(items_df, lexicon),
        "2_histogram": dist.toxicity_histogram_auto(items_df),
        "3_cdf": dist.toxicity_cdf_compact(items_df),
        "4_keyword_shift": kw.keyword_shift(items_df),
        "5_attribute_means": ratio,
        "6_event_response": tl.event_response(items_df),
        "7_daily_new_threads": vol.daily_new_threads(items_df, board),
        "8_hourly_posts": vol.hourly_board_posts(items_df, board),
    }


def long_form(figures: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.select(F.lit(name).alias("figure"), F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))
        for name, df in figures.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_figures(figures: dict[str, DataFrame], out_dir: str, mode: str = "overwrite") -> None:
    """Write each figure's data as its own Parquet folder under ``out_dir``."""
    for name, df in figures.items():
        df.write.mode(mode).parquet(f"{out_dir}/{name}")


def run_analysis_figures(spark: SparkSession, root: str) -> DataFrame:
    return long_form(analysis_figures(items(spark, root), side(spark, root, "lexicon")))
