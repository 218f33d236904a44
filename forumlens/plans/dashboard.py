"""The five interactive analyses behind the dashboard, for user-chosen parameters.

``Dashboard.request(name, **params)`` validates the parameters of one analysis
(raising ``ValueError`` on bad ones) and returns its result frames.  Serving
them over HTTP is left to the caller; the analyses are ordinary lazy plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import distribution as dist
from forumlens.operators import keywords as kw
from forumlens.operators import terms
from forumlens.operators import timeline as tl
from forumlens.plans.common import items

ANALYSES = ("distribution", "keywords", "attributes", "temporal", "vocabulary")


class Dashboard:
    def __init__(self, items_df: DataFrame):
        self.items = items_df

    def distribution(self, platform: str = "all", start=None, end=None) -> dict[str, DataFrame]:
        return {
            "histogram": dist.toxicity_histogram(self.items, platform, start, end),
            "stats": dist.toxicity_stats(self.items, platform, start, end),
            "cdf": dist.toxicity_cdf_compact(self.items, platform, start, end),
        }

    def keywords(self, platform: str = "all", threshold: float = 0.35, keywords: Sequence[str] | None = None) -> dict[str, DataFrame]:
        if not 0.0 <= float(threshold) <= 1.0:
            raise ValueError("threshold must lie in [0, 1]")
        return {"contrast": kw.keyword_contrast(self.items, keywords, threshold, platform)}

    def attributes(self, platform: str = "all", start=None, end=None, show_ratio: bool = True) -> dict[str, DataFrame]:
        out = {"means": dist.attribute_means(self.items, platform, start, end)}
        if show_ratio:
            out["ratio"] = dist.attribute_ratio(self.items, start, end)
        return out

    def temporal(self, keyword: str = "ukraine", window_days: int = 3, platform: str = "all", metric: str = "volume") -> dict[str, DataFrame]:
        if platform not in ("all", "4chan", "reddit"):
            raise ValueError("platform must be 'all', '4chan' or 'reddit'")
        window = tl.peak_window(self.items, keyword, int(window_days), metric)
        peaks = tl.platform_peak_day(self.items, keyword)
        if platform != "all":
            window = window.filter(F.col("platform") == F.lit(platform))
            peaks = peaks.filter(F.col("platform") == F.lit(platform))
        return {"window": window, "peaks": peaks}

    def vocabulary(self, platform: str = "4chan", threshold: float = 0.35, top_n: int = 20) -> dict[str, DataFrame]:
        return {"top_terms": terms.top_toxic_terms(self.items, platform, threshold, int(top_n))}

    def request(self, name: str, **params) -> dict[str, DataFrame]:
        if name not in ANALYSES:
            raise ValueError(f"unknown analysis {name!r}; choose one of {ANALYSES}")
        return getattr(self, name)(**params)


def answers_long_form(answers: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Stack analysis results as ``(analysis, part, row)`` with each row as JSON text."""
    parts = []
    for analysis, frames in answers.items():
        for part, df in frames.items():
            parts.append(
                df.select(
                    F.lit(analysis).alias("analysis"),
                    F.lit(part).alias("part"),
                    F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_dashboard_api(spark: SparkSession, root: str) -> DataFrame:
    """Every analysis with its default parameters."""
    board = Dashboard(items(spark, root))
    return answers_long_form({name: board.request(name) for name in ANALYSES})
