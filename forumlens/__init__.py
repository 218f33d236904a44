"""Spark analytics for forum toxicity data.

The package turns landed forum poll responses into deduplicated, day-partitioned
tables, attaches toxicity scores from a pluggable scorer, and compares platforms
through distributions, keyword contrasts, event timelines, volume reports,
sentiment and TF-IDF vocabularies.  Every operator is a function from DataFrames
to a DataFrame, so the same code runs on a laptop and on a cluster.
"""

from forumlens.schemas import SCORE_ATTRIBUTES, SCORES

__all__ = ["SCORES", "SCORE_ATTRIBUTES"]
