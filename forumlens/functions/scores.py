"""Score columns: the toxicity value, the scored-row tests and classifier replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumlens.schemas import SCORE_ATTRIBUTES, SCORES

# Shape of a stored classifier reply: attribute name to its summary score.
RESPONSE_SCHEMA = "struct<attributeScores: map<string, struct<summaryScore: struct<value: double>>>>"


def toxicity() -> Column:
    return F.col("toxicity_scores.toxicity")


def has_scores() -> Column:
    return F.col("toxicity_scores").isNotNull()


def has_valid_toxicity() -> Column:
    """Scored for the distribution analyses: a toxicity value in [0, 1]."""
    t = toxicity()
    return has_scores() & t.isNotNull() & (t >= F.lit(0.0)) & (t <= F.lit(1.0))


def threshold_group(tox: Column, threshold: float) -> Column:
    """'high' above the threshold, 'low' at or below it, NULL for a NULL score."""
    return F.when(tox > F.lit(float(threshold)), F.lit("high")).when(tox <= F.lit(float(threshold)), F.lit("low"))


def scores_from_response(payload: Column) -> Column:
    """Six-attribute struct from a classifier reply.

    Field ``f`` is ``attributeScores.<NAME>.summaryScore.value`` where NAME
    lower-cased equals ``f``.  NULL for NULL or malformed payloads, payloads
    without an ``attributeScores`` object, or replies carrying none of the six.
    """
    parsed = F.from_json(payload, RESPONSE_SCHEMA)
    entries = F.map_entries(parsed.getField("attributeScores"))
    def named(attribute: str):
        return lambda e: F.lower(e.getField("key")) == F.lit(attribute)

    fields = []
    for name in SCORE_ATTRIBUTES:
        hit = F.filter(entries, named(name))
        fields.append(F.get(hit, 0).getField("value").getField("summaryScore").getField("value").alias(name))
    struct = F.struct(*fields)
    any_present = None
    for name in SCORE_ATTRIBUTES:
        c = struct.getField(name).isNotNull()
        any_present = c if any_present is None else (any_present | c)
    return F.when(any_present, struct).otherwise(F.lit(None).cast(SCORES))
