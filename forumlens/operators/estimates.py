"""Toxicity estimates for items that wait for the rate-limited scorer, learned from the items already scored.

A linear model over hashed words is fitted on the executors with Spark ML: its size is fixed by the number of word
buckets, whatever the number of texts.  A fixed share of the scored items is held out, so every run also reports how good its
estimates are.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions.scores import toxicity
from forumlens.functions.text import lexicon_tokens
from forumlens.operators.scoring import pending_scoring, scoring_text
from forumlens.session import staged

#: Word buckets of the model, and texts that a word must be in before its own weight outweighs the mean.
WORD_BUCKETS, PRIOR_TEXTS = 1 << 16, 20.0
ESTIMATES_SCHEMA = "item_id string, part string, toxicity double, estimate double"


def held_out(item_id: Column) -> Column:
    """The items kept for checking: those whose MD5 digest starts with 0, 1 or 2."""
    return F.substring(F.md5(item_id), 1, 1).isin("0", "1", "2")


def estimate_pending_toxicity(items: DataFrame, score_log: DataFrame, buckets: int = WORD_BUCKETS,
                              prior_texts: float = PRIOR_TEXTS) -> DataFrame:
    """``(item_id, part, toxicity, estimate)``: held-out scored items (``check``) and pending ones (``pending``).

    Estimates lie in [0, 1] and depend on the text alone; ``toxicity`` is what ``check`` items are stored with.  Without
    scored items to learn from there are no rows.
    """
    known = scoring_text(items).where(toxicity().isNotNull() & F.col("text").isNotNull())
    known = known.select("item_id", toxicity().alias("toxicity"), F.when(held_out(F.col("item_id")), "check").otherwise("train").alias("part"), "text")
    waiting = pending_scoring(items, score_log, max_chars=None).select("item_id", F.lit(None).cast("double").alias("toxicity"), F.lit("pending").alias("part"), "text")
    words = F.array_distinct(lexicon_tokens(F.col("text")))
    texts = staged(known.unionByName(waiting).select("item_id", "part", "toxicity", words.alias("words")), "estimate-words")
    training = texts.where("part = 'train'")
    n_training = training.count()
    if n_training == 0:
        return items.sparkSession.createDataFrame([], ESTIMATES_SCHEMA)
    hashed = HashingTF(numFeatures=buckets, binary=True, inputCol="words", outputCol="features")
    # Features keep their scale, so that the penalty holds back rare words.
    learner = LinearRegression(
        labelCol="toxicity", predictionCol="raw", regParam=prior_texts / n_training, standardization=False, maxIter=50, solver="l-bfgs"
    )
    model = learner.fit(hashed.transform(training))
    estimated = model.transform(hashed.transform(texts.where("part != 'train'")))
    return estimated.select("item_id", "part", "toxicity", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "raw")).alias("estimate"))
