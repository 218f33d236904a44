"""Declared schemas of the stored tables, the landed polls and the side tables.

Every read declares its schema; nothing is inferred.  Times are UTC instants.
"""

from pyspark.sql import types as T

# The six toxicity attributes in their stored order.
SCORE_ATTRIBUTES = (
    "toxicity",
    "severe_toxicity",
    "identity_attack",
    "insult",
    "profanity",
    "threat",
)

SCORES = T.StructType([T.StructField(a, T.DoubleType(), True) for a in SCORE_ATTRIBUTES])

BOARD_POSTS = T.StructType(
    [
        T.StructField("board_name", T.StringType(), True),
        T.StructField("thread_number", T.LongType(), True),
        T.StructField("post_number", T.LongType(), True),
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("data", T.StringType(), True),
        T.StructField("toxicity_scores", SCORES, True),
    ]
)

SUBMISSIONS = T.StructType(
    [
        T.StructField("subreddit", T.StringType(), True),
        T.StructField("post_id", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("author", T.StringType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("data", T.StringType(), True),
        T.StructField("toxicity_scores", SCORES, True),
    ]
)

COMMENTS = T.StructType(
    [
        T.StructField("subreddit", T.StringType(), True),
        T.StructField("post_id", T.StringType(), True),
        T.StructField("comment_id", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("data", T.StringType(), True),
        T.StructField("toxicity_scores", SCORES, True),
    ]
)

RAW_POLLS = T.StructType(
    [
        T.StructField("feed", T.StringType(), True),
        T.StructField("community", T.StringType(), True),
        T.StructField("resource_id", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

CLASSIFIER_RESPONSES = T.StructType(
    [
        T.StructField("item_id", T.StringType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

SCORE_LOG = T.StructType(
    [
        T.StructField("item_id", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("toxicity_scores", SCORES, True),
    ]
)

LEXICON = T.StructType(
    [
        T.StructField("term", T.StringType(), True),
        T.StructField("role", T.StringType(), True),
        T.StructField("weight", T.DoubleType(), True),
    ]
)

# Table kinds and their stored-table names and unique keys.
KIND_BOARD_POST = "board_post"
KIND_SUBMISSION = "submission"
KIND_COMMENT = "comment"
KINDS = (KIND_BOARD_POST, KIND_SUBMISSION, KIND_COMMENT)

TABLE_SCHEMAS = {
    KIND_BOARD_POST: BOARD_POSTS,
    KIND_SUBMISSION: SUBMISSIONS,
    KIND_COMMENT: COMMENTS,
}

TABLE_KEYS = {
    KIND_BOARD_POST: ("board_name", "post_number", "created_at"),
    KIND_SUBMISSION: ("created_at", "subreddit", "post_id"),
    KIND_COMMENT: ("created_at", "post_id", "comment_id"),
}

PLATFORM_OF_KIND = {
    KIND_BOARD_POST: "4chan",
    KIND_SUBMISSION: "reddit",
    KIND_COMMENT: "reddit",
}

PLATFORMS = ("4chan", "reddit")
