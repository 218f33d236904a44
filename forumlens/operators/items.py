"""The unified item frame and the row selections every analysis starts from.

``unify_items`` is a ``UNION ALL`` of the three stored tables with a platform
tag, an identity and the extracted text.  JSON fields are extracted with
per-column expressions, so a plan that never reads ``body`` never parses
``data``; a filter on the literal ``platform`` drops whole union branches.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.functions.ids import item_id_sql
from forumlens.sources.tables import StoredTables

ITEM_COLUMNS = (
    "kind", "platform", "community", "thread_id", "local_id", "item_id", "title", "body",
    "is_thread_start", "created_at", "data", "toxicity_scores",
)

PLATFORM_CHOICES = ("all", "4chan", "reddit")


def _project(df: DataFrame, exprs: list[str]) -> DataFrame:
    if "day" in df.columns:
        exprs = exprs + ["day"]
    return df.selectExpr(*exprs)


def board_items(board_posts: DataFrame) -> DataFrame:
    return _project(board_posts, [
        f"'{schemas.KIND_BOARD_POST}' AS kind",
        "'4chan' AS platform",
        "board_name AS community",
        "CAST(thread_number AS STRING) AS thread_id",
        "CAST(post_number AS STRING) AS local_id",
        f"{item_id_sql(schemas.KIND_BOARD_POST)} AS item_id",
        "CAST(NULL AS STRING) AS title",
        "get_json_object(data, '$.com') AS body",
        "coalesce(get_json_object(data, '$.resto') = '0', false) AS is_thread_start",
        "created_at",
        "data",
        "toxicity_scores",
    ])


def submission_items(submissions: DataFrame) -> DataFrame:
    return _project(submissions, [
        f"'{schemas.KIND_SUBMISSION}' AS kind",
        "'reddit' AS platform",
        "subreddit AS community",
        "post_id AS thread_id",
        "post_id AS local_id",
        f"{item_id_sql(schemas.KIND_SUBMISSION)} AS item_id",
        "title",
        "get_json_object(data, '$.selftext') AS body",
        "false AS is_thread_start",
        "created_at",
        "data",
        "toxicity_scores",
    ])


def comment_items(comments: DataFrame) -> DataFrame:
    return _project(comments, [
        f"'{schemas.KIND_COMMENT}' AS kind",
        "'reddit' AS platform",
        "subreddit AS community",
        "post_id AS thread_id",
        "comment_id AS local_id",
        f"{item_id_sql(schemas.KIND_COMMENT)} AS item_id",
        "CAST(NULL AS STRING) AS title",
        "get_json_object(data, '$.body') AS body",
        "false AS is_thread_start",
        "created_at",
        "data",
        "toxicity_scores",
    ])


def unify_items(board_posts: DataFrame, submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """``UNION ALL`` of the three stored tables as items; repeated rows stay repeated."""
    parts = [board_items(board_posts), submission_items(submissions), comment_items(comments)]
    keep_day = all("day" in p.columns for p in parts)
    if not keep_day:
        parts = [p.select(*ITEM_COLUMNS) for p in parts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def items_of(tables: StoredTables) -> DataFrame:
    return unify_items(tables.board_posts, tables.submissions, tables.comments)


def select_platform(items: DataFrame, platform: str = "all") -> DataFrame:
    """Keep '4chan', 'reddit' or both ('all')."""
    if platform not in PLATFORM_CHOICES:
        raise ValueError(f"platform must be one of {PLATFORM_CHOICES}, not {platform!r}")
    if platform == "all":
        return items
    return items.filter(F.col("platform") == F.lit(platform))


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    if isinstance(value, str):
        return _dt.date.fromisoformat(value[:10])
    raise ValueError(f"not a date: {value!r}")


def _as_timestamp(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        ts = value
    elif isinstance(value, _dt.date):
        ts = _dt.datetime(value.year, value.month, value.day)
    elif isinstance(value, str):
        ts = _dt.datetime.fromisoformat(value)
    else:
        raise ValueError(f"not a timestamp: {value!r}")
    if ts.tzinfo is not None:
        ts = ts.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return ts


def _ts_lit(ts: _dt.datetime) -> Column:
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp")


def period_condition(start=None, end=None, mode: str = "date", ts: str = "created_at") -> Column | None:
    """Bounds on ``created_at`` in one of three modes.

    ``date``: both UTC days included.  ``half_open``: ``start <= ts < end``.
    ``instant``: ``start <= ts <= end`` with date bounds at midnight.
    """
    if mode not in ("date", "half_open", "instant"):
        raise ValueError(f"unknown period mode {mode!r}")
    col = F.col(ts)
    cond = None

    def both(c):
        nonlocal cond
        cond = c if cond is None else (cond & c)

    if start is not None:
        if mode == "date":
            d = _as_date(start)
            both(col >= _ts_lit(_dt.datetime(d.year, d.month, d.day)))
        else:
            both(col >= _ts_lit(_as_timestamp(start)))
    if end is not None:
        if mode == "date":
            d = _as_date(end) + _dt.timedelta(days=1)
            both(col < _ts_lit(_dt.datetime(d.year, d.month, d.day)))
        elif mode == "half_open":
            both(col < _ts_lit(_as_timestamp(end)))
        else:
            both(col <= _ts_lit(_as_timestamp(end)))
    return cond


def _day_bounds(start, end, mode: str) -> Column | None:
    """Equivalent bounds on the ``day`` partition column, so folders are skipped."""
    cond = None
    if start is not None:
        d = _as_date(start) if mode == "date" else _as_timestamp(start).date()
        cond = F.col("day") >= F.lit(d)
    if end is not None:
        d = _as_date(end) if mode == "date" else _as_timestamp(end).date()
        c = F.col("day") <= F.lit(d)
        cond = c if cond is None else (cond & c)
    return cond


def filter_period(items: DataFrame, start=None, end=None, mode: str = "date") -> DataFrame:
    """Keep rows inside the optional bounds (see ``period_condition``)."""
    cond = period_condition(start, end, mode)
    if cond is None:
        return items
    out = items.filter(cond)
    if "day" in items.columns:
        out = out.filter(_day_bounds(start, end, mode))
    return out


def analysis_text(items: DataFrame, mode: str) -> DataFrame:
    """Add ``text`` by the rule of an analysis.

    ``body``: the extracted body.  ``title_body``: submissions use title+body,
    other kinds their body.  ``scoring``: a submission's first non-NULL of body,
    title and ''.  ``payload``: the stored JSON text.
    """
    from forumlens.functions.text import title_body

    if mode == "body":
        text = F.col("body")
    elif mode == "title_body":
        text = F.when(F.col("kind") == F.lit(schemas.KIND_SUBMISSION), title_body(F.col("title"), F.col("body"))).otherwise(
            F.col("body")
        )
    elif mode == "scoring":
        text = F.when(
            F.col("kind") == F.lit(schemas.KIND_SUBMISSION),
            F.coalesce(F.col("body"), F.col("title"), F.lit("")),
        ).otherwise(F.col("body"))
    elif mode == "payload":
        text = F.col("data")
    else:
        raise ValueError(f"unknown text mode {mode!r}")
    return items.withColumn("text", text)


def thread_starters(items: DataFrame, board: str = "pol") -> DataFrame:
    """Board posts on one board whose ``resto`` reads as 0."""
    return items.filter(
        (F.col("kind") == F.lit(schemas.KIND_BOARD_POST))
        & (F.col("community") == F.lit(board))
        & F.col("is_thread_start")
    )
