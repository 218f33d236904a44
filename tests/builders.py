"""Small typed frames for tests; every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from forumlens import schemas

UTC = dt.timezone.utc


def ts(text: str | None) -> dt.datetime | None:
    """A naive UTC datetime from ISO text (sessions in the tests run in UTC); None stays None."""
    return None if text is None else dt.datetime.fromisoformat(text)


def scores(tox=None, **others):
    if tox is None and not others:
        return None
    out = {a: None for a in schemas.SCORE_ATTRIBUTES}
    out["toxicity"] = tox
    out.update(others)
    return out


def board(spark, rows):
    """rows: dicts with board, thread, post, at, optional com, resto, tox, extra."""
    out = []
    for r in rows:
        data = {"no": r["post"], "time": int(ts(r["at"]).replace(tzinfo=UTC).timestamp()), "resto": r.get("resto", r["thread"])}
        if r.get("com") is not None:
            data["com"] = r["com"]
        data.update(r.get("extra", {}))
        out.append((r.get("board", "pol"), r["thread"], r["post"], ts(r["at"]), json.dumps(data), r.get("scores", scores(r.get("tox")))))
    return spark.createDataFrame(out, schemas.BOARD_POSTS)


def submissions(spark, rows):
    out = []
    for r in rows:
        data = {"id": r["post_id"], "created_utc": float(ts(r["at"]).replace(tzinfo=UTC).timestamp()), "title": r.get("title")}
        if "selftext" in r:
            data["selftext"] = r["selftext"]
        data.update(r.get("extra", {}))
        out.append((r.get("subreddit", "news"), r["post_id"], ts(r["at"]), r.get("author"), r.get("title"), json.dumps(data),
                    r.get("scores", scores(r.get("tox")))))
    return spark.createDataFrame(out, schemas.SUBMISSIONS)


def comments(spark, rows):
    out = []
    for r in rows:
        data = {"id": r["comment_id"], "created_utc": float(ts(r["at"]).replace(tzinfo=UTC).timestamp())}
        if r.get("body") is not None:
            data["body"] = r["body"]
        out.append((r.get("subreddit", "news"), r.get("post_id", "p1"), r["comment_id"], ts(r["at"]), json.dumps(data),
                    r.get("scores", scores(r.get("tox")))))
    return spark.createDataFrame(out, schemas.COMMENTS)


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def raw(spark, rows):
    """rows: (feed, community, resource_id, fetched_at text, payload text or None)."""
    return spark.createDataFrame([(f, c, r, ts(at), p) for f, c, r, at, p in rows], schemas.RAW_POLLS)
