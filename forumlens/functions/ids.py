"""Row identities.

An item is named by its kind and the unique key of its table, joined by ``/``,
with the time as epoch microseconds:

* ``board_post/<board_name>/<post_number>/<µs>``
* ``submission/<µs>/<subreddit>/<post_id>``
* ``comment/<µs>/<post_id>/<comment_id>``

The same identity keys scores, the score log and the stored rows, so it uses the
insert key, which includes the creation time.  The expressions are SQL text over
the stored columns.
"""

from forumlens import schemas

_MICROS = "CAST(unix_micros(created_at) AS STRING)"

ITEM_ID_SQL = {
    schemas.KIND_BOARD_POST: f"concat_ws('/', '{schemas.KIND_BOARD_POST}', board_name, CAST(post_number AS STRING), {_MICROS})",
    schemas.KIND_SUBMISSION: f"concat_ws('/', '{schemas.KIND_SUBMISSION}', {_MICROS}, subreddit, post_id)",
    schemas.KIND_COMMENT: f"concat_ws('/', '{schemas.KIND_COMMENT}', {_MICROS}, post_id, comment_id)",
}


def item_id_sql(kind: str) -> str:
    """Identity expression over the columns of stored table ``kind``."""
    if kind not in ITEM_ID_SQL:
        raise ValueError(f"unknown kind {kind!r}")
    return ITEM_ID_SQL[kind]
