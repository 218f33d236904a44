"""DuckDB SQL stating what the item union returns, used to check it and as a shared fragment.

The tables are views named ``board_posts``, ``submissions`` and ``post_comments``;
times are converted to UTC explicitly, so the result does not depend on the
DuckDB session zone.
"""

# The unified items with platform tags, identities, extracted text and UTC times.
ITEMS_SELECT = """
SELECT 'board_post' AS kind, '4chan' AS platform, board_name AS community,
       CAST(thread_number AS VARCHAR) AS thread_id, CAST(post_number AS VARCHAR) AS local_id,
       'board_post/' || board_name || '/' || CAST(post_number AS VARCHAR) || '/' || CAST(epoch_us(created_at) AS VARCHAR) AS item_id,
       CAST(NULL AS VARCHAR) AS title, json_extract_string(data, '$.com') AS body,
       coalesce(json_extract_string(data, '$.resto') = '0', false) AS is_thread_start,
       timezone('UTC', created_at) AS created_at, data, toxicity_scores
FROM board_posts
UNION ALL
SELECT 'submission', 'reddit', subreddit, post_id, post_id,
       'submission/' || CAST(epoch_us(created_at) AS VARCHAR) || '/' || subreddit || '/' || post_id,
       title, json_extract_string(data, '$.selftext'), false,
       timezone('UTC', created_at), data, toxicity_scores
FROM submissions
UNION ALL
SELECT 'comment', 'reddit', subreddit, post_id, comment_id,
       'comment/' || CAST(epoch_us(created_at) AS VARCHAR) || '/' || post_id || '/' || comment_id,
       CAST(NULL AS VARCHAR), json_extract_string(data, '$.body'), false,
       timezone('UTC', created_at), data, toxicity_scores
FROM post_comments
"""

UNIFY_ITEMS_SQL = ITEMS_SELECT


def sql_lower(expr: str) -> str:
    """Lower-casing with full case mapping for the dotted capital I, as the JVM does."""
    return f"lower(replace({expr}, chr(304), 'i' || chr(775)))"
