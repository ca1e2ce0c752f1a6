"""DuckDB SQL queries that compute the final state of the model service monitors."""

STREAM_MODEL_ERROR_RATE = """
WITH placed AS (
    SELECT http_status, to_timestamp(900 * (floor(epoch(sent_at) / 900) - unnest([0, 1, 2, 3]))) AS window_start
    FROM (SELECT DISTINCT * FROM model_replies)
)
SELECT window_start, count(*) AS attempts, count(*) FILTER (http_status IS DISTINCT FROM 200) AS errors,
       errors / attempts AS error_rate, attempts >= 20 AND error_rate >= 0.5 AS alert
FROM placed GROUP BY window_start
"""

STREAM_PAGE_REPLY_JOIN = """
SELECT page.detail_id, url, fetched_at, attempt, sent_at, attempt IS NOT NULL AS in_time
FROM detail_pages AS page LEFT JOIN model_replies AS reply
  ON reply.detail_id = page.detail_id AND http_status = 200
 AND sent_at BETWEEN fetched_at AND fetched_at + INTERVAL 60 SECONDS
WHERE html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY page.detail_id ORDER BY sent_at, attempt) = 1
"""
