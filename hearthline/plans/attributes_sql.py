"""DuckDB SQL queries for the model call reports."""

MODEL_CALL_OUTCOMES = """
WITH planned AS (
    SELECT DISTINCT detail_id, unnest([1, 2, 3]) AS attempt FROM model_replies
)
SELECT detail_id,
       CASE coalesce(http_status, 503) WHEN 200 THEN 'answered' WHEN 503 THEN 'exhausted' ELSE 'refused' END AS outcome,
       attempt AS attempts, http_status AS last_status, [0, 1, 3][attempt] AS waited_s,
       CASE WHEN http_status = 200 THEN body END AS body
FROM planned LEFT JOIN model_replies USING (detail_id, attempt)
WHERE attempt = 3 OR http_status <> 503
QUALIFY row_number() OVER (PARTITION BY detail_id ORDER BY attempt) = 1
"""

MODEL_USAGE_DAILY = """
WITH days AS (
    SELECT (sent_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS attempts, count(DISTINCT detail_id) AS pages,
           count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (http_status = 200) AS answered,
           count(*) FILTER (http_status = 503) AS busy, count(*) FILTER (http_status = 429) AS throttled,
           count(*) FILTER (http_status IS NULL) AS unreachable,
           attempts - answered - busy - throttled - unreachable AS other_errors,
           list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS latencies
    FROM (SELECT DISTINCT * FROM model_replies) GROUP BY day
)
SELECT * EXCLUDE (latencies),
       latencies[(50 * len(latencies) + 99) // 100] AS p50_ms,
       latencies[(95 * len(latencies) + 99) // 100] AS p95_ms,
       latencies[(99 * len(latencies) + 99) // 100] AS p99_ms
FROM days
"""
