"""The topic partition audit in DuckDB SQL."""

TOPIC_PARTITION_AUDIT = """
WITH messages AS (
    SELECT msg_partition, msg_offset, epoch_us(msg_time) AS sent, count(*) AS copies FROM listing_messages GROUP BY ALL
), compared AS (
    SELECT *, msg_offset - max(msg_offset) OVER earlier - 1 AS skipped, max(sent) OVER earlier - sent AS lateness
    FROM messages
    WINDOW earlier AS (PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT msg_partition, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gaps,
       count(*) FILTER (lateness > 0) AS late_messages, greatest(max(lateness), 0) AS max_late_us
FROM compared GROUP BY msg_partition
"""
