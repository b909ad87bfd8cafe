"""DuckDB reference queries for the topic plans."""

from rowtide.plans import sql_parts as sql

MESSAGE_OUTCOMES = f"""
WITH parsed AS (
    SELECT DISTINCT partition_id, msg_offset, broker_time, {sql.json_object("msg_value")} IS NULL AS is_malformed,
        {sql.text("msg_value", "event_id")} AS event_id, {sql.text("msg_value", "source.table")} AS table_name,
        {sql.text("msg_value", "operation")} AS operation,
        {sql.parse_rfc3339(sql.text("msg_value", "source.ts"))} AS source_timestamp,
        coalesce(json_type({sql.json_object("msg_value")}, '$.after') = 'OBJECT', false) AS has_after
    FROM topic_messages
),
readable AS (
    SELECT * FROM parsed
    WHERE event_id <> '' AND table_name <> '' AND operation IN {sql.OPERATIONS} AND source_timestamp IS NOT NULL
)
SELECT partition_id, msg_offset,
    CASE row_number() OVER (PARTITION BY event_id ORDER BY broker_time, partition_id, msg_offset)
        WHEN 1 THEN 'accepted' ELSE 'duplicate' END AS outcome,
    event_id, table_name, operation, source_timestamp, has_after
FROM readable
UNION ALL
SELECT partition_id, msg_offset, CASE WHEN is_malformed THEN 'malformed' ELSE 'invalid' END,
    NULL, NULL, NULL, NULL, NULL
FROM parsed ANTI JOIN readable USING (partition_id, msg_offset)
"""

DELIVERY_DISCREPANCIES = f"""
WITH received AS (
    SELECT {sql.text("msg_value", "event_id")} AS event_id, count(*) AS n, min(broker_time) AS first_broker_time
    FROM (SELECT DISTINCT * FROM topic_messages) WHERE event_id IS NOT NULL GROUP BY 1
)
SELECT event_id,
    CASE
        WHEN id IS NULL THEN 'unknown'
        WHEN n > 0 AND NOT published THEN 'unmarked'
        WHEN n > 1 THEN 'repeated'
        WHEN n IS NULL AND published AND published_at >= {sql.at("2024-01-18")} THEN 'lost'
    END AS finding,
    id AS log_id, coalesce(n, 0) AS n_messages, first_broker_time
FROM cdc_events FULL JOIN received USING (event_id) WHERE finding IS NOT NULL
"""

OUT_OF_ORDER_EVENTS = f"""
SELECT event_id, table_name, row_key, arrived_at,
    min(arrived_at) OVER ({sql.CHANGE_ORDER} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS overtaken_at
FROM {sql.KEYED_EVENTS}
JOIN (SELECT msg_key AS event_id, min(broker_time) AS arrived_at FROM topic_messages GROUP BY 1) USING (event_id)
QUALIFY overtaken_at < arrived_at
"""

OFFSET_GAPS = """
SELECT partition_id, lag(msg_offset) OVER in_order + 1 AS gap_from, msg_offset - 1 AS gap_to,
    msg_offset - lag(msg_offset) OVER in_order - 1 AS n_missing,
    lag(broker_time) OVER in_order AS time_before, broker_time AS time_after
FROM (SELECT DISTINCT * FROM topic_messages)
WINDOW in_order AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY n_missing > 0
"""
