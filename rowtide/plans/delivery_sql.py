"""DuckDB reference queries for the delivery plans, excluding implementation-dependent IDs, JSON text and estimates."""

from rowtide.plans import sql_parts as sql

SERVICE_DELIVERIES = f"""
SELECT table_name, row_key, operation, source_timestamp, id AS old_id, true AS published
FROM cdc_events WHERE NOT cdc_events.published
UNION ALL SELECT table_name, row_key, 'UPSERT', updated_at, NULL, true FROM {sql.CHANGED_SOURCE_ROWS}
"""


def _polled_rows(table: str, row_key: str, quantity: str) -> str:
    """Build a query for snapshot rows newer than both the table's offset and all rows in earlier snapshots."""
    return f"""
    SELECT '{table}', {row_key}, 'UPSERT', updated_at, NULL, {quantity}, true
    FROM (SELECT * FROM earlier_{table} UNION ALL BY NAME SELECT * FROM source_{table})
    WHERE updated_at IS NOT NULL AND coalesce(updated_at > {sql.offset_of(f"'{table}'")}, true)
    QUALIFY coalesce(updated_at > max(updated_at) OVER (
        ORDER BY read_at NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), true)
    """


CONTINUOUS_DELIVERIES = f"""
SELECT table_name, row_key, operation, source_timestamp, id AS old_id, CAST(NULL AS BIGINT) AS quantity,
    true AS published
FROM cdc_events WHERE NOT cdc_events.published
UNION ALL {_polled_rows("orders", sql.id_key("id"), "amount_cents")}
UNION ALL {_polled_rows("accounts", sql.id_key("id"), "balance_cents")}
UNION ALL {_polled_rows("stock", "CAST(to_json(struct_pack(sku_id, warehouse_no)) AS VARCHAR)", "on_hand")}
"""


def _visible_fields(image: str) -> str:
    is_visible = (
        "sink = 'kafka' OR name NOT IN ('full_name', 'email', 'phone', 'address')"
    )
    return sql.comma_list(
        f"list_filter(json_keys({sql.json_object(image)}), lambda name: {is_visible})"
    )


MESSAGES_PER_SINK = f"""
SELECT sink, event_id, msg_key, row_number() OVER (PARTITION BY sink, msg_key ORDER BY source_timestamp, id) AS key_seq,
    {_visible_fields("before_data")} AS before_fields, {_visible_fields("after_data")} AS after_fields,
    CASE WHEN sink = 'kafka' THEN {sql.text("after_data", "email")} END AS email,
    {sql.integer_field("after_data", "balance_cents")} AS balance_cents
FROM (
    SELECT 'kafka' AS sink, event_id AS msg_key, * FROM cdc_events
    UNION ALL SELECT 'search', coalesce('accounts:' || row_key, event_id), *
    FROM cdc_events WHERE table_name = 'accounts'
)
WHERE NOT published
"""

DELIVERED_UPDATES = f"""
SELECT row_key, 'UPDATE' AS operation, updated_at AS source_timestamp, after_data AS before_data, status, amount_cents
FROM source_orders o JOIN {sql.latest_events("orders")} prior ON row_key = {sql.id_key("o.id")}
WHERE prior.operation <> 'DELETE' AND updated_at IS NOT NULL
    AND coalesce(updated_at > {sql.offset_of("'orders'")}, true)
"""

PENDING_OUTBOX_BATCH = """
SELECT id, CAST(row_number() OVER (ORDER BY id) AS INT) AS batch_rank, event_id, table_name, operation,
    before_data, after_data, schema_version, source_timestamp, ingest_timestamp
FROM cdc_events WHERE NOT published ORDER BY id LIMIT 50
"""

RELAYED_MESSAGES = """
SELECT event_id AS msg_key, row_number() OVER (ORDER BY id) AS send_rank, 'cdc-events' AS topic,
    table_name, operation, source_timestamp,
    coalesce(json_valid(before_data), false) AS has_before, coalesce(json_valid(after_data), false) AS has_after
FROM cdc_events WHERE NOT published
"""

KEYED_MESSAGES = """
SELECT event_id, coalesce(table_name || ':' || row_key, event_id) AS msg_key,
    row_number() OVER (PARTITION BY msg_key ORDER BY source_timestamp, id) AS key_seq,
    operation = 'DELETE' AS is_tombstone
FROM cdc_events WHERE NOT published
"""

REPLAYED_EVENTS = f"""
SELECT event_id, row_number() OVER (ORDER BY id) AS replay_rank, table_name, operation, schema_version,
    source_timestamp, ingest_timestamp
FROM cdc_events
WHERE table_name IN ('orders', 'payments')
    AND source_timestamp > {sql.at("2024-01-08")} AND source_timestamp <= {sql.at("2024-01-15")}
"""

PUBLISH_MARKS = """
SELECT id, event_id, e.published OR acknowledged_at IS NOT NULL AS published,
    coalesce(acknowledged_at, e.published_at) AS published_at,
    NOT e.published AND acknowledged_at IS NOT NULL AS newly_marked
FROM cdc_events e LEFT JOIN (
    SELECT event_id, max(attempted_at) AS acknowledged_at FROM delivery_attempts
    WHERE sink = 'kafka' AND succeeded GROUP BY event_id
) USING (event_id)
"""

SETTLING_PAYMENTS = f"""
SELECT id, event_id, row_key, after_data,
    {sql.text("before_data", "stage")} AS old_stage, {sql.text("after_data", "stage")} AS new_stage
FROM cdc_events WHERE operation = 'UPDATE' AND table_name = 'payments' AND new_stage IN ('settled', 'refunded')
"""

ROUTED_EVENTS = f"""
SELECT sink, event_id, row_number() OVER (PARTITION BY sink ORDER BY id) AS sink_seq, table_name, operation
FROM (
    SELECT * EXCLUDE (is_done) FROM {sql.EXPECTED_DELIVERIES}
    UNION ALL SELECT 'large_orders', * FROM cdc_events
    WHERE table_name = 'orders' AND {sql.integer_field("after_data", "amount_cents")} >= 20000
)
"""

SINK_PROGRESS = f"""
SELECT sink, table_name, count(*) AS n_owed, count(*) FILTER (NOT is_done) AS n_pending, first_pending_id,
    min(created_at) FILTER (NOT is_done) AS oldest_pending_at,
    max(id) FILTER (coalesce(id < first_pending_id, true)) AS safe_id
FROM (
    SELECT *, min(id) FILTER (NOT is_done) OVER (PARTITION BY sink, table_name) AS first_pending_id
    FROM {sql.EXPECTED_DELIVERIES}
)
GROUP BY sink, table_name, first_pending_id
"""

RETRY_DECISIONS = f"""
SELECT *, CASE WHEN n_failures >= 8 THEN 'dead_letter' ELSE 'retry' END AS decision,
    CASE WHEN n_failures < 8
        THEN {sql.from_micros("epoch_us(last_attempt_at) + CAST(pow(4, least(n_failures, 8)) AS BIGINT) * 1000000")}
    END AS retry_at
FROM (
    SELECT sink, event_id, count(*) AS n_failures, max(attempted_at) AS last_attempt_at,
        last(error_text ORDER BY attempted_at, attempt_id) AS last_error
    FROM (SELECT DISTINCT * FROM delivery_attempts) GROUP BY sink, event_id HAVING NOT bool_or(succeeded)
)
"""

DUE_RETRIES = f"""
SELECT sink, event_id, id AS log_id FROM ({RETRY_DECISIONS}) JOIN cdc_events USING (event_id)
WHERE retry_at <= {sql.at("2024-02-01")}
"""

SINK_OUTAGES = """
WITH runs AS (
    SELECT *, lead(attempted_at) OVER in_order AS next_at,
        row_number() OVER in_order - row_number() OVER (PARTITION BY sink, succeeded ORDER BY attempted_at, attempt_id)
            AS run
    FROM (SELECT DISTINCT * FROM delivery_attempts)
    WINDOW in_order AS (PARTITION BY sink ORDER BY attempted_at, attempt_id)
)
SELECT sink, first(attempt_id ORDER BY attempted_at, attempt_id) AS first_attempt_id,
    min(attempted_at) AS started_at, max(attempted_at) AS last_failure_at,
    last(next_at ORDER BY attempted_at, attempt_id) AS recovered_at,
    count(*) AS n_failures, count(DISTINCT event_id) AS n_events
FROM runs WHERE NOT succeeded GROUP BY sink, run HAVING count(*) >= 5
"""

STAGE_LATENCIES = f"""
WITH stages AS (
    SELECT event_id, sink, n_attempts,
        {sql.elapsed_micros("source_timestamp", "ingest_timestamp")} AS capture_us,
        {sql.elapsed_micros("ingest_timestamp", "created_at")} AS store_us,
        {sql.elapsed_micros("created_at", "first_try")} AS queue_us, {sql.elapsed_micros("first_try", "first_success")} AS retry_us
    FROM cdc_events JOIN (
        SELECT event_id, sink, count(DISTINCT attempt_id) AS n_attempts, min(attempted_at) AS first_try,
            min(attempted_at) FILTER (succeeded) AS first_success
        FROM delivery_attempts GROUP BY event_id, sink
    ) USING (event_id)
)
SELECT *, capture_us + store_us + queue_us + retry_us AS total_us,
    CASE
        WHEN retry_us IS NULL THEN NULL
        WHEN capture_us >= greatest(store_us, queue_us, retry_us) THEN 'capture'
        WHEN store_us >= greatest(queue_us, retry_us) THEN 'store'
        WHEN queue_us >= retry_us THEN 'queue'
        ELSE 'retry'
    END AS slowest_stage
FROM stages
"""

HOLDOUT_FIRST_ATTEMPTS = f"""
SELECT sink, event_id, NOT succeeded AS failed
FROM (
    SELECT * FROM delivery_attempts WHERE event_id IN (SELECT event_id FROM cdc_events)
    QUALIFY row_number() OVER (PARTITION BY sink, event_id ORDER BY attempted_at, attempt_id) = 1
)
WHERE attempted_at >= {sql.at("2024-01-22")}
"""
