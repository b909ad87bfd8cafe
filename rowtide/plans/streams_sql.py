"""DuckDB reference queries for the streaming plans, each computing the final result in one batch over the full input."""

from rowtide.plans import sql_parts as sql
from rowtide.plans.changes_sql import CLASSIFIED_CHANGES, EVENTS_WITH_PREVIOUS

STREAMED_ORDERS = f"""
SELECT {sql.id_key("id")} AS row_key, 'orders' AS table_name, 'UPSERT' AS operation, updated_at AS source_timestamp,
    status, amount_cents, note, max(updated_at) OVER () AS final_offset
FROM source_orders WHERE updated_at IS NOT NULL
"""

RELAYED_LOG = """
SELECT id, event_id, NOT e.published AS was_sent, true AS published,
    CASE WHEN e.published THEN published_at END AS earlier_published_at
FROM cdc_events e
"""

OUTSTANDING_DELIVERIES = f"SELECT sink, event_id, table_name, operation FROM {sql.EXPECTED_DELIVERIES} WHERE NOT is_done"

INTAKE_DESTINATIONS = f"""
SELECT arrival_no, destination, event_id, source_meta.table_name, operation
FROM (
    SELECT *, CASE WHEN {sql.dead_letter_reason()} IS NULL THEN 'log' ELSE 'dead' END AS destination
    FROM incoming_events
)
WHERE destination = 'dead' OR event_id NOT IN (SELECT event_id FROM cdc_events)
QUALIFY destination = 'dead' OR arrival_no = min(arrival_no) OVER (PARTITION BY destination, event_id)
"""

REPLICATED_ORDERS = f"""
WITH changes AS (
    SELECT *, {sql.text("msg_value", "event_id")} AS event_id, {sql.text("msg_value", "operation")} AS operation,
        {sql.parse_rfc3339(sql.text("msg_value", "source.ts"))} AS changed_at,
        CASE WHEN operation = 'DELETE' THEN {sql.integer_field("msg_value", "before.id")}
            ELSE {sql.integer_field("msg_value", "after.id")} END AS order_id
    FROM topic_messages WHERE {sql.text("msg_value", "source.table")} = 'orders'
),
deciding AS (
    SELECT * FROM changes
    WHERE event_id IS NOT NULL AND changed_at IS NOT NULL AND order_id IS NOT NULL AND operation IN {sql.OPERATIONS}
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY changed_at DESC, event_id DESC, partition_id DESC, msg_offset DESC
    ) = 1
)
SELECT order_id, {sql.integer_field("msg_value", "after.account_id")} AS account_id,
    {sql.text("msg_value", "after.status")} AS status, {sql.integer_field("msg_value", "after.amount_cents")} AS amount_cents,
    {sql.text("msg_value", "after.note")} AS note, changed_at
FROM deciding WHERE operation <> 'DELETE'
"""

LINKED_CHANGES = f"""
SELECT id, c.table_name, c.row_key, previous_id, c.operation, c.before_data
FROM ({CLASSIFIED_CHANGES}) c JOIN {EVENTS_WITH_PREVIOUS} USING (id)
"""

ROW_VERSIONS = f"""
SELECT table_name, row_key, source_timestamp AS valid_from, lead(source_timestamp) OVER history AS valid_to,
    event_id, after_data, coalesce(lead(operation) OVER history = 'DELETE', false) AS ended_by_delete
FROM (SELECT * FROM {sql.KEYED_EVENTS} QUALIFY id = max(id) OVER (PARTITION BY table_name, row_key, source_timestamp))
WINDOW history AS ({sql.CHANGE_ORDER})
QUALIFY operation <> 'DELETE'
"""

BURSTS = f"""
WITH flagged AS (
    SELECT *, coalesce(
        epoch_us(source_timestamp) - lag(epoch_us(source_timestamp)) OVER ({sql.CHANGE_ORDER}) > 300000000, true
    ) AS opens
    FROM {sql.KEYED_EVENTS}
)
SELECT table_name, row_key, min(source_timestamp) AS burst_start, max(source_timestamp) AS burst_end,
    count(*) AS n_events, last(event_id ORDER BY source_timestamp, id) AS last_event_id,
    last(operation ORDER BY source_timestamp, id) AS last_operation
FROM (SELECT *, count(*) FILTER (opens) OVER ({sql.CHANGE_ORDER}) AS burst FROM flagged)
GROUP BY table_name, row_key, burst
"""

TIER_TOTALS = f"""
SELECT tier, count(*) AS n_accounts, CAST(sum(balance) AS BIGINT) AS sum_cents, avg(balance) AS avg_cents
FROM (
    SELECT {sql.text("after_data", "tier")} AS tier, {sql.integer_field("after_data", "balance_cents")} AS balance
    FROM {sql.latest_events("accounts")} WHERE operation <> 'DELETE'
)
GROUP BY tier
"""

_PAYMENT_TEXTS = ", ".join(
    f"{sql.text('after_data', name)} AS {name}"
    for name in ("stage", "kind", "method", "currency", "terminal", "amount")
)

WIDENED_PAYMENTS = f"""
SELECT id AS log_id, {sql.integer_field("after_data", "order_id")} AS order_id, {_PAYMENT_TEXTS},
    {sql.integer_field("after_data", "amount_cents")} AS amount_cents
FROM cdc_events WHERE table_name = 'payments' AND {sql.json_object("after_data")} IS NOT NULL
"""

SLIDING_METRICS = f"""
SELECT table_name, {sql.from_micros("(floor(epoch(source_timestamp) / 900)::BIGINT - back) * 900000000")}
        AS window_start,
    count(*) AS n_events, count(*) FILTER (operation = 'DELETE') AS n_deletes, max(lag) AS max_lag_us,
    count(*) FILTER (lag > 60000000) AS n_slow, 10 * count(*) FILTER (lag > 60000000) > count(*) AS is_alert
FROM (SELECT *, {sql.elapsed_micros("source_timestamp", "ingest_timestamp")} AS lag FROM cdc_events), range(4) AS slides(back)
GROUP BY 1, 2
"""

ACK_TIMEOUTS = f"""
SELECT e.event_id, row_key, {sql.from_micros("epoch_us(created_at) + 60000000")} AS deadline,
    count(DISTINCT attempt_id) AS n_failures
FROM cdc_events e LEFT JOIN delivery_attempts a
    ON a.event_id = e.event_id AND sink = 'search'
    AND {sql.elapsed_micros("created_at", "attempted_at")} BETWEEN 0 AND 60000000
WHERE table_name = 'accounts' GROUP BY 1, 2, 3 HAVING count(*) FILTER (succeeded) = 0
"""

TRANSACTION_OUTCOMES = f"""
SELECT txid,
    CASE WHEN bool_or(record_type = 'R') THEN 'rolled_back' WHEN bool_or(record_type = 'C') THEN 'committed'
        ELSE 'open' END AS outcome,
    count(*) FILTER (record_type IN ('I', 'U', 'D')) AS n_changes,
    CASE WHEN outcome = 'committed' THEN n_changes ELSE 0 END AS n_released,
    min(lsn) AS first_lsn, max(lsn) AS last_lsn, {sql.elapsed_micros("min(logged_at)", "max(logged_at)")} AS duration_us
FROM (SELECT DISTINCT * FROM wal_records) GROUP BY txid
"""

_HAS_IMAGE = f"operation <> 'DELETE' AND {sql.json_object('after_data')} IS NOT NULL"

ORDER_DOCUMENT_SUMMARIES = f"""
SELECT row_key, {sql.text("after_data", "status")} AS status,
    coalesce(payments.n, 0) AS n_payments, coalesce(shipments.n, 0) AS n_shipments,
    coalesce(payments.stages, '') AS payment_stages, coalesce(shipments.stages, '') AS shipment_stages
FROM {sql.latest_events("orders")}
LEFT JOIN (
    SELECT {sql.id_key(sql.integer_field("after_data", "order_id"))} AS owner, count(*) AS n,
        string_agg(coalesce({sql.text("after_data", "stage")}, '?'), ',' ORDER BY row_key) AS stages
    FROM {sql.latest_events("payments")} WHERE {_HAS_IMAGE} GROUP BY owner
) payments ON payments.owner = row_key
LEFT JOIN (
    SELECT {sql.id_key("order_id")} AS owner, count(*) AS n,
        string_agg(coalesce(stage, '?'), ',' ORDER BY shipment_id) AS stages
    FROM (
        SELECT * FROM shipment_audit WHERE op_code IN (1, 2, 4)
        QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY change_id DESC, op_code DESC) = 1
    )
    WHERE op_code <> 1 GROUP BY owner
) shipments ON shipments.owner = row_key
WHERE {_HAS_IMAGE}
"""
