"""DuckDB reference queries for the capture plans, excluding implementation-dependent IDs and JSON text."""

from rowtide.plans import sql_parts as sql

CAPTURED_EVENTS = f"""
SELECT table_name, row_key, 'postgres' AS connector, 'source_db' AS database_name, 'public' AS schema_name,
    'UPSERT' AS operation, 1 AS schema_version, updated_at AS source_timestamp, false AS published
FROM {sql.CHANGED_SOURCE_ROWS}
"""

FIRST_PAGES = f"""
SELECT table_name, CAST(row_number() OVER (PARTITION BY table_name ORDER BY updated_at, key) AS INT) AS page_rank,
    row_key, updated_at, count(*) OVER (PARTITION BY table_name) > 100 AS has_more
FROM {sql.CHANGED_SOURCE_ROWS}
QUALIFY page_rank <= 100
"""

SOURCE_BACKLOGS = f"""
SELECT table_name, count(row_key) AS n_rows, count(row_key) - count(updated_at) AS n_undated,
    count(*) FILTER (is_changed) AS n_waiting, min(updated_at) FILTER (is_changed) AS oldest_waiting_at,
    max(updated_at) FILTER (is_changed) AS next_offset
FROM (VALUES ('orders'), ('accounts'), ('stock')) AS polled(table_name) LEFT JOIN {sql.SOURCE_ROWS} USING (table_name)
GROUP BY table_name
"""

PAGE_CURSORS = """
WITH numbered AS (
    SELECT id, updated_at, row_number() OVER (ORDER BY updated_at, id) AS n,
        row_number() OVER (PARTITION BY updated_at ORDER BY id DESC) - 1 AS tied_after
    FROM source_orders WHERE updated_at IS NOT NULL
)
SELECT (n - 1) // 100 + 1 AS page_no, count(*) AS n_rows, arg_min(id, n) AS first_id,
    max(updated_at) AS cursor_time, arg_max(id, n) AS cursor_id, arg_max(tied_after, n) AS n_tied_beyond
FROM numbered GROUP BY 1
"""

ROWS_BEHIND_OFFSET = f"""
SELECT *, n_logged = 0 AS recovered FROM (
    SELECT {sql.id_key("o.id")} AS row_key, updated_at, (
        SELECT count(*) FROM cdc_events e
        WHERE table_name = 'orders' AND e.row_key = {sql.id_key("o.id")}
            AND source_timestamp = o.updated_at AND operation <> 'DELETE'
    ) AS n_logged
    FROM source_orders o
    WHERE {sql.elapsed_micros("updated_at", sql.offset_of("'orders'"))} BETWEEN 0 AND 14 * 24 * {sql.HOUR_US} - 1
)
"""

BOOTSTRAP_EVENTS = f"""
WITH handover AS (SELECT max(updated_at) AS handover_offset FROM orders_snapshot)
SELECT DISTINCT 'snapshot' AS phase, {sql.id_key("id")} AS row_key, 'UPSERT' AS operation,
    coalesce(updated_at, {sql.at("2024-01-15")}) AS source_timestamp, status, amount_cents, handover_offset
FROM orders_snapshot, handover
UNION ALL
SELECT 'poll', {sql.id_key("id")}, 'UPSERT', updated_at, status, amount_cents, handover_offset
FROM source_orders, handover
WHERE updated_at IS NOT NULL AND coalesce(updated_at > handover_offset, true)
"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in (
        "account_id",
        "amount_cents",
        "channel",
        "note",
        "status",
        "updated_at",
    )
)

SNAPSHOT_DIFFERENCES = f"""
SELECT * FROM (
    SELECT coalesce(o.id, n.id) AS id,
        CASE WHEN o.id IS NULL THEN 'INSERT' WHEN n.id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS operation,
        CASE WHEN o.id = n.id THEN concat_ws(',', {_DIFFERING_COLUMNS}) END AS changed_columns,
        o.status AS old_status, n.status AS new_status,
        o.amount_cents AS old_amount_cents, n.amount_cents AS new_amount_cents,
        {sql.at("2024-02-01")} AS source_timestamp
    FROM (SELECT DISTINCT * FROM orders_snapshot) o FULL JOIN source_orders n ON o.id = n.id
) WHERE changed_columns IS DISTINCT FROM ''
"""

COMMITTED_CHANGES = f"""
WITH records AS (SELECT *, record_type = 'U' AND new_key IS NOT NULL AS is_move FROM {sql.COMMITTED_RECORDS}),
events AS (
    SELECT *, row_key AS key, old_data AS before_data, new_data AS after_data,
        CASE record_type WHEN 'I' THEN 'INSERT' WHEN 'U' THEN 'UPDATE' ELSE 'DELETE' END AS operation
    FROM records WHERE record_type IN ('I', 'U', 'D') AND NOT is_move
    UNION ALL SELECT *, row_key, old_data, NULL, 'DELETE' FROM records WHERE is_move
    UNION ALL SELECT *, new_key, NULL, new_data, 'INSERT' FROM records WHERE is_move
)
SELECT row_number() OVER (ORDER BY commit_lsn, lsn, operation) AS source_seq, commit_lsn, lsn, txid,
    table_name, key AS row_key, operation, before_data, after_data, committed_at AS source_timestamp
FROM events
"""

PAIRED_SHIPMENT_CHANGES = """
WITH audit AS (SELECT DISTINCT * FROM shipment_audit)
SELECT change_id, shipment_id, 'UPDATE' AS operation, n.changed_at AS source_timestamp,
    o.stage AS old_stage, n.stage AS new_stage
FROM audit o JOIN audit n USING (change_id, shipment_id) WHERE o.op_code = 3 AND n.op_code = 4
UNION ALL SELECT change_id, shipment_id, 'INSERT', changed_at, NULL, stage FROM audit WHERE op_code = 2
UNION ALL SELECT change_id, shipment_id, 'DELETE', changed_at, stage, NULL FROM audit WHERE op_code = 1
"""

_NULL_ACCOUNT_COLUMNS = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in """
        address badge balance_cents credit_limit email full_name is_active opened_on phone risk_score
        tags tier updated_at
    """.split()
)

ACCOUNT_IMAGE_FIELDS = f"""
SELECT {sql.id_key("id")} AS row_key, concat_ws(',', {_NULL_ACCOUNT_COLUMNS}) AS null_fields,
    base64(badge) AS badge_base64, full_name, credit_limit, opened_on, address.city AS city, updated_at,
    CAST(len(tags) AS INT) AS n_tags
FROM source_accounts
"""

DUPLICATE_CHANGES = """
SELECT id, min(id) OVER content AS first_id, id <> min(id) OVER content AS is_repeat
FROM cdc_events
WINDOW content AS (
    PARTITION BY connector, database_name, schema_name, table_name, row_key, source_timestamp, operation,
        before_data, after_data
)
"""

INGESTED_EVENTS = f"""
WITH flat AS (
    SELECT arrival_no, event_id, source_meta.connector, source_meta.database_name, source_meta.schema_name,
        source_meta.table_name, row_key, operation,
        {sql.nullify_empty_image("before_data")} AS before_data, {sql.nullify_empty_image("after_data")} AS after_data,
        coalesce(schema_version, 1) AS schema_version, source_meta.ts AS source_timestamp,
        captured_at AS ingest_timestamp
    FROM incoming_events
),
admitted AS (
    SELECT * FROM flat
    WHERE length(event_id) <= 36 AND length(operation) <= 20
        AND connector || database_name || schema_name || table_name IS NOT NULL
        AND source_timestamp IS NOT NULL AND ingest_timestamp IS NOT NULL
        AND coalesce(json_valid(before_data), true) AND coalesce(json_valid(after_data), true)
        AND event_id NOT IN (SELECT event_id FROM cdc_events)
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY event_id)
)
SELECT event_id, (SELECT coalesce(max(id), 0) FROM cdc_events) + row_number() OVER (ORDER BY arrival_no) AS id,
    * EXCLUDE (arrival_no, event_id), false AS published
FROM admitted
"""

HANDED_OVER_EVENTS = f"""
SELECT row_number() OVER (ORDER BY e.id) AS id, event_id, connector, database_name, schema_name, table_name,
    row_key, operation, before_data, after_data, schema_version, source_timestamp, ingest_timestamp
FROM (
    SELECT * REPLACE ({sql.nullify_empty_image("before_data")} AS before_data, {sql.nullify_empty_image("after_data")} AS after_data)
    FROM cdc_events WHERE NOT published
) e
"""

DEAD_LETTERS = f"""
SELECT arrival_no, {sql.dead_letter_reason()} AS reason, event_id, operation, before_data, after_data
FROM incoming_events WHERE reason IS NOT NULL
"""

REDRIVE_OUTCOMES = f"""
WITH judged AS (
    SELECT *, {sql.dead_letter_reason()} IS NULL AS was_good,
        {sql.dead_letter_reason("upper(trim(operation, ' '))")} IS NULL AS is_good
    FROM incoming_events
)
SELECT arrival_no, event_id, upper(trim(operation, ' ')) AS operation,
    CASE
        WHEN NOT is_good THEN 'still_dead'
        WHEN event_id IN (SELECT event_id FROM cdc_events) OR EXISTS (
            SELECT 1 FROM judged other
            WHERE other.event_id = letter.event_id
                AND (other.was_good OR (other.is_good AND other.arrival_no < letter.arrival_no))
        ) THEN 'duplicate'
        ELSE 'resubmitted'
    END AS outcome
FROM judged letter WHERE NOT was_good
"""
