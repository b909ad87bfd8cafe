"""DuckDB reference queries for the change plans. Nested values are compared as raw JSON text."""

from rowtide.plans import sql_parts as sql

EVENTS_WITH_PREVIOUS = f"""(
    SELECT *, lag(id) OVER history AS previous_id, lag(operation) OVER history AS previous_operation,
        lag(after_data) OVER history AS previous_data
    FROM {sql.KEYED_EVENTS} WINDOW history AS ({sql.CHANGE_ORDER})
)"""

CLASSIFIED_CHANGES = f"""
SELECT id, table_name, row_key,
    CASE WHEN operation <> 'UPSERT' THEN operation WHEN previous_operation <> 'DELETE' THEN 'UPDATE' ELSE 'INSERT' END
        AS operation,
    CASE WHEN previous_operation <> 'DELETE' THEN previous_data END AS before_data,
    CASE WHEN operation <> 'DELETE' THEN after_data END AS after_data
FROM {EVENTS_WITH_PREVIOUS}
"""


def _comparable_entries(image: str) -> str:
    return f"list_sort(list_filter(map_entries({sql.json_map(image)}), lambda member: member.key <> 'updated_at'))"


EFFECTIVE_CHANGES = f"""
WITH judged AS (
    SELECT *, coalesce(
        (operation = 'DELETE' AND previous_operation = 'DELETE')
        OR (operation <> 'DELETE' AND previous_operation <> 'DELETE'
            AND {_comparable_entries("after_data")} = {_comparable_entries("previous_data")}),
        false
    ) AS is_noop
    FROM {EVENTS_WITH_PREVIOUS}
),
runs AS (SELECT *, count(*) FILTER (NOT is_noop) OVER ({sql.CHANGE_ORDER}) AS run FROM judged)
SELECT id, table_name, row_key, operation, count(*) OVER (PARTITION BY table_name, row_key, run) - 1 AS n_suppressed
FROM runs QUALIFY NOT is_noop
"""

FIELD_CHANGES = f"""
WITH sides AS (
    SELECT *, CASE WHEN previous_operation <> 'DELETE' THEN {sql.json_map("previous_data")} END AS old_row,
        CASE WHEN operation <> 'DELETE' THEN {sql.json_map("after_data")} END AS new_row
    FROM {EVENTS_WITH_PREVIOUS}
),
fields AS (SELECT *, unnest(list_distinct(list_concat(map_keys(old_row), map_keys(new_row)))) AS field_name FROM sides)
SELECT id, field_name, table_name, row_key, source_timestamp, operation,
    json_extract_string(old_row[field_name], '$') AS old_value,
    json_extract_string(new_row[field_name], '$') AS new_value
FROM fields WHERE coalesce(old_row[field_name], 'null') <> coalesce(new_row[field_name], 'null')
"""


def _latest_events(condition: str) -> str:
    return f"""(
        SELECT *, operation <> 'DELETE' AS is_live, count(*) OVER (PARTITION BY table_name, row_key) AS n
        FROM {sql.KEYED_EVENTS} WHERE {condition} QUALIFY {sql.IS_LATEST}
    )"""


_IN_WEEK = f"source_timestamp > {sql.at('2024-01-15')} AND source_timestamp <= {sql.at('2024-01-22')}"
_BEFORE_WEEK = f"source_timestamp <= {sql.at('2024-01-15')}"

NET_CHANGES = f"""
SELECT table_name, row_key,
    CASE WHEN s.is_live AND e.is_live THEN 'UPDATE' WHEN e.is_live THEN 'INSERT' ELSE 'DELETE' END AS operation,
    CASE WHEN s.is_live THEN s.after_data END AS before_data,
    CASE WHEN e.is_live THEN e.after_data END AS after_data, e.n AS n_events
FROM {_latest_events(_IN_WEEK)} e LEFT JOIN {_latest_events(_BEFORE_WEEK)} s USING (table_name, row_key)
WHERE s.is_live OR e.is_live
"""

_DAY = sql.utc_day("source_timestamp")

UNDO_PLAN = f"""
SELECT table_name, row_key, CASE WHEN good.is_live THEN 'UPSERT' ELSE 'DELETE' END AS operation,
    CASE WHEN good.is_live THEN good.after_data END AS restore_data, bad.n AS n_undone, conflict_id
FROM {_latest_events(_DAY + " = '2024-01-17'")} bad
LEFT JOIN {_latest_events(_DAY + " < '2024-01-17'")} good USING (table_name, row_key)
LEFT JOIN (
    SELECT table_name, row_key, first(id ORDER BY source_timestamp, id) AS conflict_id
    FROM cdc_events WHERE {_DAY} > '2024-01-17' GROUP BY 1, 2
) USING (table_name, row_key)
WHERE good.is_live OR bad.is_live
"""

BROKEN_IMAGE_CHAINS = f"""
WITH sides AS (
    SELECT *, {sql.json_map("before_data")} AS claimed, {sql.json_map("previous_data")} AS actual
    FROM {EVENTS_WITH_PREVIOUS} WHERE table_name = 'payments' AND previous_id IS NOT NULL
),
compared AS (SELECT *, list_filter(map_keys(claimed), lambda name: claimed[name] <> actual[name]) AS names FROM sides)
SELECT id, row_key, previous_id,
    CASE
        WHEN operation = 'INSERT' AND previous_operation <> 'DELETE' THEN 'insert_on_live'
        WHEN operation IN ('UPDATE', 'DELETE') AND previous_operation = 'DELETE' THEN 'change_on_deleted'
        WHEN operation IN ('UPDATE', 'DELETE') AND len(names) > 0 THEN 'before_mismatch'
    END AS problem,
    CASE WHEN problem = 'before_mismatch' THEN {sql.comma_list("names")} END AS mismatched_fields
FROM compared WHERE problem IS NOT NULL
"""

ORPHAN_PAYMENTS = f"""
WITH payments AS (
    SELECT id, {sql.integer_field("after_data", "order_id")} AS order_id FROM cdc_events
    WHERE table_name = 'payments' AND operation <> 'DELETE' AND order_id IS NOT NULL
),
placed AS (
    SELECT p.id, order_id, count(o.id) AS n_parent_events,
        arg_max(o.operation, o.id) FILTER (o.id < p.id) AS last_operation,
        min(o.id) FILTER (o.id > p.id AND o.operation <> 'DELETE') AS release_id
    FROM payments p LEFT JOIN cdc_events o ON o.table_name = 'orders' AND o.row_key = {sql.id_key("order_id")}
    GROUP BY 1, 2
)
SELECT id, order_id,
    CASE WHEN last_operation = 'DELETE' THEN 'parent_deleted' WHEN n_parent_events > 0 THEN 'parent_later'
        ELSE 'parent_unknown' END AS problem,
    release_id
FROM placed WHERE coalesce(last_operation, 'DELETE') = 'DELETE'
"""

SOURCE_DISCREPANCIES = f"""
SELECT row_key,
    CASE
        WHEN s.id IS NOT NULL AND NOT coalesce(e.is_live, false) THEN 'missing'
        WHEN s.id IS NULL AND e.is_live THEN 'deleted'
        WHEN e.is_live AND (s.account_id, s.status, s.amount_cents, s.channel, s.note)
            IS DISTINCT FROM (e.account_id, e.status, e.amount_cents, e.channel, e.note) THEN 'differs'
    END AS finding,
    CASE WHEN s.id IS NULL THEN 'DELETE' ELSE 'UPSERT' END AS repair, e.id AS last_id
FROM (SELECT *, {sql.id_key("id")} AS row_key FROM source_orders) s
FULL JOIN (
    SELECT id, row_key, operation <> 'DELETE' AS is_live, {sql.ORDER_FIELDS} FROM {sql.latest_events("orders")}
) e USING (row_key)
WHERE finding IS NOT NULL AND coalesce(s.updated_at <= {sql.at("2024-01-29")}, true)
"""
