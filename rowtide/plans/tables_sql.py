"""DuckDB reference queries for the table plans, each computed as a full rebuild from the log."""

from rowtide.plans import sql_parts as sql

CURRENT_ORDERS = f"""
SELECT row_key, {sql.integer_field("after_data", "id")} AS order_id, {sql.ORDER_FIELDS},
    event_id AS last_event_id, source_timestamp AS changed_at
FROM {sql.latest_events("orders")} WHERE operation <> 'DELETE'
"""

MIRRORED_COLUMNS = f"""
WITH live AS (
    SELECT table_name, {sql.json_map("after_data")} AS image, count(*) OVER (PARTITION BY table_name) AS n_rows
    FROM (SELECT * FROM {sql.KEYED_EVENTS} QUALIFY {sql.IS_LATEST})
    WHERE operation <> 'DELETE' AND {sql.json_object("after_data")} IS NOT NULL
)
SELECT table_name, field_name, n_rows, count(*) FILTER (image[field_name] <> 'null') AS n_filled
FROM (SELECT *, unnest(map_keys(image)) AS field_name FROM live) GROUP BY 1, 2, 3
"""

MERGED_ORDERS = f"""
WITH export AS (SELECT DISTINCT *, {sql.id_key("id")} AS row_key FROM orders_snapshot),
changes AS {sql.latest_events("orders", "source_timestamp > " + sql.at("2024-01-15"))}
SELECT row_key, account_id, status, amount_cents, channel, note, 'kept' AS outcome
FROM export ANTI JOIN changes USING (row_key)
UNION ALL
SELECT row_key, {sql.ORDER_FIELDS}, CASE WHEN row_key IN (SELECT row_key FROM export) THEN 'updated' ELSE 'inserted' END
FROM changes WHERE operation <> 'DELETE'
"""

PAST_ACCOUNTS = " UNION ALL ".join(f"""
    SELECT {as_of} AS as_of, row_key, {sql.text("after_data", "email")} AS email,
        {sql.text("after_data", "tier")} AS tier, {sql.boolean_field("after_data", "is_active")} AS is_active,
        {sql.integer_field("after_data", "balance_cents")} AS balance_cents,
        {sql.text("after_data", "address.city")} AS city, source_timestamp AS changed_at
    FROM {sql.latest_events("accounts", "source_timestamp <= " + as_of)} WHERE operation <> 'DELETE'
    """ for as_of in map(sql.at, ("2024-01-08", "2024-01-15", "2024-01-22")))

ACCOUNT_VERSIONS = f"""
WITH states AS (
    SELECT row_key, source_timestamp AS valid_from, operation = 'DELETE' AS is_delete,
        {sql.text("after_data", "tier")} AS tier, {sql.text("after_data", "email")} AS email,
        {sql.boolean_field("after_data", "is_active")} AS is_active
    FROM {sql.KEYED_EVENTS} WHERE table_name = 'accounts'
    QUALIFY id = max(id) OVER (PARTITION BY row_key, source_timestamp)
),
turns AS (
    SELECT * FROM states WINDOW history AS (PARTITION BY row_key ORDER BY valid_from)
    QUALIFY is_delete OR lag(is_delete, 1, true) OVER history
        OR tier IS DISTINCT FROM lag(tier) OVER history OR email IS DISTINCT FROM lag(email) OVER history
        OR is_active IS DISTINCT FROM lag(is_active) OVER history
)
SELECT row_key, row_number() OVER (PARTITION BY row_key ORDER BY valid_from) AS version_no, tier, email, is_active,
    valid_from, valid_to, valid_to IS NULL AS is_current
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY row_key ORDER BY valid_from) AS valid_to FROM turns)
WHERE NOT is_delete
"""

DAILY_ORDER_TOTALS = f"""
WITH days AS (SELECT DATE '2024-01-01' + CAST(n AS INT) AS state_date FROM range(28) AS offsets(n)),
states AS (
    SELECT * FROM days JOIN {sql.KEYED_EVENTS} ON {sql.utc_day("source_timestamp")} <= state_date
    WHERE table_name = 'orders'
    QUALIFY row_number() OVER (PARTITION BY state_date, row_key ORDER BY source_timestamp DESC, id DESC) = 1
)
SELECT state_date, {sql.text("after_data", "status")} AS status, count(*) AS n_orders,
    CAST(coalesce(sum({sql.integer_field("after_data", "amount_cents")}), 0) AS BIGINT) AS sum_cents
FROM states WHERE operation <> 'DELETE' GROUP BY 1, 2
"""

ORDERS_WITH_ACCOUNTS = f"""
WITH changes AS (
    SELECT id, source_timestamp, {sql.integer_field("after_data", "account_id")} AS account_id
    FROM cdc_events WHERE table_name = 'orders' AND operation <> 'DELETE'
),
accounts AS (
    SELECT * FROM {sql.KEYED_EVENTS} WHERE table_name = 'accounts'
    QUALIFY id = max(id) OVER (PARTITION BY row_key, source_timestamp)
)
SELECT o.id, o.source_timestamp, account_id,
    CASE WHEN a.id IS NULL THEN 'unknown' WHEN a.operation = 'DELETE' THEN 'deleted' ELSE 'live' END AS account_state,
    a.id AS account_log_id,
    CASE WHEN account_state = 'live' THEN {sql.text("after_data", "tier")} END AS tier,
    CASE WHEN account_state = 'live' THEN {sql.integer_field("after_data", "balance_cents")} END AS balance_cents
FROM changes o
ASOF LEFT JOIN accounts a ON a.row_key = {sql.id_key("account_id")} AND o.source_timestamp >= a.source_timestamp
"""

ORDER_TOTALS = f"""
SELECT status, channel, count(*) AS n_orders, CAST(sum(amount_cents) AS BIGINT) AS sum_cents,
    avg(amount_cents) AS avg_cents
FROM ({CURRENT_ORDERS}) GROUP BY 1, 2
"""


def _joined_view_sql(condition: str) -> str:
    return f"""(
        SELECT o.row_key, account_id, status, amount_cents, {sql.text("a.after_data", "tier")} AS tier
        FROM (SELECT *, {sql.ORDER_FIELDS} FROM {sql.latest_events("orders", condition)}) o
        JOIN {sql.latest_events("accounts", condition)} a ON a.row_key = {sql.id_key("account_id")}
        WHERE o.operation <> 'DELETE' AND a.operation <> 'DELETE'
    )"""


JOINED_VIEW_CHANGES = f"""
WITH old_view AS {_joined_view_sql("created_at < " + sql.at("2024-01-22"))}, new_view AS {_joined_view_sql("true")}
SELECT row_key, CASE WHEN row_key IN (SELECT row_key FROM old_view) THEN 'UPDATE' ELSE 'INSERT' END AS operation,
    account_id, status, amount_cents, tier
FROM (SELECT * FROM new_view EXCEPT SELECT * FROM old_view)
UNION ALL
SELECT row_key, 'DELETE', account_id, status, amount_cents, tier FROM old_view ANTI JOIN new_view USING (row_key)
"""
