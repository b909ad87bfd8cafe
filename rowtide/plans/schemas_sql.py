"""DuckDB reference queries for the schema plans. Rewritten images are omitted because their serialization may vary."""

from rowtide.plans import sql_parts as sql
from rowtide.plans.changes_sql import EVENTS_WITH_PREVIOUS


def _field_names(image: str) -> str:
    return f"json_keys({sql.json_object(image)})"


def _masked_field_names(image: str) -> str:
    retained_fields = f"list_filter({_field_names(image)}, lambda name: name NOT IN ('full_name', 'phone', 'address'))"
    rename_lambda = "lambda name: CASE name WHEN 'tier' THEN 'plan' WHEN 'email' THEN 'email_hash' ELSE name END"
    return sql.comma_list(f"list_transform({retained_fields}, {rename_lambda})")


MASKED_ACCOUNT_EVENTS = f"""
SELECT event_id, operation, source_timestamp,
    {_masked_field_names("before_data")} AS before_fields, {_masked_field_names("after_data")} AS after_fields,
    {sql.text("after_data", "tier")} AS plan,
    sha256(lower(trim({sql.text("after_data", "email")}, ' '))) AS email_hash,
    sha256(lower(trim({sql.text("before_data", "email")}, ' '))) AS old_email_hash
FROM cdc_events WHERE table_name = 'accounts'
"""


def _amount_cents(image: str) -> str:
    amount = sql.text(image, "amount")
    return rf"""CASE
        WHEN schema_version >= 5 OR NOT list_contains({_field_names(image)}, 'amount')
            THEN {sql.integer_field(image, "amount_cents")}
        WHEN regexp_full_match({amount}, '-?\d{{1,15}}\.\d\d')
            THEN CAST(TRY_CAST({amount} AS DECIMAL(30, 2)) * 100 AS BIGINT)
    END"""


_MIGRATED_FIELD_NAMES = f"""list_distinct(list_transform(
    {_field_names("after_data")} || [CASE WHEN schema_version < 4 THEN 'currency' END],
    lambda name: CASE
        WHEN schema_version < 4 AND name = 'kind' THEN 'method'
        WHEN schema_version < 5 AND name = 'amount' THEN 'amount_cents'
        WHEN schema_version < 5 AND name = 'terminal' THEN NULL
        ELSE name
    END
))"""

MIGRATED_PAYMENTS = f"""
SELECT id, schema_version AS from_version, greatest(schema_version, 5) AS to_version,
    CASE WHEN schema_version < 4 AND list_contains({_field_names("after_data")}, 'kind')
        THEN {sql.text("after_data", "kind")} ELSE {sql.text("after_data", "method")} END AS method,
    CASE WHEN schema_version < 4 AND {sql.json_object("after_data")} IS NOT NULL
        THEN 'EUR' ELSE {sql.text("after_data", "currency")} END AS currency,
    {_amount_cents("after_data")} AS amount_cents, {_amount_cents("before_data")} AS old_amount_cents,
    {sql.comma_list(_MIGRATED_FIELD_NAMES)} AS after_fields
FROM cdc_events WHERE table_name = 'payments'
"""

SCHEMA_VERSIONS = f"""
WITH column_sets AS (
    SELECT table_name, list_sort({_field_names("after_data")}) AS names, count(*) AS n_events,
        min(source_timestamp) AS first_seen, max(source_timestamp) AS last_seen,
        first(id ORDER BY source_timestamp, id) AS first_id
    FROM cdc_events WHERE {sql.json_object("after_data")} IS NOT NULL GROUP BY 1, 2
),
numbered AS (
    SELECT *, CAST(row_number() OVER appearance AS INT) AS version_no, lag(names, 1, []) OVER appearance AS earlier
    FROM column_sets WINDOW appearance AS (PARTITION BY table_name ORDER BY first_seen, first_id)
)
SELECT table_name, version_no, {sql.comma_list("names")} AS column_names,
    {sql.comma_list("list_filter(names, lambda name: NOT list_contains(earlier, name))")} AS added,
    {sql.comma_list("list_filter(earlier, lambda name: NOT list_contains(names, name))")} AS dropped,
    first_seen, last_seen, n_events
FROM numbered
"""

FIELD_TYPES = f"""
WITH fields AS (
    SELECT table_name, source_timestamp, unnest(map_entries({sql.json_map("after_data")})) AS member FROM cdc_events
),
types AS (
    SELECT table_name, member.key AS field_name,
        CASE left(member.value, 1) WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
            WHEN '"' THEN 'string' WHEN '[' THEN 'array' WHEN '{{' THEN 'object' ELSE 'number' END AS json_type,
        count(*) AS n_events, min(source_timestamp) AS first_seen, max(source_timestamp) AS last_seen
    FROM fields GROUP BY 1, 2, 3
)
SELECT *, count(*) FILTER (json_type <> 'null') OVER (PARTITION BY table_name, field_name) > 1 AS is_mixed FROM types
"""

RENAME_CANDIDATES = f"""
WITH pairs AS (
    SELECT table_name, {sql.json_map("previous_data")} AS earlier, {sql.json_map("after_data")} AS later
    FROM {EVENTS_WITH_PREVIOUS}
),
vanished AS (
    SELECT * FROM (SELECT *, unnest(map_keys(earlier)) AS old_name FROM pairs) WHERE NOT map_contains(later, old_name)
),
candidates AS (
    SELECT table_name, old_name, new_name, count(*) AS n_pairs,
        count(*) FILTER (earlier[old_name] <> 'null') AS n_filled,
        count(*) FILTER (earlier[old_name] <> 'null' AND earlier[old_name] = later[new_name]) AS n_equal
    FROM (SELECT *, unnest(map_keys(later)) AS new_name FROM vanished)
    WHERE NOT map_contains(earlier, new_name) GROUP BY 1, 2, 3
)
SELECT *, n_equal > 0 AND 10 * n_equal >= 9 * n_filled AS is_rename FROM candidates
"""

COMPATIBILITY_OUTCOMES = f"""
WITH events AS (
    SELECT *, {sql.json_map("after_data")} AS image, created_at < {sql.at("2024-01-08")} AS is_registered FROM cdc_events
), fields AS (
    SELECT id, table_name, is_registered, field.key AS name,
        CASE WHEN field.value[1] IN ('t', 'f') THEN 'boolean'
            WHEN field.value[1] IN ('"', '[', '{{') THEN field.value[1]
            WHEN field.value <> 'null' THEN 'number' END AS kind
    FROM (SELECT *, unnest(map_entries(image)) AS field FROM events)
), registry AS (
    SELECT table_name, name, list(DISTINCT kind) FILTER (kind IS NOT NULL) AS kinds,
        count(*) = (SELECT count(image) FROM events e WHERE e.is_registered AND e.table_name = f.table_name)
            AS is_required
    FROM fields f WHERE is_registered GROUP BY table_name, name
), findings AS (
    SELECT id, table_name, row_key,
        (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM registry r
            WHERE r.table_name = e.table_name AND is_required AND NOT map_contains(image, name)) AS missing_fields,
        (SELECT coalesce(string_agg(name, ',' ORDER BY name), '')
            FROM fields f ANTI JOIN registry USING (table_name, name) WHERE f.id = e.id) AS new_fields,
        (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM fields f JOIN registry USING (table_name, name)
            WHERE f.id = e.id AND NOT list_contains(kinds, kind)) AS retyped_fields,
        image IS NULL AND operation <> 'DELETE' AS lacks_image
    FROM events e WHERE NOT is_registered
)
SELECT id, table_name, row_key, missing_fields, new_fields, retyped_fields,
    CASE WHEN is_breaking THEN 'breaking'
        WHEN row_key IS NOT NULL AND bool_or(is_breaking) OVER (PARTITION BY table_name, row_key ORDER BY id)
        THEN 'blocked' ELSE 'passed' END AS outcome
FROM (SELECT *, lacks_image OR missing_fields <> '' OR retyped_fields <> '' AS is_breaking FROM findings)
"""
