"""DuckDB SQL fragments shared by the plans' reference queries.

The queries favour readability over speed and share no logic with the Spark code they validate.
"""

CHANGE_ORDER = "PARTITION BY table_name, row_key ORDER BY source_timestamp, id"
IS_LATEST = "row_number() OVER (PARTITION BY table_name, row_key ORDER BY source_timestamp DESC, id DESC) = 1"
KEYED_EVENTS = "(SELECT * FROM cdc_events WHERE row_key IS NOT NULL)"
OPERATIONS = "('INSERT', 'UPDATE', 'DELETE', 'UPSERT')"
HOUR_US = 3_600_000_000


def at(clock_face: str) -> str:
    """Build a timestamp expression from a UTC date or datetime string."""
    return f"timezone('UTC', TIMESTAMP '{clock_face}')"


def elapsed_micros(start: str, end: str) -> str:
    """Compute the microseconds elapsed between two timestamps."""
    return f"(epoch_us({end}) - epoch_us({start}))"


def from_micros(micros: str) -> str:
    """Convert epoch microseconds to a timestamp."""
    return f"timezone('UTC', make_timestamp(CAST({micros} AS BIGINT)))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour in UTC."""
    return f"timezone('UTC', date_trunc('hour', timezone('UTC', {timestamp})))"


def utc_day(timestamp: str) -> str:
    """Extract the UTC date from a timestamp."""
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def parse_rfc3339(value: str) -> str:
    """Parse an RFC 3339 string into a timestamp truncated to microseconds, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)"
    truncated = rf"regexp_replace({value}, '(\.\d{{6}})\d+', '\1')"
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN TRY_CAST({truncated} AS TIMESTAMPTZ) END"


def id_key(value: str) -> str:
    """Build the JSON row key for an id."""
    return f"""('{{"id":' || {value} || '}}')"""


def json_object(value: str) -> str:
    """Return the value if it is a valid JSON object, otherwise null."""
    return rf"CASE WHEN json_valid({value}) AND regexp_matches({value}, '^\s*\{{') THEN {value} END"


def _typed_field(image: str, path: str, json_types: str, sql_type: str) -> str:
    json_args = f"{json_object(image)}, '$.{path}'"
    cast_expr = f"TRY_CAST(json_extract_string({json_args}) AS {sql_type})"
    return f"CASE WHEN json_type({json_args}) IN ({json_types}) THEN {cast_expr} END"


def text(image: str, path: str) -> str:
    """Extract a field from a row image if it is a string, otherwise null."""
    return _typed_field(image, path, "'VARCHAR'", "VARCHAR")


def integer_field(image: str, path: str) -> str:
    """Extract a field from a row image if it is an integer, otherwise null."""
    return _typed_field(image, path, "'BIGINT', 'UBIGINT'", "BIGINT")


def boolean_field(image: str, path: str) -> str:
    """Extract a field from a row image if it is a boolean, otherwise null."""
    return _typed_field(image, path, "'BOOLEAN'", "BOOLEAN")


def json_map(image: str) -> str:
    """Convert a row image to a map of field names to JSON text, or null if it is not an object."""
    object_expr = json_object(image)
    values = f"list_transform(json_extract({object_expr}, '$.*'), lambda v: coalesce(CAST(v AS VARCHAR), 'null'))"
    return f"map(json_keys({object_expr}), {values})"


def comma_list(names: str) -> str:
    """Sort a list of names and join them with commas."""
    return f"CASE WHEN {names} IS NOT NULL THEN coalesce(array_to_string(list_sort({names}), ','), '') END"


def latest_events(table: str, condition: str = "true") -> str:
    """Build a subquery for the latest event per row key among a table's events that match ``condition``."""
    return f"(SELECT * FROM {KEYED_EVENTS} WHERE table_name = '{table}' AND {condition} QUALIFY {IS_LATEST})"


def offset_of(table: str) -> str:
    """Build a scalar subquery for a polled table's offset timestamp."""
    return f"(SELECT {parse_rfc3339('last_offset')} FROM connector_offsets WHERE connector_id = 'postgres:' || {table})"


ORDER_FIELDS = f"""
    {integer_field("after_data", "account_id")} AS account_id, {text("after_data", "status")} AS status,
    {integer_field("after_data", "amount_cents")} AS amount_cents, {text("after_data", "channel")} AS channel,
    {text("after_data", "note")} AS note
"""

SOURCE_ROWS = f"""(
    SELECT *, updated_at IS NOT NULL AND coalesce(updated_at > {offset_of("table_name")}, true) AS is_changed FROM (
        SELECT 'orders' AS table_name, {id_key("id")} AS row_key, [id] AS key, updated_at FROM source_orders
        UNION ALL SELECT 'accounts', {id_key("id")}, [id], updated_at FROM source_accounts
        UNION ALL SELECT 'stock', '{{"sku_id":' || sku_id || ',"warehouse_no":' || warehouse_no || '}}',
            [sku_id, warehouse_no], updated_at FROM source_stock
    )
)"""

CHANGED_SOURCE_ROWS = f"(SELECT * FROM {SOURCE_ROWS} WHERE is_changed)"

EXPECTED_DELIVERIES = """(
    SELECT *, (sink = 'kafka' AND published) OR EXISTS (
        SELECT 1 FROM delivery_attempts a WHERE a.succeeded AND a.sink = owed.sink AND a.event_id = owed.event_id
    ) AS is_done
    FROM (
        SELECT 'kafka' AS sink, * FROM cdc_events
        UNION ALL SELECT 'search', * FROM cdc_events WHERE table_name = 'accounts'
        UNION ALL SELECT 'audit', * FROM cdc_events WHERE operation = 'DELETE'
    ) owed
)"""

COMMITS = """(
    SELECT txid, min(lsn) AS commit_lsn, arg_min(logged_at, lsn) AS committed_at FROM wal_records
    WHERE record_type = 'C' AND txid NOT IN (SELECT txid FROM wal_records WHERE record_type = 'R')
    GROUP BY txid
)"""

COMMITTED_RECORDS = f"(SELECT DISTINCT * FROM wal_records JOIN {COMMITS} USING (txid))"


def nullify_empty_image(image: str) -> str:
    """Normalize a row image to SQL null if it is an empty string or JSON null."""
    return f"CASE WHEN {image} NOT IN ('', 'null') THEN {image} END"


def dead_letter_reason(operation: str = "operation") -> str:
    """Return the dead-letter reason for an incoming event, or null if it is valid."""
    is_malformed = " OR ".join(
        f"({nullify_empty_image(image)} IS NOT NULL AND {json_object(image)} IS NULL)"
        for image in ("before_data", "after_data")
    )
    return f"""CASE
        WHEN coalesce(event_id, '') = '' THEN 'missing_id'
        WHEN coalesce({operation}, '') NOT IN {OPERATIONS} THEN 'unknown_operation'
        WHEN {is_malformed} THEN 'malformed_json'
        WHEN {nullify_empty_image("after_data")} IS NULL AND {operation} <> 'DELETE' THEN 'missing_after'
    END"""
