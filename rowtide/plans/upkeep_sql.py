"""DuckDB reference queries for the log maintenance plans, excluding the Bloom filter's results."""

from rowtide.plans import sql_parts as sql
from rowtide.plans.delivery_sql import PUBLISH_MARKS

COMPACTED_LOG = f"""
SELECT id, event_id, table_name, operation,
    CASE WHEN source_timestamp > {sql.at("2024-01-22")} THEN 'recent' WHEN NOT published THEN 'unpublished'
        WHEN row_key IS NULL THEN 'no_key' WHEN is_latest THEN 'latest' END AS kept_because
FROM cdc_events LEFT JOIN (
    SELECT id, {sql.IS_LATEST} AS is_latest FROM cdc_events WHERE source_timestamp <= {sql.at("2024-01-22")}
) USING (id)
WHERE kept_because IS NOT NULL
"""

ROLLED_OVER_LOG = f"""
SELECT id, m.event_id, table_name, row_key, operation, m.published, m.published_at
FROM cdc_events JOIN ({PUBLISH_MARKS}) m USING (id)
WHERE source_timestamp > {sql.at("2024-01-29")} OR NOT m.published OR row_key IS NULL OR id IN (
    SELECT id FROM cdc_events WHERE source_timestamp <= {sql.at("2024-01-29")} QUALIFY {sql.IS_LATEST}
)
"""

LOG_BY_DAY = f"""
SELECT table_name, {sql.utc_day("source_timestamp")} AS source_date, count(*) AS n_events,
    count(*) FILTER (NOT published) AS n_unpublished, count(*) FILTER (after_data IS NULL) AS n_without_after,
    min(id) AS min_id, max(id) AS max_id, max(source_timestamp) AS last_change,
    CAST(sum(strlen(concat(before_data, after_data))) AS BIGINT) AS image_bytes
FROM cdc_events GROUP BY 1, 2
"""

LOGGED_ARRIVALS = """
SELECT event_id, count(*) AS n_arrivals, event_id IN (SELECT event_id FROM cdc_events) AS is_logged
FROM incoming_events WHERE event_id IS NOT NULL GROUP BY event_id
"""

HISTORY_LENGTHS = f"""
SELECT id, table_name, row_key, operation, source_timestamp,
    count(*) OVER (PARTITION BY table_name, row_key) AS key_events
FROM {sql.KEYED_EVENTS}
"""
