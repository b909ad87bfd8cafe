"""DuckDB reference queries for the monitoring plans, with exact values where the plans use estimates."""

from rowtide.plans import sql_parts as sql

_EVENTS_WITH_LAG = f"""(
    SELECT *, {sql.elapsed_micros("source_timestamp", "ingest_timestamp")} AS capture_lag,
        CASE WHEN published THEN {sql.elapsed_micros("ingest_timestamp", "published_at")} END AS publish_lag
    FROM cdc_events
)"""


def _table_hours(start_hour: int, end_hour: int) -> str:
    timestamp = sql.from_micros(f"epoch_us({sql.at('2024-01-01')}) + n * {sql.HOUR_US}")
    return f"""(
        SELECT table_name, n, {timestamp} AS hour_start
        FROM (SELECT DISTINCT table_name FROM cdc_events), range({start_hour}, {end_hour}) AS hours(n)
    )"""


_HOURLY_VOLUME = f"""(
    SELECT table_name, n, hour_start, count(id) AS n_events
    FROM {_table_hours(0, 672)}
    LEFT JOIN (SELECT *, {sql.utc_hour("source_timestamp")} AS hour_start FROM cdc_events)
        USING (table_name, hour_start)
    GROUP BY 1, 2, 3
)"""

HOURLY_LAGS = f"""
SELECT table_name, operation, {sql.utc_hour("source_timestamp")} AS hour_start, count(*) AS n_events,
    count(*) FILTER (NOT published) AS n_backlog,
    avg(capture_lag) AS avg_capture_us, max(capture_lag) AS max_capture_us,
    avg(publish_lag) AS avg_publish_us, max(publish_lag) AS max_publish_us
FROM {_EVENTS_WITH_LAG} GROUP BY 1, 2, 3
"""

HOURLY_BACKLOG = f"""
SELECT h.table_name, hour_start AS measured_at, count(id) AS n_waiting, min(created_at) AS oldest_created_at
FROM {_table_hours(1, 673)} h
LEFT JOIN (SELECT *, CASE WHEN published THEN published_at ELSE 'infinity' END AS left_at FROM cdc_events) e
    ON e.table_name = h.table_name AND created_at <= hour_start AND left_at > hour_start
GROUP BY 1, 2
"""

LATENESS_PROFILE = """
WITH lateness AS (
    SELECT table_name,
        max(epoch_us(source_timestamp)) OVER (PARTITION BY table_name ORDER BY id) - epoch_us(source_timestamp) AS us
    FROM cdc_events
)
SELECT table_name, lookback_seconds, count(*) AS n_events,
    count(*) FILTER (us > CAST(lookback_seconds AS BIGINT) * 1000000) AS n_too_late, max(us) AS max_lateness_us
FROM lateness, (VALUES (0), (2), (60), (3600), (86400)) AS lookbacks(lookback_seconds) GROUP BY 1, 2
"""

CAPTURE_GAPS = f"""
SELECT *, {sql.elapsed_micros("silent_from", "coalesce(resumed_at, " + sql.at("2024-01-29") + ")")} AS silence_us
FROM (
    SELECT table_name, ingest_timestamp AS silent_from,
        lead(ingest_timestamp) OVER (PARTITION BY table_name ORDER BY ingest_timestamp) AS resumed_at
    FROM cdc_events WHERE ingest_timestamp <= {sql.at("2024-01-29")}
)
WHERE silence_us > {sql.HOUR_US}
"""

VOLUME_ANOMALIES = f"""
WITH peers AS (SELECT *, (table_name, n % 24, n // 24 % 7 >= 5) AS kind FROM {_HOURLY_VOLUME}),
centred AS (SELECT *, median(n_events) OVER (PARTITION BY kind) AS expected FROM peers),
scaled AS (SELECT *, median(abs(n_events - expected)) OVER (PARTITION BY kind) AS spread FROM centred)
SELECT table_name, hour_start, n_events, expected, spread,
    CASE WHEN n_events - expected > 6 * greatest(spread, 1) THEN 'spike'
        WHEN expected - n_events > 6 * greatest(spread, 1) THEN 'drop' ELSE 'normal' END AS verdict
FROM scaled
"""

LAST_WEEK_VOLUME = f"""
SELECT table_name, hour_start, n_events AS actual,
    avg(n_events) FILTER (n < 504) OVER (PARTITION BY table_name) AS baseline
FROM {_HOURLY_VOLUME} QUALIFY n >= 504 AND baseline > 0
"""

EXACT_CHANGED_KEYS = f"""
WITH dated AS (SELECT *, {sql.utc_day("source_timestamp")} AS source_date FROM {sql.KEYED_EVENTS})
SELECT table_name, source_date, count(*) AS n_events, count(DISTINCT row_key) AS keys_day, (
    SELECT count(DISTINCT row_key) FROM dated w
    WHERE w.table_name = d.table_name AND w.source_date BETWEEN d.source_date - 6 AND d.source_date
) AS keys_week
FROM dated d GROUP BY 1, 2
"""

SORTED_LAGS = f"""
SELECT table_name, stage, list(lag ORDER BY lag) AS lags
FROM (
    SELECT table_name, 'capture' AS stage, capture_lag AS lag FROM {_EVENTS_WITH_LAG}
    UNION ALL SELECT table_name, 'publish', publish_lag FROM {_EVENTS_WITH_LAG}
)
WHERE lag IS NOT NULL GROUP BY 1, 2
"""

EVENTS_PER_KEY = f"""
SELECT table_name, row_key, count(*) AS n_events,
    CAST(sum(count(*)) OVER (PARTITION BY table_name) AS BIGINT) AS table_events
FROM {sql.KEYED_EVENTS} GROUP BY 1, 2
"""
