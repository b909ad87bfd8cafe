"""DuckDB reference queries for the offset plans."""

from rowtide.plans import sql_parts as sql

RESUME_POINTS = f"""
SELECT connector_id,
    CASE WHEN last_offset IS NULL THEN 'missing' WHEN last_offset = '' THEN 'empty'
        WHEN resume_after IS NULL THEN 'invalid' ELSE 'valid' END AS offset_state,
    resume_after, count(*) FILTER (coalesce(source_timestamp > resume_after, true)) AS n_events_beyond
FROM (SELECT connector || ':' || table_name AS connector_id, source_timestamp FROM cdc_events)
LEFT JOIN (SELECT *, {sql.parse_rfc3339("last_offset")} AS resume_after FROM connector_offsets) USING (connector_id)
GROUP BY 1, 2, 3
"""

MERGED_OFFSETS = """
SELECT connector_id, coalesce(s.last_offset, o.last_offset) AS last_offset,
    coalesce(s.saved_at, o.updated_at) AS updated_at,
    CASE WHEN s.save_id IS NULL THEN 'kept' WHEN o.last_offset IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
    coalesce(s.n, 0) AS n_saves
FROM connector_offsets o FULL JOIN (
    SELECT *, count(*) OVER (PARTITION BY connector_id) AS n FROM offset_saves
    QUALIFY save_id = max(save_id) OVER (PARTITION BY connector_id)
) s USING (connector_id)
"""

RECOVERED_OFFSETS = """
SELECT connector || ':' || table_name AS connector_id,
    rtrim(rtrim(strftime(timezone('UTC', max(source_timestamp)), '%Y-%m-%dT%H:%M:%S.%f'), '0'), '.') || 'Z'
        AS last_offset,
    last(row_key ORDER BY source_timestamp, id) AS last_key, count(*) AS n_events
FROM cdc_events GROUP BY 1
"""

OFFSET_REGRESSIONS = f"""
WITH steps AS (
    SELECT save_id, connector_id, s.last_offset,
        coalesce(lag(s.last_offset) OVER (PARTITION BY connector_id ORDER BY save_id), o.last_offset) AS previous_offset
    FROM offset_saves s LEFT JOIN connector_offsets o USING (connector_id)
),
parsed AS (SELECT *, {sql.parse_rfc3339("previous_offset")} AS earlier, {sql.parse_rfc3339("last_offset")} AS saved FROM steps)
SELECT save_id, connector_id, CASE WHEN saved IS NULL THEN 'reset' ELSE 'rewind' END AS kind,
    previous_offset, last_offset, {sql.elapsed_micros("saved", "earlier")} AS rewind_us
FROM parsed WHERE earlier IS NOT NULL AND coalesce(saved < earlier, true)
"""
