"""Expected results of the jobs in `progress`, as DuckDB SQL."""

from millrace.jobs.common_sql import (
    FOLLOWUPS,
    MESSAGES,
    STOP_TIME,
    delivery_index,
    select_in_utc,
    parse_timestamp,
)

RECORDED_EVENTS = f"""
WITH {FOLLOWUPS},
recorded AS (
    SELECT -1 AS position, 'started' AS kind, NULL::BIGINT AS input_rows
    UNION ALL SELECT {delivery_index("landed_at")}, 'progress', count(*) FROM followups GROUP BY 1
    UNION ALL SELECT 4, 'terminated', NULL)
SELECT (row_number() OVER (ORDER BY position))::INTEGER AS event_no, kind, input_rows,
    NULL::VARCHAR AS error
FROM recorded"""

JOB_SUMMARIES = """
SELECT job_name, 'metrics' AS topic, 1::BIGINT AS starts, 1::BIGINT AS ends, 0::BIGINT AS failures,
    input_rows
FROM (
    SELECT 'events' AS job_name, count(*) AS input_rows FROM people_events
    UNION ALL SELECT 'followups', count(*) FROM people_followups)"""

RUN_OUTCOMES = f"""
WITH {FOLLOWUPS},
sizes AS (
    SELECT count(*) FILTER (landed_at < {STOP_TIME}) AS earlier, count(*) - earlier AS later
    FROM followups)
SELECT 1 AS run_no, CASE WHEN later > 0 THEN 'failed' ELSE 'success' END AS outcome,
    later > 0 AS error_recorded, earlier AS input_rows
FROM sizes
UNION ALL SELECT 2, 'success', false, later FROM sizes"""

TYPED_METRICS = f"""
WITH {MESSAGES},
sorted AS (
    SELECT *, CASE WHEN (object ->> '$.runId') IS NOT NULL THEN object END AS report,
        CASE WHEN value LIKE 'query started at %' THEN 'started'
            WHEN value LIKE 'query terminated with success%' THEN 'success'
            WHEN value LIKE 'query terminated with exception: %' THEN 'failed'
            WHEN report IS NOT NULL THEN 'progress' ELSE 'unreadable' END AS kind
    FROM messages WHERE topic = 'metrics')
SELECT partition_no, record_offset, kind, report ->> '$.id' AS query_id,
    report ->> '$.runId' AS run_id, (report ->> '$.batchId')::BIGINT AS batch_no,
    {parse_timestamp("report ->> '$.timestamp'")} AS triggered_at,
    (report ->> '$.numInputRows')::BIGINT AS input_rows,
    (report ->> '$.durationMs.triggerExecution')::BIGINT AS trigger_ms,
    CASE WHEN kind = 'failed' THEN substr(value, strpos(value, ': ') + 2) END AS error
FROM sorted"""

BATCH_ALERTS = f"""
SELECT query_id, run_id, batch_no, triggered_at, duration_ms.trigger_execution AS trigger_ms,
    coalesce(list_sum(list_transform(state_operators, lambda o: o.memory_bytes)), 0)::BIGINT
        AS state_bytes,
    CASE WHEN state_bytes <= 16777216 THEN 'slow' WHEN trigger_ms > 10000 THEN 'both'
        ELSE 'large' END AS reason
FROM ({select_in_utc("batch_progress", "triggered_at")})
WHERE trigger_ms > 10000 OR state_bytes > 16777216"""
