"""DuckDB reference queries for the expected output of the reports in `health`."""

from millrace.jobs.common_sql import EVENTS, MESSAGES, select_in_utc, parse_timestamp

_REPORTS = f"""reports AS (
    SELECT DISTINCT *, duration_ms.trigger_execution AS ms
    FROM ({select_in_utc("batch_progress", "triggered_at", "watermark_at")}))"""
_RUN_WINDOW = "PARTITION BY query_id, run_id ORDER BY triggered_at, batch_no"

SINGLE_REPORTS = rf"""
WITH bodies AS (
    SELECT file_name, regexp_extract_all(
        regexp_extract(split_part(log_text, 'query terminated', 1), '(?s)\{{.*'),
        '(?s)"(?:[^"\\]|\\.)*"?|[{{}}]|[^"{{}}]+') AS tokens
    FROM metrics_files),
tokens AS (
    SELECT file_name, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position
    FROM bodies),
depths AS (
    SELECT *, sum((token = '{{')::INTEGER - (token = '}}')::INTEGER) OVER so_far AS depth
    FROM tokens WINDOW so_far AS (PARTITION BY file_name ORDER BY position)),
numbered AS (
    SELECT *, (count(*) FILTER (token = '{{' AND depth = 1) OVER so_far)::INTEGER AS report_no
    FROM depths WINDOW so_far AS (PARTITION BY file_name ORDER BY position)),
objects AS (
    SELECT file_name, report_no, try_cast(string_agg(token, '' ORDER BY position) AS JSON) AS report
    FROM numbered WHERE depth > 0 OR token = '}}' GROUP BY file_name, report_no)
SELECT file_name, report_no, report ->> '$.runId' AS run_id,
    (report ->> '$.batchId')::BIGINT AS batch_no,
    {parse_timestamp("report ->> '$.timestamp'")} AS triggered_at,
    (report ->> '$.numInputRows')::BIGINT AS input_rows,
    (report ->> '$.durationMs.triggerExecution')::BIGINT AS trigger_ms,
    report ->> '$.sink.description' AS sink
FROM objects WHERE report IS NOT NULL"""

DAILY_OUTCOMES = rf"""
WITH files AS (
    SELECT *, regexp_extract(log_text, '(?s)query terminated.*') AS notice,
        CASE WHEN notice LIKE 'query terminated with success%' THEN 'success'
            WHEN notice LIKE 'query terminated with exception: %' THEN 'failed'
            ELSE 'unfinished' END AS outcome
    FROM ({select_in_utc("metrics_files", "modified_at")}))
SELECT modified_at::DATE AS modified_day, outcome,
    CASE WHEN outcome = 'failed' THEN regexp_extract(notice, ': ([^:\n]*)', 1) END AS error_class,
    count(*) AS file_count, last(file_name ORDER BY modified_at, file_name) AS latest_file
FROM files GROUP BY ALL"""

_HOURLY_AGGREGATION = """
SELECT query_id, date_trunc('hour', triggered_at) AS hour_start, count(*) AS reports,
    count(*) FILTER (r.input_rows = 0) AS idle_reports, sum(r.input_rows)::BIGINT AS input_rows,
    sum(ms)::BIGINT AS busy_ms,
    1000 * sum(r.input_rows) FILTER (ms IS NOT NULL) / nullif(busy_ms, 0) AS rows_per_second
FROM reports r GROUP BY query_id, hour_start"""

HOURLY_THROUGHPUT = f"WITH {_REPORTS} {_HOURLY_AGGREGATION}"

PUBLISHED_THROUGHPUT = f"""
WITH {MESSAGES},
reports AS (
    SELECT DISTINCT object ->> '$.id' AS query_id, object ->> '$.runId' AS run_id,
        object ->> '$.batchId' AS batch_no,
        {parse_timestamp("object ->> '$.timestamp'")} AS triggered_at,
        (object ->> '$.numInputRows')::BIGINT AS input_rows,
        (object ->> '$.durationMs.triggerExecution')::BIGINT AS ms
    FROM messages WHERE topic = 'metrics' AND run_id IS NOT NULL AND batch_no IS NOT NULL)
{_HOURLY_AGGREGATION}"""

BATCH_COSTS = f"""
WITH {_REPORTS}
SELECT query_id, count(*) AS reports, regr_intercept(ms, input_rows) AS overhead_ms,
    regr_slope(ms, input_rows) AS ms_per_row
FROM reports WHERE input_rows > 0 AND ms IS NOT NULL
GROUP BY query_id HAVING count(*) >= 5 AND count(DISTINCT input_rows) > 1"""

AUDITED_RUNS = f"""
WITH {_REPORTS},
runs AS (
    SELECT query_id, run_id, (row_number() OVER in_job)::INTEGER AS run_no,
        min(triggered_at) AS first_at, max(triggered_at) AS last_at,
        floor((epoch_us(first_at) - epoch_us(lag(last_at) OVER in_job)) / 1000)::BIGINT
            AS downtime_ms,
        max(batch_no) - min(batch_no) + 1 - count(DISTINCT batch_no) AS unreported_batches
    FROM reports GROUP BY query_id, run_id
    WINDOW in_job AS (PARTITION BY query_id ORDER BY min(triggered_at), run_id)),
replays AS (
    SELECT DISTINCT query_id, run_id, batch_no
    FROM reports JOIN runs USING (query_id, run_id) WHERE input_rows > 0
    QUALIFY run_no > min(run_no) OVER (PARTITION BY query_id, batch_no))
SELECT runs.*, count(batch_no) AS replayed_batches
FROM runs LEFT JOIN replays USING (query_id, run_id) GROUP BY ALL"""

OFFSET_DISCONTINUITIES = f"""
WITH {_REPORTS},
listed AS (
    SELECT *, unnest(sources) AS source, generate_subscripts(sources, 1)::INTEGER AS source_no
    FROM reports)
SELECT query_id, run_id, batch_no, triggered_at, source_no, source.description AS description,
    lag(source.end_offset) OVER (
        PARTITION BY query_id, source_no ORDER BY triggered_at, batch_no, run_id) AS previous_end,
    source.start_offset AS start_offset,
    CASE WHEN start_offset > previous_end THEN 'gap' ELSE 'rewind' END AS kind
FROM listed WHERE source IS NOT NULL QUALIFY start_offset <> previous_end"""

STATE_GROWTH = f"""
WITH {_REPORTS},
runs AS (
    SELECT query_id, run_id, list(state ORDER BY triggered_at, batch_no) AS states
    FROM (
        SELECT *, list_sum(list_transform(state_operators, lambda o: o.rows_total))::BIGINT AS state
        FROM reports)
    WHERE state IS NOT NULL GROUP BY ALL)
SELECT query_id, run_id, len(states) AS reports, states[1] AS first_rows, states[-1] AS last_rows,
    list_max(states) AS peak_rows,
    len(states) >= 5 AND states = list_sort(states) AND last_rows > first_rows AS only_grows
FROM runs"""

LONGEST_STALLS = f"""
WITH {_REPORTS},
numbered AS (
    SELECT *, row_number() OVER ({_RUN_WINDOW}) AS position,
        position - row_number() OVER (
            PARTITION BY query_id, run_id, watermark_at ORDER BY triggered_at, batch_no) AS series
    FROM reports WHERE input_rows > 0 AND watermark_at > TIMESTAMP '1970-01-01'),
stalls AS (
    SELECT query_id, run_id, watermark_at, min(position) AS begins, count(*) AS stall_reports,
        min(triggered_at) AS stall_from, sum(input_rows)::BIGINT AS stall_rows
    FROM numbered GROUP BY query_id, run_id, watermark_at, series)
SELECT query_id, run_id, (sum(stall_reports) OVER run)::BIGINT AS reports,
    arg_max(watermark_at, begins) OVER run AS last_watermark, stall_reports, stall_from, stall_rows
FROM stalls WINDOW run AS (PARTITION BY query_id, run_id)
QUALIFY row_number() OVER (run ORDER BY stall_reports DESC, begins) = 1"""

SHORTEST_LINEAGE_PATHS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest(sources).description AS source, sink FROM batch_progress),
chains(upstream, downstream, hops) USING KEY (upstream, downstream) AS (
    SELECT source, sink, 1 FROM links WHERE source <> sink
    UNION ALL
    SELECT DISTINCT newest.upstream, sink, newest.hops + 1
    FROM chains newest JOIN links ON source = newest.downstream AND sink <> newest.upstream
    ANTI JOIN recurring.chains known
        ON known.upstream = newest.upstream AND known.downstream = sink)
SELECT * FROM chains"""

LATE_ROWS_BY_DELAY = f"""
WITH {EVENTS},
marked AS (
    SELECT event_time, max(event_time) OVER (
        ORDER BY epoch_us(landed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM person_events WHERE event_time IS NOT NULL)
SELECT delay_minutes, (SELECT count(*) FROM marked) AS timed_rows,
    (SELECT count(*) FROM marked WHERE event_time <= mark - to_minutes(delay_minutes)) AS late_rows
FROM (VALUES (1), (10), (60), (360), (1440)) AS delays(delay_minutes)"""

SKEWED_JOIN_KEYS = """
SELECT join_key, left_rows, right_rows, left_rows::DOUBLE * right_rows AS pairs
FROM (SELECT name AS join_key, count(*) AS left_rows FROM people_events GROUP BY ALL)
JOIN (SELECT namerino AS join_key, count(*) AS right_rows FROM people_followups GROUP BY ALL)
    USING (join_key)
ORDER BY pairs DESC, join_key LIMIT 100"""
