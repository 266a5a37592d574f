"""DuckDB reference queries for the expected output of the jobs in `counts`."""

from millrace.jobs.common_sql import (
    EVENTS,
    MESSAGES,
    PEOPLE,
    RUN_TIME,
    ENRICHMENT_COLUMNS,
    closed_window_counts,
    delivery_index,
    select_in_utc,
    assign_windows,
    parse_timestamp,
)

ADULT_DEVICE_COUNTS = f"""
WITH {EVENTS},
adults AS (
    SELECT event_time, 'people' AS feed, {RUN_TIME} AS loaded_at, device.kind AS device_kind
    FROM person_events WHERE age >= 18)
{closed_window_counts("adults", "event_time", "feed, loaded_at, device_kind", 60, 30)}"""

RUN_TIME_COUNTS = f"""
WITH {PEOPLE}, stamped AS (SELECT {ENRICHMENT_COLUMNS} FROM people)
SELECT window_start, window_end, dummy_num1, count(*) AS row_count
FROM {assign_windows("stamped", "spark_process_time", 2, 1)} GROUP BY ALL"""

EVENT_TYPE_COUNTS = f"""
WITH kept AS (SELECT ts, event_type FROM events WHERE event_type <> 'error')
{closed_window_counts("kept", "ts", "event_type", 2, 1)}"""

ARRIVAL_COUNTS = f"""
WITH records AS (
    SELECT min(landed_at) OVER (PARTITION BY file_name) AS arrived_at, '1' AS dummy_num1
    FROM ({select_in_utc("people_csv", "landed_at")}) WHERE file_name LIKE '%.csv'
    QUALIFY trim(raw_line, ' ') <> '')
{closed_window_counts("records", "arrived_at", "dummy_num1", 2, 1)}"""

NAME_COUNTS = (
    f"WITH {EVENTS} {closed_window_counts('person_events', 'event_time', 'name', 2, 1)}"
)

ON_TIME_ACTIVITY_COUNTS = f"""
WITH {EVENTS},
delivered AS (SELECT activity, event_time, {delivery_index("landed_at")} AS day FROM person_events),
marks AS (
    SELECT day, max(max(event_time)) OVER (
        ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS mark
    FROM delivered GROUP BY day)
SELECT window_start, window_end, activity, count(*) AS row_count
FROM {assign_windows("delivered", "event_time", 2, 1)} JOIN marks USING (day)
WHERE (mark IS NULL OR window_end > mark)
    AND window_end <= (SELECT max(event_time) FROM delivered) - INTERVAL 10 MINUTE
GROUP BY ALL"""

INTAKE_ACTIVITY_COUNTS = f"""
WITH {MESSAGES},
intake AS (
    SELECT object ->> '$.activity' AS activity, {parse_timestamp("object ->> '$.time'")} AS event_time
    FROM messages WHERE topic = 'intake')
{closed_window_counts("intake", "event_time", "activity", 2, 1)}"""

HOURLY_BURSTS = f"""
WITH {EVENTS},
named AS (SELECT * FROM person_events WHERE name IS NOT NULL),
bursts AS (
    SELECT window_start AS began_at, site_id FROM {assign_windows("named", "event_time", 10)}
    GROUP BY window_start, site_id, name HAVING count(*) >= 5)
SELECT window_start, window_end, site_id, count(*) AS burst_count
FROM {assign_windows("bursts", "began_at", 60)}
WHERE window_end <= (SELECT max(event_time) FROM named) - INTERVAL 10 MINUTE
GROUP BY ALL"""

HOURLY_ACTIVITY_COUNTS = f"""
WITH {EVENTS}
SELECT window_start, window_end, site_id, activity, count(*) AS row_count
FROM {assign_windows("person_events", "event_time", 60)} GROUP BY ALL"""

TAG_COUNTS = f"""
WITH {EVENTS}, tagged AS (SELECT event_time, unnest(tags) AS tag FROM person_events)
SELECT window_start, window_end, tag, count(*) AS row_count
FROM {assign_windows("tagged", "event_time", 90, 60)} GROUP BY ALL"""

ROLLING_DAY_COUNTS = f"""
WITH {EVENTS}, times AS (SELECT event_time FROM person_events)
SELECT window_start, window_end, count(*) AS row_count
FROM {assign_windows("times", "event_time", 24 * 60, 5)} GROUP BY ALL"""
