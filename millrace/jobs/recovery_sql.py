"""Expected results of the jobs in `recovery`, as DuckDB SQL."""

from millrace.jobs.common_sql import (
    EVENTS,
    FOLLOWUP_JOIN_CONDITION,
    FOLLOWUPS,
    JSON_PEOPLE,
    MESSAGES,
    STOP_TIME,
    delivery_index,
    assign_windows,
)

EVENTS_BY_RUN = f"""
WITH {EVENTS}
SELECT event_id, name, activity, event_time, landed_at,
    CASE WHEN landed_at < {STOP_TIME} THEN 1 ELSE 2 END AS run_no
FROM person_events"""

SITE_COUNTS_BY_RUN = f"""
WITH {EVENTS},
placed AS (
    SELECT *, CASE WHEN window_end + INTERVAL 10 MINUTE <= (
        SELECT max(event_time) FROM person_events WHERE landed_at < {STOP_TIME})
        THEN 1 ELSE 2 END AS run_no
    FROM {assign_windows("person_events", "event_time", 60)})
SELECT window_start, window_end, site_id, count(*) AS row_count, run_no
FROM placed
WHERE (run_no = 2 OR landed_at < {STOP_TIME})
    AND window_end + INTERVAL 10 MINUTE <= (SELECT max(event_time) FROM person_events)
GROUP BY ALL"""

PAIRS_BY_RUN = f"""
WITH {EVENTS}, {FOLLOWUPS}
SELECT event_id, followup_id, name, e.event_time, f.event_time AS followup_time,
    CASE WHEN greatest(e.landed_at, f.landed_at) < {STOP_TIME} THEN 1 ELSE 2 END AS run_no
FROM person_events e JOIN followups f ON {FOLLOWUP_JOIN_CONDITION}"""

PEOPLE_BY_VERSION = f"""
WITH {JSON_PEOPLE},
named AS (
    SELECT object ->> '$.name' AS name, object ->> '$.surname' AS surname,
        object ->> '$.address.town' AS town, landed_at
    FROM json_people WHERE name IS NOT NULL)
SELECT name, surname, NULL::VARCHAR AS town, 1 AS run_no FROM named WHERE landed_at < {STOP_TIME}
UNION ALL
SELECT name, surname, town, 2 FROM named WHERE landed_at >= {STOP_TIME} AND town IS NOT NULL"""

RECORDS_SINCE_FIRST_START = f"""
WITH {MESSAGES},
intake AS (
    SELECT *, max(sent_at) OVER (PARTITION BY partition_no ORDER BY record_offset) AS reached
    FROM messages WHERE topic = 'intake')
SELECT partition_no, record_offset, value,
    CASE WHEN reached < {STOP_TIME} THEN 1 ELSE 2 END AS run_no
FROM intake WHERE reached >= TIMESTAMP '2025-03-04'"""

RELAYED_COPIES = f"""
WITH {MESSAGES},
intake AS (
    SELECT *, max(sent_at) OVER (PARTITION BY partition_no ORDER BY record_offset)
        >= TIMESTAMP '2025-03-04' AS delivered_later
    FROM messages WHERE topic = 'intake')
SELECT partition_no, record_offset, value,
    1 + (delivered_later = min(delivered_later) OVER ())::BIGINT AS copies
FROM intake"""

PAYMENTS_BY_LOAD = f"""
WITH {EVENTS}
SELECT event_id, name, amount, event_time::DATE AS event_day,
    CASE WHEN landed_at < {STOP_TIME} THEN 'backfill' ELSE 'stream' END AS loaded_by
FROM person_events WHERE activity = 'pay' AND amount IS NOT NULL"""

REPAIRED_SITE_COUNTS = f"""
WITH {EVENTS},
delivered AS (SELECT site_id, event_time, {delivery_index("landed_at")} AS day FROM person_events),
marks AS (
    SELECT day, max(max(event_time)) OVER (
        ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS mark
    FROM delivered GROUP BY day)
SELECT window_start, window_end, site_id,
    count(*) FILTER (mark IS NULL OR window_end > mark) AS streamed_count, count(*) AS row_count
FROM {assign_windows("delivered", "event_time", 60)} JOIN marks USING (day)
WHERE window_end <= (SELECT max(event_time) FROM delivered) - INTERVAL 10 MINUTE
GROUP BY ALL"""
