"""DuckDB reference queries for the expected output of the jobs in `exports`."""

from millrace.jobs.common_sql import EVENTS, FOLLOWUPS, json_message, json_timestamp

DAILY_PARTITION_TOTALS = f"""
WITH {EVENTS}
SELECT event_time::DATE AS event_day, count(*) AS row_count,
    sum(amount)::DECIMAL(22, 2) AS amount_sum, max(landed_at) AS last_landed_at
FROM person_events GROUP BY ALL"""

EXPORTED_RECORDS = f"""
WITH {FOLLOWUPS}
SELECT array_to_string(list_transform(
    [followup_id::VARCHAR, namerino, surname, age::VARCHAR, outcome,
        strftime(event_time, '%Y-%m-%d %H:%M:%S.%f')],
    lambda field: '"' || replace(coalesce(field, 'NA'), '"', '""') || '"'), '|') AS csv_record
FROM followups"""

_DEVICE_JSON = json_message(kind="to_json(device.kind)", os="to_json(device.os)")
_EVENT_JSON = json_message(
    event_id="event_id",
    name="to_json(name)",
    amount="amount",
    tags="to_json(tags)",
    device=f"CASE WHEN device IS NOT NULL THEN {_DEVICE_JSON} END",
    note="to_json(note)",
    event_time=json_timestamp("event_time"),
)
EVENT_MESSAGES = f"WITH {EVENTS} SELECT 'enriched' AS topic, {_EVENT_JSON} AS value FROM person_events"

DAILY_PAYMENTS = f"""
WITH {EVENTS}
SELECT event_time::DATE AS event_day, territory, count(*) AS payment_count
FROM person_events JOIN sites USING (site_id)
WHERE activity = 'pay' AND event_time IS NOT NULL
GROUP BY ALL"""

FANNED_OUT_EVENTS = """
SELECT 'archive' AS job_name, event_id, activity, amount FROM people_events
UNION ALL
SELECT 'payments', event_id, activity, amount FROM people_events WHERE activity = 'pay'
UNION ALL
SELECT 'alerts', event_id, activity, amount FROM people_events
WHERE activity = 'error' OR amount < 0"""
