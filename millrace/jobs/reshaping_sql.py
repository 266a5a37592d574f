"""Expected results of the jobs in `reshaping`, as DuckDB SQL."""

from millrace.jobs.common_sql import EVENTS, FOLLOWUPS, delivery_index

TAGGED_FOLLOWUPS = f"""
WITH {FOLLOWUPS}
SELECT followup_id, namerino, 'archived' AS outcome, event_time, '1' AS dummy_num1,
    '2' AS dummy_num2, 3 AS priority, DATE '2025-03-01' AS valid_from
FROM followups"""

DEIDENTIFIED_EVENTS = f"""
WITH {EVENTS}
SELECT event_id, session_id, activity, site_id, amount, event_time, landed_at FROM person_events"""

PURCHASE_FUNNEL_EVENTS = """
SELECT event_id, name, age, activity, amount, device.kind AS device_kind
FROM people_events
WHERE age >= 18 AND age <= 65 AND activity IN ('cart', 'pay', 'confirm') AND amount > 0
    AND device.kind <> 'kiosk'"""

RESHAPED_EVENTS = f"""
WITH {EVENTS}
SELECT event_id AS id, name || ' ' || surname AS full_name,
    CASE WHEN age BETWEEN 0 AND 120 THEN age // 10 * 10 END AS age_band,
    (amount * 100)::BIGINT AS amount_cents, date_trunc('hour', event_time) AS event_hour,
    floor((epoch_us(landed_at) - epoch_us(event_time)) / 1e6)::BIGINT AS delay_seconds,
    coalesce(device.kind, 'unknown') AS device_kind, len(tags)::INTEGER AS tag_count
FROM person_events"""

FINISHED_FOLLOWUPS = """
SELECT followup_id, namerino AS name, 'done' AS outcome, age::BIGINT - 18 AS adult_years,
    'final' AS stage
FROM people_followups WHERE people_followups.outcome = 'accepted' AND age BETWEEN 18 AND 65"""

TIMESTAMP_RANKS = f"""
WITH {FOLLOWUPS}
SELECT followup_id, namerino, landed_at,
    (dense_rank() OVER (ORDER BY {delivery_index("landed_at")}))::INTEGER AS stamp_rank
FROM followups"""

MASKED_EVENTS = f"""
WITH {EVENTS}
SELECT event_id, sha256('export-1:' || name) AS name_token, age >= 18 AS is_adult, activity,
    site_id, event_time
FROM person_events"""
