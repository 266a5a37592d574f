"""Expected results of the jobs in `joins`, as DuckDB SQL."""

from millrace.jobs.common_sql import (
    CHANGES,
    EVENTS,
    FOLLOWUP_JOIN_CONDITION,
    FOLLOWUPS,
    MESSAGES,
    PEOPLE,
    ROSTER,
    RUN_TIME,
    ENRICHMENT_COLUMNS,
    delivery_index,
    assign_windows,
)

PEOPLE_ON_ROSTER = f"""
WITH {PEOPLE}, {ROSTER}
SELECT name, people.surname, people.age, {RUN_TIME} AS process_time, namerino,
    roster.surname AS roster_surname, roster.age AS roster_age, {ENRICHMENT_COLUMNS}
FROM people JOIN roster ON name = namerino"""

ROSTER_ACTIVITIES = f"""
WITH {ROSTER}, {MESSAGES}
SELECT namerino, surname, age, object ->> '$.activity' AS activity
FROM roster JOIN messages ON namerino = (object ->> '$.name')
WHERE topic = 'intake'"""

EVENTS_WITH_EARLIER_CHANGES = f"""
WITH {EVENTS}, {CHANGES}
SELECT event_id, e.name, event_time, change_id, tier, updated_at
FROM person_events e JOIN changes c ON e.name = c.name AND updated_at <= event_time"""

EARLIER_CHANGES_BY_RUN = f"""
WITH {EVENTS}, {CHANGES}
SELECT event_id, e.name, event_time, change_id, tier, updated_at,
    ({delivery_index("greatest(landed_at, logged_at)")} + 1)::INTEGER AS run_no
FROM person_events e JOIN changes c ON e.name = c.name AND updated_at <= event_time"""

RECOVERED_CARTS = f"""
WITH {EVENTS}, {FOLLOWUPS}
SELECT e.name, e.event_id AS cart_id, e.event_time AS cart_time, followup_id,
    f.event_time AS followup_time, p.amount, p.event_time AS payment_time
FROM person_events e JOIN followups f ON {FOLLOWUP_JOIN_CONDITION}
JOIN person_events p
    ON p.name = e.name AND p.event_time BETWEEN f.event_time AND f.event_time + INTERVAL 1 HOUR
WHERE e.activity = 'cart' AND outcome = 'accepted' AND p.activity = 'pay'"""

FOLLOWED_UP_EVENTS = f"""
WITH {EVENTS}, {FOLLOWUPS}
SELECT event_id, name, e.surname, e.age, e.event_time, followup_id, f.surname AS followup_surname,
    f.age AS followup_age, f.event_time AS followup_time
FROM person_events e JOIN followups f ON {FOLLOWUP_JOIN_CONDITION}"""

ON_TIME_PAIRS = f"""
WITH {EVENTS}, {FOLLOWUPS},
e AS (SELECT *, {delivery_index("landed_at")} AS day FROM person_events WHERE name IS NOT NULL),
f AS (SELECT *, {delivery_index("landed_at")} AS day FROM followups WHERE namerino IS NOT NULL),
newest AS (
    SELECT day, (SELECT max(event_time) FROM e WHERE e.day < days.day) AS of_events,
        (SELECT max(event_time) FROM f WHERE f.day < days.day) AS of_followups
    FROM range(4) AS days(day)),
marks AS (
    SELECT day, CASE WHEN of_events IS NULL OR of_followups IS NULL THEN '-infinity'
        ELSE date_trunc('millisecond', least(of_events, of_followups)) - INTERVAL 10 MINUTE
        END AS mark
    FROM newest)
SELECT event_id, followup_id, name, e.event_time, f.event_time AS followup_time
FROM e JOIN f ON {FOLLOWUP_JOIN_CONDITION}
JOIN marks e_marks ON e_marks.day = e.day AND e.event_time > e_marks.mark
JOIN marks f_marks ON f_marks.day = f.day AND f.event_time > f_marks.mark"""

EVENTS_AWAY_FROM_HOME = f"""
WITH {EVENTS}, {FOLLOWUPS}, {CHANGES}
SELECT event_id, e.name, followup_id, outcome, change_id, tier, s.site_id, territory
FROM person_events e JOIN followups f ON {FOLLOWUP_JOIN_CONDITION}
JOIN changes c ON c.name = e.name AND c.updated_at <= f.event_time
JOIN sites s ON s.site_id = c.site_id AND s.site_id <> e.site_id"""

ACCEPTED_PAYMENTS = """
SELECT lower(trim(name, ' ')) AS join_name, event_id, amount, followup_id, 'followups' AS origin,
    e.site_id
FROM people_events e JOIN people_followups f
    ON lower(trim(name, ' ')) = lower(trim(namerino, ' ')) AND e.site_id = f.site_id
WHERE activity = 'pay' AND lower(outcome) = 'accepted' AND join_name <> ''"""

VIEWS_WITH_CLICKS = """
SELECT v.user_id, v.event_id AS view_id, v.ts AS viewed_at, c.event_id AS click_id,
    c.ts AS clicked_at
FROM events v JOIN events c
    ON v.user_id = c.user_id AND c.ts BETWEEN v.ts AND v.ts + INTERVAL 1 HOUR
WHERE v.event_type = 'view' AND c.event_type = 'click'"""

WIDE_ORDER_LINES = """
SELECT l_orderkey, l_linenumber, l_partkey, l_returnflag, o_orderdate::DATE AS order_day,
    o_orderstatus, c_custkey, c_name, n_name
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey"""

HOURLY_PAIR_COUNTS = f"""
WITH {EVENTS}, {FOLLOWUPS},
pairs AS (SELECT f.event_time, outcome FROM person_events e JOIN followups f ON {FOLLOWUP_JOIN_CONDITION})
SELECT window_start, window_end, outcome, count(*) AS pair_count
FROM {assign_windows("pairs", "event_time", 60)}
WHERE window_end + INTERVAL 70 MINUTE < least(
    (SELECT max(event_time) FROM person_events WHERE name IS NOT NULL),
    (SELECT max(event_time) FROM followups WHERE namerino IS NOT NULL))
GROUP BY ALL"""

HOURLY_VOLUMES = f"""
WITH {EVENTS}, {FOLLOWUPS},
e AS (
    SELECT window_start, window_end, site_id, count(*) AS event_count, max(event_time) AS newest
    FROM {assign_windows("person_events", "event_time", 60)} WHERE site_id IS NOT NULL GROUP BY ALL),
f AS (
    SELECT window_start, site_id, count(*) AS followup_count, max(event_time) AS newest
    FROM {assign_windows("followups", "event_time", 60)} WHERE site_id IS NOT NULL GROUP BY ALL)
SELECT window_start, window_end, site_id, event_count, followup_count,
    followup_count / event_count AS followups_per_event
FROM e JOIN f USING (window_start, site_id)
WHERE window_end + INTERVAL 10 MINUTE
    <= least((SELECT max(newest) FROM e), (SELECT max(newest) FROM f))"""

ACCEPTED_OR_ELSEWHERE = f"""
WITH {EVENTS}, {FOLLOWUPS}
SELECT event_id, name, e.site_id, e.event_time,
    followup_id, outcome, f.site_id AS followup_site, f.event_time AS followup_time
FROM person_events e JOIN followups f ON {FOLLOWUP_JOIN_CONDITION}
WHERE outcome = 'accepted' OR f.site_id <> e.site_id"""
