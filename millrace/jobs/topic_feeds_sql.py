"""Expected results of the jobs in `topic_feeds`, as DuckDB SQL."""

from millrace.jobs.common_sql import (
    MESSAGES,
    RUN_TIME,
    ENRICHMENT_JSON_FIELDS,
    parse_timestamp,
    json_integer,
    json_message,
)

_PERSON_COLUMNS = f"""object ->> '$.name' AS name, object ->> '$.surname' AS surname,
    {json_integer("$.age")} AS age"""

WRAPPED_MESSAGES = f"""
WITH {MESSAGES}
SELECT 'enriched' AS topic,
    {json_message(value="to_json(messages.value)", **ENRICHMENT_JSON_FIELDS)} AS value
FROM messages WHERE messages.topic = 'intake'"""

ARCHIVED_MESSAGES = f"""
WITH {MESSAGES}
SELECT value, {RUN_TIME} AS spark_process_time
FROM messages WHERE topic IN ('intake', 'intake_retry', 'gateway')"""

INDEXED_INTAKE_PEOPLE = f"""
WITH {MESSAGES}
SELECT 'spark' AS index_name, 'people' AS doc_type, {_PERSON_COLUMNS}, {RUN_TIME} AS spark_process_time
FROM messages WHERE topic = 'intake' AND name IS NOT NULL"""

RECORDS_FROM_TIME = f"""
WITH {MESSAGES}
SELECT topic, partition_no, record_offset, sent_at, value
FROM messages WHERE starts_with(topic, 'intake')
QUALIFY max(sent_at) OVER (PARTITION BY topic, partition_no ORDER BY record_offset)
    >= TIMESTAMP '2025-03-05 12:00:00'"""

FLAT_INTAKE = f"""
WITH {MESSAGES}
SELECT partition_no, record_offset, {_PERSON_COLUMNS}, object ->> '$.activity' AS activity,
    {parse_timestamp("object ->> '$.time'")} AS event_time, object ->> '$.device.kind' AS device_kind,
    try_cast(object -> '$.tags' AS VARCHAR[]) AS tags, {json_integer("$.campaign")} AS campaign
FROM messages WHERE topic = 'intake' AND object IS NOT NULL"""

CORRUPT_INTAKE = f"""
WITH {MESSAGES}
SELECT partition_no, record_offset, payload
FROM messages WHERE topic = 'intake' AND object IS NULL"""

GATEWAY_REQUESTS = rf"""
WITH {MESSAGES},
lines AS (
    SELECT partition_no, record_offset, regexp_extract(
        value,
        '^(\S{{19}}\.\d{{3}})Z (INFO|WARN|ERROR) name=([^\s\v]+) path=([^\s\v]+)'
            || ' status=(\d{{3}}) ms=(\d{{1,9}}|-)$',
        ['time', 'level', 'name', 'path', 'status', 'ms']) AS part
    FROM messages WHERE topic = 'gateway')
SELECT partition_no, record_offset, try_strptime(part.time, '%Y-%m-%dT%H:%M:%S.%g') AS logged_at,
    part.level AS level, part.name AS name, part.path AS path,
    try_cast(part.status AS INTEGER) AS status, try_cast(part.ms AS INTEGER) AS duration_ms
FROM lines WHERE logged_at IS NOT NULL"""

FIELD_PROFILE = f"""
WITH {MESSAGES}
SELECT topic, entry.key AS field,
    CASE WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(entry.type)
        ELSE 'number' END AS json_type,
    count(*) AS messages, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM messages JOIN LATERAL json_each(object) AS entry ON true
WHERE topic IN ('intake', 'intake_retry')
GROUP BY ALL"""

DOCUMENTS_BY_POSITION = f"""
WITH {MESSAGES}
SELECT 'people' AS index_name, concat_ws('-', topic, partition_no, record_offset) AS document_id,
    document_id AS position, {_PERSON_COLUMNS}, object ->> '$.activity' AS activity
FROM messages WHERE topic = 'intake' AND object IS NOT NULL"""
