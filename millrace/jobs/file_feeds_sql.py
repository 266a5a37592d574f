"""DuckDB reference queries for the expected output of the jobs in `file_feeds`."""

from millrace.jobs.common_sql import (
    JSON_PEOPLE,
    PEOPLE,
    RUN_TIME,
    ENRICHMENT_COLUMNS,
    ENRICHMENT_JSON_FIELDS,
    csv_fields,
    json_integer,
    json_message,
    parse_integer,
)

INDEXED_PEOPLE = f"""
WITH {PEOPLE}
SELECT 'spark' AS index_name, 'people' AS doc_type, name, surname, age,
    {RUN_TIME} AS spark_process_time
FROM people"""

ENRICHED_PEOPLE = (
    f"WITH {PEOPLE} SELECT name, surname, age, {ENRICHMENT_COLUMNS} FROM people"
)

_PERSON_MESSAGE = json_message(
    name="to_json(name)",
    surname="to_json(surname)",
    age="age",
    **ENRICHMENT_JSON_FIELDS,
)
PEOPLE_MESSAGES = f"""
WITH {PEOPLE} SELECT 'enriched' AS topic, {_PERSON_MESSAGE} AS value FROM people"""

NAMES_WITH_PREFIX = f"""
WITH {PEOPLE} SELECT {RUN_TIME} AS spark_process_time, name FROM people WHERE name LIKE 'k%'"""

NESTED_PEOPLE = f"""
WITH {JSON_PEOPLE}
SELECT object ->> '$.name' AS name, object ->> '$.surname' AS surname,
    {json_integer("$.age")} AS age, object ->> '$.address.town' AS town,
    {json_integer("$.address.district")} AS district,
    try_cast(object -> '$.aliases' AS VARCHAR[]) AS aliases, object ->> '$.prefs.lang' AS lang
FROM json_people"""

TYPED_ACCOUNTS = f"""
WITH lines AS (
    SELECT list_transform({csv_fields(";")}, lambda field: nullif(field, 'NA')) AS fields
    FROM account_csv WHERE line_no <> 1 AND trim(raw_line, ' ') <> '')
SELECT {parse_integer("fields[1]", "BIGINT")} AS user_id2, fields[2] AS name,
    try_strptime(fields[3], '%d.%m.%Y')::DATE AS born,
    CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9.]+')
        THEN try_cast(fields[4] AS DECIMAL(10, 2)) END AS balance,
    CASE lower(fields[5]) WHEN 'true' THEN true WHEN 'false' THEN false END AS active,
    try_strptime(fields[6], '%Y-%m-%d %H:%M:%S') AS seen_at, fields[7] AS remark
FROM lines"""

QUARANTINED_LINES = f"""
WITH {PEOPLE}
SELECT file_name, raw_line,
    CASE WHEN len(fields) <> 3 THEN 'field_count' ELSE 'bad_age' END AS reason
FROM people WHERE len(fields) <> 3 OR (fields[3] IS NOT NULL AND age IS NULL)"""

WELL_FORMED_PEOPLE = f"""
WITH {PEOPLE}
SELECT name, surname, age
FROM people WHERE len(fields) = 3 AND (fields[3] IS NULL OR age IS NOT NULL)"""

ROSTER_LINES = """
SELECT file_name, raw_line AS value, length(raw_line)::INTEGER AS chars FROM roster_csv"""

FILES_BY_BATCH = """
SELECT file_name,
    (row_number() OVER (ORDER BY min(landed_at), file_name) - 1)
        // ((count(*) OVER () + 3) // 4) AS batch_no,
    count(*) AS line_count
FROM people_json GROUP BY file_name"""

NAMES_OR_CORRUPT_LINES = f"""
WITH {JSON_PEOPLE}
SELECT object ->> '$.name' AS name, CASE WHEN object IS NULL THEN raw_line END AS unreadable_line
FROM json_people"""


def _is_valid_person(fields: str) -> str:
    age = f"{fields}[3]"
    return f"len({fields}) = 3 AND ({age} IS NULL OR {parse_integer(age)} IS NOT NULL)"


LINES_BY_OUTCOME = f"""
WITH {PEOPLE},
tried AS (
    SELECT *, CASE WHEN {_is_valid_person("fields")} THEN 'loaded'
        WHEN {_is_valid_person("other_fields")} THEN 'recovered' ELSE 'rejected' END AS status,
        CASE status WHEN 'loaded' THEN fields WHEN 'recovered' THEN other_fields END AS good
    FROM (SELECT *, {csv_fields(";")} AS other_fields FROM people))
SELECT file_name, status, good[1] AS name, good[2] AS surname, {parse_integer("good[3]")} AS age,
    CASE status WHEN 'rejected' THEN raw_line END AS raw_line
FROM tried"""
