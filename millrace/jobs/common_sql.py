"""DuckDB SQL that parses the archived feeds into typed rows, shared by the `*_sql` modules.

Constants named after feeds are CTE definitions. Timestamps are timezone-naive and in UTC.
"""

RUN_TIME = "TIMESTAMP '2025-03-07 06:30:15'"
STOP_TIME = "TIMESTAMP '2025-03-05'"


def select_in_utc(table: str, *columns: str) -> str:
    replacements = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in columns
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


def delivery_index(time_col: str) -> str:
    """Build SQL that maps an arrival time to its daily batch index (0 to 3)."""
    return f"least(3, greatest(0, {time_col}::DATE - DATE '2025-03-03'))"


def assign_windows(
    table: str, time_col: str, minutes: int, slide_minutes: int | None = None
) -> str:
    """Build a subquery that emits each row once per window containing it, with window bounds."""
    slide = slide_minutes or minutes
    return f"""(
        SELECT * FROM (
            SELECT *,
                time_bucket(INTERVAL {slide} MINUTE, {time_col}, TIMESTAMP '1970-01-01')
                    - to_minutes(back) AS window_start,
                window_start + INTERVAL {minutes} MINUTE AS window_end
            FROM (SELECT *, unnest(range(0, {minutes}, {slide})) AS back FROM {table}))
        WHERE {time_col} < window_end)"""


def closed_window_counts(
    table: str, time_col: str, keys: str, minutes: int, slide_minutes: int
) -> str:
    """Build a query that counts rows in the windows closed by a ten-minute watermark."""
    return f"""
        SELECT window_start, window_end, {keys}, count(*) AS row_count
        FROM {assign_windows(table, time_col, minutes, slide_minutes)}
        WHERE window_end <= (SELECT max({time_col}) FROM {table}) - INTERVAL 10 MINUTE
        GROUP BY ALL"""


def csv_fields(separator: str) -> str:
    """Build SQL that splits `raw_line` into unquoted fields, converting empty fields to null."""
    field_pattern = f'{separator}("(?:[^"]|"")*"|[^{separator}]*)'
    return f"""list_transform(
        regexp_extract_all('{separator}' || raw_line, '{field_pattern}', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, ''))"""


def parse_integer(expr: str, sql_type: str = "INTEGER") -> str:
    is_integer = f"regexp_full_match({expr}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN try_cast({expr} AS {sql_type}) END"


def parse_json_object(expr: str) -> str:
    is_object = f"json_valid({expr}) AND regexp_matches({expr}, '^\\s*\\{{')"
    return f"CASE WHEN {is_object} THEN {expr}::JSON END"


def json_integer(path: str) -> str:
    """Build SQL that extracts the 32-bit integer at a JSON path in the `object` column."""
    return (
        f"CASE WHEN json_type(object, '{path}') IN ('BIGINT', 'UBIGINT')"
        f" THEN try_cast(object ->> '{path}' AS INTEGER) END"
    )


def parse_timestamp(expr: str) -> str:
    return f"make_timestamp(epoch_us(try_cast({expr} AS TIMESTAMPTZ)))"


def json_timestamp(expr: str) -> str:
    return f"to_json(strftime({expr}, '%Y-%m-%dT%H:%M:%S.%gZ'))"


def json_message(**fields: str) -> str:
    """Build SQL that assembles a JSON object from JSON-encoded fields, omitting nulls."""
    entries = ", ".join(
        f"'\"{name}\":' || ({value})::VARCHAR" for name, value in fields.items()
    )
    return f"'{{' || concat_ws(',', {entries}) || '}}'"


def _parse_people_csv(table: str, first_column: str) -> str:
    return f"""
    SELECT *, fields[1] AS {first_column}, fields[2] AS surname, {parse_integer("fields[3]")} AS age
    FROM (SELECT *, {csv_fields(",")} AS fields FROM {table})
    WHERE file_name LIKE '%.csv' AND trim(raw_line, ' ') <> ''"""


# Matches a complete or truncated UTF-8 sequence in hex, falling back to a single byte.
_UTF8_CONTINUATION_BYTE = "[89AB]."
_UTF8_SEQUENCE = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}"
    f"|(?:E0[AB].|ED[89].|E[1-9A-CEF]{_UTF8_CONTINUATION_BYTE})(?:{_UTF8_CONTINUATION_BYTE})?"
    f"|(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION_BYTE})(?:{_UTF8_CONTINUATION_BYTE}){{0,2}}"
    "|.."
)

EVENTS = (
    f"person_events AS ({select_in_utc('people_events', 'event_time', 'landed_at')})"
)
FOLLOWUPS = (
    f"followups AS ({select_in_utc('people_followups', 'event_time', 'landed_at')})"
)
CHANGES = f"changes AS ({select_in_utc('account_changes', 'updated_at', 'logged_at')})"
PEOPLE = f"people AS ({_parse_people_csv('people_csv', 'name')})"
ROSTER = f"roster AS ({_parse_people_csv('roster_csv', 'namerino')})"
JSON_PEOPLE = f"""json_people AS (
    SELECT *, {parse_json_object("raw_line")} AS object
    FROM ({select_in_utc("people_json", "landed_at")}) WHERE trim(raw_line, ' ') <> '')"""
MESSAGES = f"""messages AS (
    SELECT *, {parse_json_object("value")} AS object FROM (
        SELECT *, coalesce(try(decode(payload)), array_to_string(list_transform(
            regexp_extract_all(hex(payload), '{_UTF8_SEQUENCE}'),
            lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))), '')) AS value
        FROM ({select_in_utc("topic_records", "sent_at")})))"""

# Requires EVENTS and FOLLOWUPS, or tables with the same columns, aliased as `e` and `f`.
FOLLOWUP_JOIN_CONDITION = "e.name = f.namerino AND f.event_time BETWEEN e.event_time AND e.event_time + INTERVAL 1 HOUR"

ENRICHMENT_COLUMNS = (
    f"{RUN_TIME} AS spark_process_time, '1' AS dummy_num1, '2' AS dummy_num2"
)
ENRICHMENT_JSON_FIELDS = {
    "spark_process_time": json_timestamp(RUN_TIME),
    "dummy_num1": "to_json('1')",
    "dummy_num2": "to_json('2')",
}
