"""A small archive of edge cases: boundary values, ties, nulls, duplicates and malformed text.

All data is synthetic, including the corrupted lines and error messages.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START = datetime(2025, 3, 3, tzinfo=UTC)
MINUTES_PER_DAY = 24 * 60
STAGES = [
    "open",
    "search",
    "view",
    "compare",
    "save",
    "cart",
    "address",
    "pay",
    "confirm",
    "rate",
]
NAMES = ["guest", "guest", "guest", "kim", "Kim", " kim ", "kø", "", "  ", None]
TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    " padded ",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "a,b;c|d",
    "tab\there",
    "line\nbreak",
    "carriage\r\nreturn\r",
    "bell\x07\x1f\x7f",
    "#hash",
    "🙂 é ",
    '{"index":{"_index":"x"}}',
    "long " * 5_000,
]
FILE_STEMS = [
    "plain",
    "a b+c%20",
    "_hidden",
    ".dot",
    "dir/x:y*[z]{a,b}",
    "ünï=",
    "~",
    "",
]

LINES_SCHEMA = "file_name string, line_no bigint, raw_line string, landed_at timestamp"


def time(minutes, microseconds=0):
    return START + timedelta(minutes=minutes, microseconds=microseconds)


def _random_boundary_time(rng):
    """Return a time near midnight, on or near a whole minute, to exercise boundaries and ties."""
    minutes = rng.randrange(5) * MINUTES_PER_DAY + rng.choice(
        [-130, -70, -60, -20, -11, -10, -9, -1, 0, 1, 50]
    )
    return time(minutes, rng.choice([0, 0, 0, 1, -1, 500, 30_000_000]))


def _random_event_and_arrival_times(rng):
    """Return an event time and an arrival time, which may be days later."""
    event_time = _random_boundary_time(rng)
    arrival_time = event_time + timedelta(
        minutes=rng.choice(
            [0, 0, 1, 15, 30, MINUTES_PER_DAY, 2 * MINUTES_PER_DAY, -0.01]
        )
    )
    return (
        rng.choice([event_time] * 12 + [None, event_time.replace(year=2015)]),
        arrival_time,
    )


def _split_into_files(lines, extensions, first_line=None):
    """Distribute lines across files with unusual names, line number gaps and tied arrival times."""
    file_names = [stem + extension for extension in extensions for stem in FILE_STEMS]
    rows = []
    for index, file_name in enumerate(file_names):
        arrival_minutes = index // 2 * 700
        if first_line and index != 1:
            rows.append(
                (file_name, 1, first_line if index else " ", time(arrival_minutes))
            )
        for line_no, line in enumerate(lines[index % 2 :: 2], start=1):
            rows.append(
                (
                    file_name,
                    line_no * 70_000,
                    line,
                    time(arrival_minutes + line_no // 4 * 900),
                )
            )
    return rows


def people_csv(rng):
    ages = [
        "41",
        "+41",
        "-1",
        " 41",
        "41 ",
        "41.5",
        "4e1",
        "n/a",
        '"7"',
        "",
        "2147483648",
        "٤١",
    ]
    lines = [f"kim,Lee,{age}" for age in ages] + [
        "",
        "   ",
        ",,",
        ",",
        "guest",
        "guest,Unknown",
        "guest,Unknown,0,",
        "guest,Unknown,x,y,z",
        '"kø","Lee, Ann",3',
        '"","",""',
        "name,surname,age",
        "Kim;Lee;3",
        " kim ,back\\slash\\,1",
        '#kim,"ends in \\",2',
        "kim,tab\there🙂,3",
    ]
    return _split_into_files(lines, [".csv"]) + _split_into_files(
        lines[:2], [".CSV", ".csv.tmp", ""]
    )


def account_csv(rng):
    lines = [
        "1;Ann;13.03.1988;209.785;TRUE;2025-03-02 16:34:25;fine",
        '2;"a;b";31.02.1990;-0.005;False;2025-02-30 10:00:00;"said ""later"""',
        'NA;NA;NA;NA;NA;NA;"NA"',
        ';;;;;;""',
        "x17;Bo;unknown;1,5;yes;never; padded ",
        "99999999999999999999;Cy;01.01.2000;1e3;1;2025-03-02 25:00:00;back\\slash;surplus",
        "+3;Di;29.02.2000;99999999.995",
        " 4;Ed;29.02.1900; 5; true",
        "5",
        "",
        "  ",
    ]
    return _split_into_files(
        lines, [".csv"], first_line="user_id2;name;born;balance;active;seen_at;remark"
    )


JSON_LINES = [
    '{"name":"kim","surname":"L\\u00e9e ","age":41,"address":{"town":"Ou","district":2},'
    '"aliases":["a",null,""],"prefs":{"lang":"de"},"activity":"pay","campaign":7,'
    '"time":"2025-03-03T02:05:53.428+02:00","device":{"kind":"phone"},"tags":["x",null]}',
    '{"age":"41","name":"guest","address":{"district":"2","town":"Ou"},"time":"soon"}',
    '{"age":41.5,"name":"guest","address":null,"time":"2025-02-30T00:00:00.000Z","tags":[]}',
    '{"age":true,"name":"","campaign":2147483648,"time":"2025-03-03T00:06:00.000Z"}',
    ' {"age":-2147483648,"Name":"kim","name":null,"time":"2025-03-03T00:17:00Z","k\\u0065y":{}} ',
    '{"name":"kø","address":{"town":""},"activity":null,"device":null,"big":1e400}',
    "{}",
    '{"name":"kim","age":4',
    '{"name":"kim"} and more',
    '{"name":"kim"}{"name":"kim"}',
    '{"name":"kim","tags":["a",nul],"aliases":[tru]}',
    "{'name':'kim'}",
    "null",
    "41",
    '"kim"',
    "ping",
    "",
    "  ",
]


def people_json(rng):
    return _split_into_files(JSON_LINES, [".json"]) + [("alone", 1, "", time(0))]


def _make_report(batch_id, **overrides):
    report = {
        "id": "job",
        "runId": "run",
        "name": 'odd }{ "name" \\',
        "sources": [
            {"description": "in", "numInputRows": 1, "endOffset": {"t": {"0": 5}}}
        ],
        "timestamp": "2025-03-04T21:41:08.948Z",
        "batchId": batch_id,
        "numInputRows": 7,
        "durationMs": {"triggerExecution": 653},
        "sink": {"description": "out}"},
    }
    return {
        name: value for name, value in (report | overrides).items() if value is not None
    }


def topic_records(rng):
    line = "2025-03-03T13:08:46.129Z INFO name=kim path=/a=b status=200 ms=50"
    replacements = [
        ("50", "-"),
        ("50", "1234567890"),
        ("03-03", "02-30"),
        ("INFO", "info"),
    ]
    replacements += [
        ("kim", ""),
        ("kim", "k\tm"),
        ("kim", "k\xa0m"),
        ("200", "020"),
        (" ms", "  ms"),
    ]
    messages_by_topic = {
        "intake": JSON_LINES * 3 + TEXTS[1:],
        "intake_retry": JSON_LINES,
        "Intake": JSON_LINES[:2],
        "gateway": [
            line,
            line,
            f"{line}\n",
            f" {line}",
            *(line.replace(*r) for r in replacements),
        ],
        "metrics": [
            "query started at noon",
            "query started",
            "query terminated with success!",
            "query terminated with exception: ",
            "query terminated with exception: Oops: {\n}",
            json.dumps(_make_report(0)),
            json.dumps(_make_report(1))[:-1],
            json.dumps(_make_report(2, runId=None)),
            json.dumps(_make_report(3, durationMs=None, timestamp=None)),
        ],
    }
    latin1_payload = line.replace("kim", "kém").encode("latin-1")
    undecodable = [None, b"\xed\xa0\x80 \xf0\x9f\x99 \xc3", latin1_payload]
    return [
        (topic, index % 3, 10 + index * 7, None, payload, _random_boundary_time(rng))
        for topic, messages in messages_by_topic.items()
        for index, payload in enumerate(
            [*(text.encode() for text in messages), *undecodable]
        )
    ] + [("intake", 9, n, b"key", b"{}", time(n * 700)) for n in range(8)]


def people_events(rng):
    def make_event(event_id, session_id, activity, timestamps):
        return (
            event_id,
            session_id,
            rng.choice(NAMES),
            rng.choice(TEXTS[:12]),
            rng.choice([None, -1, 0, 17, 18, 65, 66, 120, 2**31 - 1, -(2**31)]),
            activity,
            rng.choice([1, 1, 1, 1, 2, 3, 99, None]),
            rng.choice(
                [None, *map(Decimal, ["0.00", "-0.01", "12.50", "9999999999.99"])]
            ),
            rng.choice([None, [], ["a"], ["a", "a", None, ""]]),
            rng.choice(
                [None, (None, None), ("kiosk", "x"), ("phone", None), (None, "y")]
            ),
            TEXTS[(event_id or 0) % len(TEXTS)],
            *timestamps,
        )

    activities = ["pay", "pay", "cart", "error", "pay ", "VIEW", "", None]
    rows = [
        make_event(
            n,
            rng.choice([None, n]),
            rng.choice(activities),
            _random_event_and_arrival_times(rng),
        )
        for n in range(500)
    ]
    for session_id, step in [(1000, 1), (1001, 0), (1002, -1), (None, 1)]:
        rows += [
            make_event(600 + n, session_id, stage, (time(n * step), time(60)))
            for n, stage in enumerate(STAGES)
        ]
    return [*rows, *rows[::7], (*[None] * 12, time(0))]


def people_followups(rng):
    rows = [
        (
            rng.choice([followup_id] * 9 + [None]),
            rng.choice(NAMES),
            rng.choice(TEXTS[:12]),
            rng.choice([None, 17, 18, 65, 66, -(2**31)]),
            rng.choice(
                ["accepted", "accepted", "ACCEPTED", "ignored", "null", "", None]
            ),
            rng.choice([1, 1, 2, None]),
            *_random_event_and_arrival_times(rng),
        )
        for followup_id in range(120)
    ]
    return rows + rows[::9]


def account_changes(rng):
    rows = [
        (
            change_id,
            rng.choice([None, 1, 1, 1, *range(2, 12)]),
            rng.choice(NAMES),
            rng.choice([None, None, "", "Lee"]),
            rng.choice([None, None, change_id]),
            rng.choice([None, "free", "closed"]),
            rng.choice([None, 1, 2, 3, 99]),
            rng.choice(
                [None, time(0), time(MINUTES_PER_DAY), time(MINUTES_PER_DAY, 1)]
            ),
            _random_boundary_time(rng),
        )
        for change_id in range(40)
    ]
    return rows + rows[::5]


def sites(rng):
    return [
        (1, "One", "coast"),
        (2, "One", "Coast"),
        (3, None, None),
        (4, "Unused", "north"),
    ]


def batch_progress(rng):
    rows = []
    for job, run in [(job, run) for job in range(4) for run in range(3)]:
        triggered_at = time(rng.choice([0, 0, 1, 3]), run)
        batch_no = run * 5
        state_rows = 0
        offset = 0
        watermark = datetime(1970, 1, 1, tzinfo=UTC)
        for _ in range(rng.choice([1, 6, 60, 60])):
            gap_seconds = rng.choice([0, 1, 3, 7, 10, 70])
            triggered_at += timedelta(seconds=gap_seconds)
            batch_no += rng.choice([0, 1, 1, 3]) if gap_seconds else 1
            state_rows += rng.choice([0, 4] if job % 2 else [0, 4, 4, 4, -1])
            watermark = rng.choice([watermark] * 3 + [time(0), time(1)])
            start_offset = offset + rng.choice([0] * 8 + [5, -5])
            offset = offset + 10
            source = (
                f"place{job}",
                rng.choice([start_offset] * 9 + [None]),
                offset,
                10,
            )
            operators = [(state_rows, 0, 2**24), (None, None, rng.choice([None, 0, 1]))]
            rows.append(
                (
                    f"job{job}",
                    f"{'éZa'[run]}{job}",
                    None,
                    batch_no,
                    triggered_at,
                    rng.choice([0, 5, 5, 70]) if job else 5,
                    rng.choice(
                        [
                            None,
                            *((0, 0, 0, 0, ms) for ms in (None, 0, 9, 10_000, 10_001)),
                        ]
                    ),
                    None,
                    rng.choice([watermark] * 9 + [None]),
                    rng.choice([operators] * 9 + [None, [], [None]]),
                    rng.choice(
                        [[source]] * 5
                        + [None, [], [None, source], [source, (None,) * 4]]
                    ),
                    rng.choice([f"place{(job + 1) % 3}"] * 5 + [f"place{job}", None]),
                )
            )
    idle_fields = (None, 0, time(0), 0, None, None, None, [])
    chained_queries = [
        (f"link{n}", f"l{n}", *idle_fields, [(f"p{n}", 0, 0, 0)], f"p{n + 1}")
        for n in range(9)
    ]
    return rows + rows[::6] + chained_queries


def metrics_files(rng):
    reports = [
        _make_report(0),
        _make_report(0),
        _make_report(1, sink=None, runId=None),
        {},
    ]
    log_text = "query started at noon" + "".join(
        json.dumps(report, indent=2) for report in reports
    )
    texts = [
        "",
        "query started at noonquery terminated with success",
        log_text + "query terminated with success",
        log_text
        + 'query terminated with exception:  Oops : {"batchId": 9}\nquery terminated',
        log_text + "query terminated with exception: Lost\nat: here",
        log_text + "query terminated with exception: ",
        log_text + "query terminated with exc",
        log_text + "query termi",
        "".join(json.dumps(report) for report in reports),
        *(log_text[:length] for length in range(20, len(log_text), 3)),
    ]
    return [
        (f"{'éZa'[n % 3]}{n}.log", text, time(n % 2 * MINUTES_PER_DAY, -1))
        for n, text in enumerate(texts)
    ]


def events(rng):
    event_types = ["view", "click", "error", "Error", "", None]
    rows = [
        (
            n,
            _random_event_and_arrival_times(rng)[0],
            rng.choice([1, 1, 2, None]),
            rng.choice(event_types),
        )
        for n in range(200)
    ]
    return rows + rows[::9]


def documents(rng):
    languages = ["en", "DÉ", "", None]
    return [
        (n - 3, text, languages[n % 4], TEXTS[n // 2]) for n, text in enumerate(TEXTS)
    ]


def lineitem(rng):
    return [(order_key, 7, None, "R") for order_key in (1, 1, 2, 3, 4, 5, 6, 99)]


def orders(rng):
    customer_keys = [1, 1, 2, 3, None, 99]
    return [
        (n, key, "O", time(-1) if n > 1 else None)
        for n, key in enumerate(customer_keys, start=1)
    ]


def customer(rng):
    return [(1, None, 0), (2, "Two", None), (3, "Three", 99)]


def nation(rng):
    return [(0, "Nowhere")]


TABLES = {
    "people_csv": (people_csv, LINES_SCHEMA),
    "roster_csv": (people_csv, LINES_SCHEMA),
    "account_csv": (account_csv, LINES_SCHEMA),
    "people_json": (people_json, LINES_SCHEMA),
    "topic_records": (
        topic_records,
        "topic string, partition_no bigint, record_offset bigint, record_key binary,"
        " payload binary, sent_at timestamp",
    ),
    "people_events": (
        people_events,
        "event_id bigint, session_id bigint, name string, surname string, age int, activity string,"
        " site_id bigint, amount decimal(12,2), tags array<string>,"
        " device struct<kind: string, os: string>, note string, event_time timestamp,"
        " landed_at timestamp",
    ),
    "people_followups": (
        people_followups,
        "followup_id bigint, namerino string, surname string, age int, outcome string,"
        " site_id bigint, event_time timestamp, landed_at timestamp",
    ),
    "account_changes": (
        account_changes,
        "change_id bigint, account_id bigint, name string, surname string, age int, tier string,"
        " site_id bigint, updated_at timestamp, logged_at timestamp",
    ),
    "sites": (sites, "site_id bigint, site_name string, territory string"),
    "batch_progress": (
        batch_progress,
        "query_id string, run_id string, query_name string, batch_no bigint,"
        " triggered_at timestamp, input_rows bigint,"
        " duration_ms struct<add_batch: bigint, get_offset: bigint, query_planning: bigint,"
        " wal_commit: bigint, trigger_execution: bigint>,"
        " max_event_time timestamp, watermark_at timestamp,"
        " state_operators array<struct<rows_total: bigint, rows_updated: bigint,"
        " memory_bytes: bigint>>,"
        " sources array<struct<description: string, start_offset: bigint, end_offset: bigint,"
        " input_rows: bigint>>, sink string",
    ),
    "metrics_files": (
        metrics_files,
        "file_name string, log_text string, modified_at timestamp",
    ),
    "events": (
        events,
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
    ),
    "documents": (documents, "doc_id bigint, text string, lang string, source string"),
    "lineitem": (
        lineitem,
        "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_returnflag string",
    ),
    "orders": (
        orders,
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_orderdate timestamp_ntz",
    ),
    "customer": (customer, "c_custkey bigint, c_name string, c_nationkey int"),
    "nation": (nation, "n_nationkey int, n_name string"),
}


def write(output_dir, with_rows=True, seed=7):
    """Write each table as a directory of two Parquet files, with rows in random order."""
    for name, (make_rows, ddl) in TABLES.items():
        rng, schema = random.Random(f"{seed}{name}"), to_arrow_schema(
            StructType.fromDDL(ddl)
        )
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in make_rows(rng)
            if with_rows
        ]
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            table = pa.Table.from_pylist(rows[part::2], schema)
            pq.write_table(table, output_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(output_dir)
