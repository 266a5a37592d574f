"""Tests for column expressions, checked against Python decoders. All malformed input is synthetic."""

import hashlib
import json
import random
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col, struct
from pyspark.sql.types import DecimalType, IntegerType

from millrace import InvalidJob
from millrace.functions import json_text, text, times
from millrace.streaming.session import create_job_session


def evaluate_expression(spark, expression, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def corrupted_copies(original, count):
    rng = random.Random(1)
    for _ in range(count):
        index = rng.randrange(len(original))
        inserted = rng.choice(["", *'{}[]",:\\ x1'])
        yield original[:index] + inserted + original[
            index + rng.choice([0, 1, len(original)]) :
        ]


def test_invalid_utf8_replacement_matches_python(spark):
    rng = random.Random(1)
    pool = b"A \x80\xbf\xc0\xc3\xa9\xe0\xe2\x82\xac\xed\xa0\x9f\xf0\xf4\x90\xff"
    payloads = [bytes(rng.choices(pool, k=rng.randrange(7))) for _ in range(2_000)]
    decoded = evaluate_expression(spark, text.utf8_text, [*payloads, None], "binary")
    assert decoded == [
        *(payload.decode(errors="replace") for payload in payloads),
        None,
    ]


def test_json_object_validation_matches_python(spark):
    def is_object(candidate):
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            return False

    valid = (
        '{"name":"a\\u00e9","x":[1,{"y":true}],"device":{"kind":"p"},"tags":["a",null]}'
    )
    texts = [
        valid,
        f" {valid}\n",
        valid * 2,
        f"{valid},{valid}",
        f"{valid}]",
        "null",
        "[{}]",
        "",
    ]
    texts += corrupted_copies(valid, 3_000)
    assert evaluate_expression(spark, json_text.is_json_object, texts) == list(
        map(is_object, texts)
    )

    matching_schema = "name string, device struct<kind: string>, tags array<string>"
    for schema in (matching_schema, f"{matching_schema}, x int"):
        parsed = evaluate_expression(
            spark, partial(json_text.parse_object, schema=schema), texts
        )
        assert [fields is not None for fields in parsed] == list(map(is_object, texts))


def test_type_mismatch_nulls_only_the_affected_field(spark):
    ages = ['"41"', "41.5", "true", "2147483648", "[1]", '{"a":1}']
    texts = [f'{{"age":{age},"name":"kim"}}' for age in ages]
    parsed = evaluate_expression(
        spark, lambda t: json_text.parse_object(t, "age int, name string"), texts
    )
    assert parsed == [(None, "kim")] * len(ages)


def test_splits_concatenated_json_with_large_nested_and_escaped_values(spark):
    objects = [
        {"a": '}{ \\" }'},
        {},
        {"b": [{"c": {}}] * 20_000},
        {"d": '\\"' * 50_000},
    ]
    texts = [json.dumps(item, indent=1) for item in objects]
    assert evaluate_expression(spark, json_text.adjacent_objects, ["".join(texts)]) == [
        texts
    ]


def test_strict_cast_accepts_only_plain_in_range_numbers(spark):
    texts = ["41", "+41", " 41", "41.0", "4e1", "2147483648", "", "41\n"]
    integers = evaluate_expression(
        spark, lambda t: text.strict_cast(t, IntegerType()), texts
    )
    assert integers == [41, 41, *[None] * 6]

    texts = ["-1.005", ".5", "1,5", "1e1", "999.995"]
    decimals = evaluate_expression(
        spark, lambda t: text.strict_cast(t, DecimalType(5, 2)), texts
    )
    assert decimals == [Decimal("-1.01"), Decimal("0.50"), None, None, None]


def test_salted_hash_matches_sha256(spark):
    digests = evaluate_expression(
        spark, lambda t: text.salted_hash(t, "salt:"), ["kø", None]
    )
    assert digests == [hashlib.sha256("salt:kø".encode()).hexdigest(), None]


def test_time_functions_ignore_session_time_zone(spark):
    session = create_job_session(
        spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}
    )

    def extract_hour_and_date(value):
        timestamp = times.parse_iso_timestamp(value)
        return struct(times.utc_hour(timestamp), times.utc_date(timestamp))

    texts = [
        "2025-03-04T01:59:59.999+02:00",
        "1969-12-31T23:59:59Z",
        "2025-03-04T01:00:00",
    ]
    assert evaluate_expression(session, extract_hour_and_date, texts) == [
        (datetime(2025, 3, 3, 23), date(2025, 3, 3)),
        (datetime(1969, 12, 31, 23), date(1969, 12, 31)),
        (None, None),
    ]


def test_floor_div_rounds_down_without_precision_loss(spark):
    numbers = [-(2**62) - 1, -1001, -1, 0, 999, 2**62 + 999]
    quotients = evaluate_expression(
        spark, lambda n: times.floor_div(n, 1000), numbers, "bigint"
    )
    assert quotients == [number // 1000 for number in numbers]


def test_duration_parsing():
    assert times.duration_micros("1 Hour 30 minutes") == 90 * times.MINUTE
    assert times.duration_micros("10 minute") == 10 * times.MINUTE
    for invalid_duration in ("", "ten minutes", "1 month", "5"):
        with pytest.raises(InvalidJob):
            times.duration_micros(invalid_duration)
