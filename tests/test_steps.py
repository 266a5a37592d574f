"""Tests for pipeline steps on static DataFrames."""

import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest

from millrace import InvalidJob
from millrace.operators import (
    AddConstants,
    CheckCsv,
    Constant,
    Filter,
    FlattenJson,
    RemoveColumns,
    RollUp,
    SampleByKey,
    Select,
    StampRunTime,
    WindowCount,
    apply_steps,
)
from millrace.operators.timeline import Timeline
from tests.support import at, as_multiset, values


@pytest.fixture
def people(spark):
    return spark.createDataFrame(
        [("kim", 41), ("bo", 9), (None, None)], "name string, age int"
    )


def test_constants_default_to_string_and_preserve_column_order(people):
    constants = {
        "z": 1,
        "flag": True,
        "day": Constant("2025-03-01", "date"),
        "name": "x",
    }
    result_df = people.transform(AddConstants(constants))
    assert result_df.columns == ["name", "age", "z", "flag", "day"]
    assert as_multiset(result_df.drop("age")) == {
        ("x", "1", "true", date(2025, 3, 1)): 3
    }


def test_removing_unknown_or_no_columns_is_noop(people):
    steps = [
        RemoveColumns([]),
        RemoveColumns(["nickname", "other.age"]),
        AddConstants({}),
    ]
    assert apply_steps(people, steps).columns == ["name", "age"]


def test_filter_drops_nulls_and_empty_filter_keeps_all_rows(people):
    assert values(people.transform(Filter(["age > 5", "name <> 'bo'"])), "name") == [
        "kim"
    ]
    assert people.transform(Filter([])).count() == 3


def test_steps_are_applied_in_order(people):
    double_age = Select(["name", "age * 2 AS age"])
    filter_adults = Filter(["age >= 18"])
    assert values(apply_steps(people, [double_age, filter_adults]), "name") == [
        "bo",
        "kim",
    ]
    assert values(apply_steps(people, [filter_adults, double_age]), "name") == ["kim"]


def test_select_supports_builtin_sql_functions(people):
    expressions = [
        "name LIKE 'k%' AND age >= 18",
        "regexp_extract(upper(name), 'K(.)', 1)",
        "TIMESTAMP '2025-03-03 11:00:00' + INTERVAL 1 HOUR",
        "get_json_object(to_json(struct(age)), '$.age')",
        "map('half', floor(age / 2))['half']",
        "explode(split(name, 'i'))",
    ]
    result_df = apply_steps(people, [Filter(["age = 41"]), Select(expressions)])
    assert as_multiset(result_df) == as_multiset(
        [(True, "I", at(), "41", 20, letter) for letter in "km"]
    )


def test_run_timestamp_is_fixed_at_step_creation(people):
    step = StampRunTime("age")
    assert abs(step.at - datetime.now(UTC)) < timedelta(seconds=5)
    assert step.at.microsecond % 1000 == 0
    assert values(people.transform(step), "age") == [step.at.replace(tzinfo=None)] * 3


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    df = spark.createDataFrame(
        [(at(0),), (at(2, -1),), (at(2),), (None,)], "time timestamp"
    )
    counts_df = df.transform(WindowCount("time", "2 minutes", slide="1 minute"))
    assert counts_df.columns == ["window", "count"]
    assert dict(counts_df.select("window.start", "count").collect()) == {
        at(-1): 1,
        at(0): 2,
        at(1): 2,
        at(2): 1,
    }


def test_rollup_matches_direct_sliding_window_count(spark):
    rng = random.Random(2)
    events = [
        (at(rng.randrange(-300, 300)), rng.choice(["a", None])) for _ in range(200)
    ]
    events = spark.createDataFrame(
        [*events, (datetime(1969, 12, 31), "a")], "time timestamp, k string"
    )
    rollup_steps = [
        WindowCount("time", "5 minutes", keys=["k"]),
        RollUp("1 hour", "5 minutes"),
    ]
    direct_count = WindowCount("time", "1 hour", slide="5 minutes", keys=["k"])
    assert as_multiset(apply_steps(events, rollup_steps)) == as_multiset(
        events.transform(direct_count)
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: Select([]),
        lambda: RemoveColumns("name"),
        lambda: Filter("age > 1"),
        lambda: WindowCount("time", "1 minute", slide="2 minutes"),
        lambda: WindowCount("time", "a while"),
        lambda: RollUp("90 minutes", "1 hour"),
        lambda: SampleByKey("key", 10),
    ],
)
def test_rejects_invalid_step_config(make):
    with pytest.raises(InvalidJob):
        make()


def test_larger_sample_is_superset_of_smaller_sample(spark):
    keys_df = spark.range(2_000)
    empty_sample, small_sample, large_sample, full_sample = (
        set(values(keys_df.transform(SampleByKey("id", fraction)), "id"))
        for fraction in (0, 0.1, 0.5, 1)
    )
    assert (
        set()
        == empty_sample
        < small_sample
        < large_sample
        < full_sample
        == set(range(2_000))
    )


def test_malformed_json_is_dropped_or_flagged(spark):
    raw_df = spark.createDataFrame(
        [('{"a":1}',), ("{}",), ('{"a":1',), (None,)], "value string"
    )
    assert values(raw_df.transform(FlattenJson("a int")), "a") == [None, 1]
    flagged_df = raw_df.transform(FlattenJson("a int", flag_column="ok"))
    assert as_multiset(flagged_df.select("a", "ok")) == {
        (1, True): 1,
        (None, True): 1,
        (None, False): 2,
    }


def test_csv_validation_reports_first_error_per_line(spark):
    lines = ["1;2025-03-01", ";", "x;never", "1;never", "1", "x;never;"]
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    validated_rows = df.transform(
        CheckCsv("id int, day date", options={"sep": ";"})
    ).collect()
    expected_reasons = [None, None, "bad_id", "bad_day", "field_count", "field_count"]
    assert [row.reason for row in validated_rows] == expected_reasons
    assert (validated_rows[0].id, validated_rows[0].day) == (1, date(2025, 3, 1))


def test_timeline_matches_lag_and_row_number_per_key(spark):
    rng = random.Random(3)
    rows = sorted(
        (rng.choice("aaab"), at(rng.randrange(200) / 6), n) for n in range(400)
    )
    expected = []
    counts_by_key = Counter()
    last_value_by_key = {}
    for key, time, number in rows:
        counts_by_key[key] += 1
        value = number if number % 3 else None
        expected.append(
            (key, time, number, value, last_value_by_key.get(key), counts_by_key[key])
        )
        last_value_by_key[key] = value

    schema = "key string, time timestamp, number int, value int"
    df = spark.createDataFrame(
        rng.sample([row[:4] for row in expected], len(rows)), schema
    )
    timeline = Timeline(["key"], "time", ["number"])
    result_df = timeline.with_position(
        timeline.with_previous(df, "value", "previous"), "place"
    )
    assert as_multiset(result_df) == as_multiset(expected)
