"""Check joins against a nested-loop reference under varying arrival order and key salting."""

import json
import logging
import random
from dataclasses import replace
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from millrace import InvalidJob, run_job, start_job
from millrace.operators import (
    KeyMatch,
    Select,
    TimeRange,
    Watermark,
    WindowCount,
    joins,
    skew,
)
from millrace.operators.conditions import resolve_conditions
from millrace.sources import HistoryJoin, JoinedSource, JoinInput, history
from millrace.streaming.session import IN_MEMORY_STATE_SETTINGS
from tests.support import Feed, at, as_multiset, make_job, values

SCHEMA = "key string, time timestamp, id int"
NEXT_HOUR = KeyMatch(
    "a.key", "b.key", within=TimeRange("a.time", "b.time", after="1 hour")
)
NEXT_HOUR_IN_SQL = (
    "a.key = b.key AND b.time >= a.time AND b.time <= a.time + INTERVAL 1 HOUR"
)
SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}
PARAMETRIZE_JOIN_KINDS = pytest.mark.parametrize("kind", [JoinedSource, HistoryJoin])


def random_rows(seed, count, keys=("x", "x", "y", "", None)):
    rng = random.Random(seed)
    times = [None, *(at(m, us) for m in range(-120, 121, 30) for us in (-1, 0, 1))]
    return [
        (rng.choice(keys), rng.choice(times), rng.randrange(count))
        for _ in range(count)
    ]


def within(a, b, before=0, after=60):
    if None in (*a[:2], *b[:2]) or a[0] != b[0]:
        return False
    return at(-before) - at() <= b[1] - a[1] <= at(after) - at()


def make_feeds(folder, names="ab"):
    return [Feed(folder / name, SCHEMA) for name in names]


def make_join_source(join_cls, feeds, conditions, steps=()):
    return join_cls(
        [JoinInput(f.folder.name, f.source, steps) for f in feeds], conditions
    )


@pytest.mark.parametrize("before, after", [(0, 60), (30, 30), (0, 0), (90, 0)])
def test_time_range_bounds_are_inclusive(spark, before, after):
    a, b = random_rows(1, 80), random_rows(2, 80)
    inputs = {
        "a": spark.createDataFrame(a, SCHEMA),
        "b": spark.createDataFrame(b, SCHEMA),
    }
    time_range = TimeRange("a.time", "b.time", f"{after} minutes", f"{before} minutes")
    joined_df = joins.join_inputs(
        inputs, [KeyMatch("a.key", "b.key", within=time_range)]
    )
    assert as_multiset(joined_df) == as_multiset(
        x + y for x, y in product(a, b) if within(x, y, before, after)
    )


@pytest.mark.parametrize("left, right", [(4, None), (None, 8), (4, 2)])
def test_salting_either_side_emits_each_match_once(spark, left, right):
    a, b = random_rows(3, 80), random_rows(4, 80)
    inputs = {
        "a": spark.createDataFrame(a, SCHEMA),
        "b": spark.createDataFrame(b, SCHEMA),
    }
    [key_hash] = values(spark.range(1), xxhash64(lit("x")))
    hot_keys = joins.HotKeys(
        *({key_hash: salt_count} if salt_count else {} for salt_count in (left, right))
    )
    joined_df = joins.join_inputs(inputs, [NEXT_HOUR], [hot_keys])
    assert as_multiset(joined_df) == as_multiset(
        x + y for x, y in product(a, b) if within(x, y)
    )


def test_hot_key_detection_handles_mixed_key_types_and_map_columns(spark):
    skewed_df = spark.range(9_000).selectExpr(
        "int(IF(id < 3000, 7, id)) AS key", "map(id, 1) AS m", "id"
    )
    inputs = {"big": skewed_df, "small": spark.range(10), "third": spark.range(10)}
    conditions = [KeyMatch("big.key", "small.id"), KeyMatch("small.id", "third.id")]
    first, second = hot_keys = joins.find_hot_keys(inputs, conditions)
    assert (
        list(first.left.values())
        == [skew.required_salt_count(1 / 3, partitions=4)]
        == [32]
    )
    assert (first.right, second.left, second.right) == ({}, first.left, {})
    assert values(joins.join_inputs(inputs, conditions, hot_keys), "big.id") == list(
        range(3_000)
    )


def test_only_frequent_keys_in_a_skewed_bucket_are_hot(spark):
    num_buckets = 4 * skew.BUCKETS_PER_PARTITION
    hash_exprs = [
        f"id * {num_buckets}",
        f"IF(id < 3000, -1, id) * {num_buckets}",
        "id",
        "IF(id < 999, 0, id)",
    ]
    dfs = [spark.range(9_000).selectExpr(expr) for expr in hash_exprs]
    assert skew.measure_hot_keys([*dfs, spark.range(0)]) == [
        {},
        {-num_buckets: 32},
        {},
        {},
        {},
    ]


def test_balanced_salt_counts_limit_replication_of_keys_hot_on_both_sides():
    assert skew.balance_salt_counts({1: 1024, 2: 64}, {1: 1024}) == (
        {1: 32, 2: 64},
        {1: 32},
    )
    assert skew.balance_salt_counts({1: 1024}, {1: 16}) == ({1: 256}, {1: 4})


def hot_key_rows_per_task(spark, tmp_path, slices):
    a, b = make_feeds(tmp_path)
    a.add(*(("hot", at(), row_id) for row_id in range(2_000)))
    b.add(("hot", at(), 0))
    source = make_join_source(
        JoinedSource, [a, b], [KeyMatch("a.key", "b.key", slices=slices)]
    )
    job = make_job(tmp_path, source, [Select(["a.id", "spark_partition_id() AS task"])])
    output_df = job.sink.read(spark, run_job(spark, job).schema)
    assert values(output_df, "id") == list(range(2_000))
    return values(output_df.groupBy("task").count(), "count")


@pytest.mark.parametrize(
    "slices", [None, skew.required_salt_count(share=1, partitions=4)]
)
def test_streaming_join_distributes_hot_key_evenly(spark, tmp_path, slices):
    assert max(hot_key_rows_per_task(spark, tmp_path, slices)) < 1_000


def test_salt_count_below_recommended_still_uses_every_partition(spark, tmp_path):
    assert len(hot_key_rows_per_task(spark, tmp_path, slices=16)) == 4


def test_state_rows_stay_joinable_when_another_key_becomes_hot(spark, tmp_path):
    a, b = make_feeds(tmp_path)
    source = make_join_source(JoinedSource, [a, b], [KeyMatch("a.key", "b.key")])
    job = make_job(tmp_path, source, [Select(["a.key"])])
    hot_keys_path = tmp_path / "checkpoint" / "pinned" / "hot_keys.json"

    a.add(*(("early", at(), row_id) for row_id in range(1_500)))
    run_job(spark, job)
    initial_hot_keys = json.loads(hot_keys_path.read_text())
    a.add(*(("late", at(), row_id) for row_id in range(30_000)))
    b.add(("early", at(), 0), ("late", at(), 0))
    output_df = job.sink.read(spark, run_job(spark, job).schema)

    assert (
        initial_hot_keys[0][0]
        and json.loads(hot_keys_path.read_text()) == initial_hot_keys
    )
    assert dict(output_df.groupBy("key").count().collect()) == {
        "early": 1_500,
        "late": 30_000,
    }


def test_configured_hot_key_is_salted_when_its_rows_arrive_in_a_later_run(
    spark, tmp_path
):
    a, b = make_feeds(tmp_path)
    source = make_join_source(
        JoinedSource, [a, b], [KeyMatch("a.id", "b.id", hot_keys=["7"])]
    )
    job = make_job(tmp_path, source, [Select(["spark_partition_id() AS task"])])
    b.add(("x", at(), 7))
    run_job(spark, job)
    a.add(*(("x", at(minute), 7) for minute in range(500)))
    partition_ids = values(job.sink.read(spark, run_job(spark, job).schema), "task")
    assert (len(partition_ids), len(set(partition_ids))) == (500, 4)


def test_rejects_join_changes_incompatible_with_checkpointed_state(spark, tmp_path):
    a, b = make_feeds(tmp_path)
    run_job(
        spark,
        make_job(
            tmp_path / "state", make_join_source(JoinedSource, [a, b], [NEXT_HOUR])
        ),
    )
    for change in ({"slices": 2}, {"within": TimeRange("a.time", "b.time", "2 hours")}):
        modified_source = make_join_source(
            JoinedSource, [a, b], [replace(NEXT_HOUR, **change)]
        )
        with pytest.raises(InvalidJob, match="needs a new checkpoint"):
            run_job(spark, make_job(tmp_path / "state", modified_source))

    conditions = ["a.key = b.key"]
    run_job(
        spark,
        make_job(
            tmp_path / "tables", make_join_source(HistoryJoin, [a, b], conditions)
        ),
    )
    for modified_source in (
        make_join_source(HistoryJoin, [b, a], conditions),
        make_join_source(JoinedSource, [a, b], conditions),
    ):
        with pytest.raises(InvalidJob, match="needs a new checkpoint"):
            run_job(spark, make_job(tmp_path / "tables", modified_source))


@PARAMETRIZE_JOIN_KINDS
def test_three_way_join_is_complete_regardless_of_arrival_order(spark, tmp_path, kind):
    feeds = make_feeds(tmp_path, "abc")
    conditions = [NEXT_HOUR, "c.key = a.key AND c.id <= b.id"]
    job = make_job(
        tmp_path,
        make_join_source(kind, feeds, conditions),
        [Select(["a.*", "c.id AS c_id"])],
    )
    rows_by_feed = [[], [], []]
    for batch_index, feed_indices in enumerate([[2], [0, 1, 2], [1], [0, 2]]):
        for feed_index in feed_indices:
            rows = random_rows(f"{batch_index}{feed_index}", 25)
            feeds[feed_index].add(*rows)
            rows_by_feed[feed_index] += rows
        run = run_job(spark, job)

    expected = [
        (*a, c[2])
        for a, b, c in product(*rows_by_feed)
        if within(a, b) and c[0] == a[0] and c[2] <= b[2]
    ]
    assert expected and as_multiset(job.sink.read(spark, run.schema)) == as_multiset(
        expected
    )


def test_history_join_batch_replay_is_idempotent(spark, tmp_path):
    a, b = make_feeds(tmp_path)
    job = make_job(
        tmp_path,
        make_join_source(HistoryJoin, [a, b], ["a.key = b.key"]),
        [Select(["a.id"])],
    )
    for row_id in range(2):
        a.add(("x", at(), row_id))
        b.add(("x", at(), row_id))
        run_job(spark, job)
    (tmp_path / "checkpoint" / "commits" / "1").unlink()
    run = run_job(spark, job)
    assert run.finished_a_batch()
    assert values(job.sink.read(spark, run.schema), "id") == [0, 0, 1, 1]


def test_chained_joins_on_one_key_detect_skew_even_for_small_inputs(spark, tmp_path):
    a, b, c = feeds = make_feeds(tmp_path, "abc")
    a.add(("hot", at(), 0))
    b.add(("hot", at(), 0))
    c.add(*(("hot", at(), row_id) for row_id in range(2_000)))
    source = make_join_source(
        HistoryJoin, feeds, [KeyMatch("a.key", "b.key"), KeyMatch("a.key", "c.key")]
    )
    steps = [Select(["c.id", "spark_partition_id() AS task"])]
    job = make_job(tmp_path, source, steps, settings=SHUFFLE_JOIN_SETTINGS)
    output_df = job.sink.read(spark, run_job(spark, job).schema)
    assert values(output_df, "id") == list(range(2_000))
    assert max(values(output_df.groupBy("task").count(), "count")) < 1_000


@pytest.mark.parametrize(
    "sql, keys, minutes",
    [
        (NEXT_HOUR_IN_SQL, ["a.key"], [0, 60]),
        (
            "lower(b.key) = lower(a.key) AND b.id = a.id + 1L",
            ["lower(a.key)", ...],
            None,
        ),
        (
            "a.id = b.id AND a.time BETWEEN b.time - INTERVAL 5 MINUTES AND b.time",
            ["a.id"],
            [0, 5],
        ),
        ("b.time > a.time - INTERVAL 30 MINUTES AND b.time < a.time", [], [30, 0]),
        (
            "a.key = b.key AND (b.time > a.time OR a.id = b.id) AND b.time < a.time",
            ["a.key"],
            None,
        ),
        ("a.key <=> b.key AND a.id = 3 AND b.id = b.id", [], None),
    ],
)
def test_extracting_join_keys_and_time_range_from_sql_preserves_results(
    spark, sql, keys, minutes
):
    a, b = (spark.createDataFrame(random_rows(seed, 60), SCHEMA) for seed in (5, 6))
    [condition] = resolve_conditions({"a": a, "b": b}, [sql])
    assert len(condition.left_keys) == len(keys) and condition.left_keys[:1] == keys[:1]
    assert (
        condition.within and [micros / 6e7 for micros in condition.within.reach()]
    ) == minutes
    salted_df = joins.join_inputs({"a": a, "b": b}, [sql], [joins.HotKeys(others=3)])
    assert as_multiset(salted_df) == as_multiset(
        a.alias("a").join(b.alias("b"), F.expr(sql))
    )


@PARAMETRIZE_JOIN_KINDS
@pytest.mark.parametrize(
    "start", ["with all rows", "on empty folders", "before the partner"]
)
def test_hot_key_in_sql_condition_is_salted_regardless_of_arrival(
    spark, tmp_path, kind, start
):
    a, b = make_feeds(tmp_path)
    steps = [Select(["spark_partition_id() AS task"])]
    source = make_join_source(kind, [a, b], [NEXT_HOUR_IN_SQL])
    job = make_job(tmp_path, source, steps, settings=SHUFFLE_JOIN_SETTINGS)
    if start == "on empty folders":
        run_job(spark, job)
    a.add(*(("guest", at(), row_id) for row_id in range(2_000)))
    if start == "before the partner":
        run_job(spark, job)
    b.add(("guest", at(), 0))
    output_df = job.sink.read(spark, run_job(spark, job).schema)
    partition_sizes = values(output_df.groupBy("task").count(), "count")
    assert sum(partition_sizes) == 2_000 and max(partition_sizes) <= 1_000


def test_history_join_rejects_column_name_and_type_changes(spark, tmp_path):
    a, b = make_feeds(tmp_path)

    def make_history_job(*columns):
        inputs = [JoinInput("a", a.source, [Select(columns)]), JoinInput("b", b.source)]
        return make_job(
            tmp_path, HistoryJoin(inputs, ["a.key = b.key"]), [Select(["b.id"])]
        )

    a.add(("x", at(), 0))
    run_job(spark, make_history_job("key", "id"))
    b.add(("x", at(), 7))
    for incompatible_job in (
        make_history_job("key", "id AS number"),
        make_history_job("key", "string(id) AS id"),
    ):
        with pytest.raises(InvalidJob, match="needs a new checkpoint"):
            run_job(spark, incompatible_job)
    compatible_job = make_history_job("lower(key) AS key", "id")
    assert values(
        compatible_job.sink.read(spark, run_job(spark, compatible_job).schema), "id"
    ) == [7]


def test_history_is_compacted_and_each_extra_input_adds_two_joins(
    spark, tmp_path, monkeypatch
):
    assert len(list(history._tiers_before(1_000_000))) == 15
    monkeypatch.setattr(history, "PARTS_PER_TIER", 2)
    join_calls, join_pair = [], joins.join_pair
    monkeypatch.setattr(
        joins, "join_pair", lambda *args: join_calls.append(1) or join_pair(*args)
    )
    feeds = make_feeds(tmp_path, "abcd")
    source = make_join_source(
        HistoryJoin, feeds, ["a.key = b.key", "b.key = c.key", "a.key = d.key"]
    )
    job = make_job(
        tmp_path, source, [Select([f"{name}.id AS {name}" for name in "abcd"])]
    )
    for row_id in range(3):
        join_calls.clear()
        for feed in feeds:
            feed.add(("x", at(), row_id), (f"{feed.folder.name} alone", at(), row_id))
        run = run_job(spark, job)
    assert (
        len(join_calls) == 2 * 3
        and len(list(tmp_path.glob("checkpoint/history/0-1/side=*"))) == 6
    )
    assert as_multiset(job.sink.read(spark, run.schema)) == as_multiset(
        product(range(3), repeat=4)
    )


@pytest.mark.parametrize(
    "condition", [NEXT_HOUR, NEXT_HOUR_IN_SQL], ids=["keys", "sql"]
)
def test_timestamps_at_or_before_epoch_are_not_late_in_first_batch(
    spark, tmp_path, condition
):
    times = [datetime(1960, 5, 5), datetime(1970, 1, 1), at()]
    feeds = [
        feed.add(*(("x", time, 0) for time in times)) for feed in make_feeds(tmp_path)
    ]
    source = make_join_source(
        JoinedSource, feeds, [condition], [Watermark("time", "10 minutes")]
    )
    job = make_job(tmp_path, source, [Select(["a.time", "b.time AS later"])])
    assert as_multiset(job.sink.read(spark, run_job(spark, job).schema)) == as_multiset(
        zip(times, times)
    )


def test_pre_epoch_and_null_timestamps_are_not_late_without_a_time_range(
    spark, tmp_path
):
    times = [datetime(1960, 5, 5), datetime(1970, 1, 1), None, at()]
    feeds = [
        feed.add(*((str(time), time, 0) for time in times))
        for feed in make_feeds(tmp_path)
    ]
    source = make_join_source(
        JoinedSource, feeds, ["a.key = b.key"], [Watermark("time", "10 minutes")]
    )
    job = make_job(tmp_path, source, [Select(["a.time", "b.time AS later"])])
    assert as_multiset(job.sink.read(spark, run_job(spark, job).schema)) == as_multiset(
        zip(times, times)
    )


def test_watermarks_evict_expired_state_and_drop_late_rows(spark, tmp_path):
    a, b = make_feeds(tmp_path)
    source = make_join_source(
        JoinedSource, [a, b], [NEXT_HOUR], [Watermark("time", "10 minutes")]
    )
    job = make_job(tmp_path, source, [Select(["b.id"])], trigger=None)
    a.add(*(("x", at(0), row_id) for row_id in range(50)))
    b.add(("x", at(60), 1))
    with start_job(spark, job) as run:
        run.catch_up()
        a.add(("y", at(600), 0))
        b.add(("y", at(600), 2))
        run.catch_up()
        b.add(("x", at(30), 3))
        run.catch_up()
    state_row_counts = [
        report.stateOperators[0].numRowsTotal for report in run.query.recentProgress
    ]
    assert state_row_counts[0] > 50 and state_row_counts[-1] <= 3
    assert as_multiset(job.sink.read(spark, run.schema)) == {(1,): 50, (2,): 1}


def test_three_way_watermarked_join_keeps_on_time_rows_and_evicts_expired_state(
    spark, tmp_path
):
    def make_watermarked_input(feed):
        name = feed.folder.name
        rename_step = Select([f"key AS {name}_key", f"time AS {name}_time"])
        return JoinInput(
            name, feed.source, [rename_step, Watermark(f"{name}_time", "10 minutes")]
        )

    conditions = [
        f"{x}_key = {y}_key AND {y}_time BETWEEN {x}_time AND {x}_time + INTERVAL 1 HOUR"
        for x, y in ("ab", "bc")
    ]
    feeds = make_feeds(tmp_path, "abc")
    rows = [("x", at(minute)) for minute in (0, 60, 120, 600)]
    source = JoinedSource(list(map(make_watermarked_input, feeds)), conditions)
    job = make_job(tmp_path, source, settings=IN_MEMORY_STATE_SETTINGS)
    for row in rows:
        for feed in feeds:
            feed.add(row)
        run = run_job(spark, job)

    expected = [
        a + b + c
        for a, b, c in product(rows, repeat=3)
        if within(a, b) and within(b, c)
    ]
    assert as_multiset(job.sink.read(spark, run.schema)) == as_multiset(expected)
    # Each join retains its latest left row, plus its latest right row in both of its time buckets.
    assert [state.numRowsTotal for state in run.query.lastProgress.stateOperators] == [
        3,
        3,
    ]


def test_stream_stream_join_without_watermarks_logs_warning(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        joined_df = make_join_source(
            JoinedSource, make_feeds(tmp_path), ["a.key = b.key"]
        ).stream(spark)
    assert "no watermark on a, b" in caplog.text
    assert joined_df.columns == ["key", "time", "id"] * 2


@PARAMETRIZE_JOIN_KINDS
@pytest.mark.parametrize(
    "conditions",
    [
        [],
        ["a.key = b.key", "a.id = b.id"],
        [KeyMatch("b.key", "a.key")],
        [KeyMatch("key", "b.key")],
        [KeyMatch("a.key", "c.key")],
    ],
)
def test_rejects_join_conditions_that_do_not_match_inputs(tmp_path, kind, conditions):
    with pytest.raises(InvalidJob):
        make_join_source(kind, make_feeds(tmp_path), conditions)


def test_history_join_rejects_stateful_steps(spark, tmp_path):
    feeds = make_feeds(tmp_path)
    with pytest.raises(InvalidJob, match="only append"):
        source = make_join_source(HistoryJoin, feeds, [NEXT_HOUR])
        make_job(tmp_path, source, [WindowCount("a.time", "1 hour")])
    with pytest.raises(InvalidJob, match="watermarks"):
        source = make_join_source(
            HistoryJoin, feeds, [NEXT_HOUR], [Watermark("time", "1 hour")]
        )
        run_job(spark, make_job(tmp_path, source))
