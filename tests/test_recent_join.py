"""Check watermarked joins that store recent rows in tables against a nested-loop reference."""

import random
from datetime import datetime, timedelta
from itertools import product

import pytest

from millrace import InvalidJob, run_job, start_job
from millrace.jobs.joins import PAIR_COLUMNS, join_followups_within_hour
from millrace.operators import KeyMatch, Select, TimeRange, Watermark
from millrace.sources import (
    FileSource,
    HistoryJoin,
    JoinedSource,
    JoinInput,
    RecentJoin,
)
from millrace.streaming.runner import check_job
from tests.support import at, as_multiset, make_job, values
from tests.test_joins import (
    NEXT_HOUR,
    NEXT_HOUR_IN_SQL,
    SHUFFLE_JOIN_SETTINGS,
    make_feeds,
    make_join_source,
    within,
)

TEN_MINUTE_WATERMARK = [Watermark("time", "10 minutes")]
SELECT_BOTH_SIDES = [
    Select(["a.*", "b.key AS b_key", "b.time AS b_time", "b.id AS b_id"])
]


def history_folders(folder):
    return sorted(path.name for path in (folder / "checkpoint" / "history").iterdir())


def test_expired_rows_are_never_checkpointed(spark, tmp_path):
    def make_per_minute_source(feed_name, id_col, name_col):
        columns = [f"id AS {id_col}", f"md5(string(id)) AS {name_col}"]
        df = spark.range(20_000).selectExpr(
            *columns, "timestamp_seconds(60 * id) AS event_time"
        )
        df.write.parquet(str(tmp_path / feed_name))
        return FileSource(str(tmp_path / feed_name), "parquet")

    events = make_per_minute_source("events", "event_id", "name")
    followups = make_per_minute_source("followups", "followup_id", "namerino")
    job = make_job(
        tmp_path, join_followups_within_hour(events, followups), [Select(PAIR_COLUMNS)]
    )
    run = run_job(spark, job)

    assert values(job.sink.read(spark, run.schema), "event_id") == list(range(20_000))
    assert sum(report.numInputRows for report in run.query.recentProgress) == 40_000
    files = [path for path in (tmp_path / "checkpoint").rglob("*") if path.is_file()]
    assert sum(path.stat().st_size for path in files) < 100_000


@pytest.mark.parametrize(
    "before, after, delays", [(0, 60, (10, 10)), (30, 10, (0, 20))]
)
def test_joins_all_on_time_matches_and_drops_late_rows(
    spark, tmp_path, before, after, delays
):
    feeds = make_feeds(tmp_path)
    rng = random.Random(before)
    watermarked_inputs = [
        JoinInput(
            feed.folder.name, feed.source, [Watermark("time", f"{delay} minutes")]
        )
        for feed, delay in zip(feeds, delays)
    ]
    time_range = TimeRange("a.time", "b.time", f"{after} minutes", f"{before} minutes")
    source = RecentJoin(
        watermarked_inputs, [KeyMatch("a.key", "b.key", within=time_range)]
    )
    job = make_job(tmp_path, source, SELECT_BOTH_SIDES)

    on_time_rows = [[], []]
    late_rows = []
    watermarks = [datetime.min] * 2
    # For each batch, map the sides that receive rows to the last event-time minute they cover.
    for end_minutes in [
        {0: 0},
        {0: 30, 1: 200},
        {0: 120},
        {0: 180, 1: 180},
        {0: 240, 1: 240},
    ]:
        global_watermark = min(watermarks)
        for side, end in end_minutes.items():
            times = [
                at(m, us) for m in range(end - 150, end + 1, 10) for us in (-1, 0, 1)
            ]
            rows = [
                (rng.choice(["x", "x", "", None]), time, 0)
                for time in [None, *times] * 2
            ]
            feeds[side].add(*rows)
            valid_rows = [row for row in rows if None not in row]
            on_time_rows[side] += [
                row for row in valid_rows if row[1] > global_watermark
            ]
            late_rows += [row for row in valid_rows if row[1] <= global_watermark]
            max_event_time = max(row[1] for row in valid_rows)
            lag = timedelta(
                minutes=delays[side], microseconds=max_event_time.microsecond % 1_000
            )
            watermarks[side] = max(watermarks[side], max_event_time - lag)
        run = run_job(spark, job)

    expected = [a + b for a, b in product(*on_time_rows) if within(a, b, before, after)]
    assert (
        late_rows
        and expected
        and as_multiset(job.sink.read(spark, run.schema)) == as_multiset(expected)
    )


def test_rows_are_retained_until_no_on_time_row_can_match(spark, tmp_path):
    a, b = feeds = make_feeds(tmp_path)
    source = make_join_source(
        RecentJoin, feeds, [NEXT_HOUR_IN_SQL], TEN_MINUTE_WATERMARK
    )
    job = make_job(tmp_path, source, [Select(["a.id", "b.id AS b_id"])])
    a.add(("x", at(0), 1), ("x", at(0, 1), 2), ("y", at(70, 999), 3))
    b.add(("z", at(60), 4), ("z", at(60, 1), 5), ("z", at(90), 6))
    run_job(spark, job)
    history_df = spark.read.parquet(str(tmp_path / "checkpoint" / "history" / "0-0"))
    assert values(
        history_df.selectExpr("coalesce(row_0.c2, row_1.c2) AS id"), "id"
    ) == [2, 3, 5, 6]

    b.add(("x", at(60), 7), ("x", at(60, 1), 8))
    assert as_multiset(job.sink.read(spark, run_job(spark, job).schema)) == {(2, 8): 1}


def test_run_expires_only_its_own_history_and_last_batch_is_replayable(spark, tmp_path):
    a, b = feeds = make_feeds(tmp_path)
    source = make_join_source(RecentJoin, feeds, [NEXT_HOUR], TEN_MINUTE_WATERMARK)
    steps = [Select(["b.id"])]
    initial_job = make_job(tmp_path, source, steps)
    a.add(("x", at(), 0))
    run_job(spark, initial_job)
    with start_job(spark, make_job(tmp_path, source, steps, trigger=None)) as run:
        for i in range(1, 5):
            b.add(("x", at(i), i))
            run.catch_up()
    assert history_folders(tmp_path) == ["0-0", "3-3", "4-4"]

    (tmp_path / "checkpoint" / "commits" / "4").unlink()
    replay_job = make_job(
        tmp_path / "again", source, steps, checkpoint=initial_job.checkpoint
    )
    assert values(
        replay_job.sink.read(spark, run_job(spark, replay_job).schema), "id"
    ) == [4]
    assert values(initial_job.sink.read(spark, run.schema), "id") == [1, 2, 3, 4]


def test_key_that_becomes_hot_after_first_run_is_salted(spark, tmp_path):
    a, b = feeds = make_feeds(tmp_path)
    source = make_join_source(RecentJoin, feeds, [NEXT_HOUR], TEN_MINUTE_WATERMARK)
    steps = [Select(["spark_partition_id() AS task"])]
    job = make_job(tmp_path, source, steps, settings=SHUFFLE_JOIN_SETTINGS)
    a.add(("x", at(), 0))
    run_job(spark, job)
    a.add(*(("hot", at(), row_id) for row_id in range(2_000)))
    b.add(("hot", at(), 0))
    output_df = job.sink.read(spark, run_job(spark, job).schema)
    partition_sizes = values(output_df.groupBy("task").count(), "count")
    assert sum(partition_sizes) == 2_000 and max(partition_sizes) < 1_000


def test_rejects_unbounded_joins_and_checkpoints_from_other_join_kinds(spark, tmp_path):
    *two_feeds, _ = three_feeds = make_feeds(tmp_path, "abc")
    for source in (
        make_join_source(RecentJoin, two_feeds, [NEXT_HOUR]),
        make_join_source(
            RecentJoin, two_feeds, ["a.key = b.key"], TEN_MINUTE_WATERMARK
        ),
        make_join_source(
            RecentJoin, three_feeds, [NEXT_HOUR, "a.key = c.key"], TEN_MINUTE_WATERMARK
        ),
    ):
        with pytest.raises(InvalidJob, match="two inputs with watermarks"):
            check_job(spark, make_job(tmp_path, source))

    for join_cls, steps in ((JoinedSource, TEN_MINUTE_WATERMARK), (HistoryJoin, ())):
        folder = tmp_path / join_cls.__name__
        run_job(
            spark,
            make_job(folder, make_join_source(join_cls, two_feeds, [NEXT_HOUR], steps)),
        )
        with pytest.raises(InvalidJob, match="needs a new checkpoint"):
            run_job(
                spark,
                make_job(
                    folder,
                    make_join_source(
                        RecentJoin, two_feeds, [NEXT_HOUR], TEN_MINUTE_WATERMARK
                    ),
                ),
            )
