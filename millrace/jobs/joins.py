"""Stream-stream join jobs.

Inputs are pruned to the required columns before they are stored. Joins without watermarks retain
their full history in tables. Watermarked joins retain bounded state, either in tables or, when
chained with a count or another join, in the state store. All joins detect and mitigate key skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace import Job, load_job, run_job
from millrace.jobs.common import (
    ALLOWED_LATENESS,
    DAY_BOUNDARIES,
    JOB_CONFIG_DIR,
    RUN_TIME,
    load_bundled_job,
    with_run_numbers,
    with_window_bounds,
)
from millrace.operators import (
    Filter,
    KeyMatch,
    RemoveColumns,
    Select,
    SqlMatch,
    TimeRange,
    Watermark,
    WindowCount,
)
from millrace.replay import Replay
from millrace.sources import HistoryJoin, JoinedSource, JoinInput, RecentJoin, Source

EVENT_COLUMNS = ("event_id", "name", "event_time")
FOLLOWUP_COLUMNS = ("followup_id", "namerino", "event_time")
CHANGE_COLUMNS = ("change_id", "name", "tier", "updated_at")
PAIR_COLUMNS = (
    "event_id",
    "followup_id",
    "name",
    "events.event_time",
    "followups.event_time AS followup_time",
)

# An inner join emits matches on arrival, so a final no-data micro-batch would only evict state.
DISABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": False}
# RocksDB preallocates 4 MB per state store, even an empty one, and a join has four per partition.
DISABLE_ROCKSDB_FALLOCATE = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": False
}
# Tracking `numRowsTotal` requires a key lookup before each write or delete, which doubles a join's
# reads. With tracking off, progress reports still include rows added and removed and their bytes.
DISABLE_STATE_ROW_TRACKING = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False
}


def join_followups_within_hour(
    events: Source,
    followups: Source,
    event_columns: tuple[str, ...] = EVENT_COLUMNS,
    followup_columns: tuple[str, ...] = FOLLOWUP_COLUMNS,
    lateness: str | None = ALLOWED_LATENESS,
    to_be_counted: bool = False,
) -> JoinedSource:
    """Join `events` on name to the `followups` that occur within the next hour.

    If `lateness` is set, late rows are dropped and rows that can no longer match are evicted.
    Null join keys are filtered out first, so they do not advance the watermark. Set `to_be_counted`
    if the same job aggregates the result: it must remain a stream, so the join uses the state store.
    """
    watermark_steps = [Watermark("event_time", lateness)] if lateness else []
    table_join_cls = RecentJoin if lateness else HistoryJoin
    join_cls = JoinedSource if to_be_counted else table_join_cls

    def build_input(
        name: str, source: Source, join_key: str, columns: tuple[str, ...]
    ) -> JoinInput:
        steps = [Filter([f"{join_key} IS NOT NULL"]), Select(columns), *watermark_steps]
        return JoinInput(name, source, steps)

    next_hour = TimeRange("events.event_time", "followups.event_time", after="1 hour")
    return join_cls(
        [
            build_input("events", events, "name", event_columns),
            build_input("followups", followups, "namerino", followup_columns),
        ],
        [KeyMatch("events.name", "followups.namerino", within=next_hour)],
    )


def joined_feeds_to_console(
    spark: SparkSession, sf_dir: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Join the people and roster CSV feeds on name, print each batch, and store all joined rows."""
    replay = Replay(spark, sf_dir, "joined_feeds_to_console")
    people_dir = replay.folder_of("people_csv")
    roster_dir = replay.folder_of("roster_csv")
    job = load_bundled_job(
        replay, people=people_dir, roster=roster_dir, run_time=run_time
    )
    storage_route, _ = job.sink.routes
    return storage_route.read(spark, run_job(spark, job).schema)


def roster_joined_with_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the roster CSV feed with the intake messages on name."""
    replay = Replay(spark, sf_dir, "roster_joined_with_topic")
    roster_dir = replay.folder_of("roster_csv")
    return replay.run(
        load_bundled_job(replay, roster=roster_dir, brokers=replay.archived_broker)
    )


def _join_earlier_changes(events: Source, changes: Source) -> HistoryJoin:
    return HistoryJoin(
        [
            JoinInput("events", events, [Select(EVENT_COLUMNS)]),
            JoinInput("changes", changes, [Select(CHANGE_COLUMNS)]),
        ],
        [KeyMatch("events.name", "changes.name", where="updated_at <= event_time")],
    )


def equi_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each event on name to all account changes made at or before its event time."""
    replay = Replay(spark, sf_dir, "equi_join")
    source = _join_earlier_changes(
        replay.stream("people_events"), replay.stream("account_changes")
    )
    return replay.run(replay.job(source, [RemoveColumns(["changes.name"])]))


def daily_equi_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `equi_join` daily. Each run appends the matches whose second row arrived that day."""
    replay = Replay(spark, sf_dir, "daily_equi_join")
    events = replay.deliveries("people_events", DAY_BOUNDARIES, EVENT_COLUMNS)
    changes = replay.deliveries(
        "account_changes", DAY_BOUNDARIES, CHANGE_COLUMNS, "logged_at"
    )
    source = _join_earlier_changes(events.source, changes.source)
    job = replay.job(source, [RemoveColumns(["changes.name"])])
    return replay.run_in_turn(
        with_run_numbers([job] * len(events.numbers)), events, changes
    )


def interval_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join events to their follow-ups, keeping the surname and age from both sides."""
    replay = Replay(spark, sf_dir, "interval_join")
    source = join_followups_within_hour(
        replay.stream("people_events"),
        replay.stream("people_followups"),
        ("event_id", "name", "surname", "age", "event_time"),
        (*FOLLOWUP_COLUMNS, "surname", "age"),
    )
    output_columns = [
        "events.*",
        "followup_id",
        "followups.surname AS followup_surname",
        "followups.age AS followup_age",
        "followups.event_time AS followup_time",
    ]
    return replay.run(replay.job(source, [Select(output_columns)]))


def interval_join_late_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join events to follow-ups in daily runs with bounded state, dropping late rows."""
    replay = Replay(spark, sf_dir, "interval_join_late_rows")
    events = replay.deliveries("people_events", DAY_BOUNDARIES, EVENT_COLUMNS)
    followups = replay.deliveries("people_followups", DAY_BOUNDARIES, FOLLOWUP_COLUMNS)
    source = join_followups_within_hour(events.source, followups.source)
    job = replay.job(source, [Select(PAIR_COLUMNS)])
    # Run once per day: polling could read one feed's daily data a micro-batch before the other's.
    return replay.run_in_turn([job] * len(events.numbers), events, followups)


def sql_condition_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Start a join on a SQL condition before its feeds exist, then deliver them in daily batches."""
    replay = Replay(spark, sf_dir, "sql_condition_join")
    events = replay.deliveries(
        "people_events", DAY_BOUNDARIES, [*EVENT_COLUMNS, "site_id"]
    )
    followup_columns = [*FOLLOWUP_COLUMNS, "outcome", "site_id"]
    followups = replay.deliveries("people_followups", DAY_BOUNDARIES, followup_columns)
    job = load_bundled_job(replay, events=events.inbox, followups=followups.inbox)
    return job.sink.read(spark, replay.follow(job, events, followups).schema)


def followup_then_payment_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find carts followed up within an hour and paid within an hour of that, with bounded state."""
    replay = Replay(spark, sf_dir, "followup_then_payment_join")

    def build_input(name: str, table: str, condition: str, *columns: str) -> JoinInput:
        time_column = f"{name}_time"
        steps = [
            Filter([condition]),
            Select([*columns, f"event_time AS {time_column}"]),
        ]
        return JoinInput(
            name,
            replay.stream(table),
            [*steps, Watermark(time_column, ALLOWED_LATENESS)],
        )

    def match_within_hour(earlier: str, later: str) -> KeyMatch:
        time_range = TimeRange(f"{earlier}_time", f"{later}_time", after="1 hour")
        return KeyMatch(f"{earlier}.name", f"{later}.name", within=time_range)

    is_accepted = "outcome = 'accepted'"
    source = JoinedSource(
        [
            build_input(
                "cart",
                "people_events",
                "activity = 'cart'",
                "name",
                "event_id AS cart_id",
            ),
            build_input(
                "followup",
                "people_followups",
                is_accepted,
                "namerino AS name",
                "followup_id",
            ),
            build_input(
                "payment", "people_events", "activity = 'pay'", "name", "amount"
            ),
        ],
        [
            match_within_hour("cart", "followup"),
            match_within_hour("followup", "payment"),
        ],
    )
    steps = [RemoveColumns(["followup.name", "payment.name"])]
    return replay.run(replay.job(source, steps, settings=DISABLE_NO_DATA_BATCHES))


def multi_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find followed-up events of people whose account belongs to a different site."""
    replay = Replay(spark, sf_dir, "multi_join")
    job = load_bundled_job(
        replay,
        events=replay.path_of("people_events"),
        followups=replay.path_of("people_followups"),
        changes=replay.path_of("account_changes"),
        sites=replay.path_of("sites"),
    )
    return replay.run(job)


def complete_visits_job(stages_dir: str, work_dir: str) -> Job:
    """Build a ten-way join over `<stages_dir>/activity=<stage>` to find visits with every stage."""
    return load_job(
        JOB_CONFIG_DIR / "complete_visits.toml",
        {"stages": stages_dir, "work": work_dir},
    )


def pre_join_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join payments to accepted follow-ups on site and normalized name."""
    replay = Replay(spark, sf_dir, "pre_join_steps")
    events_path = replay.path_of("people_events")
    followups_path = replay.path_of("people_followups")
    return replay.run(
        load_bundled_job(replay, events=events_path, followups=followups_path)
    )


def view_then_click_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Self-join the event stream to match each view with the user's clicks in the next hour."""
    replay = Replay(spark, sf_dir, "view_then_click_join")

    def build_input(event_type: str, time_column: str) -> JoinInput:
        steps = [
            Filter([f"event_type = '{event_type}'"]),
            Select(["user_id", f"event_id AS {event_type}_id", f"ts AS {time_column}"]),
            Watermark(time_column, ALLOWED_LATENESS),
        ]
        return JoinInput(f"{event_type}s", replay.stream("events"), steps)

    next_hour = TimeRange("viewed_at", "clicked_at", after="1 hour")
    source = RecentJoin(
        [build_input("view", "viewed_at"), build_input("click", "clicked_at")],
        [KeyMatch("views.user_id", "clicks.user_id", within=next_hour)],
    )
    projection = Select(["views.*", "click_id", "clicked_at"])
    return replay.run(replay.job(source, [projection]))


def order_feeds_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each line item with its order, the order's customer, and the customer's nation."""
    replay = Replay(spark, sf_dir, "order_feeds_join")

    def build_input(table: str, *columns: str) -> JoinInput:
        return JoinInput(table, replay.stream(table), [Select(columns)])

    line_columns = ("l_orderkey", "l_linenumber", "l_partkey", "l_returnflag")
    order_columns = (
        "o_orderkey",
        "o_custkey",
        "date(o_orderdate) AS order_day",
        "o_orderstatus",
    )
    source = HistoryJoin(
        [
            build_input("lineitem", *line_columns),
            build_input("orders", *order_columns),
            build_input("customer", "c_custkey", "c_name", "c_nationkey"),
            build_input("nation", "n_nationkey", "n_name"),
        ],
        [
            KeyMatch("lineitem.l_orderkey", "orders.o_orderkey"),
            KeyMatch("orders.o_custkey", "customer.c_custkey"),
            KeyMatch("customer.c_nationkey", "nation.n_nationkey"),
        ],
    )
    projection = Select(
        [*line_columns, "order_day", "o_orderstatus", "c_custkey", "c_name", "n_name"]
    )
    return replay.run(replay.job(source, [projection]))


def join_then_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count event/follow-up matches per hour and outcome, emitting each window once it is final."""
    replay = Replay(spark, sf_dir, "join_then_count")
    source = join_followups_within_hour(
        replay.stream("people_events"),
        replay.stream("people_followups"),
        ("name", "event_time"),
        ("namerino", "outcome", "event_time"),
        to_be_counted=True,
    )
    steps = [
        Select(["followups.event_time", "outcome"]),
        WindowCount("event_time", "1 hour", keys=["outcome"]),
        with_window_bounds("outcome", "count AS pair_count"),
    ]
    return replay.run(
        replay.job(
            source,
            steps,
            settings=DISABLE_ROCKSDB_FALLOCATE | DISABLE_STATE_ROW_TRACKING,
        )
    )


def joined_window_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare hourly event and follow-up counts per site, aggregating before the join."""
    replay = Replay(spark, sf_dir, "joined_window_counts")

    def build_hourly_input(name: str, count_column: str) -> JoinInput:
        steps = [
            Filter(["site_id IS NOT NULL"]),
            Watermark("event_time", ALLOWED_LATENESS),
            WindowCount(
                "event_time", "1 hour", keys=["site_id"], count_column=count_column
            ),
        ]
        return JoinInput(name, replay.stream(f"people_{name}"), steps)

    join_condition = (
        "events.window = followups.window AND events.site_id = followups.site_id"
    )
    source = JoinedSource(
        [
            build_hourly_input("events", "event_count"),
            build_hourly_input("followups", "followup_count"),
        ],
        # Each join key has a single aggregated row, so there is no skew.
        [SqlMatch(join_condition, slices=1)],
    )
    projection = Select(["events.*", "followup_count"])
    ratio_expr = "followup_count / event_count AS followups_per_event"
    flatten = with_window_bounds("site_id", "event_count", "followup_count", ratio_expr)
    return replay.run(replay.job(source, [projection, flatten]))
