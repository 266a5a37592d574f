"""Tests for job config parsing and the CLI."""

import json
import sys
from datetime import UTC, datetime

import pytest

from millrace import (
    InvalidJob,
    MetricsFile,
    MetricsTopic,
    Restarts,
    describe_job,
    load_job,
)
from millrace.cli import JOB_FAILED, JOB_REFUSED, main
from millrace.jobs.common import JOB_CONFIG_DIR
from millrace.operators import (
    AddConstants,
    CheckCsv,
    Constant,
    Filter,
    KeyMatch,
    RollUp,
    SampleByKey,
    StampBatchTime,
    TimeRange,
)
from millrace.sinks import ConsoleSink, KeyedTableSink, SearchSink
from millrace.sources import FileSource, HistoryJoin
from tests.support import values


@pytest.fixture
def description():
    return {
        "application": {"checkpointLocation": "${home}/checkpoints"},
        "sources": {
            "sourceToApply": "file",
            "file": {
                "required": {"path": "${home}/in/*.csv", "format": "csv"},
                "schema": [{"town": "string"}, {"size_2": "int"}],
            },
        },
        "transformations": {"order": ["filter"], "filter": ["size_2 > 1"]},
        "sinks": {
            "sinkToApply": "file",
            "file": {"required": {"path": "${home}/out", "format": "json"}},
        },
        "listeners": {
            "listenersToApply": ["file"],
            "file": {"filename": "${home}/metrics"},
        },
        "parameters": {"home": "/data"},
    }


def with_entry(description, path, value):
    *parent_keys, key = path.split("/")
    section = description
    for name in parent_keys:
        section = section.setdefault(name, {})
    section[key] = value
    return description


@pytest.fixture
def command(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("Ou,1\nAa,2\n")

    def run(action, description, *options):
        (tmp_path / "towns.json").write_text(json.dumps(description))
        return main(
            [
                action,
                str(tmp_path / "towns.json"),
                "--set",
                f"home={tmp_path}",
                *options,
            ]
        )

    return run


def list_created_entries(folder):
    return {path.name for path in folder.iterdir()} - {"in", "towns.json"}


def test_component_types_are_case_insensitive(description):
    expected = describe_job(description)
    with_entry(description, "sources/sourceToApply", "FILE")
    with_entry(description, "sinks/sinkToApply", "File")
    with_entry(description, "listeners/listenersToApply", ["fIlE"])
    assert describe_job(description) == expected
    assert expected.source == FileSource(
        "/data/in/*.csv", "csv", "`town` string, `size_2` int"
    )


def test_optional_options_override_required_and_support_dotted_keys(description):
    with_entry(description, "sources/file/required/sep", ",")
    with_entry(
        description, "sources/file/optional", {"SEP": ";", "a.b": 1, "c": {"d": True}}
    )
    with_entry(description, "sinks/file/required/compression", "gzip")
    with_entry(
        description, "sinks/file/optional", {"format": "csv", "outputMode": "Append"}
    )
    job = describe_job(description)
    assert job.source.options == {"SEP": ";", "a.b": "1", "c.d": "true"}
    assert (job.sink.format, job.sink.options) == ("csv", {"compression": "gzip"})


def test_unused_sections_are_not_validated(description):
    expected = describe_job(description)
    for path in (
        "sources/kafka",
        "sinks/es",
        "transformations/count",
        "listeners/kafka",
    ):
        with_entry(description, path, {"topic": "${unknown}"})
    assert describe_job(description) == expected


def test_checkpoint_location_is_deterministic(description):
    assert (
        describe_job(description, default_name="towns").checkpoint
        == "/data/checkpoints/towns"
    )
    with_entry(description, "sinks/file/optional/checkpointLocation", "/elsewhere")
    assert describe_job(description).checkpoint == "/elsewhere"


def test_trigger_defaults_to_source_polling_interval(description):
    assert describe_job(description).trigger is None
    with_entry(description, "sources/file/optional/refreshTime", 250)
    assert describe_job(description).trigger == "250 milliseconds"
    assert (
        describe_job(with_entry(description, "application/trigger", "1 hour")).trigger
        == "1 hour"
    )


def test_placeholders_resolve_from_parameters_or_config_entries(description):
    with_entry(description, "listeners/listenersToApply", ["kafka", "file"])
    with_entry(
        description,
        "listeners/kafka",
        {"topic": "m", "servers": "${sources.kafka.servers}"},
    )
    with_entry(description, "sources/kafka/servers", "${host}:9092")
    job = describe_job(description, {"host": "broker", "home": "/mine"})
    assert job.listeners == (
        MetricsTopic("broker:9092", "m"),
        MetricsFile("/mine/metrics"),
    )


def test_step_types_can_repeat_with_label_suffixes(description):
    steps = {
        "filter-first": ["a"],
        "add": {"columns": {"n": {"value": 1}, "m": {"value": 1, "type": "int"}}},
        "filter-second": [],
        "date": {"column": "t", "perBatch": True},
        "sample": {"key": "k", "fraction": 0.5},
        "check": {"schema": "a int", "options": {"sep": ";"}},
        "rollup": {"windowTime": "1 day", "slidingTime": "1 hour"},
    }
    job = describe_job(
        with_entry(description, "transformations", {"order": list(steps), **steps})
    )
    assert job.steps == (
        Filter(("a",)),
        AddConstants({"n": Constant("1"), "m": Constant("1", "int")}),
        Filter(()),
        StampBatchTime("t"),
        SampleByKey("k", 0.5),
        CheckCsv("a int", options={"sep": ";"}),
        RollUp("1 day", "1 hour"),
    )


def with_join_source(description, condition):
    def make_timestamped_input(column):
        steps = {"order": ["date"], "date": {"column": column}}
        return {"sourceType": "file", **description["sources"]["file"], **steps}

    inputs = {"a": make_timestamped_input("t"), "b": make_timestamped_input("u")}
    join = {"toJoin": list(inputs), "joinConditions": [condition], **inputs}
    description["sources"] |= {"sourceToApply": "joinables", "joinables": join}
    return with_entry(description, "transformations", {})


def test_timestamp_steps_share_job_run_time(description):
    a, b = describe_job(with_join_source(description, "a.town = b.town")).source.inputs
    assert a.steps[0].at == b.steps[0].at
    job = describe_job(
        with_entry(description, "application/runTime", "2025-03-07T08:30:00+02:00")
    )
    assert job.source.inputs[0].steps[0].at == datetime(2025, 3, 7, 6, 30, tzinfo=UTC)


def test_join_condition_accepts_explicit_join_keys(description):
    within = {"left": "t", "right": "u", "after": "1 hour"}
    with_join_source(
        description,
        {"left": ["a.town"], "right": "b.town", "within": within, "slices": 4},
    )
    source = describe_job(
        with_entry(description, "sources/joinables/history", "tables")
    ).source
    assert isinstance(source, HistoryJoin)
    next_hour = TimeRange("t", "u", after="1 hour")
    assert source.conditions == (
        KeyMatch("a.town", "b.town", within=next_hour, slices=4),
    )


@pytest.mark.parametrize(
    "kind, entries, sink",
    [
        (
            "console",
            {"optional": {"numRows": 3, "truncate": False}},
            ConsoleSink(3, False),
        ),
        (
            "es",
            {
                "index": "i",
                "optional": {"es": {"mapping": {"id": "k", "exclude": "k, j"}}},
            },
            SearchSink("i", id_column="k", exclude=("k", "j")),
        ),
        (
            "table",
            {
                "required": {"path": "p"},
                "keys": ["k"],
                "version": ["v"],
                "sparse": True,
            },
            KeyedTableSink("p", ("k",), ("v",), sparse=True),
        ),
    ],
)
def test_parses_non_file_sinks_and_restart_policy(description, kind, entries, sink):
    with_entry(description, "application/restarts", {"attempts": 3, "firstWait": 0.5})
    job = describe_job(
        with_entry(description, "sinks", {"sinkToApply": kind, kind: entries})
    )
    assert (job.sink, job.restarts) == (sink, Restarts(3, 0.5))


@pytest.mark.parametrize(
    "path, value, complaint",
    [
        ("sources/sourceToApply", "socket", "unknown source 'socket'"),
        ("sinks/sinkToApply", "printer", "unknown sink 'printer'"),
        ("listeners/listenersToApply", ["pager"], "unknown listener 'pager'"),
        ("transformations/order", ["sort"], "unknown step 'sort'"),
        (
            "transformations/order",
            ["watermark"],
            "transformations.watermark is missing",
        ),
        (
            "transformations/filter",
            "size_2 > 1",
            "transformations.filter must be a list",
        ),
        (
            "sinks/file/required",
            {"format": "json"},
            "sinks.file.required.path is missing",
        ),
        ("sinks/file/optional/outputMode", "complete", "output mode complete"),
        ("sources/file/schema", "${shape}", "needs a value for ${shape}"),
        ("application/name", "${application.name}", "needs a value"),
        ("application/trigger", "often", "not a duration"),
        ("application/runTime", "noon", "ISO 8601"),
        ("application/restarts/attempts", "many", "must be a number"),
        ("transformations/filter", ["weight > 1"], "weight"),
        ("sources/file/schema", "town wording", "WORDING"),
    ],
)
def test_rejects_invalid_config_before_writing_anything(
    command, description, tmp_path, capsys, path, value, complaint
):
    assert command("run", with_entry(description, path, value), "--once") == JOB_REFUSED
    assert complaint in capsys.readouterr().err
    assert not list_created_entries(tmp_path)


def test_check_prints_output_schema_and_writes_nothing(
    command, description, tmp_path, capsys
):
    assert command("check", description) == 0
    assert capsys.readouterr().out == "towns writes struct<town:string,size_2:int>\n"
    assert not list_created_entries(tmp_path)


def test_rerun_processes_only_new_files(spark, command, description, tmp_path):
    assert command("run", description, "--once") == 0
    (tmp_path / "in" / "b.csv").write_text("Bo,3\n")
    assert command("run", description, "--once") == 0
    assert values(spark.read.json(str(tmp_path / "out")), "town") == ["Aa", "Bo"]
    assert list_created_entries(tmp_path) == {"out", "checkpoints", "metrics"}


def test_failed_job_returns_failure_code_and_prints_error(command, description, capsys):
    with_entry(description, "transformations/filter", ["int(town) > 0"])
    assert command("run", description, "--once") == JOB_FAILED
    assert "CAST_INVALID_INPUT" in capsys.readouterr().err
    with_entry(description, "application/settings", {"spark.sql.ansi.enabled": False})
    assert command("run", description, "--once") == 0


def test_backfill(spark, command, description, tmp_path):
    assert command("backfill", with_entry(description, "sinks/file/shared", True)) == 0
    assert values(spark.read.json(str(tmp_path / "out")), "town") == ["Aa"]


@pytest.mark.parametrize("mode", ["append", "complete"])
def test_sql_condition_join_prints_duplicate_column_names(
    command, description, capsys, mode
):
    with_join_source(
        description, "a.town = b.town AND u >= t AND u <= t + INTERVAL 1 HOUR"
    )
    steps = {
        "date": {"column": "u"},
        "watermark": {"column": "u", "duration": "10 minute"},
        "add": {"columns": {"tag": {"value": "1"}}},
    }
    with_entry(description, "transformations", {"order": list(steps), **steps})
    with_entry(description, "sinks/console/optional/outputMode", mode)
    assert (
        command(
            "run", with_entry(description, "sinks/sinkToApply", "console"), "--once"
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert (stdout.count("|town|"), stdout.count("Ou|"), stdout.count("Aa|")) == (
        2,
        2,
        2,
    )


def test_rejects_unparseable_config_files(tmp_path, monkeypatch):
    monkeypatch.setitem(sys.modules, "pyhocon", None)
    expected_errors = {
        "toml": "cannot be read",
        "json": "cannot be read",
        "conf": "pyhocon",
        "x": "ending",
    }
    for extension, expected_error in expected_errors.items():
        (tmp_path / f"job.{extension}").write_text("sources {")
        with pytest.raises(InvalidJob, match=expected_error):
            load_job(tmp_path / f"job.{extension}")


@pytest.mark.parametrize(
    "file", sorted(JOB_CONFIG_DIR.iterdir()), ids=lambda file: file.name
)
def test_bundled_configs_load_with_external_service_endpoints(file):
    path_params = "work people roster accounts events followups changes sites stages prefix".split()
    services = {"brokers": "broker:9092", "search_nodes": "search:9200"}
    job = load_job(file, {name: f"/{name}" for name in path_params} | services)
    assert job.checkpoint == f"/work/checkpoints/{job.name}"
