"""Load a job from a TOML, JSON or HOCON config file, or from a plain mapping.

A config has the sections `application`, `sources`, `transformations`, `sinks` and
`listeners`, and optionally `parameters`. Loading it needs no Spark session and writes nothing.
"""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping
from datetime import UTC, datetime
from importlib.resources.abc import Traversable
from pathlib import Path

from millrace.errors import InvalidJob
from millrace.functions.times import duration_micros
from millrace.operators.timing import current_run_time
from millrace.options import find_option
from millrace.plans.described_sinks import build_listeners, build_sink
from millrace.plans.described_sources import build_source, get_polling_intervals_ms
from millrace.plans.described_steps import build_steps
from millrace.plans.job import Job, Restarts
from millrace.plans.section import Section, resolve_choice
from millrace.sinks.base import APPEND
from millrace.sources import Source

Parameters = Mapping[str, object]


def load_job(file: str | Traversable, parameters: Parameters | None = None) -> Job:
    """Load and validate a job config file. The job name defaults to the file's stem."""
    file = Path(file) if isinstance(file, str) else file
    stem, _, extension = file.name.rpartition(".")
    parsers = {"toml": tomllib.loads, "json": json.loads, "conf": _parse_hocon}
    parse = resolve_choice(extension, parsers, "file ending")
    try:
        config = parse(file.read_text(encoding="utf-8"))
    except (tomllib.TOMLDecodeError, json.JSONDecodeError) as error:
        raise InvalidJob(f"{file.name} cannot be read: {error}") from error
    return describe_job(config, parameters, default_name=stem)


def describe_job(
    config: Mapping, parameters: Parameters | None = None, default_name: str = "job"
) -> Job:
    """Validate a config and build its job, substituting `parameters` for `${name}` placeholders."""
    if not isinstance(config, Mapping):
        raise InvalidJob("a description must be a table of sections")
    root = Section.root(config, parameters or {})
    application = root.table("application", required=False)
    name = application.text("name", default_name)
    run_time = _parse_run_time(application)

    source = build_source(
        *_get_kind_and_section(root.table("sources"), "sourceToApply"), run_time
    )
    sink_type, sink_section = _get_kind_and_section(root.table("sinks"), "sinkToApply")
    sink_options = sink_section.connector_options()
    checkpoint_root = application.text("checkpointLocation", None)
    return Job(
        name=name,
        source=source,
        steps=build_steps(root.table("transformations", required=False), run_time),
        sink=build_sink(sink_type, sink_section, run_time),
        checkpoint=find_option(
            sink_options,
            "checkpointLocation",
            checkpoint_root and f"{checkpoint_root}/{name}",
        ),
        output_mode=find_option(sink_options, "outputMode", APPEND).lower(),
        trigger=application.text("trigger", _min_polling_interval(source)),
        listeners=build_listeners(root.table("listeners", required=False)),
        restarts=_build_restart_policy(application.table("restarts", required=False)),
        settings=application.options("settings"),
    )


def _parse_hocon(text: str) -> Mapping:
    try:
        from pyhocon import ConfigFactory
    except ImportError as error:
        raise InvalidJob(
            "HOCON files need the pyhocon package; TOML and JSON do not"
        ) from error
    return ConfigFactory.parse_string(text).as_plain_ordered_dict()


def _get_kind_and_section(section: Section, key: str) -> tuple[str, Section]:
    """Return the source or sink type selected by `key`, along with its config section."""
    kind = section.text(key)
    name = next(
        (name for name in section if name.lower() == kind.lower()), kind.lower()
    )
    return kind, section.table(name, required=False)


def _parse_run_time(application: Section) -> datetime:
    text = application.text("runTime", "now")
    if text == "now":
        return current_run_time()
    try:
        run_time = datetime.fromisoformat(text)
    except ValueError:
        raise InvalidJob(
            f"application.runTime must be an ISO 8601 time, not {text!r}"
        ) from None
    return run_time if run_time.tzinfo else run_time.replace(tzinfo=UTC)


def _min_polling_interval(source: Source) -> str | None:
    intervals = [
        f"{millis} milliseconds" for millis in get_polling_intervals_ms(source)
    ]
    return min(intervals, key=duration_micros, default=None)


def _build_restart_policy(section: Section) -> Restarts:
    return Restarts(
        attempts=section.number("attempts", default=Restarts.attempts),
        first_wait=section.number("firstWait", float, Restarts.first_wait),
        longest_wait=section.number("longestWait", float, Restarts.longest_wait),
    )
