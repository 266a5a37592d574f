"""Shared defaults and helpers for the bundled jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from importlib.resources import files

from millrace import Job, load_job
from millrace.operators import AddConstants, Constant, Select
from millrace.replay import Replay

JOB_CONFIG_DIR = files("millrace.jobs") / "descriptions"

# A fixed run timestamp keeps replays deterministic.
RUN_TIME = "2025-03-07T06:30:15Z"
# Times at which a replay splits the archive into daily batches, and stops a job to restart it.
DAY_BOUNDARIES = tuple(datetime(2025, 3, day, tzinfo=UTC) for day in (4, 5, 6))
STOP_TIME = datetime(2025, 3, 5, tzinfo=UTC)

ALLOWED_LATENESS = "10 minutes"
# Limits how much a micro-batch caches or merges. For jobs whose output is independent of batching.
BOUNDED_BATCHES = {"maxBytesPerTrigger": 2**40}


def load_bundled_job(
    replay: Replay, name: str | None = None, **parameters: object
) -> Job:
    """Load a bundled job config and bind it to the replay. `name` defaults to the replay's name."""
    config_path = JOB_CONFIG_DIR / f"{name or replay.name}.toml"
    return replay.adopt(
        load_job(config_path, {"work": replay.place("work"), **parameters})
    )


def with_window_bounds(*columns: str) -> Select:
    """Return a step that flattens the window struct into `window_start` and `window_end`."""
    return Select(
        ["window.start AS window_start", "window.end AS window_end", *columns]
    )


def with_run_numbers(jobs: Sequence[Job]) -> list[Job]:
    """Return copies of the jobs that tag each successive run's output with a 1-based `run_no`."""
    return [
        replace(
            job, steps=[*job.steps, AddConstants({"run_no": Constant(run_no, "int")})]
        )
        for run_no, job in enumerate(jobs, start=1)
    ]
