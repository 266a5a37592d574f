"""Build transformation steps from a job config.

`order` lists the names of the steps to run, and each step is configured under a sibling key of that
name. A name is the step type, followed by a dash and any label if the type is used more than once.
"""

from __future__ import annotations

from datetime import datetime

from millrace.functions.text import quoted
from millrace.operators import (
    AddConstants,
    CheckCsv,
    Constant,
    Filter,
    FlattenJson,
    MergeIntoJson,
    RemoveColumns,
    RollUp,
    SampleByKey,
    Select,
    StampBatchTime,
    StampRunTime,
    Step,
    Watermark,
    WindowCount,
)
from millrace.plans.section import Section, resolve_choice


def build_steps(section: Section, run_time: datetime) -> tuple[Step, ...]:
    """Build the steps in the sequence given by `order`. Unlisted steps are not parsed."""
    builders = {
        "add": _add,
        "remove": lambda s, name: RemoveColumns(s.table(name).texts("columns")),
        "filter": lambda s, name: Filter(s.texts(name)),
        "select": lambda s, name: Select(s.texts(name)),
        "date": lambda s, name: _build_timestamp_step(s.table(name), run_time),
        "watermark": _watermark,
        "count": _build_window_count_step,
        "rollup": _build_roll_up_step,
        "flatten": _build_flatten_step,
        "merge": _build_merge_step,
        "check": _check,
        "sample": _build_sample_step,
    }
    return tuple(
        resolve_choice(name.partition("-")[0], builders, "step")(section, name)
        for name in section.texts("order", required=False)
    )


def build_schema_ddl(section: Section) -> str:
    """Return the `schema` entry as DDL. Accepts a DDL string or a list of {name: type} mappings."""
    if not section.holds_list("schema"):
        return section.text("schema")
    schema_config = section.list("schema")
    fields = [schema_config.table(index) for index in schema_config]
    return ", ".join(
        f"{quoted(name)} {field.text(name)}" for field in fields for name in field
    )


def _add(section: Section, name: str) -> Step:
    columns = section.table(name).table("columns")

    def build_constant(column: str) -> Constant:
        if not columns.holds_table(column):
            return Constant(columns.text(column))
        column_config = columns.table(column)
        return Constant(
            column_config.text("value"), column_config.text("type", "string")
        )

    return AddConstants({column: build_constant(column) for column in columns})


def _build_timestamp_step(config: Section, run_time: datetime) -> Step:
    column = config.text("column")
    return (
        StampBatchTime(column)
        if config.flag("perBatch")
        else StampRunTime(column, run_time)
    )


def _watermark(section: Section, name: str) -> Step:
    config = section.table(name)
    return Watermark(config.text("column"), config.text("duration"))


def _build_window_count_step(section: Section, name: str) -> Step:
    config = section.table(name)
    return WindowCount(
        time_column=config.text("watermarkColumn"),
        length=config.text("windowTime"),
        slide=config.text("slidingTime", None),
        keys=config.texts("columns", required=False),
        count_column=config.text("countColumn", "count"),
    )


def _build_roll_up_step(section: Section, name: str) -> Step:
    config = section.table(name)
    return RollUp(
        length=config.text("windowTime"),
        slide=config.text("slidingTime"),
        count_column=config.text("countColumn", "count"),
    )


def _build_flatten_step(section: Section, name: str) -> Step:
    config = section.table(name)
    return FlattenJson(
        schema=build_schema_ddl(config),
        column=config.text("column", "value"),
        flag_column=config.text("flagColumn", None),
    )


def _build_merge_step(section: Section, name: str) -> Step:
    config = section.table(name)
    return MergeIntoJson(config.texts("fields"), config.text("column", "value"))


def _check(section: Section, name: str) -> Step:
    config = section.table(name)
    return CheckCsv(
        schema=build_schema_ddl(config),
        column=config.text("column", "value"),
        options=config.options("options"),
        reason_column=config.text("reasonColumn", "reason"),
    )


def _build_sample_step(section: Section, name: str) -> Step:
    config = section.table(name)
    return SampleByKey(config.text("key"), config.number("fraction", float))
