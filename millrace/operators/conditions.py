"""Join conditions and extraction of their equi-join keys and time ranges.

Spark always evaluates the join condition as written. Equi-join keys and time ranges are extracted
from Spark's analyzed plan and are used only for partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, sequence, unix_micros

from millrace.errors import InvalidJob
from millrace.functions.text import quoted
from millrace.functions.times import DAY, HOUR, SECOND, duration_micros, floor_div
from millrace.schemas import no_rows


def time_range_sql(left: str, right: str, before: int, after: int) -> str:
    """Build SQL for `left - before <= right <= left + after`, with offsets in microseconds."""
    return (
        f"{right} >= {left} - INTERVAL {before} MICROSECONDS"
        f" AND {right} <= {left} + INTERVAL {after} MICROSECONDS"
    )


def to_epoch_micros(timestamp_expr: str) -> Column:
    return unix_micros(expr(timestamp_expr).cast("timestamp"))


@dataclass(frozen=True)
class TimeRange:
    """An inclusive time range for a join: `left - before <= right <= left + after`."""

    left: str
    right: str
    after: str
    before: str = "0 seconds"

    def __post_init__(self):
        self.reach()

    @property
    def sql(self) -> str:
        return time_range_sql(
            self.left, self.right, *map(duration_micros, (self.before, self.after))
        )

    def reach(self) -> list[int]:
        """Return `before` and `after` in microseconds, each padded for DST if a day or longer."""
        durations = map(duration_micros, (self.before, self.after))
        return [
            duration if duration < DAY else duration + 2 * HOUR
            for duration in durations
        ]

    def _period(self, micros: Column) -> Column:
        return floor_div(micros, max(sum(self.reach()), SECOND))

    def left_period(self) -> Column:
        """Return the time bucket of a left row, using buckets as wide as the range."""
        return self._period(to_epoch_micros(self.left))

    def right_periods(self) -> Column:
        """Return the time buckets (at most two) that can contain matches for a right row."""
        (before, after), micros = self.reach(), to_epoch_micros(self.right)
        return sequence(self._period(micros - after), self._period(micros + before))


@dataclass(frozen=True, kw_only=True)
class _SkewHints:
    """Optional skew hints. By default, hot keys are detected from the data.

    `hot_keys` lists values of a single-column join key that are expected to be hot on the left.
    `slices` skips detection and sets a fixed salt count for every left key. The right input is
    replicated once per salt, so it should be small.
    """

    slices: int | None = None
    hot_keys: Sequence[object] = ()

    def __post_init__(self):
        if self.slices is not None and self.slices < 1:
            raise InvalidJob("a join needs at least one slice")


@dataclass(frozen=True)
class SqlMatch(_SkewHints):
    """A SQL join condition with skew hints. A plain string is enough if no hints are needed."""

    sql: str


@dataclass(frozen=True)
class KeyMatch(_SkewHints):
    """An equi-join condition with an optional time range and an optional SQL predicate.

    `left` and `right` are single columns or lists of equal length, written as `input.column`. All
    left keys must come from the same input, which can be any earlier one.
    """

    left: str | Sequence[str]
    right: str | Sequence[str]
    where: str | None = None
    within: TimeRange | None = None

    def __post_init__(self):
        super().__post_init__()
        for side in ("left", "right"):
            keys = getattr(self, side)
            object.__setattr__(
                self, side, (keys,) if isinstance(keys, str) else tuple(keys)
            )
        if not self.left or len(self.left) != len(self.right):
            raise InvalidJob(f"the keys {self.left} and {self.right} do not pair up")

    @property
    def sql(self) -> str:
        predicates = [f"{left} = {right}" for left, right in zip(self.left, self.right)]
        predicates += [self.within and self.within.sql, self.where]
        return " AND ".join(f"({predicate})" for predicate in predicates if predicate)


Condition = str | SqlMatch | KeyMatch


@dataclass(frozen=True)
class ResolvedCondition(SqlMatch):
    """A join condition resolved by Spark's analyzer.

    The join keys are SQL expressions over `left_input` and `right_input`, with matching types on
    both sides. They are empty for a non-equi join. `columns` holds the `qualified_name` of every
    column that the condition references.
    """

    left_input: str
    right_input: str
    left_keys: Sequence[str]
    right_keys: Sequence[str]
    within: TimeRange | None
    columns: frozenset[str]

    @property
    def is_measured(self) -> bool:
        return bool(self.left_keys) and self.slices is None

    def layout(self) -> list:
        """Return the settings, other than hot keys, that determine how rows are partitioned."""
        time_range = self.within and [
            self.within.left,
            self.within.right,
            *self.within.reach(),
        ]
        return [self.left_keys, self.right_keys, self.slices, time_range]


def qualified_name(input_name: str, column: str) -> str:
    return f"{quoted(input_name)}.{quoted(column)}"


def _get_input_name(keys: Sequence[str]) -> str:
    input_names = {key.partition(".")[0] for key in keys}
    if len(input_names) != 1 or not all("." in key for key in keys):
        raise InvalidJob(
            f"write the keys {list(keys)} as input.column, all from one input"
        )
    return input_names.pop()


def validate_conditions(
    input_names: Sequence[str], conditions: Sequence[Condition]
) -> None:
    """Raise `InvalidJob` unless the conditions join each later input to the ones before it."""
    if len(conditions) != len(input_names) - 1:
        raise InvalidJob(
            f"a join needs one condition fewer than inputs, not {len(conditions)} for {len(input_names)}"
        )
    for position, condition in enumerate(conditions, start=1):
        if isinstance(condition, KeyMatch) and (
            _get_input_name(condition.left) not in input_names[:position]
            or _get_input_name(condition.right) != input_names[position]
        ):
            raise InvalidJob(
                f"condition {position} must match keys of an earlier input (left)"
                f" with keys of {input_names[position]} (right)"
            )


def _expression_class_name(expression: JavaObject) -> str:
    return expression.getClass().getSimpleName()


def _split_conjuncts(predicate: JavaObject) -> list[JavaObject]:
    return (
        _split_conjuncts(predicate.left()) + _split_conjuncts(predicate.right())
        if _expression_class_name(predicate) == "And"
        else [predicate]
    )


def _referenced_columns(expression: JavaObject) -> set[tuple[str, str]]:
    """Return (input name, column name) for each column that the expression references."""
    references = expression.references().toSeq()
    return {
        (c.qualifier().last(), c.name())
        for c in map(references.apply, range(references.size()))
    }


def _key_sql(joined_df: DataFrame, key: JavaObject) -> str | None:
    """Return the key's SQL, or None if it does not round-trip or equal values may differ in hash."""
    if "collate" in key.dataType().simpleString().lower():
        return None
    try:
        reparsed_plan = (
            joined_df.selectExpr(f"{key.sql()} AS key")._jdf.queryExecution().analyzed()
        )
    except AnalysisException:
        return None
    return (
        key.sql()
        if reparsed_plan.expressions().head().child().semanticEquals(key)
        else None
    )


def _extract_equi_join_keys(
    joined_df: DataFrame, predicates: Sequence[JavaObject], right_input: str
) -> Iterator[tuple[str, str, str]]:
    """Yield (left input, left key, right key) for each equi-join predicate with `right_input`."""
    for predicate in (
        predicate
        for predicate in predicates
        if _expression_class_name(predicate) == "EqualTo"
    ):
        for operands in (
            (predicate.left(), predicate.right()),
            (predicate.right(), predicate.left()),
        ):
            left_inputs, right_inputs = (
                {name for name, _ in _referenced_columns(operand)}
                for operand in operands
            )
            if (
                right_inputs == {right_input}
                and len(left_inputs) == 1
                and left_inputs != right_inputs
            ):
                if all(keys := [_key_sql(joined_df, operand) for operand in operands]):
                    yield left_inputs.pop(), *keys


def _parse_time_offset(expression: JavaObject) -> tuple[tuple[str, str], int] | None:
    """Parse a timestamp column plus a constant offset as (column, microseconds), or return None."""
    class_name = _expression_class_name(expression)
    children = expression.children()
    if expression.dataType().simpleString() != "timestamp":
        return None
    if class_name == "AttributeReference":
        return _referenced_columns(expression).pop(), 0
    if class_name in ("Cast", "DatetimeSub"):
        return _parse_time_offset(children.head())
    if class_name == "TimestampAddInterval" and (
        base := _parse_time_offset(children.head())
    ):
        interval = children.last()
        if (
            interval.foldable()
            and _expression_class_name(interval.dataType()) == "DayTimeIntervalType"
        ):
            return base[0], base[1] + (interval.eval(None) or 0)
    return None


def _extract_ordered_pairs(
    predicate: JavaObject,
) -> list[tuple[JavaObject, JavaObject]]:
    """Return the (lower, upper) expression pairs for which the predicate implies lower <= upper."""
    if (class_name := _expression_class_name(predicate)) in (
        "LessThan",
        "LessThanOrEqual",
    ):
        return [(predicate.left(), predicate.right())]
    if class_name in ("GreaterThan", "GreaterThanOrEqual"):
        return [(predicate.right(), predicate.left())]
    return (
        [(predicate.lower(), predicate.input()), (predicate.input(), predicate.upper())]
        if class_name == "Between"
        else []
    )


def _extract_time_range(
    predicates: Sequence[JavaObject], right_input: str
) -> TimeRange | None:
    """Return a time range covering all matches, or None unless the predicates set both bounds."""
    max_offsets = {}
    for pair in (
        pair for predicate in predicates for pair in _extract_ordered_pairs(predicate)
    ):
        lower, upper = map(_parse_time_offset, pair)
        if lower and upper:
            offset = max(upper[1] - lower[1], 0)
            columns = (lower[0], upper[0])
            max_offsets[columns] = min(offset, max_offsets.get(columns, offset))
    for (left, right), before in max_offsets.items():
        if left[0] != right_input == right[0] and (right, left) in max_offsets:
            bounds = (
                f"{micros} microseconds"
                for micros in (max_offsets[right, left], before)
            )
            return TimeRange(qualified_name(*left), qualified_name(*right), *bounds)
    return None


def _resolve_condition(
    joined_df: DataFrame, right_input: str, condition: SqlMatch | KeyMatch
) -> ResolvedCondition:
    analyzed_condition = joined_df._jdf.queryExecution().analyzed().condition().get()
    predicates = _split_conjuncts(analyzed_condition)
    equalities = list(_extract_equi_join_keys(joined_df, predicates, right_input))
    left_input = equalities[0][0] if equalities else right_input
    key_pairs = [pair for name, *pair in equalities if name == left_input]
    if condition.hot_keys and len(key_pairs) != 1:
        raise InvalidJob("hot keys can be named only for a key of one column")
    return ResolvedCondition(
        condition.sql,
        left_input,
        right_input,
        left_keys=[left for left, _ in key_pairs],
        right_keys=[right for _, right in key_pairs],
        within=_extract_time_range(predicates, right_input)
        or getattr(condition, "within", None),
        columns=frozenset(
            qualified_name(*column)
            for column in _referenced_columns(analyzed_condition)
        ),
        slices=condition.slices,
        hot_keys=condition.hot_keys,
    )


def resolve_conditions(
    inputs: Mapping[str, DataFrame], conditions: Sequence[Condition]
) -> list[ResolvedCondition]:
    """Resolve the join conditions against the input schemas without reading any data."""
    validate_conditions(list(inputs), conditions)
    empty_dfs = [
        no_rows(df.sparkSession, df.schema).alias(name) for name, df in inputs.items()
    ]
    joined_df, resolved_conditions = empty_dfs[0], []
    for name, right_df, condition in zip(list(inputs)[1:], empty_dfs[1:], conditions):
        condition = SqlMatch(condition) if isinstance(condition, str) else condition
        joined_df = joined_df.join(right_df, expr(condition.sql))
        resolved_conditions.append(_resolve_condition(joined_df, name, condition))
    return resolved_conditions
