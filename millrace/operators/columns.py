"""Steps that add, remove and compute columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millrace.errors import InvalidJob, require_list
from millrace.options import format_option_value


@dataclass(frozen=True)
class Constant:
    """A literal value and the Spark SQL type to cast it to."""

    value: object
    type: str = "string"

    def column(self) -> Column:
        return lit(
            None if self.value is None else format_option_value(self.value)
        ).cast(self.type)


@dataclass(frozen=True)
class AddConstants:
    """Add constant columns in the given order, replacing any column of the same name.

    Plain values are cast to string. Use a `Constant` to specify another type.
    """

    columns: Mapping[str, object]

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {
                name: (
                    value if isinstance(value, Constant) else Constant(value)
                ).column()
                for name, value in self.columns.items()
            }
        )


@dataclass(frozen=True)
class RemoveColumns:
    """Drop the named columns, ignoring unknown names. Accepts `input.column` after a join."""

    columns: Sequence[str]

    def __post_init__(self):
        require_list(self.columns, "the columns to remove")

    def __call__(self, rows: DataFrame) -> DataFrame:
        qualified_columns = [col(name) for name in self.columns if "." in name]
        return rows.drop(*self.columns, *qualified_columns)


@dataclass(frozen=True)
class Select:
    """Select a list of expressions, given as SQL strings or `Column` objects."""

    expressions: Sequence[str | Column]

    def __post_init__(self):
        require_list(self.expressions, "the expressions to select")
        if not self.expressions:
            raise InvalidJob("a select step needs at least one expression")

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(
                F.expr(expr) if isinstance(expr, str) else expr
                for expr in self.expressions
            )
        )
