"""Source that joins multiple inputs, each with its own preprocessing steps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.errors import InvalidJob
from millrace.operators import joins
from millrace.operators.chain import Step, apply_steps
from millrace.operators.conditions import (
    Condition,
    resolve_conditions,
    validate_conditions,
)
from millrace.sources.base import ReadContext, Source


@dataclass(frozen=True)
class JoinInput:
    """A source, the steps applied to it before the join, and its alias in join conditions."""

    name: str
    source: Source
    steps: Sequence[Step] = ()


@dataclass(frozen=True)
class JoinedSource(Source):
    """Inner join of N inputs on N - 1 conditions. An input may itself be a join.

    Hot keys are detected from the rows available on the job's first start. They determine how
    state is partitioned, so they are fixed for the lifetime of the checkpoint. Join keys, salt
    counts and time ranges must not change either. If there is no data yet and the condition has no
    skew hint, all keys are lightly salted.
    """

    inputs: Sequence[JoinInput]
    conditions: Sequence[Condition]

    def __post_init__(self):
        names = [join_input.name for join_input in self.inputs]
        if len(set(names)) != len(names):
            raise InvalidJob(
                f"the inputs of a join need different names, unlike {names}"
            )
        validate_conditions(names, self.conditions)

    def read(self, context: ReadContext) -> DataFrame:
        if context.only_checked or not context.streaming:
            return joins.join_inputs(self.read_inputs(context), self.conditions)
        inputs = self.read_inputs(context)
        layout = [
            condition.layout()
            for condition in resolve_conditions(inputs, self.conditions)
        ]
        context.pins.require_same("join_layout", {"state": layout})
        return joins.join_inputs(inputs, self.conditions, self._hot_keys(context))

    def read_inputs(self, context: ReadContext) -> dict[str, DataFrame]:
        """Read each input, apply its steps, and return the DataFrames keyed by input name."""
        return {
            join_input.name: apply_steps(
                join_input.source.read(context.within(join_input.name)),
                join_input.steps,
            )
            for join_input in self.inputs
        }

    def _hot_keys(self, context: ReadContext) -> list[joins.HotKeys]:
        def detect_hot_keys() -> list:
            hot_keys = joins.find_hot_keys(
                self.read_inputs(context.static()), self.conditions
            )
            return [
                [sorted(h.left.items()), sorted(h.right.items()), h.others]
                for h in hot_keys
            ]

        saved_hot_keys = context.pins.value("hot_keys", detect_hot_keys)
        return [
            joins.HotKeys(dict(left), dict(right), others)
            for left, right, others in saved_hot_keys
        ]
