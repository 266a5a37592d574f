"""Pipeline steps: callable transformations for both streaming and batch DataFrames."""

from millrace.operators.chain import Step, apply_steps
from millrace.operators.columns import AddConstants, Constant, RemoveColumns, Select
from millrace.operators.conditions import KeyMatch, SqlMatch, TimeRange
from millrace.operators.parsing import CheckCsv, FlattenJson, MergeIntoJson
from millrace.operators.rows import Filter, SampleByKey
from millrace.operators.timing import StampBatchTime, StampRunTime, Watermark
from millrace.operators.windows import RollUp, WindowCount

__all__ = [
    "AddConstants",
    "CheckCsv",
    "Constant",
    "Filter",
    "FlattenJson",
    "KeyMatch",
    "MergeIntoJson",
    "RemoveColumns",
    "RollUp",
    "SampleByKey",
    "Select",
    "SqlMatch",
    "StampBatchTime",
    "StampRunTime",
    "Step",
    "TimeRange",
    "Watermark",
    "WindowCount",
    "apply_steps",
]
