"""Helpers for explicitly declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# A schema is a StructType or a DDL string such as "name string, age int".
Schema = StructType | str


def as_struct(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def no_rows(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame that Spark's optimizer knows is empty without running a job."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in as_struct(schema)
    ]
    return spark.range(0).limit(0).select(*null_columns)
