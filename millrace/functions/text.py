"""Helpers that parse raw bytes and strings without failing the batch on malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    ltrim,
    make_valid_utf8,
    replace,
    sha2,
    substr,
    url_decode,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
# Readers treat this character as a byte order mark (BOM) at the start of their input and strip it.
BYTE_ORDER_MARK = "\ufeff"


def quoted(name: str) -> str:
    """Quote and escape an arbitrary column name for use in SQL and DDL."""
    return "`" + name.replace("`", "``") + "`"


def utf8_text(payload: Column) -> Column:
    """Decode bytes as UTF-8; each invalid sequence becomes U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def is_blank(line: Column) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return ltrim(line) == ""


def preserve_bom(text: Column) -> Column:
    """Duplicate a leading `BYTE_ORDER_MARK` so that one remains after a reader strips the first."""
    return when(
        text.startswith(BYTE_ORDER_MARK), concat(lit(BYTE_ORDER_MARK), text)
    ).otherwise(text)


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove `prefix`, returning null if the string does not start with it."""
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1)))


def is_exact_numeric_type(data_type: DataType) -> bool:
    return isinstance(data_type, (IntegralType, DecimalType))


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string to `data_type`, returning null for invalid values.

    Integers and decimals must be plain numeric literals. By default, Spark would read ' 41' as 41
    in a cast, and '1,5' as 15 in a CSV decimal.
    """
    value = text.try_cast(data_type)
    if not is_exact_numeric_type(data_type):
        return value
    pattern = (
        INTEGER_PATTERN if isinstance(data_type, IntegralType) else DECIMAL_PATTERN
    )
    return when(text.rlike(pattern), value)


def salted_hash(text: Column, salt: str) -> Column:
    """Return a deterministic salted SHA-256 hex digest, or null for null input."""
    return sha2(concat(lit(salt), text), 256)


def source_file_name() -> Column:
    """Return the URL-decoded name of each row's source file."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
