"""Write archived lines back out as text files.

An archive of text files has one row per line: `file_name`, `line_no`, `raw_line` and `landed_at`.
Spark tasks write the lines unchanged, as part files in subdirectories that keep the original file
extension. A glob such as `<folder>/*.csv` therefore selects the same lines as it did originally.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    substring,
    substring_index,
    timestamp_millis,
    translate,
    unix_millis,
    url_decode,
    url_encode,
    when,
)

from millrace.functions.tasks import row_index_in_partition, get_shuffle_partitions
from millrace.functions.text import BYTE_ORDER_MARK, is_blank, preserve_bom
from millrace.functions.times import floor_div
from millrace.operators.materialize import materialize
from millrace.operators.timeline import Timeline
from millrace.storage import Storage

LINES_PER_PIECE = 100_000
PIECE_KEYS = ["file_name", "piece"]
# File systems limit names to 255 bytes, so leave room for the arrival timestamp.
NAME_CHARS_PER_FOLDER = 200


def land_lines(lines: DataFrame, folder: str) -> None:
    """Write records partitioned by file extension, without a shuffle. Source file names are lost.

    A line starting with `BYTE_ORDER_MARK` is preceded by an empty line, which is not a record.
    """
    line = col("raw_line")
    bom_safe_line = when(
        line.startswith(BYTE_ORDER_MARK), concat(lit("\n"), line)
    ).otherwise(line)
    extension = regexp_extract("file_name", r"\.[A-Za-z0-9]{1,16}\z", 0)
    # The hex prefix keeps '.csv' and '.CSV' distinct on case-insensitive file systems.
    subfolder = concat(F.hex(extension), extension).alias("ending")
    lines.select(subfolder, bom_safe_line).write.partitionBy("ending").text(folder)


def land_lines_with_header(lines: DataFrame, folder: str) -> None:
    """Write files that share a header on line 1, repeating it at the top of every part file."""
    is_header = col("line_no") == 1
    line = col("raw_line")
    header_row = lines.filter(is_header & ~is_blank(line)).select(line).first()
    header = header_row.raw_line if header_row else "header"
    output_line = when(
        row_index_in_partition() == 0, concat(lit(f"{header}\n"), line)
    ).otherwise(line)
    lines.filter(~is_header).select(output_line).write.option(
        "maxRecordsPerFile", 0
    ).text(folder)


def land_files(lines: DataFrame, folder: str) -> None:
    """Write one subdirectory per file, encoding the file name and arrival time in its path.

    Large files are written in parallel chunks. A file's arrival time is its minimum `landed_at`.
    """
    chunked_df = lines.withColumn("piece", floor_div(col("line_no"), LINES_PER_PIECE))
    arrival_time = F.min(F.min("landed_at")).over(Window.partitionBy("file_name"))
    arrivals_df = chunked_df.groupBy(*PIECE_KEYS).agg(
        unix_millis(arrival_time).alias("arrival_ms"),
        F.min("line_no").alias("first_line"),
    )
    repartitioned_df = chunked_df.repartition(
        get_shuffle_partitions(lines.sparkSession), *PIECE_KEYS
    )
    _write_by_file(
        repartitioned_df.join(arrivals_df, PIECE_KEYS), folder, _name_depth(lines)
    )


def land_backlog(lines: DataFrame, folder: str, num_batches: int) -> int:
    """Like `land_files`, for jobs that limit files per trigger. Return the file count per batch.

    Spark reads files in the order they were written, so they are written in sequential, equal-sized
    batches, ordered by arrival time and then name. Each must be one physical file from one task.
    """
    files_df = lines.groupBy("file_name").agg(
        F.min("landed_at").alias("arrived_at"), F.min("line_no").alias("first_line")
    )
    ranked_df = Timeline([], "arrived_at", ["file_name"]).with_position(
        files_df, "rank"
    )
    ranked_df = materialize(
        ranked_df.withColumn("arrival_ms", unix_millis("arrived_at")), "backlog"
    )
    num_files, min_rank = ranked_df.agg(count("*"), F.min("rank")).first()
    batch_size = max(1, math.ceil(num_files / num_batches))
    depth = _name_depth(ranked_df)
    Storage(lines.sparkSession).make_folder(folder)
    for start in range(0, num_files, batch_size):
        batch_files_df = ranked_df.filter(
            (col("rank") - min_rank).between(start, start + batch_size - 1)
        )
        batch_lines_df = lines.join(batch_files_df, "file_name").repartition(
            "file_name"
        )
        _write_by_file(
            batch_lines_df.withColumn("piece", lit(0)), folder, depth, "append"
        )
    return batch_size


def _encoded_name() -> Column:
    """URL-encode the file name, using '!' for '%' so paths and URLs need no further escaping."""
    return translate(replace(url_encode("file_name"), lit("*"), lit("%2A")), "%", "!")


def _name_depth(df: DataFrame) -> int:
    """Return the number of nested directories needed to hold the longest encoded file name."""
    [max_length] = (
        df.select("file_name").distinct().agg(F.max(length(_encoded_name()))).first()
    )
    return math.ceil((max_length or 1) / NAME_CHARS_PER_FOLDER)


def _write_by_file(
    lines: DataFrame, folder: str, depth: int, mode: str = "error"
) -> None:
    """Write each chunk to `file=<arrival>@<name suffix>/name1=@<previous segment>/.../piece=<n>`."""

    def get_name_segment(index_from_end: int) -> Column:
        start = index_from_end * NAME_CHARS_PER_FOLDER + 1
        return reverse(
            substring(reverse(_encoded_name()), start, NAME_CHARS_PER_FOLDER)
        )

    partition_columns = {"file": concat_ws("@", "arrival_ms", get_name_segment(0))}
    partition_columns |= {
        f"name{n}": concat(lit("@"), get_name_segment(n)) for n in range(1, depth)
    }
    line = col("raw_line")
    is_first = col("line_no") == col("first_line")
    bom_safe_line = when(is_first, preserve_bom(line)).otherwise(line)
    (
        lines.withColumns(partition_columns)
        .sortWithinPartitions(*partition_columns, "piece", "line_no")
        .select(*partition_columns, "piece", bom_safe_line)
        .write.partitionBy(*partition_columns, "piece")
        .option("maxRecordsPerFile", 0)
        .mode(mode)
        .text(folder)
    )


def _subfolders() -> Column:
    return substring_index("_metadata.file_path", "/file=", -1)


def archived_file_name() -> Column:
    """Return the original file name of a row read from `land_files` or `land_backlog` output."""
    segments = reverse(regexp_extract_all(_subfolders(), lit("@([^/]*)/"), 1))
    return url_decode(replace(array_join(segments, ""), lit("!"), lit("%")))


def archived_arrival() -> Column:
    """Return the original file's arrival time for a row read from `land_files` output."""
    return timestamp_millis(substring_index(_subfolders(), "@", 1).cast("bigint"))
