"""Line deduplication using a deletion-neighbourhood join (see `neighbourhoods`).

Each line emits all its variants within the edit distance bound as hashed join keys. Every line is
verified against the earliest line for each of its variants and is removed if any of them matches.
A line therefore has at most one candidate per variant, no matter how many lines are similar to it.

Variants are much larger than the text, so two lossless pruning steps run first: lines that share
no segment with another line cannot match and are skipped, and identical lines emit variants once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
)

from millrace.llm.common.arrays import mix64, run_start_mask, positions_in_row
from millrace.llm.common.frames import (
    let,
    salted_join,
    disable_broadcast,
    deduplicate_by_id,
    materialize,
    unused_name,
)
from millrace.llm.common.tasks import Columns, map_bounded_batches
from millrace.llm.common.texts import WORD_PATTERN, TextBuffer
from millrace.llm.neighbourhoods import EditDistanceBound, Keys

_LINE_COLUMNS = ["doc_id", "line_no"]
_FIRST_OCCURRENCE_COLUMNS = ["first_doc_id", "first_line_no"]
_KEYED_LINE_SCHEMA = (
    "key long, doc_id long, line_no int, first_doc_id long, first_line_no int"
)


def _combine_map_side(
    doc_ids: np.ndarray, line_nos: np.ndarray, line_keys: Keys
) -> Iterator[Columns]:
    """Self-join a batch on the map side so that it shuffles each key only once.

    The earliest line for each key is emitted with that key. Later lines are paired with it locally
    and emitted under a synthetic key.
    """
    line_order = np.lexsort((line_nos, doc_ids))
    doc_ids, line_nos = doc_ids[line_order], line_nos[line_order]
    key_order = np.argsort(line_keys[1])
    lines = np.argsort(line_order)[line_keys[0][key_order]]
    keys = line_keys[1][key_order]
    is_run_start = run_start_mask(keys)
    earliest = np.minimum.reduceat(lines, np.flatnonzero(is_run_start))

    def build_columns(
        key: np.ndarray, line: np.ndarray, *first_occurrence: object
    ) -> Columns:
        columns = (key.view(np.int64), doc_ids[line], line_nos[line], *first_occurrence)
        return dict(zip(["key", *_LINE_COLUMNS, *_FIRST_OCCURRENCE_COLUMNS], columns))

    nulls = pa.nulls(len(earliest))
    yield build_columns(keys[is_run_start], earliest, nulls, nulls)
    first_lines = earliest[np.cumsum(is_run_start) - 1]
    pairs = np.unique((lines * len(doc_ids) + first_lines)[lines != first_lines])
    later, first = np.divmod(pairs, len(doc_ids))
    yield build_columns(
        mix64(mix64(doc_ids[later]) ^ mix64(pairs)),
        later,
        doc_ids[first],
        line_nos[first],
    )


def _pair_with_earliest(keyed_lines: DataFrame) -> DataFrame:
    """Pair each line with an earlier line for every key that has occurred before."""
    key_window = Window.partitionBy("key").orderBy(*_LINE_COLUMNS)
    key_window = key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earliest = {
        target: coalesce(target, F.first(source).over(key_window))
        for target, source in zip(_FIRST_OCCURRENCE_COLUMNS, _LINE_COLUMNS)
    }
    paired = keyed_lines.withColumns(earliest).drop("key")
    return paired.filter("doc_id != first_doc_id OR line_no != first_line_no")


def _find_candidate_lines(texts: DataFrame, bound: EditDistanceBound) -> DataFrame:
    """Return, per `doc_id`, the `line_nos` of lines that share a segment with another line."""

    def generate_segment_keys(batch: pa.RecordBatch) -> Iterator[Columns]:
        lines, line_counts = TextBuffer.of(batch["text"]).lines()
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), line_counts)
        return _combine_map_side(
            doc_ids, positions_in_row(line_counts), bound.segments(lines)
        )

    # A batch's output depends on which rows it holds, so a retried task must see the same order.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    pairs = _pair_with_earliest(
        map_bounded_batches(
            sorted_texts, "text", generate_segment_keys, _KEYED_LINE_SCHEMA
        )
    )
    candidates = pairs.select(
        stack(lit(2), *_LINE_COLUMNS, *_FIRST_OCCURRENCE_COLUMNS).alias(*_LINE_COLUMNS)
    ).distinct()
    by_document = candidates.groupBy("doc_id").agg(
        collect_list("line_no").alias("line_nos")
    )
    return materialize(by_document, "suspects")


def _distinct_lines(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each distinct candidate `line` with the position of its first occurrence."""

    def select_candidates(lines: Column) -> Column:
        return transform("line_nos", lambda line_no: struct(line_no, lines[line_no]))

    numbered_lines = inline(let(split("text", "\n"), select_candidates)).alias(
        "line_no", "line"
    )
    lines = texts.join(disable_broadcast(candidates), "doc_id").select(
        "doc_id", numbered_lines
    )
    first_occurrences = lines.groupBy("line").agg(
        F.min(struct(*_LINE_COLUMNS)).alias("first")
    )
    return materialize(
        first_occurrences.select("first.*", col("line").cast("binary")), "lines"
    )


def _find_near_duplicates(lines: DataFrame, bound: EditDistanceBound) -> DataFrame:
    """Return the positions of distinct lines within the edit distance bound of an earlier line."""

    def generate_variant_keys(batch: pa.RecordBatch) -> Iterator[Columns]:
        for line_keys in bound.variants(TextBuffer.of(batch["line"])):
            yield from _combine_map_side(
                batch["doc_id"].to_numpy(), batch["line_no"].to_numpy(), line_keys
            )

    def verify_pairs(pairs: pa.RecordBatch) -> Iterator[Columns]:
        is_match = map(
            bound.holds, pairs["line"].to_pylist(), pairs["first_line"].to_pylist()
        )
        matches = pairs.filter(pa.array(is_match, pa.bool_()))
        yield {name: matches[name] for name in _LINE_COLUMNS}

    pairs = _pair_with_earliest(
        map_bounded_batches(lines, "line", generate_variant_keys, _KEYED_LINE_SCHEMA)
    )
    pairs = materialize(pairs.distinct(), "line-pairs")
    with_first_line = salted_join(
        pairs,
        lines.toDF(*_FIRST_OCCURRENCE_COLUMNS, "first_line"),
        _FIRST_OCCURRENCE_COLUMNS,
        _LINE_COLUMNS,
    )
    return map_bounded_batches(
        with_first_line.join(lines, _LINE_COLUMNS),
        "line",
        verify_pairs,
        "doc_id long, line_no int",
    )


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return when(line_nos.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining)
    )


def remove_repeated_lines(
    docs: DataFrame,
    bound: EditDistanceBound = EditDistanceBound(),
    id_column: str = "doc_id",
    text_column: str = "text",
    removed_column: str = "removed_lines",
) -> DataFrame:
    """Remove duplicate lines and record their zero-based line numbers in `removed_column`.

    Texts are split on line feeds. A line is removed if it matches any earlier line in the corpus,
    ordered by id and then line number, even if that line is also removed. Blank lines are always
    kept, so null and empty texts are unchanged; a text with all its lines removed becomes empty.

    Rows are deduplicated by id, keeping the row with the greatest text. Rows with a null id cannot
    be ordered, so they pass through unchanged and never cause another line to be removed.
    """
    docs = deduplicate_by_id(docs, id_column, text_column)
    texts = docs.select(col(id_column).cast("long"), text_column).toDF("doc_id", "text")
    texts = texts.filter("doc_id IS NOT NULL")
    candidates = _find_candidate_lines(texts, bound)
    lines = _distinct_lines(texts, candidates)
    retained = (
        lines.join(_find_near_duplicates(lines, bound), _LINE_COLUMNS, "left_anti")
        .groupBy("doc_id")
        .agg(collect_list("line_no").alias("cleared"))
    )
    duplicate_line_nos = sort_array(
        coalesce(array_except("line_nos", "cleared"), "line_nos")
    )
    tmp_id_column = unused_name("id")
    tmp_removed_column = unused_name("removed")
    removals = (
        candidates.join(retained, "doc_id", "left")
        .select("doc_id", duplicate_line_nos)
        .toDF(tmp_id_column, tmp_removed_column)
    )
    removals = materialize(removals, "removals").filter(size(tmp_removed_column) > 0)

    updates = {
        text_column: _remove_lines(col(text_column), col(tmp_removed_column)),
        removed_column: coalesce(tmp_removed_column, array().cast("array<int>")),
    }
    joined = docs.join(
        disable_broadcast(removals), col(id_column) == col(tmp_id_column), "left"
    )
    return joined.withColumns(updates).drop(tmp_id_column, tmp_removed_column)


def drop_repeated_lines(
    docs: DataFrame,
    bound: EditDistanceBound = EditDistanceBound(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply `remove_repeated_lines` without adding a column; drop documents that become blank."""
    removed_column = unused_name("removed")
    cleaned = remove_repeated_lines(docs, bound, id_column, text_column, removed_column)
    return cleaned.filter(
        (size(removed_column) == 0) | col(text_column).rlike(WORD_PATTERN)
    ).drop(removed_column)
