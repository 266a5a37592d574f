"""Tests for the helpers shared by the corpus operators."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, spark_partition_id, sqrt

from millrace.llm.common.components import connected_components
from millrace.llm.common.frames import (
    salted_join,
    materialize,
    with_duplicate_group_stats,
)
from millrace.llm.common.ordering import add_row_numbers, with_exclusive_prefix_sum
from millrace.llm.common.tasks import map_groups
from millrace.llm.common.texts import WORD_PATTERN, TextBuffer, slice_by_bytes
from millrace.streaming.session import create_job_session
from tests.llm.support import brute_force_components, table

TEXTS = st.lists(st.none() | st.text("ab \n\t\x0b\x00\xa0é字", max_size=30), max_size=6)


@pytest.fixture(scope="module")
def scattered(spark):
    """Return a session that shuffles and batches small tables as if they were large."""
    return create_job_session(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        },
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_and_line_splitting_matches_python(texts):
    batch = TextBuffer.of(pa.array(["sliced off", *texts], pa.string())[1:])
    tokens, (lines, line_counts) = batch.words(), batch.lines()
    expected_words = [re.findall(WORD_PATTERN, text or "") for text in texts]
    words = [
        bytes(tokens.data[a:b]).decode() for a, b in zip(tokens.starts, tokens.ends)
    ]
    assert (words, tokens.counts.tolist()) == (
        sum(expected_words, []),
        list(map(len, expected_words)),
    )
    assert (
        len(set(words))
        == len(set(tokens.hashes()))
        == len(set(zip(words, tokens.hashes())))
    )
    assert batch.characters().counts.tolist() == [len(text or "") for text in texts]
    expected_lines = [(text or "").split("\n") for text in texts]
    assert [bytes(lines.data[a:b]).decode() for a, b in pairwise(lines.bounds)] == sum(
        expected_lines, []
    )
    assert line_counts.tolist() == list(map(len, expected_lines))


def test_slice_by_bytes_covers_all_texts_and_splits_after_oversized_text():
    texts = pa.array(["aaaa", None, "bbbb", "c" * 50, "d", "e"])
    assert list(slice_by_bytes(texts, 10)) == [slice(0, 4), slice(4, 6)]


def test_map_groups_preserves_groups_across_arrow_batches(scattered):
    def count_rows(group):
        return {"key": group["key"].to_numpy()[:1], "rows": np.array([len(group)])}

    df = scattered.range(200).select(floor(sqrt("id")).alias("key"))
    result = map_groups(df, ["key"], count_rows, "key long, rows long").collect()
    assert sorted(map(tuple, result)) == sorted(
        Counter(int(n**0.5) for n in range(200)).items()
    )


def test_connected_components_handles_chain_and_star_across_partitions(scattered):
    chain = random.Random(1).sample(range(-40, 40), 40)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(100, 400)),
        (5000, 5000),
    ] * 2
    result = connected_components(table(scattered, edges, "node long, root long"))
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert sorted(result.collect()) == sorted(
        x for x in expected.items() if x[0] != x[1]
    )


def test_skewed_key_is_spread_across_partitions(scattered):
    df = scattered.range(4000).withColumn("key", col("id") * 0)
    lookup_df = table(scattered, [(0, "hot")], "key long, name string")
    stats_df = with_duplicate_group_stats(df, ["key"], "id")
    joined_df = salted_join(df, lookup_df, ["key"], ["id"])
    for result, expected in ((stats_df, (0, 4000, 0)), (joined_df, (0, "hot"))):
        rows = result.drop("id").withColumn("task", spark_partition_id()).collect()
        assert Counter(row[:-1] for row in rows) == {expected: 4000}
        assert max(Counter(row.task for row in rows).values()) <= 2000


def test_row_numbers_and_prefix_sums_handle_range_partitions_and_ties(scattered):
    df = scattered.range(0, 300, 1, 6).selectExpr(
        "IF(id < 200, 0, id % 3) AS g", "2L AS value"
    )
    numbered_df, count = add_row_numbers(df, ["g"], "n")
    sorted_rows = sorted(numbered_df.select("n", "g").collect())
    assert count == 300 and [row.n for row in sorted_rows] == list(range(300))
    assert [row.g for row in sorted_rows] == sorted(row.g for row in sorted_rows)
    sums_df = with_exclusive_prefix_sum(df, "g", ["value"], "value", "before").select(
        "g", "before"
    )
    sizes = Counter(row.g for row in sorted_rows)
    assert sorted(sums_df.collect()) == [
        (g, 2 * n) for g in sorted(sizes) for n in range(sizes[g])
    ]


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    session = create_job_session(spark, conf | {"spark.checkpoint.dir": tmp_path})
    [file] = materialize(session.range(0, 3, 1, 1), "test").inputFiles()
    assert str(tmp_path) in file
