"""Synthetic document generators and shared test helpers."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi nu pe ra si tu ve wo ba de fi go hu ja".split()
COMMON_WORDS = "the of and to in is that it".split()

# Names that the operators use for temporary or output columns.
CLASHING_COLUMNS = (
    "key salt size band count row id node root bin fill offset line line_no place range pool ticket"
    " copies target before features trusted fingerprint vector buckets group_size a.b"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    return [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def apply_random_edits(
    rng: random.Random, tokens, num_edits: int, alphabet=None
) -> list[str]:
    """Return a copy of the tokens with random insertions, deletions and substitutions."""
    tokens = list(tokens)
    for _ in range(num_edits):
        pos = rng.randint(0, len(tokens))
        num_removed, num_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        tokens[pos : pos + num_removed] = rng.choices(
            alphabet or words(rng, 1), k=num_added
        )
    return tokens


def table(spark, rows, schema: str, partitions: int = 3):
    column_names = [column.split()[0] for column in schema.split(", ")]
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(partitions)


def make_documents(spark, rows, partitions: int = 3):
    return table(spark, rows, "doc_id long, text string", partitions)


def with_clashing_columns(rows):
    return rows.withColumns({name: lit(f"my {name}") for name in CLASHING_COLUMNS})


def assert_clashing_columns_intact(rows) -> None:
    assert rows and all(
        row[name] == f"my {name}" for row in rows for name in CLASHING_COLUMNS
    )


def brute_force_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
