"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source gets a word budget and first contributes as many full epochs as fit. To fill the
remainder, each document is given an exponential key divided by its quality weight. Documents are
sorted by key within their source and selected while their cumulative size fits. This is weighted
sampling without replacement, in which higher-quality documents tend to be selected first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    least,
    lit,
    log,
    monotonically_increasing_id,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from millrace.llm.common.frames import salted_join, disable_broadcast, materialize
from millrace.llm.common.ordering import add_row_numbers, with_exclusive_prefix_sum
from millrace.llm.common.texts import WORD_PATTERN

# Adds a `weight` column to a DataFrame with one row per `source` and a `source_size` column.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0
) -> WeightFunction:
    """Return a function that looks up weights by source name; the key None matches a null source."""
    map_literals = [
        lit(x)
        for name, w in weights.items()
        if name is not None
        for x in (name, float(w))
    ]

    def add_weights(sources: DataFrame) -> DataFrame:
        null_source_weight = when(col("source").isNull(), lit(weights.get(None)))
        mapped_weight = try_element_at(
            create_map(*map_literals).cast("map<string, double>"), "source"
        )
        return sources.withColumn(
            "weight", coalesce(null_source_weight, mapped_weight, lit(default))
        )

    return add_weights


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that cycles `weights` over the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked, _ = add_row_numbers(sources, [col("source").asc_nulls_last()], "rank")
        index = (col("rank") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(w) for w in weights])[index]
        ).drop("rank")

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    The target size is `share` times the input word count, split across sources by `weights`. Each
    source is capped at `max_epochs` times its size; the excess is redistributed by weight.
    `quality` is an expression for each document's sampling weight; without it, sampling is uniform.
    """

    weights: WeightFunction
    share: float = 1.0
    max_epochs: int = 3
    quality: Column | None = None
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "share must not be negative, and max_epochs must be at least 1"
            )


def _positive_or_null(weight: Column) -> Column:
    """Return the weight if it is positive and finite, else null. Spark orders NaN above infinity."""
    return when((weight > 0) & (weight < float("inf")), weight.cast("double"))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target` word count by water-filling.

    Raise the words per unit of weight until the sources below their caps fill the remaining budget.
    """
    weight = _positive_or_null(col("weight"))
    cap = col("source_size") * config.max_epochs
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (total_words * config.share - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = least(cap.cast("double"), coalesce(weight * level, lit(0.0)))
            return sources.withColumn("target", target)
        level = next_level


def _sampling_key(config: MixConfig) -> Column:
    """Build a struct of all the fields that determine a row's sampling order, in sort priority."""
    doc_id = col(config.id_column)
    text = col(config.text_column)
    row_hash = xxhash64(lit(config.seed), doc_id, text)
    uniform = (shiftrightunsigned(row_hash, 12) + 0.5) / 2**52
    quality = lit(1.0) if config.quality is None else _positive_or_null(config.quality)
    return struct(
        coalesce(-log(uniform) / quality, lit(float("inf"))).alias("key"),
        row_hash.alias("draw"),
        doc_id.alias("doc_id"),
        col(config.source_column).cast("string").alias("source"),
    )


def _sample_copies(sampling_keys: DataFrame, config: MixConfig) -> DataFrame:
    """Add `source_size`, `target` and `copies` to materialized rows with a `ticket` and `size`."""
    # Wrap the source in a struct to make joins and grouping null-safe.
    sampling_keys = sampling_keys.withColumn("pool", struct("ticket.source"))
    source_sizes = sampling_keys.groupBy("pool").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        config.weights(source_sizes.withColumn("source", col("pool.source"))), "sources"
    )
    budgets = _with_targets(sources, config).select("pool", "source_size", "target")

    with_offsets = with_exclusive_prefix_sum(
        sampling_keys, "pool", ["ticket"], "size", "before"
    )
    with_budgets = salted_join(
        with_offsets, budgets, ["pool"], ["before", "ticket.draw"]
    )
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining_budget = col("target") - full_epochs * col("source_size")
    is_sampled = col("before") + col("size") / 2 < remaining_budget
    return with_budgets.withColumn(
        "copies", (full_epochs + is_sampled.cast("int")).cast("int")
    )


def _materialize_sampling_keys(
    docs: DataFrame, config: MixConfig, *extra_columns: Column
) -> DataFrame:
    size = coalesce(regexp_count(config.text_column, lit(WORD_PATTERN)), lit(0)).cast(
        "long"
    )
    return materialize(
        docs.select(
            _sampling_key(config).alias("ticket"), size.alias("size"), *extra_columns
        ),
        "mix",
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each row's contribution to the mix without shuffling any text.

    The columns are `doc_id`, `size` (words), its source's `source_size` and `target`, `taken`
    (words, including repeats), `copies` and `source`. Documents are never split, so a source misses
    its target by at most half a document. The result is independent of partitioning.

    A null text has size 0, and rows with a null source form one source. A source contributes
    nothing if it has no words or its weight is not a positive number. Documents whose quality is
    not a positive number are sampled last. Duplicate rows count separately and are adjacent in
    the sampling order.
    """
    sampled = _sample_copies(_materialize_sampling_keys(docs, config), config)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return sampled.select(
        "ticket.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "ticket.source",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row unchanged, repeated by the number of `copies` that `plan_mix` assigns it."""
    # Materialize the rows with their generated ids so the ids are stable across task retries.
    extra_columns = (
        monotonically_increasing_id().alias("number"),
        struct("*").alias("row"),
    )
    keyed_rows = _materialize_sampling_keys(docs, config, *extra_columns)
    copy_counts = (
        _sample_copies(keyed_rows.drop("row"), config)
        .filter("copies > 0")
        .select("number", "copies")
    )
    sampled = keyed_rows.join(disable_broadcast(copy_counts), "number")
    return sampled.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )
