"""Pack documents into training sequences with hierarchical best-fit bin packing.

Each task tokenizes its documents and packs them using best-fit decreasing. Nearly full bins are
final, and their tokens are never shuffled. Underfull bins are treated as items and repacked in
progressively larger groups, as in a tree reduction, using only their sizes.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.taskcontext import TaskContext

from millrace.llm.common.frames import materialize
from millrace.llm.common.tasks import Columns, map_groups, map_partitions
from millrace.llm.common.texts import slice_by_bytes
from millrace.llm.tokenizing import ID_BYTES, Encoder, pack_token_ids

_TOKENIZE_BATCH_BYTES = 2**22
_PIECE_SCHEMA = (
    "doc_id long, piece int, length long, ids binary, bin long, offset long, fill long"
)
_BIN_ASSIGNMENT_SCHEMA = "bin long, sequence_id long, shift long, fill long"

# (document ID, piece index, packed token IDs)
_Piece = tuple[int | None, int, bytes]


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Sequences hold at most `capacity` tokens, and `end_id` is appended to each document. A bin is
    final once its fill ratio reaches `full_share`. Each round merges `fan_in` groups from the
    previous round. To bound memory, each best-fit pass is limited to roughly `items_at_once` items
    and `tokens_at_once` tokens.
    """

    capacity: int
    end_id: int
    full_share: float = 0.995
    fan_in: int = 16
    items_at_once: int = 200_000
    tokens_at_once: int = 2**22

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.fan_in < 2 or not 0 < self.full_share <= 1:
            raise ValueError("need capacity >= 1, fan_in >= 2 and 0 < full_share <= 1")

    @property
    def full_tokens(self) -> int:
        return ceil(self.capacity * self.full_share)


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin with enough free space.

    Returns each item's bin ID (the index of the first item placed in that bin), its offset within
    the bin, and the bin's total fill.
    """
    bin_ids, offsets = np.empty((2, len(sizes)), np.int64)
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = item_idx, capacity
        if (best_idx := bisect_left(free_spaces, size)) < len(free_spaces):
            free_space = free_spaces[best_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_spaces[best_idx]
        bin_ids[item_idx], offsets[item_idx] = bin_id, capacity - free_space
        if free_space - size not in bins_by_free_space:
            insort(free_spaces, free_space - size)
        bins_by_free_space.setdefault(free_space - size, []).append(bin_id)
    return bin_ids, offsets, np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids]


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, config: PackingConfig
) -> Iterator[_Piece]:
    end_token = pack_token_ids([config.end_id])
    piece_bytes = config.capacity * ID_BYTES
    for batch in batches:
        for batch_slice in slice_by_bytes(batch["text"], _TOKENIZE_BATCH_BYTES):
            docs = batch[batch_slice]
            for doc_id, token_ids in zip(
                docs["doc_id"].to_pylist(), encoder.encode(docs["text"])
            ):
                token_ids += end_token
                for piece_idx, start in enumerate(
                    range(0, len(token_ids), piece_bytes)
                ):
                    yield doc_id, piece_idx, token_ids[start : start + piece_bytes]


def _batch_pieces(
    pieces: Iterator[_Piece], config: PackingConfig
) -> Iterator[list[_Piece]]:
    batch, num_tokens = [], 0
    for piece in pieces:
        batch.append(piece)
        num_tokens += len(piece[-1]) // ID_BYTES
        if num_tokens >= config.tokens_at_once or len(batch) >= config.items_at_once:
            yield batch
            batch, num_tokens = [], 0
    if batch:
        yield batch


def _pack_partition(
    pieces: Iterator[_Piece], config: PackingConfig
) -> Iterator[Columns]:
    # A bin ID combines the partition ID with the partition-local index of the bin's first piece.
    base_bin_id = TaskContext.get().partitionId() << 36
    for batch in _batch_pieces(pieces, config):
        doc_ids, piece_indices, token_ids = zip(*batch)
        lengths = np.fromiter(map(len, token_ids), np.int64) // ID_BYTES
        bin_ids, offsets, fills = best_fit_decreasing(lengths, config.capacity)
        placement = {"bin": base_bin_id + bin_ids, "offset": offsets, "fill": fills}
        yield {
            "doc_id": doc_ids,
            "piece": piece_indices,
            "length": lengths,
            "ids": token_ids,
        } | placement
        base_bin_id += len(batch)


def _merge_group(assignments: pa.RecordBatch, capacity: int) -> Columns:
    """Repack underfull sequences as items. `assignments` has one row per original bin."""
    sequence_ids, first_rows, item_indices = np.unique(
        assignments["sequence_id"].to_numpy(), return_index=True, return_inverse=True
    )
    bin_ids, offsets, fills = best_fit_decreasing(
        assignments["fill"].to_numpy()[first_rows], capacity
    )
    return {
        "bin": assignments["bin"].to_numpy(),
        "sequence_id": sequence_ids[bin_ids][item_indices],
        "shift": assignments["shift"].to_numpy() + offsets[item_indices],
        "fill": fills[item_indices],
    }


def _merge_underfull(
    bins_df: DataFrame, num_groups: int, config: PackingConfig
) -> DataFrame:
    """Map each underfull `bin` to its final `sequence_id` and its offset (`shift`) within it.

    Merging stops when using fewer groups would make a group too large for one task. Any remaining
    bins have already failed to fit with many others, so they are left as they are.
    """
    pending_df = bins_df.selectExpr("bin", "bin AS sequence_id", "0L AS shift", "fill")
    merge_fn = partial(_merge_group, capacity=config.capacity)
    finalized_dfs = []
    while num_pending := pending_df.count():
        next_num_groups = max(
            ceil(num_groups / config.fan_in), ceil(num_pending / config.items_at_once)
        )
        if finalized_dfs and next_num_groups >= num_groups:
            break
        num_groups = next_num_groups
        group_id = pmod(
            xxhash64("sequence_id", lit(len(finalized_dfs))), lit(num_groups)
        )
        merged_df = map_groups(
            pending_df.withColumn("group", group_id),
            ["group"],
            merge_fn,
            _BIN_ASSIGNMENT_SCHEMA,
        )
        merged_df = materialize(merged_df, "merged-bins")
        finalized_dfs.append(merged_df.filter(col("fill") >= config.full_tokens))
        pending_df = merged_df.filter(col("fill") < config.full_tokens)
    return reduce(DataFrame.union, finalized_dfs, pending_df).drop("fill")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    config: PackingConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its sequence assignment.

    The columns are `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`,
    `ids` (little-endian uint32), `sequence_id` and `offset` (contiguous from 0). Only documents
    longer than a sequence are split, into full-length pieces and a remainder. `tokenizer_file` is
    read on the driver and broadcast to the executors.

    A null or empty text produces one piece containing only the end token. Every row is packed:
    duplicates are not removed, and null IDs are preserved. Which pieces share a sequence depends
    on the input partitioning.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _pack_partition(
            _tokenize_and_split(batches, Encoder(tokenizer_broadcast.value), config),
            config,
        )

    texts_df = docs.select(col(id_column).cast("long"), text_column).toDF(
        "doc_id", "text"
    )
    pieces_df = materialize(
        map_partitions(texts_df, tokenize_and_pack, _PIECE_SCHEMA), "pieces"
    )

    is_final = col("fill") >= config.full_tokens
    underfull_df = pieces_df.filter(~is_final)
    assignments_df = _merge_underfull(
        underfull_df.filter("offset = 0"), len(pieces_df.inputFiles()), config
    )
    repacked_df = underfull_df.join(assignments_df, "bin").withColumn(
        "offset", col("offset") + col("shift")
    )
    finalized_df = pieces_df.filter(is_final).withColumn("sequence_id", col("bin"))
    start = (col("piece").cast("long") * config.capacity).alias("start")
    columns = ["doc_id", "piece", start, "length", "ids", "sequence_id", "offset"]
    return finalized_df.select(*columns).union(repacked_df.select(*columns))


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids` and its pieces' `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
