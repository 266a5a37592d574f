"""Tests for sequence packing, including a round trip from documents to sequences and back."""

import os
import random
from collections import Counter
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from millrace.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from millrace.llm.tokenizing import Encoder, pack_token_ids
from tests.llm import support
from tests.llm.support import make_documents, prose


def vocabulary(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(1)
    parts = [*" \n\t\x0b\x1c\x85\xa0\u0301.,'ΣİßÉÿµª字😀7"]
    parts += ["'s", "It", "word", "<|endoftext|>", "  "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(2000)]
    encoder = Encoder(Path(vocabulary(name)).read_text(encoding="utf-8"))
    expected = Tokenizer.from_file(vocabulary(name)).encode_batch(
        texts, add_special_tokens=False
    )
    assert encoder.goes_by_word == name.startswith("word")
    assert encoder.encode(pa.array(texts)) == [pack_token_ids(e.ids) for e in expected]


def test_best_fit_assigns_item_to_fullest_bin_with_capacity():
    bin_ids, offsets, bin_totals = best_fit_decreasing(np.array([1, 7, 5, 4]), 10)
    assert list(zip(bin_ids, offsets, bin_totals)) == [
        (2, 9, 10),
        (1, 0, 7),
        (2, 0, 10),
        (2, 5, 10),
    ]


def test_packing_is_lossless_with_near_optimal_sequence_count(spark):
    rng = random.Random(2)
    rows = [(n, prose(rng, int(rng.expovariate(0.05)))) for n in range(400)]
    rows += [
        (500, None),
        (501, ""),
        (None, "no id"),
        (502, prose(rng, 20_000)),
        rows[0],
    ]
    rows += [(503, "a " * 255), (504, "a " * 256)]
    # A small token budget leaves many underfilled bins, forcing several rounds of tree merging.
    config = PackingConfig(256, end_id=1, fan_in=2, tokens_at_once=100)
    docs = support.with_clashing_columns(make_documents(spark, rows, partitions=8))
    pieces = pack_documents(docs, vocabulary(), config)
    sequences = dict(assemble_sequences(pieces).select("sequence_id", "ids").collect())

    actual = Counter()
    expected = Counter()
    tokenizer = Tokenizer.from_file(vocabulary())
    for row in pieces.collect():
        ids = sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        actual[row.doc_id, row.piece, row.start, bytes(ids)] += 1
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 256)):
            expected[
                doc_id, piece, start, pack_token_ids(ids[start : start + 256])
            ] += 1
    assert actual == expected
    lengths = [len(ids) // 4 for ids in sequences.values()]
    assert sum(lengths) == sum(len(piece[-1]) // 4 for piece in expected.elements())
    assert max(lengths) == 256 and len(lengths) <= 1.15 * ceil(sum(lengths) / 256)


def test_tree_merge_stops_early_when_no_bins_can_be_combined(spark):
    docs = make_documents(spark, [(n, "a b c d e") for n in range(40)])
    pieces = pack_documents(
        docs, vocabulary(), PackingConfig(10, end_id=1, items_at_once=5)
    ).collect()
    assert len({row.sequence_id for row in pieces}) == len(pieces) == 40


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            make_documents(spark, []), vocabulary(), PackingConfig(8, 1)
        ).collect()
        == []
    )
