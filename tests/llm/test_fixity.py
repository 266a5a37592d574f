"""Tests for WARC round trips and fixity audits of deliberately corrupted replicas."""

import gzip
import random
from collections import Counter
from datetime import UTC, datetime

import pytest

from millrace.llm.fixity import (
    audit_replicas,
    build_merkle_trees,
    find_mismatches_by_level,
)
from millrace.llm.warc import format_record, read_warc, split_records, write_warc
from tests.llm import support

CAPTURED_AT = datetime(2025, 3, 7, tzinfo=UTC)
SCHEMA = "page_id long, url string, html string"


def record(page_id, block=None):
    block = block or f"page {page_id:03}".encode()
    return format_record(
        str(page_id), f"http://example.com/{page_id:03}", block, CAPTURED_AT
    )


@pytest.mark.parametrize("compress", [gzip.compress, bytes])
def test_single_byte_corruption_affects_only_one_record(compress):
    stored_records = [compress(record(page_id)) for page_id in range(3)]
    content = b"".join(stored_records)
    for offset in range(len(content)):
        corrupted = (
            content[:offset] + bytes([content[offset] ^ 0x21]) + content[offset + 1 :]
        )
        parsed_records = list(split_records(corrupted))
        assert b"".join(item.stored for item in parsed_records) == corrupted
        assert (
            sum(item.sound and item.stored in stored_records for item in parsed_records)
            == 2
        )


def test_warc_round_trip_preserves_pages_and_gives_deterministic_merkle_roots(
    spark, tmp_path
):
    rng = random.Random(1)
    pages = [(n, f"http://example.com/{n}", support.prose(rng, 50)) for n in range(30)]
    pages += [pages[0], (None, None, None)]
    pages += [(40, "http://example.com/a\r\nb", "é\0\r\n\r\nWARC/1.1")]
    pages += [(41, "http://example.com/long", "long " * 3_500_000)]
    for name, rows in (("one", pages), ("two", pages[::-1])):
        pages_df = support.with_clashing_columns(support.table(spark, rows, SCHEMA))
        write_warc(pages_df, f"{tmp_path}/{name} %", CAPTURED_AT, records_per_file=10)
    replicas = {
        name: read_warc(spark, f"{tmp_path}/{name} %") for name in ("one", "two")
    }

    normalized_uris = {None: "about:blank", pages[-2][1]: "http://example.com/a%0D%0Ab"}
    expected = [
        (normalized_uris.get(url, url), (html or "").encode(), True)
        for _, url, html in pages
    ]
    result = replicas["one"].select("target_uri", "block", "sound", "file").collect()
    assert Counter(row[:3] for row in result) == Counter(expected)
    assert {row.file for row in result} == {f"00000{n}.warc.gz" for n in range(4)}
    decompressed = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("one*/*/part-*")
    ]
    assert sum(
        content.count(b"\r\nWARC-Type: resource") for content in decompressed
    ) == len(pages)
    trees = build_merkle_trees(replicas)
    assert (
        len(set(trees.roots().values())) == 1 and audit_replicas(trees).collect() == []
    )


def test_audit_locates_corrupt_records_and_identifies_replicas(spark, tmp_path):
    record_size = len(record(0))
    files = {f"{n}.warc": [record(100 * n + k) for k in range(40)] for n in range(6)}
    files["tiny.warc"] = [record(900)]
    replicas = {
        name: {file: list(records) for file, records in files.items()} for name in "abc"
    }
    replicas["a"]["0.warc"][7] = record(7).replace(b"page", b"rage")
    replicas["b"]["1.warc"][30] = record(130, b"forged!!")
    replicas["c"]["2.warc"][39] = record(239)[:-9]
    replicas["a"]["tiny.warc"] = [record(900, b"or this?")]
    del replicas["b"]["tiny.warc"]
    for name, replica_files in replicas.items():
        (tmp_path / name).mkdir()
        for file, records in replica_files.items():
            (tmp_path / name / file).write_bytes(b"".join(records))

    replica_dfs = {name: read_warc(spark, f"{tmp_path}/{name}") for name in replicas}
    trees = build_merkle_trees(replica_dfs, range_bytes=(4096, 1024))
    findings = sorted(audit_replicas(trees).collect())
    expected = {
        ("0.warc", 7 * record_size): ("corrupt", "intact", "intact"),
        ("1.warc", 30 * record_size): ("intact", "corrupt", "intact"),
        ("2.warc", 39 * record_size): ("intact", "intact", "corrupt"),
        ("tiny.warc", 0): ("disputed", "missing", "disputed"),
    }
    assert [row[:4] for row in findings] == [
        (*location, *replica_status)
        for location, statuses in expected.items()
        for replica_status in zip("abc", statuses)
    ]
    assert findings[8].target_uri == "http://example.com/239"
    assert [level.count() for level in find_mismatches_by_level(trees)] == [
        1,
        4,
        4,
        4,
        4,
        4,
    ]


def test_empty_replicas_have_no_merkle_roots_or_findings(spark, tmp_path):
    write_warc(support.table(spark, [], SCHEMA), f"{tmp_path}/none", CAPTURED_AT)
    trees = build_merkle_trees(
        dict.fromkeys("ab", read_warc(spark, f"{tmp_path}/none"))
    )
    assert (
        trees.roots() == {"a": None, "b": None}
        and audit_replicas(trees).collect() == []
    )
