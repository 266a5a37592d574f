"""Read and write WARC files (ISO 28500), including corrupt ones.

The writer emits one gzip member per record, as in published crawls. The reader accepts that format
and uncompressed files. Every byte of a file ends up in exactly one row: a byte range that is not a
valid record gets its own row, and parsing resumes at the next record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from math import ceil
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    pmod,
    regexp_replace,
    substr,
    substring,
    when,
    xxhash64,
)

from millrace.llm.common.frames import releasing_shuffles
from millrace.llm.common.tasks import Columns, map_bounded_batches
from millrace.storage import Storage

WARC_RECORD_SCHEMA = (
    "file string, offset long, stored binary, sound boolean,"
    " record_id string, target_uri string, block binary"
)

_GZIP_START = b"\x1f\x8b\x08"
_PLAIN_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_FIELD = re.compile(rb"\r\n([\w-]+):[ \t]*([^\r\n]*)")
_URI_SAFE = "%/:=&?~#+!$,;'@()*[]"
_INFLATE_STEP = 2**14
_BATCH_BYTES = 2**22


class Record(NamedTuple):
    """A WARC record or corrupt byte range, with its raw bytes in `stored`.

    `sound` is True for a valid record. Fields that cannot be parsed are None.
    """

    offset: int
    stored: bytes
    sound: bool = False
    record_id: str | None = None
    target_uri: str | None = None
    block: bytes | None = None


def format_record(
    name: str, uri: str | None, block: bytes, captured_at: datetime
) -> bytes:
    """Serialize an HTML page as an uncompressed resource record.

    The record id is derived deterministically from the page's name, URI and content.
    """
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {uri} {digest}').urn}>",
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(uri or "about:blank", _URI_SAFE),
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{field}: {value}" for field, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(content: bytes, start: int) -> tuple[int, tuple] | None:
    """Parse the uncompressed record at `start`. Return (end offset, fields), or None on failure."""
    if not content.startswith(_PLAIN_START, start):
        return None
    header_end = content.find(_BLANK_LINE, start)
    fields = {
        name.lower(): value
        for name, value in _FIELD.findall(content, start, header_end)
    }
    if not re.fullmatch(
        rb"\d{1,18}", length := fields.get(b"content-length", b"").strip()
    ):
        return None
    end = header_end + len(_BLANK_LINE) + int(length)
    if not content.startswith(_BLANK_LINE, end):
        return None
    block = content[header_end + len(_BLANK_LINE) : end]
    digest_match = re.fullmatch(
        rb"sha1:(\w{32})", fields.get(b"warc-block-digest", b"")
    )
    is_valid = not digest_match or digest_match[1] == base64.b32encode(
        hashlib.sha1(block).digest()
    )
    raw_values = (
        fields.get(field) for field in (b"warc-record-id", b"warc-target-uri")
    )
    decoded = (
        None if value is None else value.decode(errors="replace")
        for value in raw_values
    )
    return end + len(_BLANK_LINE), (is_valid, *decoded, block)


def _parse_member(content: bytes, start: int) -> tuple[int, tuple] | None:
    """Like `_parse_record`, but for a gzip member and its empty padding member, if any."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    chunks = []
    offset = start
    try:
        while not decompressor.eof and offset < len(content):
            chunks.append(
                decompressor.decompress(content[offset : offset + _INFLATE_STEP])
            )
            offset = min(offset + _INFLATE_STEP, len(content))
    except zlib.error:
        return None
    if not (decompressor.eof and (parsed := _parse_record(b"".join(chunks), 0))):
        return None
    end = offset - len(decompressor.unused_data)
    padding = len(_EMPTY_MEMBER) if content.startswith(_EMPTY_MEMBER, end) else 0
    return end + padding, parsed[1]


def split_records(content: bytes) -> Iterator[Record]:
    """Yield a file's records and any unparseable byte ranges between them, in order."""
    is_plain = content.startswith(_PLAIN_START) or _GZIP_START not in content
    parse, marker = (
        (_parse_record, _PLAIN_START) if is_plain else (_parse_member, _GZIP_START)
    )
    offset = 0
    while offset < len(content):
        end, fields = parse(content, offset) or (content.find(marker, offset + 1), ())
        end = len(content) if end < 0 else end
        yield Record(offset, content[offset:end], *fields)
        offset = end


def _split_files(files: pa.RecordBatch) -> Iterator[Columns]:
    column_names = ["file", *Record._fields]
    rows = []
    batch_bytes = 0
    for file, content in zip(files["file"].to_pylist(), files["content"].to_pylist()):
        for record in split_records(content):
            rows.append((file, *record))
            if (
                batch_bytes := batch_bytes + len(record.block or record.stored)
            ) >= _BATCH_BYTES:
                yield dict(zip(column_names, zip(*rows)))
                rows, batch_bytes = [], 0
    if rows:
        yield dict(zip(column_names, zip(*rows)))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under `path` as `WARC_RECORD_SCHEMA` rows, with `file` relative to `path`.

    Spark's random part-file names are stripped from `file`, so directories written from the same
    pages compare equal. Each file is read by a single task and must be under 2 GB.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    root = Storage(spark).qualified(path)
    relative_path = substr("path", lit(len(root) + 2))
    file_name = regexp_replace(relative_path, r"^file=([^/]+)/part-[^/]+$", "$1")
    file_contents = files.select(file_name.alias("file"), "content")
    return map_bounded_batches(
        file_contents, "content", _split_files, WARC_RECORD_SCHEMA
    )


def write_members(members: DataFrame, path: str) -> None:
    """Write the `stored` gzip members to a new directory, one file per `file`, sorted by `offset`.

    Spark has no raw binary writer, but its text writer passes bytes through and appends a custom
    separator to each row. A member under 16 MiB ends in a zero byte, so that byte is stripped and
    restored as the separator. Members that end in another byte are first padded with an empty one.
    """
    padding = when(substring("stored", -1, 1) == b"\0", b"").otherwise(_EMPTY_MEMBER)
    padded = concat("stored", padding)
    line = padded.substr(lit(1), F.length(padded) - 1).cast("string")
    sorted_members = members.repartition("file").sortWithinPartitions("file", "offset")
    with releasing_shuffles(members.sparkSession):
        sorted_members.select("file", line).write.partitionBy("file").text(
            path, lineSep="\0"
        )


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    records_per_file: int = 20_000,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC record per page to a new directory. The output bytes are deterministic.

    Null HTML becomes an empty block, a null URL becomes `about:blank`, and invalid URL characters
    are percent-encoded. Rows are not deduplicated.
    """

    def compress_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        columns = (batch[name].to_pylist() for name in ("name", "uri", "block"))
        records = (format_record(*page, captured_at) for page in zip(*columns))
        compressed = [zlib.compress(record, 3, _GZIP_FORMAT) for record in records]
        yield {"file": batch["file"], "offset": batch["offset"], "stored": compressed}

    num_files = max(ceil(pages.count() / records_per_file), 1)
    row_hash = xxhash64(id_column, url_column, html_column)
    sharded = pages.select(
        format_string("%06d.warc.gz", pmod(row_hash, lit(num_files))).alias("file"),
        row_hash.alias("offset"),
        col(id_column).cast("string").alias("name"),
        col(url_column).alias("uri"),
        coalesce(html_column, lit("")).cast("binary").alias("block"),
    )
    members = map_bounded_batches(
        sharded, "block", compress_batch, "file string, offset long, stored binary"
    )
    write_members(members, path)
