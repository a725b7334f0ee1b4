"""Read and write WARC 1.1 archives, with revisit records and an index for lookups by URL.

Each task writes its partition's pages, one gzip member per record, and returns the record
locations. The capture index is built from those locations and is used to read records by byte
range. Every task attempt writes new files and only indexed files belong to the archive, so losing
an executor only requires retrying its tasks.
"""

from __future__ import annotations

import base64
import gzip
import string
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, sha1, struct, to_json

from storyhour.llm import files
from storyhour.llm.batches import Record, map_records
from storyhour.llm.capture_index import search_index, url_key, write_index
from storyhour.operators.relational import join_lookup
from storyhour.session import get_shuffle_partitions
from storyhour.sources import paths
from storyhour.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LOCATION_TYPE = "struct<file string, offset bigint, length bigint>"
_PAGE_SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint"
_CAPTURE_SCHEMA = f"{_PAGE_SCHEMA}, digest string, record_at {_LOCATION_TYPE}"
_HEADER_TERMINATOR = b"\r\n\r\n"
# Records in the same span of this many bytes in a file are read sequentially by one task.
_READ_SPAN_BYTES = 1 << 20


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    block_lines: int = 3000,
) -> None:
    """Archive and index each row's ``page_id``, ``url`` and ``html`` in a new, shared directory.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest id is stored as a response and
    the others as revisits of it. Null ids sort lowest. Every row gets a record, even duplicate rows.
    """
    spark = pages.sparkSession
    archive_dir = paths.qualify_path(spark, archive_dir)
    if paths.exists(spark, f"{archive_dir}/index"):
        raise FileExistsError(f"{archive_dir} already holds an archive")
    warc_date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write_files(rows: Iterator[Record]) -> Iterator[Record]:
        page = next(rows, None)
        while page:
            filename = files.generate_unique_filename(".warc.gz")
            with files.create(archive_dir, filename) as file:
                while page and (offset := file.tell()) < file_bytes:
                    length = file.write(
                        gzip.compress(_record(page, warc_date), 6, mtime=0)
                    )
                    yield page | {"record_at": (filename, offset, length)}
                    page = next(rows, None)

    records = _with_revisits(pages, min_revisit_bytes)
    captures = map_records(
        records, f"{_CAPTURE_SCHEMA}, is_revisited boolean", write_files
    )
    write_index(
        _build_index_entries(materialize(captures, "captures")),
        f"{archive_dir}/index",
        block_lines,
    )


def read_captures(urls: DataFrame, archive_dir: str) -> DataFrame:
    """Return one row per capture whose index key matches an input ``url``, with its full ``payload``.

    The other columns are ``page_id``, ``url``, ``record_type`` and ``refers_to`` (the original page
    id of a revisit). A null URL matches pages archived without one. Unknown URLs return no rows.
    """
    spark = urls.sparkSession
    archive_dir = paths.qualify_path(spark, archive_dir)

    def read_payloads(rows: Iterator[Record]) -> Iterator[Record]:
        for filename, file_rows in groupby(rows, itemgetter("file")):
            with files.open_random_access(archive_dir, filename) as file:
                for byte_range, range_rows in groupby(
                    file_rows, itemgetter("length", "offset")
                ):
                    payload = _extract_payload(
                        gzip.decompress(file.read_at(*byte_range))
                    )
                    yield from (
                        capture | {"payload": payload} for capture in range_rows
                    )

    entries = search_index(
        urls.select(url_key("url").alias("key")), f"{archive_dir}/index"
    )
    captures = entries.select(
        from_json("value", f"{_PAGE_SCHEMA}, payload_at {_LOCATION_TYPE}").alias(
            "found"
        )
    )
    flattened = (
        captures.select("found.*").select("*", "payload_at.*").drop("payload_at")
    )
    # Partition revisits by their own ids to avoid skew, since many may share one payload.
    partition_key = expr(
        f"if(refers_to IS NULL, offset DIV {_READ_SPAN_BYTES}, page_id)"
    )
    partitioned = flattened.repartition(
        get_shuffle_partitions(spark), "file", partition_key
    )
    sorted_captures = partitioned.sortWithinPartitions("file", "offset")
    return map_records(
        sorted_captures, f"{_PAGE_SCHEMA}, payload binary", read_payloads
    )


def _with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each page with its payload, record type and, for duplicates, the ``original`` page."""
    hashed = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).withColumn("digest", sha1("payload"))
    originals = (
        hashed.filter(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(expr("max(struct(page_id, url)) AS original"), expr("count(*) AS copies"))
        .filter("copies > 1 AND original.page_id IS NOT NULL")
        .drop("copies")
    )
    # Materialize the lookup so Spark knows its size and can avoid shuffling the pages if it is small.
    return join_lookup(
        hashed, materialize(originals, "originals"), ["digest"]
    ).selectExpr(
        "*",
        "nullif(original.page_id, page_id) AS refers_to",
        "if(refers_to IS NULL, 'response', 'revisit') AS record_type",
        "original.page_id = page_id AS is_revisited",
    )


def _build_index_entries(captures: DataFrame) -> DataFrame:
    """Build one index entry per capture. Revisit entries include the original payload's location."""
    originals = (
        captures.filter("is_revisited")
        .groupBy("digest")
        .agg(F.min("record_at").alias("at"))
    )
    payload_location = expr("if(refers_to IS NULL, record_at, at)")
    resolved = join_lookup(captures, originals, ["digest"]).withColumn(
        "payload_at", payload_location
    )
    return resolved.drop("at", "is_revisited").select(
        url_key("url").alias("key"), to_json(struct("*")).alias("value")
    )


def _record(page: Record, warc_date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record with only the HTTP headers."""
    block = _serialize_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(page["payload"]),
        },
    )
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _make_record_id(page, page["digest"], warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
    }
    if page["refers_to"] is None:
        block += page["payload"]
    else:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                page["original"], page["digest"], warc_date
            ),
            "WARC-Refers-To-Target-URI": _escape_target_uri(page["original"]["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", headers) + block + _HEADER_TERMINATOR


def _extract_payload(record: bytes) -> bytes:
    """Return the payload that follows the WARC and HTTP headers of a response record."""
    if not record.startswith(b"WARC/1.") or not record.endswith(_HEADER_TERMINATOR):
        raise ValueError("the index points at something other than a WARC record")
    return record.removesuffix(_HEADER_TERMINATOR).split(_HEADER_TERMINATOR, 2)[2]


def _serialize_headers(start_line: str, headers: Record) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def _make_record_id(page: Record, digest: str, warc_date: str) -> str:
    """Build a deterministic id, so a revisit can reference a response written by another task."""
    name = f"{page['page_id']} {_escape_target_uri(page['url'])} {digest} {warc_date}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header. The index stores the original URL."""
    return quote(url or "about:blank", safe=string.punctuation)
