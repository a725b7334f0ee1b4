"""Tests for WARC archives: round trips, on-disk record format and index lookups."""

from __future__ import annotations

import base64
import gzip
import hashlib
from datetime import datetime, timezone
from pathlib import Path

import pytest

from storyhour.llm import capture_index, queries, warc
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_dataframe,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values

CAPTURED_AT = datetime(2024, 6, 1, 12, tzinfo=timezone.utc)
POPULAR_URL = "https://example.org/popular"
# The malformed URLs and the page that mimics a WARC record are synthetic test data.
PAGES = [
    *(
        (n, f"http://site{n % 7}.example.com/{n}", generate_text(n, 20))
        for n in range(200)
    ),
    *((n, POPULAR_URL, generate_text(1, 400)) for n in range(200, 300)),
    *(
        (300 + n, f"http://example.net/odd/{n}", text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (401, None, "é" * 500),
    (402, "", "é" * 500),
    (403, "no scheme\r\nWARC-Type: metadata\r\n\r\n😀", "y" * 999),
    (404, "http://example.net/" + "long" * 5000, "y" * 999),
    (
        405,
        "HTTP://WWW.Example.net:80/Odd/1#top",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    *[(406, "http://example.net/twice", "z" * 2000)] * 2,
    (None, "http://example.net/unnumbered", "z" * 2000),
    *[(None, None, "w" * 2000)] * 2,
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("web") / "an archive")
    pages_df = with_conflicting_columns(make_dataframe(spark, "pages", PAGES))
    warc.write_archive(
        pages_df, archive_dir, CAPTURED_AT, file_bytes=10_000, block_lines=8
    )
    return archive_dir


def make_urls_df(spark, *urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def read_warc_records(path):
    """Yield each record's headers and payload sequentially, without using the index."""
    with gzip.open(path) as file:
        while version := file.readline():
            assert version == b"WARC/1.1\r\n"
            headers = dict(
                line.decode().rstrip().split(": ", 1)
                for line in iter(file.readline, b"\r\n")
            )
            block = file.read(int(headers["Content-Length"]))
            assert file.read(4) == b"\r\n\r\n"
            yield headers, block.partition(b"\r\n\r\n")[2]


def test_round_trip_matches_sql(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, "pages", PAGES)
    expected = run_sql(data_dir, "pages", queries.ARCHIVED_PAGES_SQL)
    assert_same_rows(queries.archived_pages(spark, data_dir), expected)


def test_round_trip_preserves_urls_and_payloads(spark, archive):
    pages_df = make_dataframe(spark, "pages", PAGES)
    actual_df = warc.read_captures(pages_df, archive).selectExpr(
        "page_id", "url", "string(payload) html"
    )
    assert_same_rows(actual_df, pages_df.fillna({"html": ""}))


def test_warc_files_are_valid_without_index(archive):
    files = list(Path(archive).glob("*.warc.gz"))
    records = [record for path in files for record in read_warc_records(path)]
    assert len(files) > 6 and len(records) == len(PAGES)
    bodies_by_id = {
        h["WARC-Record-ID"]: body for h, body in records if h["WARC-Type"] == "response"
    }
    for headers, body in records:
        if headers["WARC-Type"] == "revisit":
            assert body == b""
            body = bodies_by_id[headers["WARC-Refers-To"]]
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert headers["WARC-Payload-Digest"] == f"sha1:{digest}"
        assert headers["WARC-Date"] == "2024-06-01T12:00:00Z"


def test_lookup_reads_only_matching_index_blocks(spark, archive):
    def find_blocks(url):
        keys_df = make_urls_df(spark, url, url).select(
            capture_index.url_key("url").alias("key")
        )
        return capture_index.locate_blocks(keys_df, f"file:{archive}/index").collect()

    assert (
        len(find_blocks("http://site3.example.com/10")) == 1
        and find_blocks("http://zz.zz/") == []
    )
    assert len({block.name for block in find_blocks(POPULAR_URL)}) > 1
    captures_df = warc.read_captures(
        make_urls_df(spark, "https://example.net/odd/1", "http://example.net/o"),
        archive,
    )
    assert values(captures_df, "page_id") == [301, 405]


def test_url_key_reverses_host(spark):
    urls_df = make_urls_df(
        spark,
        "https://me@Blog.Example.com:8080/A b?x=1#top",
        "http://www.example.com",
        None,
    )
    keys = values(urls_df.select(capture_index.url_key("url").alias("key")), "key")
    assert keys == [")/", "com,example)/", "com,example,blog:8080)/a%20b?x=1"]


def test_existing_archive_is_not_overwritten(spark, archive):
    with pytest.raises(FileExistsError):
        warc.write_archive(make_dataframe(spark, "pages", []), archive, CAPTURED_AT)
