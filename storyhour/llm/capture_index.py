"""A two-level index of web captures by URL.

Spark sorts the entries by reversed-host key into *shards*. Each shard is a file of independently
compressed *blocks* of lines, with a sparse *block index* that stores each block's first key, last
key and byte range. A lookup binary-searches the block index and reads only the candidate blocks, so
its cost scales with the number of requested keys rather than the size of the index.
"""

from __future__ import annotations

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sha1,
    split,
    substring,
    when,
)

from storyhour.llm import files
from storyhour.llm.batches import Record, map_records
from storyhour.session import get_shuffle_partitions

# Together, these limits keep the broadcast shard manifest under about 50 MB.
MAX_SHARDS = 20_000
MAX_KEY_LENGTH = 300

_SHARD_SCHEMA = "name string, first string, last string"
_BLOCK_LOCATION_SCHEMA = "key string, name string, offset bigint, length bigint"
_SCHEME_USER_AND_WWW = r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
_URL_PARTS_PATTERN = rf"^{_SCHEME_USER_AND_WWW}([^/?#:]*)(:[^/?#]*)?/?([^#]*)"


def url_key(url: Column | str) -> Column:
    """Build a SURT-style key that sorts URLs by site, such as ``com,example,blog)/post?id=1``.

    Case, scheme, user info, a leading "www", default ports and the fragment are ignored. A null URL
    is treated as empty. Over-long keys are truncated and suffixed with a hash of the full key.
    """
    normalized = regexp_replace(lower(coalesce(url, lit(""))), r"[\x00-\x20]", "%20")
    host, port, path = (
        regexp_extract(normalized, _URL_PARTS_PATTERN, i) for i in (1, 2, 3)
    )
    key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, "^:(80|443)$", ""),
        lit(")/"),
        path,
    )
    hashed_key = concat(substring(key, 1, MAX_KEY_LENGTH - 40), sha1(key))
    return when(F.length(key) <= MAX_KEY_LENGTH, key).otherwise(hashed_key)


def write_index(entries: DataFrame, index_dir: str, lines_per_block: int) -> None:
    """Write an index of ``key`` (from ``url_key``) and single-line ``value`` to a new directory.

    Partitioning by value as well as key spreads a hot URL over multiple shards. Only shards in the
    committed manifest belong to the index, so orphaned files from failed tasks are ignored.
    """

    def write_shard(rows: Iterator[Record]) -> Iterator[Record]:
        block = list(islice(rows, lines_per_block))
        if not block:
            return
        name = files.generate_unique_filename(".cdx.gz")
        block_index = []
        with files.create(index_dir, name) as shard:
            while block:
                lines = "\n".join(f"{row['key']} {row['value']}" for row in block)
                entry = {
                    "first": block[0]["key"],
                    "last": block[-1]["key"],
                    "offset": shard.tell(),
                }
                block_index.append(
                    entry | {"length": shard.write(gzip.compress(lines.encode(), 6))}
                )
                block = list(islice(rows, lines_per_block))
        with files.create(index_dir, f"{name}.idx") as index_file:
            index_file.write(json.dumps(block_index).encode())
        yield {
            "name": name,
            "first": block_index[0]["first"],
            "last": block_index[-1]["last"],
        }

    num_shards = min(get_shuffle_partitions(entries.sparkSession), MAX_SHARDS)
    sort_cols = ("key", "value")
    sorted_df = entries.repartitionByRange(num_shards, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    map_records(sorted_df, _SHARD_SCHEMA, write_shard).write.parquet(
        f"{index_dir}/shards"
    )


def search_index(keys: DataFrame, index_dir: str) -> DataFrame:
    """Return the ``key`` and ``value`` of every entry that matches ``keys``, once per entry."""

    def read_blocks(locations: Iterator[Record]) -> Iterator[Record]:
        for (name, offset, length), rows in groupby(
            locations, itemgetter("name", "offset", "length")
        ):
            with files.open_random_access(index_dir, name) as shard:
                lines = (
                    gzip.decompress(shard.read_at(length, offset)).decode().split("\n")
                )
            for key in map(itemgetter("key"), rows):
                # Keys have no characters at or below space (0x20), and "!" is the next code point.
                for line in lines[
                    bisect_left(lines, f"{key} ") : bisect_left(lines, f"{key}!")
                ]:
                    yield {"key": key, "value": line[len(key) + 1 :]}

    num_partitions = get_shuffle_partitions(keys.sparkSession)
    locations_df = locate_blocks(keys, index_dir).repartition(
        num_partitions, "name", "offset"
    )
    sorted_df = locations_df.sortWithinPartitions("name", "offset")
    return map_records(sorted_df, "key string, value string", read_blocks)


def locate_blocks(keys: DataFrame, index_dir: str) -> DataFrame:
    """Return the shard and byte range of every candidate block for each distinct ``key``."""
    spark = keys.sparkSession
    manifest = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{index_dir}/shards")
        .toArrow()
        .to_pylist()
    )
    shards = spark.sparkContext.broadcast(
        sorted(manifest, key=itemgetter("first", "last"))
    )

    def locate_keys(rows: Iterator[Record]) -> Iterator[Record]:
        @lru_cache(maxsize=1)
        def load_block_index(name: str) -> list[Record]:
            with files.open_random_access(index_dir, f"{name}.idx") as index_file:
                return json.loads(index_file.read())

        for key in map(itemgetter("key"), rows):
            for shard in _find_containing_ranges(shards.value, key):
                for block in _find_containing_ranges(
                    load_block_index(shard["name"]), key
                ):
                    yield block | {"key": key, "name": shard["name"]}

    # Sort by key so that each task loads the block indexes of only a few adjacent shards.
    return map_records(
        keys.select("key").distinct().orderBy("key"),
        _BLOCK_LOCATION_SCHEMA,
        locate_keys,
    )


def _find_containing_ranges(ranges: Sequence[Record], key: str) -> Sequence[Record]:
    """Binary-search sorted, consecutive key ranges for those that contain ``key``."""
    start = bisect_left(ranges, key, key=itemgetter("last"))
    return ranges[start : bisect_right(ranges, key, key=itemgetter("first"))]
