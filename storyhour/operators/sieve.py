"""Pre-filter the rows that a join or aggregation can affect, so that the rest skip the shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from storyhour.session import cached

# Maximum number of 64-bit words (one per row) in a Bloom filter, so it can always be broadcast.
SIEVE_WORDS = 2**19


class KeyBloomFilter:
    """A Bloom filter that matches every row whose key is in a given set, including null keys.

    False positives are possible and match all rows of the key, so an exact step must follow.
    Adding keys sends more rows through that step but does not change the result.
    """

    def __init__(self, keys_df: DataFrame, hashes: DataFrame) -> None:
        key_casts = ", ".join(
            f"try_cast({_quote_identifier(key)} AS {dtype})"
            for key, dtype in keys_df.dtypes
        )
        self._hash = f"xxhash64({key_casts})"
        word_index, bitmask = _place("hash")
        by_word = hashes.groupBy(expr(f"{word_index} AS _word"))
        self._words = by_word.agg(expr(f"bit_or({bitmask}) AS _bits"))

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> KeyBloomFilter:
        """Build a filter from all keys in ``df``."""
        return cls(df.select(*keys), df.select(xxhash64(*keys).alias("hash")))

    @classmethod
    def of_repeats(cls, df: DataFrame, keys: Sequence[str]) -> KeyBloomFilter:
        """Build a filter from the duplicate keys in ``df``."""
        return cls.of_groups(df, keys, "count(*) > 1")

    @classmethod
    def of_groups(
        cls, df: DataFrame, keys: Sequence[str], having: str
    ) -> KeyBloomFilter:
        """Build a filter from the keys whose rows satisfy an aggregate condition.

        Only hashes are shuffled, so the condition must still hold if a hash collision merges groups.
        """
        groups = df.groupBy(xxhash64(*keys).alias("hash")).agg(
            expr(having).alias("wanted")
        )
        return cls(df.select(*keys), groups.filter("wanted"))

    @contextmanager
    def built_once(self) -> Iterator[KeyBloomFilter]:
        """Build and cache the filter for a ``with`` block, to avoid recomputing it on each use."""
        with cached(self._words):
            yield self

    def mark(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether each row matches the filter."""
        word_index, bitmask = _place(self._hash)
        joined = df.join(broadcast(self._words), expr(f"{word_index} = _word"), "left")
        is_match = f"({bitmask} & ~coalesce(_bits, 0L)) = 0 AS {name}"
        return joined.selectExpr("* EXCEPT (_word, _bits)", is_match)

    def caught(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return self.mark(df, "_caught").filter("_caught").drop("_caught")

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the set."""
        return self.mark(df, "_caught").filter("NOT _caught").drop("_caught")


def _place(key_hash: str) -> tuple[str, str]:
    """Return SQL expressions for a hash's word index and its three-bit mask within that word."""
    bits = [
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    ]
    return f"pmod({key_hash}, {SIEVE_WORDS})", f"({' | '.join(bits)})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
