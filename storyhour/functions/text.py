"""Whitespace trimming, and normalized keys for matching manually entered book titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, md5, rlike, upper

# Whitespace in code point order: tabs, line breaks, separators and the Unicode spaces.
# The no-break spaces U+00A0, U+2007 and U+202F are treated as content and excluded.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2008\u2009\u200a"
    "\u2028\u2029\u205f\u3000"
)


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` removes only plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or all whitespace, or null if it is null."""
    return ~rlike(text, lit(f"[^{WHITE_SPACE}]"))


def normal_title(title: Column | str) -> Column:
    """Trim and lowercase a title, preserving inner spaces, accents and Unicode form."""
    return lower(trimmed(title))


def book_key(title: Column | str) -> Column:
    """Return the uppercase hex MD5 digest of the normalized title.

    The key depends only on the title, so any load can compute it without a lookup.
    """
    return upper(md5(normal_title(title)))
