"""Compact binary id encodings for shuffles, as the shuffle codec cannot compress hex UUIDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_MD5_PATTERN = r"\A[0-9A-F]{32}\z"
# Matches the longest prefix of a string that is also a valid UUID prefix.
_UUID_PREFIX_PATTERN = (
    r"\A(?:[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{0,12}"
    r"|[0-9a-f]{8}-(?:[0-9a-f]{4}-){0,2}[0-9a-f]{0,4}|[0-9a-f]{0,8})"
)
_MIN_UUID = "00000000-0000-0000-0000-000000000000"
_MAX_UUID = "ffffffff-ffff-ffff-ffff-ffffffffffff"


def pack_id(col_name: str) -> Column:
    """Losslessly encode a string column as binary, preserving equality but not sort order.

    A lowercase UUID takes 16 bytes. Other strings keep their bytes, padded to avoid a length of 16.
    """
    return _pack_hex(col_name, _UUID_PATTERN)


def pack_book_key(col_name: str) -> Column:
    """Encode a column of uppercase MD5 digests as binary, using the same scheme as ``pack_id``."""
    return _pack_hex(col_name, _MD5_PATTERN)


def _pack_hex(col_name: str, pattern: str) -> Column:
    return expr(f"""
        CASE WHEN {col_name} RLIKE r'{pattern}' THEN unhex(replace({col_name}, '-', ''))
             WHEN octet_length({col_name}) < 16 THEN binary({col_name})
             ELSE concat(binary({col_name}), x'00')
        END""")


def unpack_id(col_name: str) -> Column:
    """Decode a column of ``pack_id`` values back to the original strings."""
    return expr(f"""
        CASE WHEN length({col_name}) < 16 THEN string({col_name})
             WHEN length({col_name}) > 16 THEN string(substring({col_name}, 1, length({col_name}) - 1))
             ELSE {_format_uuid_sql(col_name)}
        END""")


def encode_sortable_ids(df: DataFrame) -> DataFrame:
    """Encode string ``_id`` columns as order-preserving binary. A UUID takes 17 bytes."""
    return df.withColumns(
        {
            col_name: _encode_sortable_id(col_name)
            for col_name in get_id_columns(df, "string")
        }
    )


def decode_sortable_ids(df: DataFrame) -> DataFrame:
    """Restore the string ``_id`` columns encoded by ``encode_sortable_ids``."""
    return df.withColumns(
        {
            col_name: _decode_sortable_id(col_name)
            for col_name in get_id_columns(df, "binary")
        }
    )


def get_id_columns(df: DataFrame, dtype: str) -> list[str]:
    """Return the names of the columns that end in ``_id`` and have the given data type."""
    return [
        col_name
        for col_name, col_type in df.dtypes
        if col_name.endswith("_id") and col_type == dtype
    ]


def _encode_sortable_id(col_name: str) -> Column:
    """Append 1 to a UUID. Prefix other strings with an adjacent UUID and 0 if below it, else 2."""
    prefix = f"regexp_extract({col_name}, r'{_UUID_PREFIX_PATTERN}', 0)"
    lower_bound, upper_bound = (
        f"overlay('{bound}' PLACING {prefix} FROM 1)"
        for bound in (_MIN_UUID, _MAX_UUID)
    )
    # For a non-UUID between these bounds, the character after the prefix sorts between 9 and a.
    digit_upper_bound = f"overlay('{_MAX_UUID}' PLACING {prefix} || '9' FROM 1)"
    sort_prefix = f"""
        CASE WHEN {col_name} < {lower_bound} THEN {lower_bound} || '00'
             WHEN {col_name} > {upper_bound} THEN {upper_bound} || '02'
             ELSE {digit_upper_bound} || '02'
        END"""
    return expr(f"""
        CASE WHEN {col_name} RLIKE r'{_UUID_PATTERN}' THEN unhex(replace({col_name} || '01', '-', ''))
             ELSE concat(unhex(replace({sort_prefix}, '-', '')), binary({col_name}))
        END""")


def _decode_sortable_id(col_name: str) -> Column:
    uuid_sql = _format_uuid_sql(f"substring({col_name}, 1, 16)")
    return expr(
        f"if(substring({col_name}, 17, 1) = x'01', {uuid_sql}, string(substring({col_name}, 18)))"
    )


def _format_uuid_sql(uuid_bytes_sql: str) -> str:
    uuid_sql = f"lower(hex({uuid_bytes_sql}))"
    for position in (9, 14, 19, 24):
        uuid_sql = f"overlay({uuid_sql} PLACING '-' FROM {position} FOR 0)"
    return uuid_sql
