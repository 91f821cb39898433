"""Compact binary encoding of string columns to reduce shuffle and sort size.

IDs make up most of a row's bytes, and Spark's shuffle codec does not compress hex digits. Lowercase UUIDs and MD5 keys
are therefore packed into 16 bytes, while other strings keep their raw bytes. A leading tag byte marks the format, so
packing is one-to-one: packed columns can replace the originals in joins, grouping and equality checks. Nulls stay null.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PLAIN, _DIGEST, _UUID = "X'00'", "X'01'", "X'02'"
# Start position and length of each UUID group, in the string and in the packed bytes respectively.
_DIGIT_GROUPS = {1: 8, 10: 4, 15: 4, 20: 4, 25: 12}
_BYTE_GROUPS = {2: 4, 6: 2, 8: 2, 10: 2, 12: 6}


def get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]


def pack_strings(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Encode `columns` (default: all string columns) as binary under the same names, ignoring missing columns."""
    return _convert_columns(
        df, get_string_columns(df) if columns is None else columns, _pack
    )


def unpack_strings(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Decode the packed `columns` back to strings, ignoring missing columns."""
    return _convert_columns(df, columns, _unpack)


def apply_on_packed(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` with strings packed. It may shuffle or group rows, but must not sort by or parse the strings."""
    return unpack_strings(transform(pack_strings(df)), get_string_columns(df))


def _convert_columns(
    df: DataFrame, columns: Collection[str], convert: Callable[[str], Column]
) -> DataFrame:
    quoted_names = {
        name: "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name in columns
    }
    return (
        df.withColumns({name: convert(column) for name, column in quoted_names.items()})
        if quoted_names
        else df
    )


def _pack(text: str) -> Column:
    # `unhex` returns null for non-hex input and validates it several times faster than a regex would.
    digits = ", ".join(
        f"substr(binary({text}), {start}, {length})"
        for start, length in _DIGIT_GROUPS.items()
    )
    dashes = ", ".join(
        f"substr(binary({text}), {start - 1}, 1)" for start in list(_DIGIT_GROUPS)[1:]
    )
    return F.expr(f"""coalesce(
            CASE WHEN octet_length({text}) = 32 AND lower({text}) = {text} THEN concat({_DIGEST}, unhex({text}))
                 WHEN octet_length({text}) = 36 AND string(concat({dashes})) = '----' AND lower({text}) = {text}
                 THEN concat({_UUID}, unhex(string(concat({digits})))) END,
            concat({_PLAIN}, binary({text})))""")


def _unpack(data: str) -> Column:
    groups = ", ".join(
        f"hex(substr({data}, {start}, {length}))"
        for start, length in _BYTE_GROUPS.items()
    )
    return F.expr(
        f"""CASE substr({data}, 1, 1) WHEN {_UUID} THEN lower(concat_ws('-', {groups}))
                 WHEN {_DIGEST} THEN lower(hex(substr({data}, 2)))
                 ELSE string(substr({data}, 2)) END"""
    )
