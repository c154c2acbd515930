"""Byte encodings of the published key-value cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_to_bytes(x: Column) -> Column:
    """8-byte signed big-endian encoding of a bigint."""
    return F.unhex(F.lpad(F.hex(x.cast("bigint")), 16, "0"))


def utf8(value: Column) -> Column:
    """Bytes decoded as UTF-8 text; invalid UTF-8 gives null."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def count_from_bytes(value: Column) -> Column:
    """A stored count: ASCII digits are decimal text, else exactly 8 bytes
    are a signed big-endian integer, else null."""
    text = value.cast("string")
    digits = F.is_valid_utf8(text) & text.rlike(r"^[0-9]+\z")
    as_long = F.conv(F.hex(value), 16, -10).try_cast("bigint")
    return (F.when(digits, text.try_cast("bigint"))
            .when(F.octet_length(value) == 8, as_long))


_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def double_from_bytes(value: Column) -> Column:
    """UTF-8 decimal text read as a double, else null."""
    text = utf8(value)
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def double_to_bytes(x: Column) -> Column:
    """UTF-8 decimal text that reads back as exactly the same double."""
    return F.encode(x.cast("string"), "UTF-8")
