"""Strict parsing and formatting of message fields.

A plain cast is too lenient for a wire format: it accepts `NaN`, `1.5f`, hexadecimal numbers and padded ids.
These parsers return null for invalid fields and never raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    timestamp_micros,
    transform,
    when,
)

from plumeline.functions.numbers import finite_or_null, is_finite

# Possessive quantifiers keep matching linear on long runs of digits.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_ID_LIST_ENTRY_PATTERN = r"(?:\A|,) *+([0-9]++) *+(?=,|\z)"

_YEAR_2100_S = 4_102_444_800


def split_lines(text: Column | str) -> Column:
    """Split text into lines, keeping blank ones. The trailing newline is optional."""
    return split(regexp_replace(text, r"\r?\n\z", ""), r"\r?\n")


def split_fields(line: Column | str, separator: str) -> Column:
    """Strip the line terminator and split the line into fields, keeping empty ones."""
    return split(rtrim(line, lit("\r\n")), separator)


def to_integer(field: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))


def to_number(field: Column) -> Column:
    """Parse a finite ASCII decimal with an optional sign, exponent and surrounding spaces."""
    return when(field.rlike(_NUMBER_PATTERN), finite_or_null(field.try_cast("double")))


def to_timestamp(field: Column, ticks_per_second: int = 1) -> Column:
    """Parse integer ticks since the epoch as a timestamp, accepting only the years 1970 to 2099."""
    ticks = field.try_cast("bigint")
    is_valid = field.rlike(_INTEGER_PATTERN) & ticks.between(
        0, _YEAR_2100_S * ticks_per_second - 1
    )
    return timestamp_micros(when(is_valid, ticks) * (1_000_000 // ticks_per_second))


def to_flag(field: Column) -> Column:
    """Parse a flag that must be exactly `0` or `1`."""
    return when(field == "0", 0).when(field == "1", 1)


def parse_id_list(text: Column | str) -> Column:
    """Parse distinct unsigned ids from a comma-separated list, skipping invalid entries. Null gives an empty array."""
    entries = regexp_extract_all(
        coalesce(text, lit("")), lit(_ID_LIST_ENTRY_PATTERN), 1
    )
    return array_distinct(
        array_compact(transform(entries, lambda entry: entry.try_cast("bigint")))
    )


def format_decimal(value: Column) -> Column:
    """Format `value` as the shortest round-trip decimal without an exponent, or as an empty string if not finite."""
    text = value.cast("string")
    fixed_point = regexp_replace(format_string("%.340f", value), r"(?<=[0-9])0+\z", "")
    formatted = when(text.contains("E"), fixed_point).otherwise(text)
    return when(is_finite(value), formatted).otherwise("")
