"""Strict parsers for delimited lines, binary messages and ratio strings.

Lines are split on every separator, without quote handling or trimming, because ids may contain
spaces and quotes. Malformed input never raises: it becomes null, with a rejection reason.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.months import month_from_text

SEPARATOR = "|"

# Accepted formats for amounts, transaction timestamps, month labels and ratios.
AMOUNT_PATTERN = r"\A[+-]?[0-9]+\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
LABEL_PATTERN = r"\A[0-9]{4}-([1-9]|1[0-2])\z"
RATIO_PATTERN = r"\A([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def split_fields(line: Column, separator: str = SEPARATOR) -> Column:
    """Split a line into fields, keeping trailing empty ones. Return null for invalid UTF-8.

    The separator is a literal string, not a regex.
    """
    if not separator:
        raise ValueError("the separator must not be empty")
    return F.split(utf8_text(line), re.escape(separator), -1)


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(data.cast("string"))


def parse_amount(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("int"))


def parse_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_month_label(text: Column) -> Column:
    """Parse a label such as ``2021-9`` into a month index."""
    return F.when(text.rlike(LABEL_PATTERN), month_from_text(text))


def parse_ratio(text: Column) -> Column:
    """Parse an unsigned decimal number from 0 to 1, such as ``0.25`` or ``7.5E-4``."""
    value = text.try_cast("double")
    return F.when(text.rlike(RATIO_PATTERN) & (value <= 1), value)


def _malformed_reason(fields: Column, expected_count: int) -> Column:
    return (
        F.when(fields.isNull(), "unreadable")
        .when(F.size(fields) != expected_count, "field_count")
        .when(F.array_contains(fields, ""), "empty_field")
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator so that each is evaluated once.

    Spark would otherwise inline their expressions into a downstream filter, once per reference,
    and split each line about twenty times.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(fields)))


def parse_transactions(
    lines: DataFrame, line: Column, separator: str = SEPARATOR
) -> DataFrame:
    """Add the five transaction columns and ``reason``, which is null for a valid line.

    A line with five fields keeps every field that parses, even if another one is malformed.
    """
    fields = F.col("fields")

    def get_field(position: int) -> Column:
        text = F.get(fields, position)
        return F.when((F.size(fields) == 5) & (text != ""), text)

    parsed = _with_columns_evaluated_once(
        _with_columns_evaluated_once(lines, fields=split_fields(line, separator)),
        id=get_field(0),
        amt=parse_amount(get_field(1)),
        tdate=parse_time(get_field(2)),
        buid=get_field(3),
        piid=get_field(4),
    )
    reason = (
        _malformed_reason(fields, 5)
        .when(F.isnull("amt"), "bad_amt")
        .when(F.isnull("tdate"), "bad_tdate")
    )
    return parsed.withColumn("reason", reason).drop("fields")


def parse_pairs(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Add ``buid``, ``piid`` and ``reason`` (null if valid) to two-field ``raw_line`` rows."""
    fields = F.col("fields")
    columns = {
        "buid": F.get(fields, 0),
        "piid": F.get(fields, 1),
        "reason": _malformed_reason(fields, 2),
    }
    with_fields = _with_columns_evaluated_once(
        lines, fields=split_fields(F.col("raw_line"), separator)
    )
    return with_fields.withColumns(columns).drop("fields")


def filter_valid(parsed: DataFrame) -> DataFrame:
    """Return the valid rows of a parser's output."""
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def filter_invalid(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows of a parser's output, each with its ``reason``."""
    return parsed.filter(F.col("reason").isNotNull())
