"""Column expressions for text and arrays that run in time linear in the input length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression. Null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def words(text: Column) -> Column:
    """Split text into words. Splitting on one literal character is twice as fast as regex matching."""
    normalized = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(normalized, " "), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def split_lines(text: Column) -> Column:
    """Split text on line feeds. Null text gives an empty array."""
    return F.coalesce(F.split(text, "\n"), F.array())


def has_word(text: Column) -> Column:
    return text.rlike(WORD_PATTERN)


def drop_first(items: Column, n: int) -> Column:
    """Drop the first ``n`` items of an array."""
    return F.slice(items, n + 1, F.size(items))


def window_starts(items: Column, width: int) -> Column:
    """Return the zero-based start index of each sliding window of ``width`` items."""
    last_start = F.size(items) - width
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def merge(spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return F.coalesce(left["end"] < right["start"], F.lit(True))

        first_spans = F.filter(
            spans, lambda current, i: has_gap(F.get(spans, i - 1), current)
        )
        last_spans = F.filter(
            spans, lambda current, i: has_gap(current, F.get(spans, i + 1))
        )
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: span(first["start"], last["end"]),
        )

    return let(spans, merge)


def covered_count(merged_spans: Column) -> Column:
    """Count the positions covered by the merged spans."""
    return F.aggregate(
        merged_spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def remove_spans(items: Column, merged_spans: Column) -> Column:
    """Remove the items covered by the merged spans."""

    def keep_uncovered(items: Column) -> Column:
        starts = F.array_prepend(merged_spans["end"], 0)
        ends = F.array_append(merged_spans["start"], F.size(items))
        return F.flatten(
            F.zip_with(starts, ends, lambda a, b: F.slice(items, a + 1, b - a))
        )

    return let(items, keep_uncovered)


def int_array_literal(values: list[int]) -> Column:
    """Build a constant array. One literal is far faster to plan than an expression per element."""
    return F.from_json(F.lit(str(values)), "array<bigint>")
