"""Removing runs of lines that occurred before, anywhere in the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm.expressions import (
    covered_count,
    has_word,
    let,
    split_lines,
    merge_spans,
    remove_spans,
    span,
    window_starts,
)
from regulars.llm.rows import document_key, join_findings


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every line in a window of consecutive lines that also starts earlier in the corpus.

    Lines end at a line feed and compare exactly. Windows overlap, and are judged on the input. They
    pass over blank lines, which go only if they lie inside a removed window. Every row stays, with
    what is left as its ``text``, and with ``n_lines``, ``n_removed`` and ``removed_spans`` (line
    numbers from 0, end excluded). A null text stays null, and repeated rows all get the same
    result.

    Only the first place of each window is sent back to its document, which removes its other
    windows. That is a minimum, taken before the shuffle too, so a common window is no hot key.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    text = F.col("text")
    hashed = let(
        F.filter(split_lines(text), has_word),
        lambda worded: _hash_windows(worded, window),
    )
    first_places = (
        docs.select(document_key().alias("key"), "text")
        .select("key", F.inline(hashed))
        .groupBy("high", "low")
        .agg(F.min(F.struct("key", "start")).alias("first"))
        .groupBy("first.key")
        .agg(F.collect_list("first.start").alias("found"))
    )
    return join_findings(
        docs,
        first_places,
        lambda firsts: let(
            split_lines(text),
            lambda own: _remove_duplicate_windows(own, firsts, window),
        ),
    )


def _hash_windows(worded: Column, window: int) -> Column:
    """128 bits for each window: among hundreds of billions, 64 would make false repeats."""

    def hashed(start: Column) -> Column:
        content = F.slice(worded, start + 1, window)
        high = F.xxhash64(content)
        low = F.xxhash64(F.lit(1), content)
        return F.struct(high.alias("high"), low.alias("low"), start.alias("start"))

    return F.transform(window_starts(worded, window), hashed)


def _remove_duplicate_windows(
    all_lines: Column, first_starts: Column, window: int
) -> Column:
    def later_spans(numbers: Column) -> Column:
        later = F.array_except(window_starts(numbers, window), first_starts)
        return F.transform(
            later, lambda at: span(numbers[at], numbers[at + window - 1] + 1)
        )

    def result(removed: Column) -> Column:
        kept = F.array_join(remove_spans(all_lines, removed), "\n")
        return F.struct(
            F.when(F.size(removed) > 0, kept).otherwise(F.col("text")).alias("text"),
            F.size(all_lines).cast("long").alias("n_lines"),
            covered_count(removed).alias("n_removed"),
            removed.alias("removed_spans"),
        )

    worded = F.array_compact(
        F.transform(all_lines, lambda line, at: F.when(has_word(line), at))
    )
    return let(merge_spans(let(worded, later_spans)), result)
