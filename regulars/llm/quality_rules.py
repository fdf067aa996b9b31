"""Quality filters: count-based heuristics and a likelihood ratio of trusted text to the raw corpus.

Both corpora are modelled as multinomials over hashed token unigrams and bigrams, as in Xie et al.,
"Data Selection for Language Models via Importance Resampling" (2023). Only built-in Spark functions
are used. Fitting shuffles one row per bucket per task, and scoring needs no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.llm.expressions import (
    covered_count,
    has_word,
    int_array_literal,
    let,
    split_lines,
    matches,
    merge_spans,
    drop_first,
    span,
    words,
)
from regulars.llm.rows import with_struct_fields

REPEAT_WINDOW = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Punctuation runs are separate tokens and case is preserved: both help identify low-quality text.
TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"

# Log ratios are stored as fixed-point integers so that their sums are exact.
_UNITS_PER_NAT = 10_000
_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log(trusted probability / raw probability), in units of 1/10,000 nat."""

    log_ratios: list[int]


def fit_likelihood_ratio(
    raw_df: DataFrame,
    trusted_df: DataFrame,
    bits: int = 14,
    prior_per_bucket: float = 4.0,
) -> LikelihoodRatio:
    """Fit log ratios from the ``text`` n-grams of both corpora, hashed into ``2 ** bits`` buckets.

    Trusted counts are smoothed with ``prior_per_bucket * num_buckets`` pseudocounts that follow the
    raw distribution. Log ratios therefore shrink towards 0 for a small trusted corpus, and are all
    0 for an empty one.
    """
    num_buckets = 1 << bits

    def explode_ngrams(docs: DataFrame, is_trusted: bool) -> DataFrame:
        # Explode tokens into rows so that hashing and counting use Spark's code generation.
        tokens = F.col("tokens")
        buckets = F.array(
            *_ngram_buckets(F.col("token"), F.col("following"), num_buckets)
        )
        return (
            docs.select(matches(F.col("text"), TOKEN_PATTERN).alias("tokens"))
            .select(
                F.inline(F.arrays_zip(tokens, drop_first(tokens, 1))).alias(
                    "token", "following"
                )
            )
            .select(
                F.explode(buckets).alias("bucket"), F.lit(is_trusted).alias("trusted")
            )
        )

    counts_df = (
        explode_ngrams(raw_df, False)
        .union(explode_ngrams(trusted_df, True))
        .groupBy("bucket")
        .agg(
            F.count_if(~F.col("trusted")).alias("raw"),
            F.count_if("trusted").alias("trusted"),
        )
    )
    global_window = Window.partitionBy()
    raw_prob = (F.col("raw") + 1) / (F.sum("raw").over(global_window) + num_buckets)
    prior = prior_per_bucket * num_buckets
    trusted_prob = (F.col("trusted") + prior * raw_prob) / (
        F.sum("trusted").over(global_window) + prior
    )
    log_ratio = F.round(F.log(trusted_prob / raw_prob) * _UNITS_PER_NAT).cast("long")
    ratios_by_bucket = dict(counts_df.select("bucket", log_ratio).collect())
    return LikelihoodRatio(
        [ratios_by_bucket.get(bucket, 0) for bucket in range(num_buckets)]
    )


def apply_quality_rules(
    docs: DataFrame,
    model: LikelihoodRatio,
    min_log_ratio: float = -0.1,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add the ``text_statistics`` columns, plus ``log_ratio``, ``base_failed`` and ``kept``.

    ``log_ratio`` is in nats per n-gram, or 0 for a text with no n-grams. A text fails the base
    rules if it has too few words (including null and empty texts) or too many repeated words.
    Otherwise it is kept if its log ratio is at least ``min_log_ratio``. The default threshold is
    negative because a corpus as clean as the trusted text scores on either side of 0. Rows are
    evaluated independently.
    """
    stats_df = with_struct_fields(docs, text_statistics(F.col("text")))
    scored_df = with_struct_fields(
        stats_df, F.struct(_log_ratio(F.col("text"), model).alias("log_ratio"))
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    passes_rules = ~base_failed & (F.col("log_ratio") >= min_log_ratio)
    return scored_df.withColumns({"base_failed": base_failed, "kept": passes_rules})


def text_statistics(text: Column) -> Column:
    """Return a struct of text statistics, all 0 for a null text.

    ``n_words``: number of words.
    ``word_chars``: number of code points in words.
    ``n_symbols``: number of characters matching ``SYMBOL_PATTERN``.
    ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    ``n_repeat_words``: number of words covered by 5-grams that occur more than once in the text.
    """

    def build_stats(word_array: Column) -> Column:
        nonblank_lines = F.filter(split_lines(text), has_word)
        stats = {
            "n_words": F.size(word_array),
            "word_chars": F.length(F.concat_ws("", word_array)),
            "n_symbols": F.size(matches(text, SYMBOL_PATTERN)),
            "n_dup_lines": let(
                nonblank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _repeated_word_count(word_array),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    return let(words(text), build_stats)


def _ngram_buckets(token: Column, next_token: Column, num_buckets: int) -> list[Column]:
    """Return a token's unigram and bigram buckets. ``next_token`` is null for the last token."""
    return [
        h.bitwiseAND(num_buckets - 1)
        for h in (F.hash(token), F.xxhash64(token, next_token))
    ]


def _log_ratio(text: Column, model: LikelihoodRatio) -> Column:
    log_ratios = int_array_literal(model.log_ratios)

    def score_token(token: Column, next_token: Column) -> Column:
        unigram, bigram = _ngram_buckets(token, next_token, len(model.log_ratios))
        return log_ratios[unigram] + log_ratios[bigram]

    def compute_mean(tokens: Column) -> Column:
        scores = F.zip_with(tokens, drop_first(tokens, 1), score_token)
        total = F.aggregate(scores, F.lit(0).cast("long"), lambda acc, x: acc + x)
        return total / F.greatest(F.size(tokens), F.lit(1)) / (2 * _UNITS_PER_NAT)

    return let(matches(text, TOKEN_PATTERN), compute_mean)


def _window_hashes(word_array: Column) -> Column:
    """Hash the window starting at each word, truncating windows at the end of the text."""

    def extend_hashes(hashes: Column, offset: int) -> Column:
        return let(
            hashes,
            lambda h: F.zip_with(
                h, drop_first(h, offset), lambda a, b: F.xxhash64(a, b)
            ),
        )

    hashes, width = word_array, 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        hashes, width = extend_hashes(hashes, step), width + step
    return hashes


def _repeated_word_count(word_array: Column) -> Column:
    """Count the words covered by repeated windows.

    Most texts have no duplicate hashes and short-circuit to 0. Otherwise, windows that share a hash
    are compared exactly to rule out collisions.
    """

    def get_hash_bits(entry: Column) -> Column:
        return entry.bitwiseAND(~_POSITION_MASK)

    def extract_window(entry: Column) -> Column:
        start = entry.bitwiseAND(_POSITION_MASK).cast("int")
        window = F.concat_ws(" ", F.slice(word_array, start + 1, REPEAT_WINDOW))
        return F.struct(window.alias("words"), start.alias("start"))

    def count_repeated(hashes: Column) -> Column:
        candidates = _filter_duplicate_entries(
            F.transform(hashes, lambda h, i: get_hash_bits(h) + i), get_hash_bits
        )
        duplicates = _filter_duplicate_entries(
            F.transform(candidates, extract_window), lambda entry: entry["words"]
        )
        spans = F.transform(
            F.sort_array(duplicates["start"]), lambda i: span(i, i + REPEAT_WINDOW)
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(covered_count(merge_spans(spans)))

    return let(_window_hashes(word_array), count_repeated)


def _filter_duplicate_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Keep entries whose key occurs more than once. ``key_fn`` must return the leading sort key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_key = key_fn(F.get(sorted_entries, i - 1))
            next_key = key_fn(F.get(sorted_entries, i + 1))
            return (key_fn(entry) == prev_key) | (key_fn(entry) == next_key)

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), keep_duplicates)
