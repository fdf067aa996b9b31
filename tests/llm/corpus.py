"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' output and internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "_key",
    "_found",
    "_result",
    "row",
    "rows",
    "Score",
    "size",
    "copies",
    "copy",
    "start",
    "n_words",
    "n_removed",
    "fingerprint",
    "token_ids",
    "label",
    "kept",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, alphabet: str = "etaoinshr") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and long texts, unusual whitespace and duplicates."""
    passage = generate_text(1, 60)
    return [
        (1, None, None, None),
        (2, "", "en", ""),
        (3, " \t\r\n\x0b\x0c ", "en", "web"),
        (4, "one", "en", "web"),
        (5, "Two WORDS", None, "web"),
        (6, "12 + 34 = 46 ###", "en", "Web"),
        (7, "no break here ÄÖ 語 😀 \x00 \x1c\x85 end", "de", "é"),
        (8, f"{passage}\n{generate_text(2, 30)}", "en", "web"),
        (8, f"{passage}\n{generate_text(2, 30)}", "en", "web"),
        (9, f"{generate_text(3, 25)}\t\t{passage}\r\n", "en", None),
        (10, generate_text(4, 40_000), "en", "books"),
        (11, "x" * 100_000, "en", "books"),
        (12, "again " * 5_000, "en", "books"),
        (-13, "line\n" * 3_000, "en", "😀"),
        (None, f"{generate_text(5, 30)} {passage}", "en", "web"),
    ]
