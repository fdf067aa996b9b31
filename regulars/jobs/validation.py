"""Parse a batch of raw lines into typed transactions and quarantine the invalid lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars import schemas
from regulars.functions.parsing import (
    SEPARATOR,
    filter_valid,
    parse_transactions,
    filter_invalid,
)
from regulars.storage.store import Store, Table

CLEAN_LINES = Table("clean_lines", f"line_seq bigint, file_name string, {schemas.TXNS}")
REJECTED_LINES = Table("rejected_lines", f"{schemas.TXN_LINES}, reason string")


def validate_lines(store: Store, lines: DataFrame, separator: str = SEPARATOR) -> None:
    """Overwrite the clean and rejected tables, routing each line to exactly one of them."""
    parsed = parse_transactions(lines, F.col("raw_line"), separator)
    store.together(
        lambda: store.replace(REJECTED_LINES, filter_invalid(parsed)),
        lambda: store.replace(CLEAN_LINES, filter_valid(parsed)),
    )
