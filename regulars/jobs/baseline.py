"""Baseline files of known customers, one ``buid|piid`` per line, used to bootstrap a new system."""

import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.months import Month
from regulars.functions.parsing import SEPARATOR, split_fields
from regulars.operators.customer_sets import distinct_pairs
from regulars.operators.periods import in_lookback
from regulars.schemas import PAIR
from regulars.session import staged
from regulars.sources.text_files import writable_lines
from regulars.storage.files import Location

# Empty marker file, ignored by Spark, that lets later runs recognize an export directory.
_MARKER_FILE = "_BASELINE"


def quarantine_path(export_dir: str) -> str:
    """Return the Parquet path for pairs that couldn't be exported to ``export_dir``."""
    return f"{export_dir.rstrip('/')}.set-aside"


def export_baseline(
    txns: DataFrame, export_dir: str, month: Month, separator: str = SEPARATOR
) -> None:
    """Export the lookback set of ``month`` to ``export_dir`` as plain text files.

    Files are staged in a sibling directory and then moved into place, so readers never see a mix
    of two exports. The previous export is kept as ``<export_dir>.before-<time>``, and a directory
    with other content is rejected. Pairs that wouldn't round-trip go to ``quarantine_path``.
    """
    spark, line = txns.sparkSession, F.col("raw_line")
    targets = [
        Location(spark, path) for path in (export_dir, quarantine_path(export_dir))
    ]
    for target in targets:
        if target.names() and not (target / _MARKER_FILE).exists():
            raise FileExistsError(
                f"{target} holds something other than an earlier export"
            )

    is_exportable = (
        (split_fields(line, separator) == F.array(*PAIR))
        & ~F.array_contains(F.array(*PAIR), "")
        & ~line.rlike("[\r\n]")
    )
    export_id = (
        f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    )
    staging_dirs = [
        Location(spark, f"{target}.draft-{export_id}") for target in targets
    ]
    pairs = distinct_pairs(in_lookback(txns, month))
    with staged(
        pairs.withColumn("raw_line", F.concat_ws(separator, *PAIR))
    ) as staged_pairs:
        writable_lines(staged_pairs.filter(is_exportable)).write.text(
            str(staging_dirs[0])
        )
        staged_pairs.filter(~is_exportable).select(*PAIR).write.parquet(
            str(staging_dirs[1])
        )
    for staging_dir, target in zip(staging_dirs, targets):
        (staging_dir / _MARKER_FILE).publish("")
        if target.exists():
            target.move_to(Location(spark, f"{target}.before-{export_id}"))
        staging_dir.move_to(target)
