"""Named queries on the impact of late-arriving and corrected transactions."""

from pyspark.sql import DataFrame, SparkSession

from regulars.functions.months import Month
from regulars.jobs import recounting
from regulars.operators import audits, restatement, versions
from regulars.operators.ratios import with_ym
from regulars.plans.defaults import CURRENT_MONTH, new_store
from regulars.sources.parquet import read_table


def _read_txns_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "txns"), read_table(spark, data_dir, "txn_feed")


def transaction_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the transaction versions that upserts would overwrite.

    There is one row per feed id and version, with its validity interval. Resends are ignored.
    """
    return versions.version_history(*_read_txns_and_feed(spark, data_dir))


def affected_business_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business-months whose ratio may be affected by the feed.

    Adding, removing or moving a purchase affects its own month (``is_direct``) and the following
    twelve. Correcting only the amount has no effect.
    """
    return with_ym(restatement.affected_months(*_read_txns_and_feed(spark, data_dir)))


def restate_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate a stored ratio history from the feed and return the changed business-months.

    Each row has the old and new counts. A business-month with no remaining customers is deleted
    from the history and has a null ``new_rcr``.
    """
    store, (txns, feed) = new_store(spark), _read_txns_and_feed(spark, data_dir)
    recounting.recount_all(store, txns)
    return recounting.restate(store, txns, feed)


def frozen_vs_restated_ratio(
    spark: SparkSession, data_dir: str, first: Month = CURRENT_MONTH, months: int = 4
) -> DataFrame:
    """Compare month-end ratio snapshots with the ratios restated from the full feed.

    The difference is the error introduced by treating closed months as immutable.
    """
    txns, feed = _read_txns_and_feed(spark, data_dir)
    return with_ym(
        restatement.frozen_and_restated_ratios(txns, feed, first, first + (months - 1))
    )


def set_drift_audit(
    spark: SparkSession, data_dir: str, first: Month = CURRENT_MONTH
) -> DataFrame:
    """Report drift in append-only daily customer sets caused by corrections and late data.

    Returns one row per month and ``stale`` or ``missing`` pair, to assess whether daily sets are
    accurate enough.
    """
    return with_ym(audits.audit_set_drift(*_read_txns_and_feed(spark, data_dir), first))
