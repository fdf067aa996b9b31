"""Transaction delivery reports per file, per broker log and per day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.columns import all_not_null
from regulars.functions.months import month_index
from regulars.functions.parsing import SEPARATOR, filter_valid, parse_transactions
from regulars.functions.times import seconds_between
from regulars.operators import skew
from regulars.operators.versions import txn_values
from regulars.schemas import MESSAGE_LOG, MESSAGE_POSITION


def file_report(lines: DataFrame) -> DataFrame:
    """Count each file's rejected lines, first occurrences of an id, resends and corrections."""
    valid_txns = filter_valid(parse_transactions(lines, F.col("raw_line"))).drop(
        "raw_line"
    )
    scans = {"before": skew.previous(txn_values())}
    # Detect hot keys from the first field of each raw line to avoid parsing the lines twice.
    ids = lines.select(F.substring_index("raw_line", SEPARATOR, 1).alias("id"))
    valid_counts = (
        skew.scan_groups(
            valid_txns, ["id"], ["line_seq"], scans, skew.find_hot_keys(ids, ["id"])
        )
        .groupBy("file_name")
        .agg(
            F.count("*").alias("valid_cnt"),
            F.count_if(F.isnull("before")).alias("first_cnt"),
            F.count_if(F.col("before") == txn_values()).alias("resent_cnt"),
            F.count_if(F.col("before") != txn_values()).alias("corrected_cnt"),
        )
    )
    line_counts = lines.groupBy("file_name").agg(F.count("*").alias("line_cnt"))
    rejected_cnt = (F.col("line_cnt") - F.col("valid_cnt")).alias("rejected_cnt")
    return (
        line_counts.join(valid_counts, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            "line_cnt",
            rejected_cnt,
            "first_cnt",
            "resent_cnt",
            "corrected_cnt",
        )
    )


def offset_audit(messages: DataFrame) -> DataFrame:
    """Report redeliveries, offset gaps and retried values for each broker log.

    To avoid sorting a whole log in one task, gaps are detected with an anti-join on unique keys
    that finds offsets with no successor. Every duplicate of a value counts as a retry.
    """
    offsets = messages.groupBy(*MESSAGE_POSITION).agg(
        F.count("*").alias("deliveries"),
        F.max(all_not_null("msg_value")).alias("has_value"),
    )
    successors = offsets.select(
        *MESSAGE_LOG,
        F.try_subtract("msg_offset", F.lit(1)).alias("msg_offset"),
        F.lit(True).alias("has_successor"),
    )
    expected_cnt = F.max("msg_offset") - F.min("msg_offset") + 1
    log_stats = (
        offsets.join(successors, list(MESSAGE_POSITION), "left")
        .groupBy(*MESSAGE_LOG)
        .agg(
            F.sum("deliveries").alias("delivery_cnt"),
            F.count("*").alias("message_cnt"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            (F.count_if(F.isnull("has_successor")) - 1).alias("gap_cnt"),
            (expected_cnt - F.count("*")).alias("missing_cnt"),
            F.count_if("has_value").alias("valued"),
        )
    )
    distinct_counts = messages.groupBy(*MESSAGE_LOG).agg(
        F.count_distinct("msg_value").alias("different")
    )
    return (
        log_stats.join(distinct_counts, list(MESSAGE_LOG))
        .withColumn("retry_cnt", F.col("valued") - F.col("different"))
        .drop("valued", "different")
    )


def lateness_profile(feed: DataFrame) -> DataFrame:
    """Report late-arriving row counts and exact delay quantiles for each arrival day."""
    tdate = F.col("tdate")
    received_at = F.col("received_at")
    delays = feed.withColumns(
        {
            "received_day": F.to_date(received_at),
            "delay": F.when(
                tdate <= received_at, seconds_between(tdate, received_at).cast("bigint")
            ),
        }
    )
    daily_counts = delays.groupBy("received_day").agg(
        F.count("*").alias("row_cnt"),
        F.count_if(tdate.isNull()).alias("undated_cnt"),
        F.count_if(tdate > received_at).alias("ahead_cnt"),
        F.count_if(F.to_date(tdate) < F.col("received_day")).alias("earlier_day_cnt"),
        F.count_if(month_index(tdate) < month_index(received_at)).alias(
            "earlier_month_cnt"
        ),
        F.count("delay").alias("delay_cnt"),
    )
    histogram = delays.groupBy("received_day", "delay").agg(
        F.count("delay").alias("rows")
    )
    scans = {"up_to": skew.running_sum(F.col("rows"))}
    cumulative = skew.scan_groups(histogram, ["received_day"], ["delay"], scans)

    def quantile(percent: int) -> Column:
        reaches_quantile = F.col("up_to") * 100 >= F.col("delay_cnt") * percent
        return F.min(F.when(reaches_quantile, F.col("delay")))

    # One row per calendar day is small enough to broadcast, regardless of feed size.
    return (
        cumulative.join(F.broadcast(daily_counts), "received_day")
        .groupBy(*daily_counts.columns)
        .agg(
            quantile(50).alias("median_delay_s"),
            quantile(99).alias("p99_delay_s"),
            F.max("delay").alias("max_delay_s"),
        )
        .drop("delay_cnt")
    )
