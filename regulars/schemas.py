"""Input schemas. Timestamps are timezone-naive UTC; ids are compared byte for byte."""

from pyspark.sql import DataFrame

from regulars.functions.times import as_utc

PAIR = ("buid", "piid")
TXN_VALUES = ("amt", "tdate", "buid", "piid")
TXN_COLUMNS = ("id", *TXN_VALUES)
MESSAGE_LOG = ("topic", "msg_partition")
MESSAGE_POSITION = (*MESSAGE_LOG, "msg_offset")

TXNS = "id string, amt int, tdate timestamp_ntz, buid string, piid string"
FEED = f"seq bigint, received_at timestamp_ntz, {TXNS}"
TXN_LINES = "line_seq bigint, file_name string, raw_line string"
MESSAGES = (
    "topic string, msg_partition bigint, msg_offset bigint, msg_time timestamp_ntz, "
    "msg_key binary, msg_value binary"
)
FEED_WRITES = (
    "seq bigint, batch_id bigint, started_at timestamp_ntz, stored_at timestamp_ntz"
)
LOOKBACK_LINES = "file_name string, raw_line string"
SAVED_RATIOS = "buid string, month_label string, ratio_text string"
REQUESTS = "request_id bigint, requested_at timestamp_ntz, kind string, buid string, piid string"


def validate_transaction_schema(df: DataFrame) -> DataFrame:
    """Select the five transaction columns, raising if any is missing or has the wrong type.

    Column names are case-insensitive, and a timezone-aware ``tdate`` is converted to UTC.
    """
    df = df.toDF(*(name.lower() for name in df.columns))
    if ("tdate", "timestamp") in df.dtypes:
        df = df.withColumn("tdate", as_utc(df["tdate"]))
    actual_columns = {f"{name} {dtype}" for name, dtype in df.dtypes}
    missing = [column for column in TXNS.split(", ") if column not in actual_columns]
    if missing:
        raise ValueError(
            f"not a transaction table: {df.schema.simpleString()} lacks {missing}"
        )
    return df.select(*TXN_COLUMNS)
