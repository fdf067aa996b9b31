"""Read and decode broker messages whose value is one delimited transaction line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.parsing import parse_transactions, utf8_text
from regulars.functions.times import as_utc

# Without a rate limit, the first batch would consume the topics' entire backlog.
KAFKA_DEFAULTS = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "1000000"}


def stream_kafka(
    spark: SparkSession, servers: str, topics: Sequence[str], **options: str
) -> DataFrame:
    """Stream messages from Kafka topics. Requires ``spark-sql-kafka`` on the classpath.

    ``options`` are passed to Spark's Kafka source and override ``KAFKA_DEFAULTS``.
    """
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .options(**KAFKA_DEFAULTS | options)
        .load()
    )
    return from_kafka_records(records)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        as_utc(F.col("timestamp")).alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add ``key_text``, the transaction columns and ``reason``, which is null for valid rows."""
    with_key_text = messages.withColumn("key_text", utf8_text(F.col("msg_key")))
    return parse_transactions(with_key_text, F.col("msg_value"))
