"""Tests for line parsing, message decoding and schema validation. Malformed inputs are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from regulars import schemas
from regulars.functions.parsing import filter_valid, parse_pairs, parse_transactions
from regulars.operators.history import parse_saved
from regulars.sources.messages import decode, from_kafka_records
from tests.rows import create_df, values

REJECT_REASON_BY_LINE = {
    "t|+007|2020-02-29 23:59:59|b|p": None,
    't|-2147483648|1582-10-10 00:00:00| b |"p': None,
    "": "field_count",
    "t|1|2021-09-01 00:00:00|b|p|": "field_count",
    "t|x|never|b|": "empty_field",
    "id|amt|tdate|buid|piid": "bad_amt",
    "t|2147483648|2021-09-01 00:00:00|b|p": "bad_amt",
    "t|1\n|2021-09-01 00:00:00|b|p": "bad_amt",
    "t|1|2021-02-29 00:00:00|b|p": "bad_tdate",
    "t|1|2021-09-01 24:00:00|b|p": "bad_tdate",
    "t|1|2021-09-01|b|p": "bad_tdate",
}

pytestmark = pytest.mark.usefixtures("spark")


def create_raw_lines_df(*lines):
    return create_df("raw_line string", *((line,) for line in lines))


@pytest.mark.parametrize("ansi", [True, False])
def test_each_line_gets_first_matching_reject_reason(configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    parsed = parse_transactions(
        create_raw_lines_df(*REJECT_REASON_BY_LINE), F.col("raw_line")
    )
    assert dict(values(parsed, "raw_line", "reason")) == REJECT_REASON_BY_LINE
    assert values(filter_valid(parsed), *schemas.TXN_VALUES) == [
        (-(2**31), datetime(1582, 10, 10), " b ", '"p'),
        (7, datetime(2020, 2, 29, 23, 59, 59), "b", "p"),
    ]


@pytest.mark.parametrize("separator", ["|", ".", "\t", "\\", "::"])
def test_separator_is_matched_literally(separator):
    parsed = parse_pairs(create_raw_lines_df(f"b1{separator}p1"), separator)
    assert values(parsed, "buid", "piid", "reason") == [("b1", "p1", None)]


def test_saved_ratios_require_unpadded_month_label_and_valid_ratio():
    saved = create_df(
        schemas.SAVED_RATIOS,
        ("a", "2021-9", "7.5E-4"),
        ("b", "2021-09", "0.5"),
        ("c", "2021-13", "0.5"),
        ("d", "2021-9", "NaN"),
        ("e", "2021-9", "0.5d"),
    )
    assert values(parse_saved(saved), "buid", "rcr", "reason") == [
        ("a", 0.00075, None),
        ("b", 0.5, "bad_label"),
        ("c", 0.5, "bad_label"),
        ("d", None, "bad_ratio"),
        ("e", None, "bad_ratio"),
    ]


def test_kafka_records_are_decoded_with_utc_timestamps(configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    records = create_df(
        "topic string, partition int, offset bigint, key binary, value binary",
        ("cards", 0, 1, b"b1", b"t1|oops|2021-09-01 00:00:00|b1|p1"),
        ("cards", 0, 2, b"\xff", b"t2|5|2021-09-01 00:00:00|b1|\xff"),
    ).withColumn("timestamp", F.timestamp_micros(F.lit(1_632_182_400_000_001)))
    expected_time = datetime(2021, 9, 21, 0, 0, 0, 1)
    assert values(
        decode(from_kafka_records(records)), "msg_time", "key_text", "id", "reason"
    ) == [
        (expected_time, None, None, "unreadable"),
        (expected_time, "b1", "t1", "bad_amt"),
    ]


def test_schema_validation_normalizes_column_case_and_time_zone(configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    df = create_df(
        "piId string, buId string, amt int, ID string, extra int", ("p", "b", 1, "t", 0)
    )
    validated = schemas.validate_transaction_schema(
        df.withColumn("tDate", F.timestamp_seconds(F.lit(60)))
    )
    assert values(validated) == [("t", 1, datetime(1970, 1, 1, 0, 1), "b", "p")]


def test_schema_validation_rejects_wrong_column_type():
    with pytest.raises(ValueError, match="amt int"):
        schemas.validate_transaction_schema(
            create_df(schemas.TXNS.replace("amt int", "amt double"))
        )
