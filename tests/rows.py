"""Helpers for building and inspecting small synthetic test datasets."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from regulars import schemas

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}

# In September 2021, b1's customers are p1, p2, p3 and p5, and its lookback set is p1, p4 and p5.
BOUNDARY_TXNS = [
    ("t01", 10, "2020-09-01 00:00:00", "b1", "p1"),
    ("t02", 10, "2021-09-05 10:00:00", "b1", "p1"),
    ("t03", 10, "2020-08-31 23:59:59", "b1", "p2"),
    ("t04", 10, "2021-09-06 10:00:00", "b1", "p2"),
    ("t05", 10, "2021-09-01 00:00:00", "b1", "p3"),
    ("t06", 10, "2021-09-02 00:00:00", "b1", "p3"),
    ("t07", 10, "2021-03-01 00:00:00", "b1", "p4"),
    ("t08", 10, "2021-04-01 00:00:00", "b1", "p4"),
    ("t09", 10, "2021-05-01 00:00:00", "b1", "p5"),
    ("t10", 10, "2021-06-01 00:00:00", "b1", "p5"),
    ("t11", 10, "2021-09-30 23:59:59", "b1", "p5"),
    ("t12", 10, "2021-07-01 00:00:00", "b2", "p2"),
    ("t13", 10, "2021-09-10 00:00:00", "b1", None),
    ("t14", 10, "2021-09-10 00:00:00", "b3", None),
]


def create_arrow_table(schema_ddl: str, rows: list[tuple]) -> pa.Table:
    """Create an Arrow table from a flat DDL schema and rows. Timestamps may be ISO strings."""
    fields = (column.split() for column in schema_ddl.split(", "))
    schema = pa.schema([(name, ARROW_TYPES[type_name]) for name, type_name in fields])

    def coerce_value(field: pa.Field, value: object) -> object:
        is_timestamp_string = pa.types.is_timestamp(field.type) and isinstance(
            value, str
        )
        return datetime.fromisoformat(value) if is_timestamp_string else value

    records = [
        {
            field.name: coerce_value(field, value)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(schema_ddl: str, *rows: tuple) -> DataFrame:
    return SparkSession.active().createDataFrame(
        create_arrow_table(schema_ddl, list(rows)), schema_ddl
    )


def create_txn_df(*rows: tuple) -> DataFrame:
    return create_df(schemas.TXNS, *rows)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples (or scalars for a single column), sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]
