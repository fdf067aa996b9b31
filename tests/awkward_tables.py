"""Small input tables covering the edge cases their schemas allow.

All data is synthetic, including the deliberately malformed lines and bytes.
Values have low cardinality, so ties, duplicates and hot keys are common; timestamps fall on month
and window boundaries; and arrival order does not match the arrival timestamps.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from regulars.sources.parquet import INPUT_SCHEMAS, table_path
from tests.rows import create_arrow_table

BUSINESS_IDS = ["b1"] * 8 + [
    "B1",
    "b1 ",
    "",
    "a/b=c",
    "café",
    "café",
    "～",
    "🌿",
    None,
]
CUSTOMER_IDS = (
    ["hot"] * 20
    + [f"p{number}" for number in range(40)]
    + ["P1", " p1 ", "p1\t", "Éx", "éx", "éX", "", "a|b", '"q"', "c\rr", None, None]
)
AMOUNTS = [100] * 6 + [0, -250, 7, 999, 2**31 - 1, -(2**31), None]
OFFSETS_S = [
    0,
    0,
    -1,
    1,
    59,
    60,
    61,
    599.999999,
    600,
    600.000001,
    86_400 * 19,
    86_400 * 20,
]
MALFORMED_LINES = [
    "",
    "||||",
    "id|amt|tdate|buid|piid",
    "t1,5,2021-09-01 00:00:00,b1,p1",
    "t1|5|2021-09-01 00:00:00|b1|p1|",
    "t1|5|2021-09-01 00:00:00|b1|",
    "t1| 5|2021-09-01 00:00:00|b1|p1",
    "t1|5.0|2021-09-01 00:00:00|b1|p1",
    "t1|٥|2021-09-01 00:00:00|b1|p1",
    "t1|2147483648|2021-09-01 00:00:00|b1|p1",
    "t1|5|2021-02-29 00:00:00|b1|p1",
    "t1|5|2021-09-01 24:00:00|b1|p1",
    "t1|5|2021-09-01 23:59:60|b1|p1",
    "t1|5|2021-9-1 00:00:00|b1|p1",
    "t1|5|2021-09-01T00:00:00|b1|p1",
    "t1|5|0000-01-01 00:00:00|b1|p1",
]
RATIO_STRINGS = ["0", "1", "1.0", ".5", "0.12345", "7.5E-4", "5e-5"]
INVALID_RATIO_STRINGS = ["1.01", "-0", "NaN", "", "0,5", " 1"]
MONTH_LABELS = ["2020-12", "2021-1", "2021-7", "2021-8", "2021-9", "2021-10"]
INVALID_MONTH_LABELS = ["2021-08", "2021-0", "2021/3"]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        path = Path(table_path(str(data_dir), name))
        path.mkdir(parents=True)
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), path / "part-0.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def random_boundary_time(min_month_offset: int, max_month_offset: int) -> datetime:
        year, month = divmod(
            2021 * 12 + 8 + rng.randint(min_month_offset, max_month_offset), 12
        )
        return datetime(year, month + 1, 1) + timedelta(seconds=rng.choice(OFFSETS_S))

    def random_txn_fields(min_month_offset: int, max_month_offset: int) -> tuple:
        edge_case_times = [
            None,
            datetime(1969, 12, 31, 23, 59, 59),
            datetime(2031, 3, 9, 2, 30),
        ]
        tdate = (
            rng.choice(edge_case_times)
            if rng.random() < 0.05
            else random_boundary_time(min_month_offset, max_month_offset)
        )
        return (
            rng.choice(AMOUNTS),
            tdate,
            rng.choice(BUSINESS_IDS),
            rng.choice(CUSTOMER_IDS),
        )

    def generate_txns(count: int) -> list[tuple]:
        rows = []
        for _ in range(count):
            txn_id = rng.choice(
                ["t1"] * 3 + [None] + [f"t{rng.randrange(900, 1300)}"] * 8
            )
            is_duplicate = rows and rng.random() < 0.3
            rows.append(
                rng.choice(rows[-3:])
                if is_duplicate
                else (txn_id, *random_txn_fields(-3, 4))
            )
        return rows

    def generate_line(txn: tuple) -> str:
        if rng.random() < 0.2:
            return rng.choice(MALFORMED_LINES)
        txn_id, amt, tdate, buid, piid = txn
        fields = (
            txn_id,
            amt,
            tdate and tdate.strftime("%Y-%m-%d %H:%M:%S"),
            buid,
            piid,
        )
        return "|".join("" if field is None else str(field) for field in fields)

    def random_arrival_time() -> datetime:
        """Return an arrival time outside November, so that one row has to close two months."""
        timestamp = random_boundary_time(0, 4)
        return random_arrival_time() if timestamp.month == 11 else timestamp

    messages = []
    for offset, txn in enumerate(generate_txns(300)):
        value = rng.choice(
            [generate_line(txn).encode()] * 12
            + [None, b"", generate_line(txn).encode() + b"\xc3"]
        )
        topic_partition = rng.choice([("a", 0)] * 4 + [("a", 1), ("A", 0)])
        key = rng.choice([b"b1", None, b"\xed\xa0\x80"])
        messages += [
            (*topic_partition, offset, random_arrival_time(), key, value)
        ] * rng.choice([1, 1, 1, 2, 3])

    tables = {
        "txns": [(f"t{number}", *random_txn_fields(-30, 0)) for number in range(1100)]
        + [
            (f"n{n}", 1, random_boundary_time(-1, 0), "A anonymous", None)
            for n in range(12)
        ],
        "txn_feed": [
            (3 * n - 50, random_arrival_time(), *txn)
            for n, txn in enumerate(generate_txns(600))
        ],
        "txn_lines": [
            (7 * n, rng.choice(["f1", "f1", "f2", "F2"]), generate_line(txn))
            for n, txn in enumerate(generate_txns(400))
        ],
        "txn_messages": messages,
        "lookback_lines": [
            (
                "known",
                f"{rng.choice(BUSINESS_IDS)}{rng.choice('||||,')}{rng.choice(CUSTOMER_IDS)}",
            )
            for _ in range(200)
        ]
        + [("known", "")],
        "saved_ratios": [
            (buid, label, rng.choice(RATIO_STRINGS + INVALID_RATIO_STRINGS))
            for buid in ["", "b1", "B1", "A anonymous", "gone"]
            for label in rng.sample(MONTH_LABELS + INVALID_MONTH_LABELS, 7)
        ],
        "access_requests": [
            (
                n,
                random_arrival_time(),
                rng.choice(["pair"] * 5 + ["ratio", "Pair", None]),
                *random_txn_fields(0, 0)[2:],
            )
            for n in range(500)
        ]
        + [(-1, random_arrival_time(), "ratio", "unknown", None)],
    }
    for rows in tables.values():
        rng.shuffle(rows)

    def generate_write_attempt(seq: int) -> tuple:
        batch_id = seq // 40 + rng.choice([0] * 9 + [1])
        return (
            seq,
            batch_id,
            random_arrival_time(),
            rng.choice([random_arrival_time()] * 20 + [None]),
        )

    tables["feed_writes"] = [
        generate_write_attempt(seq) for seq in rng.choices(range(-59, 1900, 3), k=800)
    ]
    return tables
