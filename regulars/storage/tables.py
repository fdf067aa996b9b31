"""Tables shared by several jobs. Tables private to one job are declared in that job's module."""

from regulars import schemas
from regulars.schemas import PAIR
from regulars.storage.keyed import KeyedTable
from regulars.storage.store import Table

ARRIVAL_TYPE = (
    "struct<delivery:long, origin:string, at:long, source:string, part:long, seq:long>"
)

# Partitioning by business would create millions of tiny directories, so each month is
# range-partitioned and sorted by business instead. The id is the last sort key so that a pair too
# large for one file can be split.
TRANSACTIONS = KeyedTable(
    Table(
        "transactions",
        f"{schemas.TXNS}, arrival {ARRIVAL_TYPE}, ym string",
        month_column="ym",
        sort_by=(*PAIR, "id"),
        ranged=True,
    ),
    key=("id",),
    version="arrival",
)
ROWS_WITHOUT_ID = Table("rows_without_id", schemas.FEED)

# Customer sets for the open month, maintained by the daily and monthly jobs. The recurrent set is
# the flagged subset of the month set, so the two always stay consistent.
LOOKBACK_SET = Table(
    "lookback_set", "ym string, buid string, piid string, last_month int", sort_by=PAIR
)
MONTH_SET = Table(
    "month_set",
    "ym string, buid string, piid string, is_recurrent boolean, added_on date",
    sort_by=PAIR,
)

# Ratios as of each month's close, plus entries imported from a legacy system.
CLOSED_RATIOS = Table(
    "closed_ratios",
    "buid string, month_label string, lookback_cnt bigint, all_cnt bigint, recur_cnt bigint, "
    "rcr double, imported_text string, ym string",
    month_column="ym",
    sort_by=("buid",),
)

# Customer sets and ratios for all months, restated whenever a late or corrected row affects them.
CUSTOMER_MONTHS = KeyedTable(
    Table(
        "customer_months",
        "buid string, piid string, txn_cnt bigint, is_recurrent boolean, ym string",
        month_column="ym",
        sort_by=PAIR,
    ),
    key=(*PAIR, "ym"),
)
LIVE_RATIOS = KeyedTable(
    Table(
        "live_ratios",
        "buid string, all_cnt long, recur_cnt long, rcr double, has_arrivals boolean, ym string",
        month_column="ym",
        sort_by=("buid",),
    ),
    key=("buid", "ym"),
)
