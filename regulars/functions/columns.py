"""Column expression helpers shared across query plans."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(operator.and_, (F.col(column).isNotNull() for column in columns))


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def or_false(flag: Column | str) -> Column:
    return F.coalesce(flag, F.lit(False))


def any_true(flag: Column | str) -> Column:
    """Return whether the flag is true for any row in the group. The result is never null."""
    return F.max(or_false(flag))


def sum_if(condition: Column, column: str) -> Column:
    """Sum the column over rows that match the condition, returning 0 if none match."""
    return or_zero(F.sum(F.when(condition, F.col(column))))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))


def shift_right_unsigned(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftrightunsigned", value, num_bits)


def recurrence_ratio() -> Column:
    """Compute ``rcr`` as ``recur_cnt / all_cnt``, or null if there are no customers."""
    return F.try_divide("recur_cnt", "all_cnt").alias("rcr")


def recurrence_ratio_or_zero() -> Column:
    """Compute ``rcr``, defaulting to 0 for a business with no customers."""
    return or_zero(F.try_divide("recur_cnt", "all_cnt")).alias("rcr")
