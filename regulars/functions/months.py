"""Calendar months, as Python values and as columns.

Inside plans a month is the integer ``year * 12 + month - 1``, so that "twelve months before"
is a subtraction and January needs no special case. Results spell it ``yyyy-MM`` as ``ym``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

LOOKBACK_MONTHS = 12
UNDATED = "none"


@dataclass(frozen=True, order=True)
class Month:
    """One calendar month. ``Month.of("2022-01") - 1`` is December 2021."""

    index: int

    @classmethod
    def of(cls, value: Month | date | str) -> Month:
        """The month of a date, or the one written ``yyyy-MM``."""
        if isinstance(value, Month):
            return value
        if isinstance(value, str):
            value = datetime.strptime(value, "%Y-%m")
        return cls(value.year * 12 + value.month - 1)

    def __add__(self, months: int) -> Month:
        return Month(self.index + months)

    def __sub__(self, months: int) -> Month:
        return Month(self.index - months)

    def __str__(self) -> str:
        return f"{self.index // 12:04d}-{self.index % 12 + 1:02d}"

    @property
    def first_day(self) -> date:
        return date(self.index // 12, self.index % 12 + 1, 1)

    @property
    def lookback_start(self) -> Month:
        return self - LOOKBACK_MONTHS

    def through(self, last: Month) -> list[Month]:
        """This month and all later ones up to and including ``last``."""
        return [Month(index) for index in range(self.index, last.index + 1)]


def month_index(time: Column | str) -> Column:
    """The ``Month.index`` of a time or date."""
    return F.year(time) * 12 + F.month(time) - 1


def month_text(index: Column) -> Column:
    """``yyyy-MM``, which sorts by date as text."""
    year = F.floor(index / 12)
    digits = year.cast("string")
    padded_year = F.when(year < 1000, F.lpad(digits, 4, "0")).otherwise(digits)
    return F.concat(
        padded_year, F.lit("-"), F.lpad((index % 12 + 1).cast("string"), 2, "0")
    )


def month_label(index: Column) -> Column:
    """``yyyy-M``, the unpadded spelling under which ratio histories are exchanged."""
    return F.replace(month_text(index), F.lit("-0"), F.lit("-"))


def month_from_text(text: Column | str) -> Column:
    """The index of a well-formed ``yyyy-MM`` or ``yyyy-M``."""
    year = F.substring_index(text, "-", 1).cast("int")
    return year * 12 + F.substring_index(text, "-", -1).cast("int") - 1


def ym(column: str = "month") -> Column:
    """The result column ``ym`` for a column of month indexes."""
    return month_text(F.col(column)).alias("ym")


def ym_or_undated(time: Column | str) -> Column:
    """``yyyy-MM`` of a time, or ``none``, so that undated rows have a place too."""
    return F.coalesce(month_text(month_index(time)), F.lit(UNDATED))
