"""Helpers for calendar quarters and UTC dates."""

import re
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from bandledger.functions.numbers import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


class Quarter(NamedTuple):
    """A calendar quarter, formatted like ``2026-Q3``."""

    year: int
    quarter: int

    @classmethod
    def of(cls, day: date) -> "Quarter":
        """Return the quarter containing the given date."""
        return cls(day.year, (day.month + 2) // 3)

    @classmethod
    def numbered(cls, index: int) -> "Quarter":
        """Return the quarter for a sequential index; the inverse of :func:`quarter_index`."""
        return cls(0, 1).shifted(index - 1)

    @classmethod
    def parse(cls, text: str) -> "Quarter":
        """Parse a quarter string such as ``2026-Q3``."""
        match = re.fullmatch(r"(\d{4})-Q([1-4])", text)
        if not match:
            raise ValueError(f"Expected a quarter like 2026-Q3, got {text!r}")
        return cls(int(match[1]), int(match[2]))

    def shifted(self, offset: int) -> "Quarter":
        """Return the quarter ``offset`` quarters later, or earlier if negative."""
        year_offset, index_in_year = divmod(self.quarter - 1 + offset, 4)
        return Quarter(self.year + year_offset, index_in_year + 1)

    def trailing(self, count: int) -> list["Quarter"]:
        """Return ``count`` consecutive quarters ending with this one, oldest first."""
        return [self.shifted(offset) for offset in range(1 - count, 1)]

    def __str__(self) -> str:
        return f"{self.year}-Q{self.quarter}"


def in_quarters(quarters: list[Quarter]) -> Column:
    """Build a filter for the given quarters that supports partition pruning."""
    predicates = (
        f"(data_year = {q.year:d} AND data_quarter = {q.quarter:d})" for q in quarters
    )
    return F.expr(" OR ".join(predicates) or "false")


def quarter_index() -> Column:
    """Return a row's quarter as a sequential index that is contiguous across year boundaries."""
    return F.expr("data_year * 4L + data_quarter")


def quarter_name() -> Column:
    """Format a row's quarter as a string such as ``2026-Q3``."""
    return F.concat_ws("-Q", "data_year", "data_quarter")


def quarter_start() -> Column:
    """Return the first day of a row's quarter."""
    return F.expr("make_date(data_year, data_quarter * 3 - 2, 1)")


def epoch_day(epoch_seconds: ColumnOrName) -> Column:
    """Return the number of whole UTC days since the Unix epoch."""
    return F.floor(as_column(epoch_seconds) / SECONDS_PER_DAY)


def utc_date(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(epoch_day(epoch_seconds).cast("int"))


def utc_hour(epoch_seconds: ColumnOrName) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(F.floor(as_column(epoch_seconds) / 3600), F.lit(24)).cast("int")
