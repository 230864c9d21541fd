"""Calendar periods for filtering trips by pickup time."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtally.functions.times import start_of_day


@dataclass(frozen=True)
class Period:
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"a period must end after it starts: {self.start} to {self.end}"
            )

    @classmethod
    def year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date(year + 1, 1, 1))

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        return cls(date(year, month, 1), date(year + month // 12, month % 12 + 1, 1))

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a year (`2016`), a month (`2016-01`) or an inclusive date range (`2016-01-04..2016-07-03`)."""
        if re.fullmatch(r"[0-9]{4}", text):
            return cls.year(int(text))
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}", text):
            return cls.month(int(text[:4]), int(text[5:]))
        first_day, separator, last_day = text.partition("..")
        if not separator:
            raise ValueError(
                f"expected YYYY, YYYY-MM or YYYY-MM-DD..YYYY-MM-DD, not {text!r}"
            )
        return cls(
            date.fromisoformat(first_day),
            date.fromisoformat(last_day) + timedelta(days=1),
        )

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    def extended(self, days: int) -> Period:
        """Return the period extended by `days` at the end, or at the start if `days` is negative."""
        return Period(
            self.start + timedelta(days=min(days, 0)),
            self.end + timedelta(days=max(days, 0)),
        )

    def holds(self, timestamp_column: str = "pickup_ts") -> Column:
        """Return whether `timestamp_column` is in the period, as a plain range to allow predicate pushdown."""
        column = F.col(timestamp_column)
        return (column >= start_of_day(self.start)) & (column < start_of_day(self.end))

    def select(self, trips: DataFrame) -> DataFrame:
        """Filter to trips picked up in the period, pruning `pickup_month` partitions if present."""
        if "pickup_month" in trips.columns:
            month = F.col("pickup_month")
            trips = trips.where(
                (month >= self.start.replace(day=1)) & (month < self.end)
            )
        return trips.where(self.holds())


DEFAULT_YEAR = Period.year(2016)
DEFAULT_MONTH = Period.month(2016, 1)
