"""Inclusive date ranges that the counting jobs run over."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """The dates from ``start`` to ``end``, inclusive. Empty if ``start`` is after ``end``."""

    start: date
    end: date

    @classmethod
    def parse(cls, start: str, end: str | None = None) -> Period:
        """Parse ``yyyy-MM-dd`` bounds; ``end`` defaults to ``start``. Raises ValueError for an invalid date."""
        start_date, end_date = (
            datetime.strptime(text, "%Y-%m-%d").date()
            for text in (start, start if end is None else end)
        )
        return cls(start_date, end_date)

    @property
    def days(self) -> int:
        return max((self.end - self.start).days + 1, 0)

    def contains(self, column: str = "date", as_text: bool = False) -> Column:
        """Return a range filter that supports predicate pushdown, and partition pruning on date-partitioned tables."""
        lower_bound, upper_bound = (
            F.lit(day.isoformat() if as_text else day) for day in (self.start, self.end)
        )
        return F.col(column).between(lower_bound, upper_bound)

    def each_day(self) -> Column:
        """Return an expression that explodes each row into one row per day of the period."""
        if not self.days:
            return F.explode(F.array().cast("array<date>"))
        return F.explode(F.sequence(F.lit(self.start), F.lit(self.end)))
