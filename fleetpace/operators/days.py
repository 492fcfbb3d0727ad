"""Partition rows by the days they span, and prune partitions by date range."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.functions.clock import day_of

_EPOCH = date(1970, 1, 1)


def span_label(first: Column | str, last: Column | str) -> Column:
    """Build a partition label from a span's start date and an upper bound on its additional days.

    An example is ``2024-01-10_8``. The bound is a power of eight, so each date has few partitions
    and long spans don't weaken partition pruning for short ones.
    """
    days = F.date_diff(day_of(last), day_of(first))
    octal_digits = F.when(days > 1, F.length(F.conv(days - 1, 10, 8))).otherwise(0)
    return F.concat_ws("_", day_of(first), F.pow(8.0, octal_digits).cast("long"))


@dataclass(frozen=True)
class Days:
    """A set of inclusive date ranges, stored as days since the Unix epoch."""

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def between(cls, first: date, last: date = date.max) -> "Days":
        """Create a single range from ``first`` to ``last``, inclusive."""
        return cls((((first - _EPOCH).days, (last - _EPOCH).days),))

    @classmethod
    def of(
        cls, df: DataFrame, first: Column | str, last: Column | str | None = None
    ) -> "Days":
        """Collect the date ranges covered by the rows of ``df``, at most one per start date."""
        start, end = (
            F.unix_date(day_of(ts)) for ts in (first, first if last is None else last)
        )
        return cls(
            tuple(df.groupBy(start).agg(F.max(end)).toDF("a", "b").dropna().collect())
        )

    def __bool__(self) -> bool:
        return bool(self.ranges)

    def __contains__(self, label: str) -> bool:
        """Return whether the partition for a date or :func:`span_label` can overlap any range."""
        day, _, extra_days = label.partition("_")
        try:
            first = (date.fromisoformat(day) - _EPOCH).days
        except ValueError:
            # A year outside Python's date range may still match; the null partition never does.
            return bool(day)
        last = first + int(extra_days or 0)
        return any(first <= end and start <= last for start, end in self.ranges)
