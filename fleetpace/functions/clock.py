"""Calendar and time-of-day expressions for wall-clock timestamps.

Fleet timestamps have no time zone. ``date_trunc``, ``timestampdiff`` and ``unix_micros`` would
convert them through the session time zone and shift values that fall in a daylight-saving gap, so
this module uses date and interval arithmetic instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names as displayed in reports, starting with Sunday.
WEEKDAYS = (
    "Domingo",
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
)

# (label, start time, end time) for each band, with inclusive bounds. The first match wins,
# and times that fall in a gap between bands map to NO_BAND.
TIME_BANDS = (
    ("00:00 - 03:00", time(0, 0), time(3, 0)),
    ("03:00 - 06:00", time(3, 1), time(6, 0)),
    ("06:00 - 09:00", time(6, 1), time(9, 0)),
    ("09:00 - 12:00", time(9, 1), time(12, 0)),
    ("12:00 - 15:00", time(12, 0), time(15, 0)),
    ("15:00 - 18:00", time(15, 1), time(18, 0)),
    ("18:00 - 21:00", time(18, 1), time(21, 0)),
    ("21:00 - 00:00", time(21, 1), time(23, 59)),
)
NO_BAND = "0"

_EPOCH = date(1970, 1, 1)


def timestamp_ntz_lit(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_of(ts: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.to_date(ts)


def day_start(day: Column | str) -> Column:
    """Return midnight at the start of the day for a date or timestamp."""
    return day_of(day).cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(ts) + F.make_dt_interval(hours=F.hour(ts))


def run_date_of(ts: Column | str) -> Column:
    """Return the weekly run date that covers a timestamp: the first Monday after its date."""
    return F.next_day(day_of(ts), "Mon")


def week_start(ts: Column | str) -> Column:
    """Return the Monday that starts a timestamp's week."""
    return F.date_sub(run_date_of(ts), 7)


def weeks_before(run_date: date, ts: Column | str) -> Column:
    """Return 0 for the week starting on ``run_date``, 1 for the previous week, and so on."""
    return F.ceil(F.date_diff(F.lit(run_date), day_of(ts)) / 7).cast("int")


def interval_seconds(interval: Column) -> Column:
    """Convert a day-time interval to exact decimal seconds."""
    return interval.cast("decimal(18,6)")


def epoch_seconds(ts: Column) -> Column:
    """Return whole wall-clock seconds since the Unix epoch."""
    return (ts - timestamp_ntz_lit(_EPOCH)).cast("long")


def epoch_micros(ts: Column) -> Column:
    """Return wall-clock microseconds since the Unix epoch."""
    return (interval_seconds(ts - timestamp_ntz_lit(_EPOCH)) * 1_000_000).cast("long")


def seconds_of_day(ts: Column) -> Column:
    """Return seconds since midnight, including fractional seconds."""
    return interval_seconds(ts - day_start(ts)).cast("double")


def weekday_name(ts: Column | str) -> Column:
    """Return a timestamp's weekday name, or null for a null timestamp."""
    return F.elt(F.dayofweek(ts), *map(F.lit, WEEKDAYS))


def time_band(second_of_day: Column) -> Column:
    """Map a :func:`seconds_of_day` value to the label of its three-hour band."""
    labels = [
        F.when(
            second_of_day.between(
                _seconds_since_midnight(start), _seconds_since_midnight(end)
            ),
            label,
        )
        for label, start, end in TIME_BANDS
    ]
    return F.coalesce(*labels, F.lit(NO_BAND))


def _seconds_since_midnight(time_of_day: time) -> int:
    return time_of_day.hour * 3600 + time_of_day.minute * 60


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first_day`` to ``last_day``.

    Its filters compare raw columns with literals to allow predicate pushdown to the file scan.
    """

    first_day: date
    last_day: date

    @classmethod
    def before(cls, run_date: date, days: int) -> "Period":
        """Return the period of ``days`` full days before ``run_date``."""
        return cls(run_date - timedelta(days=days), run_date - timedelta(days=1))

    @classmethod
    def reported_on(cls, run_dates: Sequence[date]) -> "Period":
        """Return the period spanning the reporting weeks of ``run_dates``, which must be sorted."""
        return cls.before(run_dates[-1], (run_dates[-1] - run_dates[0]).days + 7)

    def holds(self, ts_col: str) -> Column:
        """Return a predicate that is true when ``ts_col`` falls within the period."""
        return self.meets(ts_col, ts_col)

    def meets(self, start_col: str, end_col: str) -> Column:
        """Return a predicate that is true when the given closed interval overlaps the period."""
        period_end = timestamp_ntz_lit(self.last_day) + F.lit(timedelta(days=1))
        return (F.col(end_col) >= timestamp_ntz_lit(self.first_day)) & (
            F.col(start_col) < period_end
        )
