"""UTC date helpers, computed from epoch seconds to be independent of the session time zone."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_add,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    inline,
    lit,
    next_day,
    sequence,
    struct,
    timestamp_add,
    timestamp_seconds,
    transform,
    trunc,
    unix_date,
    unix_seconds,
)

from hustings.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
DAILY, WEEKLY, MONTHLY = TIME_FRAMES = ("Daily", "Weekly", "Monthly")
_EPOCH = date(1970, 1, 1)


def epoch_to_utc_date(seconds: ColumnOrName) -> Column:
    return date_from_unix_date(floor(as_column(seconds) / SECONDS_PER_DAY).cast("int"))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    return epoch_to_utc_date(unix_seconds(timestamp))


def week_start(day: ColumnOrName) -> Column:
    """Return the Sunday on or before ``day``."""
    return next_day(date_sub(day, 7), "Sunday")


def month_start(day: ColumnOrName) -> Column:
    return trunc(day, "month")


def explode_periods(
    day: ColumnOrName, time_frames: tuple[str, ...] = TIME_FRAMES
) -> Column:
    """Generate a ``(time_frame, period)`` row per time frame; ``period`` is the start date."""
    start_funcs = {DAILY: as_column, WEEKLY: week_start, MONTHLY: month_start}
    periods = [
        struct(lit(frame).alias("time_frame"), start_funcs[frame](day).alias("period"))
        for frame in time_frames
    ]
    return inline(array(*periods))


def utc_day_start(day: ColumnOrName) -> Column:
    """Return the timestamp at the start of the UTC day."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC, truncated to whole seconds."""
    return timestamp_add("SECOND", unix_seconds(timestamp), _epoch_ntz())


def from_utc_ntz(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP_NTZ``, interpreted as UTC, to a timestamp."""
    return timestamp_seconds((as_column(timestamp_ntz) - _epoch_ntz()).cast("long"))


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp in UTC as ``yyyy-MM-dd HH:mm:ss``."""
    return to_utc_ntz(timestamp).cast("string")


def _epoch_ntz() -> Column:
    return expr(f"TIMESTAMP_NTZ '{_EPOCH}'")


@dataclass(frozen=True)
class DayRange:
    """A range of UTC dates from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self):
        if self.first > self.last:
            raise ValueError(f"the start {self.first} is after the end {self.last}")

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def holds(self, seconds: ColumnOrName) -> Column:
        """Return a range predicate on epoch seconds that can be pushed down to the Parquet scan."""
        start = (self.first - _EPOCH).days * SECONDS_PER_DAY
        end = ((self.last - _EPOCH).days + 1) * SECONDS_PER_DAY
        return (as_column(seconds) >= start) & (as_column(seconds) < end)

    def windows(self) -> Column:
        """Generate a ``(window_no, after_date, before_date)`` row per day, numbered from 1."""
        start_date = expr(f"DATE '{self.first}'")

        def build_window(window_no: Column) -> Column:
            return struct(
                window_no.alias("window_no"),
                date_add(start_date, window_no - 1).alias("after_date"),
                date_add(start_date, window_no).alias("before_date"),
            )

        return inline(transform(sequence(lit(1), lit(len(self))), build_window))
