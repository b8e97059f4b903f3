"""A forward as-of join between a large table and an event log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    desc,
    greatest,
    lead,
    lit,
    sort_array,
    struct,
    unix_date,
)

from hustings.functions.dates import to_utc_date
from hustings.operators.sizing import broadcast_if_small


def with_next_outcome(
    df: DataFrame, time_col: str, events: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: the minimum ``outcome`` of events at or after each row's ``time_col``.

    ``events`` has the columns ``at`` and ``outcome``. Rows after the last event get null.

    A range join would compare every row with every event. Instead, each calendar day is split at
    its event times into intervals with one outcome each, and rows are equi-joined to them by day.
    """
    valid_events = events.dropna()
    first_day = valid_events.select(to_utc_date(F.min("at"))).scalar()
    join_condition = (
        (col("_row_day") == col("_day"))
        & coalesce(col(time_col) > col("_after"), lit(True))
        & coalesce(col(time_col) <= col("_until"), lit(True))
    )
    return (
        df.withColumn("_row_day", unix_date(greatest(to_utc_date(time_col), first_day)))
        .join(
            broadcast_if_small(
                _build_outcome_intervals(valid_events), like=valid_events
            ),
            join_condition,
            "left",
        )
        .select(*df.columns, col("_outcome").alias(output_col))
    )


def _build_outcome_intervals(events: DataFrame) -> DataFrame:
    """Return the ``_outcome`` per ``_day`` and interval ``(_after, _until]``; null is unbounded.

    A day without events is backfilled with the intervals of the next day that has events. The only
    global sort is over days, so its size depends on the date range rather than the event count.
    """
    latest_first = Window.orderBy(desc("day"))
    later_days = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    return (
        events.groupBy(unix_date(to_utc_date("at")).alias("day"))
        .agg(sort_array(collect_set(struct("at", "outcome"))).alias("today"))
        .withColumn("later", F.min(array_min("today.outcome")).over(later_days))
        .withColumn("since", coalesce(lead("day").over(latest_first) + 1, "day"))
        .selectExpr("*", "explode(sequence(0, size(today))) AS passed")
        .selectExpr(
            "explode(sequence(since, day)) AS _day",
            "get(today, passed - 1).at AS _after",
            "get(today, passed).at AS _until",
            "least(array_min(slice(today.outcome, passed + 1, size(today))), later) AS _outcome",
        )
    )
