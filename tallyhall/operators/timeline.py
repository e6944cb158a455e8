"""Time series operators that avoid a cross join of each key's rows.

Each key's timeline is bucketed into periods. A window then covers either one period's distinct
timestamps or one row per period, so its size is bounded by the time range, not the row count.
Null keys and null timestamps are excluded from matching.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.times import SECONDS_PER_DAY, period_number, seconds_between
from tallyhall.operators.columns import drop_null_keys
from tallyhall.operators.groups import aggregate_by_key
from tallyhall.operators.joins import lookup
from tallyhall.operators.sizes import reusable


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    event_time: str,
    count_name: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add the latest ``event_time`` at or before each row's ``time`` using an as-of join.

    The ``count_name`` column holds the number of distinct event times up to that point.
    """
    query_times = df.selectExpr(*keys, time, f"NULL AS {event_time}", "true AS _asked")
    event_times = events.selectExpr(
        *keys, f"{event_time} AS {time}", event_time, "false AS _asked"
    )
    timeline = aggregate_by_key(
        drop_null_keys(query_times.unionByName(event_times), [*keys, time]),
        [*keys, time],
        {event_time: "max", "_asked": "max"},
    ).withColumn("_day", period_number(time, SECONDS_PER_DAY))
    timeline = reusable(timeline)

    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_days_stats = (
        timeline.groupBy(*keys, "_day")
        .agg(F.count(event_time).alias("_count"), F.max(event_time).alias("_last"))
        .select(
            *keys,
            "_day",
            F.sum("_count").over(prior_days_window).alias("_count"),
            F.max("_last").over(prior_days_window).alias("_last"),
        )
    )
    same_day_window = Window.partitionBy(*keys, "_day").orderBy(time)
    as_of_values = timeline.join(prior_days_stats, [*keys, "_day"]).select(
        *keys,
        time,
        "_asked",
        F.coalesce(F.max(event_time).over(same_day_window), "_last").alias(event_time),
        (F.count(event_time).over(same_day_window) + F.zeroifnull("_count")).alias(
            count_name
        ),
    )
    as_of_values = as_of_values.filter("_asked").drop("_asked")
    return lookup(df, as_of_values, [*keys, time], spread_by=spread_by).fillna(
        0, [count_name]
    )


def flag_event_within(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    event_time: str,
    seconds: int,
    name: str,
) -> DataFrame:
    """Flag rows that are followed by an event within ``seconds``, with both bounds inclusive.

    ``df`` must be unique by key and time. Periods are ``seconds`` long, so only two events need
    checking: the last in the row's own period and the first in the next.
    """
    period_seconds = max(seconds, 1)
    bucketed_events = drop_null_keys(events, [*keys, event_time]).select(
        *keys,
        F.col(event_time).alias("_at"),
        period_number(event_time, period_seconds).alias("_own"),
    )
    boundary_events = aggregate_by_key(
        bucketed_events.selectExpr(
            *keys,
            "stack(2, _own, _at, NULL, _own - 1, NULL, _at) AS (_period, _last, _next)",
        ),
        [*keys, "_period"],
        {"_last": "max", "_next": "min"},
    )
    has_event_in_window = (
        f"(_last >= {time} OR _next <= {time} + INTERVAL {seconds} SECONDS) IS TRUE"
    )
    return (
        df.withColumn("_period", period_number(time, period_seconds))
        .join(boundary_events, [*keys, "_period"], "left")
        .select(*df.columns, F.expr(has_event_in_window).alias(name))
    )


def find_long_gaps(
    events: DataFrame, keys: Sequence[str], time: str, seconds: int
) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for consecutive events at least ``seconds`` apart.

    Such a gap cannot fit inside a period of that length, so only the first and last timestamps
    of each period are shuffled.
    """
    periods = (
        drop_null_keys(events, [*keys, time])
        .groupBy(*keys, period_number(time, max(seconds, 1)).alias("_period"))
        .agg(F.min(time).alias("gap_end"), F.max(time).alias("_last"))
    )
    previous_event_time = F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_period")
    )
    gaps = periods.select(*keys, previous_event_time.alias("gap_start"), "gap_end")
    return gaps.filter(seconds_between("gap_start", "gap_end") >= seconds)


def fill_missing_months(df: DataFrame, keys: Sequence[str], month: str) -> DataFrame:
    """Add a zero-filled row for each missing month between a key's first and last month.

    ``df`` must have one row per key and month start, and all its other columns must be numeric.
    """
    next_month = F.lead(month).over(Window.partitionBy(*keys).orderBy(month))
    month_range = (
        f"sequence({month}, coalesce(add_months(_next, -1), {month}), INTERVAL 1 MONTH)"
    )
    measures = [name for name in df.columns if name not in (*keys, month)]
    return (
        df.withColumn("_next", next_month)
        .selectExpr("*", f"explode({month_range}) AS _month")
        .selectExpr(
            *keys,
            f"_month AS {month}",
            *(f"if(_month = {month}, {name}, 0) AS {name}" for name in measures),
        )
    )
