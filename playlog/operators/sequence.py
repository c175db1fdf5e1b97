"""Ordered scans over each listener's plays without putting a listener in one task.

Sessions, repeat runs and "the N most recent plays before a poll" all need each
play's predecessor or a running count in a listener's time order. A window
partitioned by listener alone would send a very heavy listener's whole history
to a single task. Instead every scan runs in two levels:

1. within ``(listener, day)`` partitions, which a person's listening bounds;
2. across the days of a listener, on one small row per active day, whose result
   is joined back on ``(listener, day)``.

The day column must be a function of the order column, so that day order and
time order agree.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding


def with_previous(df: DataFrame, key: str, day: str, order: Sequence[str], carry: Sequence[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each carried column: its value on the listener's previous row.

    ``order`` sorts rows within a listener (ties must not occur). The first row
    of a listener gets nulls. ``prev__exists`` tells a first row from a null value.
    """
    order = list(order)
    carried = list(dict.fromkeys([*carry, *order]))
    in_day = Window.partitionBy(key, day).orderBy(*order)
    out = df.withColumn("_row", F.struct(*[F.col(c) for c in carried]))
    out = out.withColumn("_prev_in_day", F.lag("_row").over(in_day))
    day_last = out.groupBy(key, day).agg(F.max_by("_row", F.struct(*[F.col(c) for c in order])).alias("_last"))
    over_days = Window.partitionBy(key).orderBy(day)
    carried_in = day_last.select(key, day, F.lag("_last").over(over_days).alias("_prev_day_last"))
    out = out.join(carried_in, [key, day], "left")
    prev = F.coalesce(F.col("_prev_in_day"), F.col("_prev_day_last"))
    out = out.withColumn("_prev", prev)
    for c in carry:
        out = out.withColumn(f"{prefix}{c}", F.col("_prev").getField(c))
    return out.withColumn(f"{prefix}_exists", F.col("_prev").isNotNull()) \
        .drop("_row", "_prev_in_day", "_prev_day_last", "_prev")


def segment_start(df: DataFrame, key: str, day: str, order: Sequence[str], is_start: Column | str,
                  value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the latest row at or before each row (in ``order``) that starts a segment.

    Segments (sessions, runs) may cross midnight: a day that starts without a
    segment start inherits the last start of an earlier day.
    """
    order = list(order)
    start_flag = F.col(is_start) if isinstance(is_start, str) else is_start
    in_day = Window.partitionBy(key, day).orderBy(*order).rowsBetween(UNBOUNDED, Window.currentRow)
    marked = df.withColumn("_start_value", F.when(start_flag, F.col(value)))
    marked = marked.withColumn("_start_key", F.when(start_flag, F.struct(*[F.col(c) for c in order])))
    with_day_start = marked.withColumn(
        "_in_day", F.max_by("_start_value", "_start_key").over(in_day))
    day_last = marked.groupBy(key, day).agg(F.max_by("_start_value", "_start_key").alias("_day_start"))
    earlier = Window.partitionBy(key).orderBy(day).rowsBetween(UNBOUNDED, -1)
    carried = day_last.select(key, day, F.last("_day_start", ignorenulls=True).over(earlier).alias("_carried"))
    joined = with_day_start.join(carried, [key, day], "left")
    return joined.withColumn(out, F.coalesce("_in_day", "_carried")) \
        .drop("_start_value", "_start_key", "_in_day", "_carried")


def running_count(df: DataFrame, key: str, day: str, order: Sequence[str], counted: Column | str,
                  out: str) -> DataFrame:
    """Add ``out``: how many rows with ``counted`` true a listener has up to and including each row."""
    flag = (F.col(counted) if isinstance(counted, str) else counted).cast("long")
    in_day = Window.partitionBy(key, day).orderBy(*order).rowsBetween(UNBOUNDED, Window.currentRow)
    marked = df.withColumn("_n", flag)
    per_day = marked.groupBy(key, day).agg(F.sum("_n").alias("_day_n"))
    earlier = Window.partitionBy(key).orderBy(day).rowsBetween(UNBOUNDED, -1)
    before = per_day.select(key, day, F.coalesce(F.sum("_day_n").over(earlier), F.lit(0)).alias("_before"))
    return marked.withColumn("_in_day", F.sum("_n").over(in_day)).join(before, [key, day], "left") \
        .withColumn(out, F.col("_in_day") + F.col("_before")).drop("_n", "_in_day", "_before")


def mark_segments(df: DataFrame, key: str, day: str, ts: str, carry: Sequence[str],
                  breaks: Callable[[dict[str, Column], dict[str, Column]], Column], out: str) -> DataFrame:
    """Add ``out``: the ``ts`` of the first row of each row's segment, in one pass.

    A segment starts at a listener's first row and at every row where
    ``breaks(previous, current)`` holds; both arguments map the ``carry`` columns
    to the previous row's and the current row's values. ``ts`` must be unique
    per listener. An in-day window finds the starts after the first row of each
    day; one row per (listener, day) carries the previous day's last values and
    the last start so far, which settle whether the day's first row starts a
    segment and which segment its early rows belong to.
    """
    carry = list(carry)
    in_day = Window.partitionBy(key, day).orderBy(ts)
    has_prev = F.lag(ts).over(in_day).isNotNull()
    previous = {c: F.lag(c).over(in_day) for c in carry}
    current = {c: F.col(c) for c in carry}
    inner = has_prev & F.coalesce(breaks(previous, current), F.lit(False))
    marked = df.withColumn("_inner_start", F.when(inner, F.col(ts)))
    days = marked.groupBy(key, day).agg(
        F.min(ts).alias("_first_ts"),
        *[F.min_by(c, ts).alias(f"_first_{c}") for c in carry],
        *[F.max_by(c, ts).alias(f"_last_{c}") for c in carry],
        F.max("_inner_start").alias("_inner_last"))
    over_days = Window.partitionBy(key).orderBy(day)
    day_before = {c: F.lag(f"_last_{c}").over(over_days) for c in carry}
    day_first = {c: F.col(f"_first_{c}") for c in carry}
    first_is_start = F.lag("_first_ts").over(over_days).isNull() \
        | F.coalesce(breaks(day_before, day_first), F.lit(False))
    days = days.withColumn("_first_start", F.when(first_is_start, F.col("_first_ts")))
    day_last_start = F.coalesce(F.col("_inner_last"), F.col("_first_start"))
    days = days.withColumn("_carried", F.last(day_last_start, ignorenulls=True).over(
        over_days.rowsBetween(UNBOUNDED, -1)))
    joined = marked.join(days.select(key, day, "_first_start", "_carried"), [key, day], "left")
    start_here = F.coalesce(F.col("_inner_start"), F.when(F.col(ts) == F.col("_first_start"), F.col(ts)))
    running = F.max(start_here).over(in_day.rowsBetween(UNBOUNDED, Window.currentRow))
    return joined.withColumn(out, F.coalesce(running, F.col("_carried"))) \
        .drop("_inner_start", "_first_start", "_carried")


def sessionize(df: DataFrame, key: str, day: str, ts: str, gap_micros: int,
               out: str = "session_start") -> DataFrame:
    """Add ``out``: the start of each row's session; more than ``gap_micros`` since the previous row starts one."""
    def breaks(previous: dict[str, Column], current: dict[str, Column]) -> Column:
        return F.timestamp_diff("MICROSECOND", previous[ts], current[ts]) > F.lit(gap_micros)
    return mark_segments(df, key, day, ts, [ts], breaks, out)


def runs(df: DataFrame, key: str, day: str, ts: str, value: str, out: str = "run_start") -> DataFrame:
    """Add ``out``: the start of each row's run of consecutive rows with the same ``value`` (nulls equal)."""
    def breaks(previous: dict[str, Column], current: dict[str, Column]) -> Column:
        return ~previous[value].eqNullSafe(current[value])
    return mark_segments(df, key, day, ts, [value], breaks, out)
