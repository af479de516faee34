"""Indicators of series too long for one task.

A window over a series runs in one task. Here, long series are cut into ranges of
rows, and each range is computed by a task of its own, like a series. A range starts
with copies of the rows before it: enough for every rolling window, and for
exponential averages to forget where they started. What is never forgotten is passed
from range to range afterwards: running sums, values carried over unchanged closes,
and that a recursive indicator has ended at a missing input. Both ranges have a value
for the last copied row, so their difference is what the earlier range passes on.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.constants import INDICATOR_COLUMNS, KEY, TIME
from tickframe.functions.numeric import finite_or_null
from tickframe.operators.indicators import Periods, add_indicators
from tickframe.operators.positions import global_positions
from tickframe.sources.tables import kept

#: Rows from which on a series is cut, and rows of a range.
RANGE_ROWS = 1_000_000
#: Copied rows for each row of the longest period. An average over n rows keeps less
#: than 1e-30 of what lies 70 n rows back; the MACD signal averages an average.
WARM_UP = 140
SERIES, RANGE, OWN, MOVED = "_series", "_range", "_own", "_moved"
SUMS = ("obv", "vpt")


def is_recursive(column: str) -> bool:
    """Whether an indicator depends on all earlier rows."""
    return column in (*SUMS, "macd", "macd_signal") or column.split("_")[0] in ("ema", "rsi", "atr")


def longest_period(columns: Iterable[str], periods: Periods) -> int:
    named = [int(c.rsplit("_", 1)[1]) for c in columns if c.rsplit("_", 1)[-1].isdigit()]
    return max(*named, *vars(periods).values())


def long_series(df: DataFrame, range_rows: int = RANGE_ROWS, key: str = KEY) -> DataFrame | None:
    """``key`` and ``rows`` of every series of more than ``range_rows`` rows; None if there is none."""
    found = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > range_rows)
    return None if found.isEmpty() else kept(found, "long-series")


def cut(df: DataFrame, range_rows: int, copied: int, key: str, time: str) -> DataFrame:
    """Rows of ``df`` by range, the copied ones (not ``_own``) first."""
    placed = global_positions(df, [key, time], [time], out="_place")
    placed = placed.join(placed.groupBy(key).agg(F.min("_place").alias("_first")), key)
    row = F.col("_place") - F.col("_first")
    here = F.floor(row / range_rows)
    ranges = F.when(row % range_rows >= range_rows - copied, F.array(here, here + 1)).otherwise(F.array(here))
    return placed.withColumns({RANGE: F.explode(ranges), OWN: here}).withColumns(
        {OWN: F.col(RANGE) == F.col(OWN), SERIES: F.xxhash64(key, RANGE)}).drop("_place", "_first")


def passed_on(computed: DataFrame, columns: list[str], key: str, time: str) -> DataFrame:
    """One row per range: ``<column>_ended``, ``<sum>_before`` and ``<rsi>_before`` of the earlier ranges."""
    values = F.struct(*columns, MOVED)
    ends = computed.groupBy(key, RANGE).agg(
        F.max_by(values, F.when(F.col(OWN), F.col(time))).alias("last"),
        F.max_by(values, F.when(~F.col(OWN), F.col(time))).alias("copy"))
    order = Window.partitionBy(key).orderBy(RANGE)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    ends = ends.withColumn("before", F.lag("last").over(order))
    carried = {}
    for c in columns:
        missing = F.col("before").isNotNull() & F.col(f"before.{c}").isNull()
        carried[f"{c}_ended"] = F.max(missing).over(so_far)
        if c in SUMS:
            step = F.col(f"before.{c}") - F.col(f"copy.{c}")
            carried[f"{c}_before"] = F.coalesce(F.sum(step).over(so_far), F.lit(0.0))
        elif c.startswith("rsi"):
            carried[f"{c}_before"] = F.last(F.when(F.col(f"before.{MOVED}"), F.col(f"before.{c}")), ignorenulls=True).over(so_far)
    return ends.select(key, RANGE, *[v.alias(n) for n, v in carried.items()])


def joined_value(column: str) -> Column:
    value, before = F.col(column), F.col(f"{column}_before") if column in SUMS or column.startswith("rsi") else None
    if column in SUMS:
        value = finite_or_null(value + before)
    elif column.startswith("rsi"):
        value = F.when(F.col(MOVED), value).otherwise(F.coalesce(before, value))
    return F.when(~F.col(f"{column}_ended"), value)


def add_indicators_in_ranges(df: DataFrame, long: DataFrame | None, columns: Iterable[str] = INDICATOR_COLUMNS,
                             key: str = KEY, time: str = TIME, range_rows: int = RANGE_ROWS,
                             periods: Periods = Periods()) -> DataFrame:
    """Like ``add_indicators``, with the series named in ``long`` computed in ranges by many tasks.

    ``long`` comes from :func:`long_series`; the other series are computed as ever. ``time``
    is unique in a series.
    """
    columns = list(columns)
    if long is None:
        return add_indicators(df, columns, key, time, periods=periods)
    copied = WARM_UP * longest_period(columns, periods)
    if copied >= range_rows:
        raise ValueError(f"ranges of {range_rows} rows are too short: {copied} rows are copied to the next")
    short = add_indicators(df.join(long, key, "left_anti"), columns, key, time, periods=periods)
    recursive = [c for c in columns if is_recursive(c)]
    rows = cut(df.join(long, key, "left_semi"), range_rows, copied, key, time)
    # Far more partitions than ranges, so that hardly two ranges share a task.
    ranges = long.agg(F.sum(F.ceil(F.col("rows") / range_rows))).first()[0] or 1
    rows = rows.repartition(4 * int(ranges), SERIES)
    order = Window.partitionBy(SERIES).orderBy(time)
    moves = F.coalesce(F.col("close") != F.lag("close").over(order), F.lit(False))
    rows = rows.withColumn(MOVED, moves).withColumn(MOVED, F.max(MOVED).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    computed = add_indicators(rows, columns, SERIES, time, periods=periods).drop(SERIES)
    if recursive:
        computed = kept(computed, "indicator-ranges")
        computed = computed.join(F.broadcast(passed_on(computed, recursive, key, time)), [key, RANGE])
        computed = computed.withColumns({c: joined_value(c) for c in recursive})
    return computed.where(OWN).select(*short.columns).unionByName(short)
