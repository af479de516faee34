"""Row and series filters.

Series-level gates (keep or drop a whole ticker) are evaluated as window
aggregates over ``partitionBy(ticker)``. That reuses the hash partitioning
the indicator windows already paid for, so a gate placed next to them costs
no extra exchange; on its own it is one shuffle, like the equivalent
``left_semi`` join against grouped counts but without the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.constants import KEY, MIN_DATE, PRICE_VOLUME_COLUMNS, TIME
from tickframe.functions.numeric import is_finite
from tickframe.sources.tables import kept

# Largest table of series names that is sent to every executor.
BROADCAST_BYTES = 100_000_000


def filter_since(df: DataFrame, min_date: str = MIN_DATE, time: str = TIME) -> DataFrame:
    """Keeps rows dated on or after ``min_date``; NULL dates go too. Pushed into the scan."""
    return df.where(F.col(time) >= F.lit(min_date).cast("date"))


def keep_min_rows(df: DataFrame, n: int, key: str = KEY, time: str | None = None) -> DataFrame:
    """Keeps whole series holding at least ``n`` rows.

    With ``time`` the count runs over the series in time order, so it shares
    the sort of the time-ordered windows that usually follow.
    """
    w = Window.partitionBy(key)
    if time:
        w = w.orderBy(time).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    size = F.count(F.lit(1)).over(w)
    return df.withColumn("_series_rows", size).where(F.col("_series_rows") >= n).drop("_series_rows")


def drop_series_where(df: DataFrame, bad_row: Column, key: str = KEY) -> DataFrame:
    """Drops every series in which ``bad_row`` holds on any row."""
    flag = F.max(F.coalesce(bad_row, F.lit(False)).cast("int")).over(Window.partitionBy(key))
    return df.withColumn("_series_bad", flag).where(F.col("_series_bad") == 0).drop("_series_bad")


def drop_non_positive_series(df: DataFrame, col: str = "close", key: str = KEY) -> DataFrame:
    """Drops a whole ticker if any of its closes is zero or negative."""
    return drop_series_where(df, F.col(col) <= 0, key)


def all_finite(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(F.col(c))
    return cond


def drop_non_finite_rows(df: DataFrame, float_cols: list[str] | None = None) -> DataFrame:
    """Drops rows holding a NULL, NaN or infinite float, or a NULL in any other column."""
    numeric = {f.name for f in df.schema.fields
               if f.dataType.typeName() in ("float", "double")}
    float_cols = float_cols if float_cols is not None else [c for c in df.columns if c in numeric]
    others = [c for c in df.columns if c not in float_cols]
    cond = all_finite(float_cols)
    for c in others:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def drop_non_finite_series(df: DataFrame, cols: list[str] = PRICE_VOLUME_COLUMNS,
                           key: str = KEY) -> DataFrame:
    """Drops a whole ticker if any listed value on any of its rows is not finite."""
    return drop_series_where(df, ~all_finite(cols), key)


def drop_invalid_label_series(df: DataFrame, raw: str = "_raw_label", key: str = KEY,
                              time: str = TIME) -> DataFrame:
    """Drops a ticker whose raw label is missing or not finite on any row but its last."""
    has_next = F.lead(F.lit(1)).over(Window.partitionBy(key).orderBy(time)).isNotNull()
    df = df.withColumn("_has_next", has_next)
    df = drop_series_where(df, F.col("_has_next") & ~is_finite(F.col(raw)), key)
    return df.drop("_has_next")


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drops rows missing any listed value (NULL, or NaN in a float column); +-inf stays."""
    return df.na.drop(subset=cols)


def keep_series(df: DataFrame, per_series_ok: Column, key: str = KEY) -> DataFrame:
    """Keeps the rows of series whose aggregate condition holds, without shuffling rows.

    ``per_series_ok`` is an aggregate expression (for example ``count(*) >= n``).
    The per-series table is built with map-side partial aggregation and joined
    back as a semi-join, broadcast if it has at most ``BROADCAST_BYTES``; the rows
    themselves then never move, so a series holding a large share of all rows does
    not land in one task. Use the window gates instead next to per-series windows, where
    the rows are already partitioned by series.
    """
    good = kept(df.groupBy(key).agg(per_series_ok.alias("_ok")).where("_ok").select(key), "kept-series")
    size = good.agg(F.sum(F.octet_length(F.col(key).cast("string")) + 16)).first()[0] or 0
    return df.join(F.broadcast(good) if size <= BROADCAST_BYTES else good, key, "left_semi")


def keep_min_rows_joined(df: DataFrame, n: int, key: str = KEY) -> DataFrame:
    """:func:`keep_min_rows` as an aggregate and semi-join (no row shuffle)."""
    return keep_series(df, F.count(F.lit(1)) >= n, key)


def drop_non_positive_series_joined(df: DataFrame, col: str = "close", key: str = KEY) -> DataFrame:
    """:func:`drop_non_positive_series` as an aggregate and semi-join (no row shuffle)."""
    return keep_series(df, ~F.bool_or(F.coalesce(F.col(col) <= 0, F.lit(False))), key)


def drop_non_finite_series_joined(df: DataFrame, cols: list[str] = PRICE_VOLUME_COLUMNS,
                                  key: str = KEY) -> DataFrame:
    """:func:`drop_non_finite_series` as an aggregate and semi-join (no row shuffle)."""
    return keep_series(df, F.bool_and(all_finite(cols)), key)
