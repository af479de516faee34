"""What trading on forecasts would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.constants import KEY, TIME


def backtest(forecasts: DataFrame, closes: DataFrame) -> DataFrame:
    """Positions, returns and drawdown of a portfolio that follows ``forecasts`` each day.

    ``forecasts`` has ``ticker``, ``date`` and ``y_hat``; ``closes`` has every row's ``close``,
    held until the ticker's next row. A day's weights are its forecasts over the sum of their
    sizes, so long and short positions together are worth 1; without any forecast but zero
    they are 0. ``total_return`` adds up the days' returns, and ``drawdown`` is how far it lies
    below its highest point so far, or below 0 if it never was higher.
    """
    series = Window.partitionBy(KEY).orderBy(TIME)
    close = lambda c: c.cast("double")
    held = closes.select(KEY, TIME, (close(F.lead("close").over(series)) / close(F.col("close")) - 1).alias("next_return"))
    size = forecasts.groupBy(TIME).agg(F.sum(F.abs("y_hat")).alias("_size"))
    weight = F.when(F.col("_size") == 0, 0.0).otherwise(F.col("y_hat") / F.col("_size"))
    rows = forecasts.join(size, TIME).join(held, [KEY, TIME]).select(KEY, TIME, "y_hat", weight.alias("weight"), "next_return")
    days = rows.groupBy(TIME).agg(F.sum(F.col("weight") * F.col("next_return")).alias("day_return"))
    so_far = Window.orderBy(TIME).rowsBetween(Window.unboundedPreceding, 0)  # one row for each day
    days = days.withColumn("total_return", F.sum("day_return").over(so_far))
    days = days.withColumn("drawdown", F.greatest(F.max("total_return").over(so_far), F.lit(0.0)) - F.col("total_return"))
    return rows.join(days, TIME).select(KEY, TIME, "y_hat", "weight", "next_return", "day_return", "total_return", "drawdown")
