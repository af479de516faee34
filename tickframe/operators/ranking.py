"""How well features rank series: daily rank correlation with a target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.constants import TIME

#: Values that a task ranks, about.
TASK_VALUES = 500_000


def mean_rank(value: str, within: list[str]) -> Column:
    """Rank of ``value`` among the rows that share ``within``; equal values share the mean of their ranks."""
    first = F.rank().over(Window.partitionBy(*within).orderBy(value))
    ties = F.count(F.lit(1)).over(Window.partitionBy(*within, value))
    return first + (ties - 1) / F.lit(2.0)


def daily_rank_correlation(rows: DataFrame, features: list[str], target: str, time: str = TIME) -> DataFrame:
    """``feature``, date and ``ic``: Spearman correlation of feature and target over a date's rows.

    ``ic`` is null where the feature or the target has one value only. ``rows`` is
    counted first: the more values there are, the more tasks rank them, so that the
    sorts of one task stay small.
    """
    tasks = rows.count() * len(features) // TASK_VALUES + 1
    # Adding zero turns -0.0 into 0.0, which it equals.
    value = lambda c: (F.col(c).cast("double") + F.lit(0.0)).alias(c)
    ranked = rows.select(time, *map(value, features), value(target)).withColumn("_y", mean_rank(target, [time]))
    long = ranked.unpivot([time, "_y"], features, "feature", "_value").repartition(tasks, time, "feature")
    long = long.withColumn("_x", mean_rank("_value", [time, "feature"]))
    sums = long.groupBy(time, "feature").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("_x") * F.col("_y")).alias("_xy"),
        F.sum(F.col("_x") * F.col("_x")).alias("_xx"), F.sum(F.col("_y") * F.col("_y")).alias("_yy"))
    square = F.col("_n") * (F.col("_n") + 1) * (F.col("_n") + 1) / F.lit(4.0)  # n times the squared mean rank
    spread = F.sqrt(F.col("_xx") - square) * F.sqrt(F.col("_yy") - square)
    return sums.select("feature", time, F.when(spread > 0, (F.col("_xy") - square) / spread).alias("ic"))


def rank_features(rows: DataFrame, features: list[str], target: str, time: str = TIME) -> DataFrame:
    """Per feature: days with a correlation (``days``), their plain mean (``mean_ic``) and deviation (``std_ic``)."""
    daily = daily_rank_correlation(rows, features, target, time)
    found = daily.groupBy("feature").agg(
        F.count("ic").alias("days"), F.round(F.avg("ic"), 6).alias("mean_ic"), F.round(F.stddev_samp("ic"), 6).alias("std_ic"))
    names = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(found, "feature", "left").select("feature", F.coalesce("days", F.lit(0)).alias("days"), "mean_ic", "std_ic")
