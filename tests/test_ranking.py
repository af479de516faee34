"""Daily rank correlation of features with the next return, against pandas."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tickframe.operators import ranking
from tickframe.operators.ranking import rank_features


def test_rank_correlation_matches_pandas(spark):
    rng = np.random.default_rng(2)
    # Made-up values with many ties; one date has one row, one feature never varies.
    rows = [(dt.date(2020, 1, 1 + day), float(rng.integers(-2, 4)), float(rng.normal()), 5.0, float(rng.integers(0, 5)))
            for day in range(12) for _ in range(1 if day == 3 else 9)]
    rows.append((dt.date(2020, 1, 1), -0.0, 0.0, 5.0, 1.0))
    pdf = pd.DataFrame(rows, columns=["date", "a", "b", "flat", "y"])
    got = {r["feature"]: r for r in rank_features(spark.createDataFrame(pdf), ["a", "b", "flat"], "y").collect()}
    for name in ("a", "b"):
        daily = [g[name].rank().corr(g["y"].rank()) for _, g in pdf.groupby("date") if g[name].nunique() > 1 and g["y"].nunique() > 1]
        assert got[name]["days"] == len(daily) == 11
        assert abs(got[name]["mean_ic"] - np.mean(daily)) < 1e-6
        assert abs(got[name]["std_ic"] - np.std(daily, ddof=1)) < 1e-6
    assert tuple(got["flat"]) == ("flat", 0, None, None)


def test_increasing_function_changes_nothing(spark):
    df = spark.range(60).selectExpr("date_add(date'2020-01-01', cast(id % 6 as int)) date", "cast(id * 7 % 31 as double) a", "cast(id * 11 % 17 as double) y")
    a = rank_features(df, ["a"], "y").collect()
    assert a == rank_features(df.withColumn("a", df.a * df.a * df.a + 3), ["a"], "y").collect()


def test_more_values_are_ranked_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "TASK_VALUES", 10)
    df = spark.range(200).selectExpr("date_add(date'2020-01-01', cast(id % 40 as int)) date", "cast(id * 7 % 31 as double) a", "cast(id * 11 % 17 as double) y")
    daily = ranking.daily_rank_correlation(df, ["a"], "y")
    assert daily.select(F.spark_partition_id()).distinct().count() > 8
