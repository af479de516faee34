"""Yearly forecasts learn from earlier years alone."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tickframe.constants import TARGET
from tickframe.operators.walk_forward import walk_forward, window_inputs


def forecasts(df):
    samples = window_inputs(df.withColumn("known", F.year(F.date_add("date", 1))), "known", lookback=5, cols=["a", "b"])
    return {(r["ticker"], r["date"]): r for r in walk_forward(samples, "known").collect()}


def test_later_rows_change_no_earlier_forecast(spark):
    rng = np.random.default_rng(6)
    rows, start = [], dt.date(2001, 10, 1)
    for ticker in ("A", "B"):
        a = rng.normal(size=800)
        # The label follows the value of the row before, which a forecast can use.
        rows += [(ticker, start + dt.timedelta(days=i), float(a[i]), -1e12 * float(a[i] > 0), float(0.05 * a[i - 1])) for i in range(800)]
    df = spark.createDataFrame(rows, f"ticker string, date date, a double, b double, {TARGET} float")
    got = forecasts(df)
    assert min(d for _, d in got) == dt.date(2002, 1, 1)  # no label was known before 2001 ended
    # A ticker's first five rows give no sample; the label of 31 December is known in January.
    assert got["A", dt.date(2002, 3, 1)]["train_samples"] == 2 * (92 - 5 - 1)
    error = np.mean([abs(r["y_hat"] - r["y"]) for r in got.values()])
    assert error < 0.8 * np.mean([abs(r["y"]) for r in got.values()])
    late = F.col("date") >= "2003-01-01"
    changed = forecasts(df.withColumn("a", F.when(late, 1e9).otherwise(F.col("a"))).withColumn(TARGET, F.when(late, 0.2).otherwise(F.col(TARGET)).cast("float")))
    for key, r in got.items():
        if key[1].year < 2003:
            assert abs(changed[key]["y_hat"] - r["y_hat"]) < 1e-12
