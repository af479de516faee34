"""Series cut into ranges have the same indicators as whole ones."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.constants import INDICATOR_COLUMNS
from tickframe.operators.indicators import Periods, add_indicators
from tickframe.operators.long_series import add_indicators_in_ranges, long_series
from tickframe.plans.features import build_features

ROWS, RANGE = 9_000, 2_000
SHORT = Periods(fast=3, slow=6, signal=4, stochastic=5, stochastic_mean=2, change=4, bollinger=6, money_flow=5, volume=7)
COLUMNS = ["sma_9", "ema_3", "ema_6", "macd", "macd_signal", "rsi_5", "stoch_k", "stoch_d", "roc", "atr_7", "bollinger_h", "bollinger_w",
           "obv", "mfi", "vpt", "return_1d", "log_return", "volatility_5", "price_range_pct", "volume_delta", "volume_z"]


def series(name, seed, rows=ROWS, **changes):
    rng = np.random.default_rng(seed)
    close = np.round(50 * np.exp(np.cumsum(rng.normal(0, 0.01, rows))), 2)
    volume = rng.integers(1_000, 9_000, rows).astype(float)
    for (at, to), value in changes.get("close", {}).items():
        close[at:to] = close[at] if value is None else value
    for (at, to), value in changes.get("volume", {}).items():
        volume[at:to] = value
    start = dt.date(1990, 1, 1)
    return [(name, start + dt.timedelta(days=i), float(c), float(c * 1.01), float(c * 0.99), float(c), float(c), float(v), "x")
            for i, (c, v) in enumerate(zip(close, volume, strict=True))]


@pytest.fixture(scope="module")
def bars(spark):
    rows = series("WHOLE", 1) + series("TINY", 2, 100)
    rows += series("FLAT", 3, close={(2_500, 6_500): None})  # unchanged closes over more than a range
    rows += series("ENDED", 4, close={(3_100, 3_101): float("inf")}, volume={(5_000, 5_001): float("nan")})
    return spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, close double, adj_close double, volume double, exchange string")


def test_equals_whole_series(spark, bars):
    long = long_series(bars, RANGE)
    assert {r.ticker for r in long.collect()} == {"WHOLE", "FLAT", "ENDED"}
    got = add_indicators_in_ranges(bars, long, COLUMNS, range_rows=RANGE, periods=SHORT)
    want = add_indicators(bars, COLUMNS, periods=SHORT)
    assert got.columns == want.columns
    a, b = (df.orderBy("ticker", "date").toPandas() for df in (got, want))
    assert a[["ticker", "date"]].equals(b[["ticker", "date"]])
    for c in COLUMNS:
        x, y = a[c].to_numpy(float), b[c].to_numpy(float)
        assert (np.isnan(x) == np.isnan(y)).all(), c
        scale = np.nanmax(np.abs(y)) if c in ("obv", "vpt") else 1.0  # sums round in another order
        assert np.allclose(x, y, rtol=1e-9, atol=1e-9 * max(scale, 1.0), equal_nan=True), c


def test_many_tasks_share_one_series(spark):
    """Each range of a series is a partition key of its own."""
    one = spark.range(200_000).select(
        F.lit("A").alias("ticker"), F.timestamp_seconds("id").alias("date"), *[(50 + F.sin(F.col("id") / 50)).alias(c) for c in ("open", "high", "low", "close", "adj_close")],
        F.lit(10.0).alias("volume"), F.lit("x").alias("exchange"))
    got = add_indicators_in_ranges(one, long_series(one, 20_000), ["ema_12"], range_rows=20_000)
    want = add_indicators(one, ["ema_12"])
    assert got.count() == 200_000
    assert got.join(want.withColumnRenamed("ema_12", "whole"), "date").where("abs(ema_12 - whole) > 1e-9 or (ema_12 is null) <> (whole is null)").isEmpty()


def test_short_series_need_no_cut(bars):
    assert long_series(bars, 100_000) is None
    assert set(add_indicators_in_ranges(bars, None).columns) == {*bars.columns, *INDICATOR_COLUMNS}
    with pytest.raises(ValueError):
        add_indicators_in_ranges(bars, long_series(bars, 50), range_rows=100)


def test_feature_table_of_long_series(spark, bars):
    want = build_features(bars)
    got = build_features(bars, long=long_series(bars, 8_000), range_rows=8_000)
    assert got.columns == want.columns and got.count() == want.count() > 10_000
    both = got.join(want.select("ticker", "date", F.col("rsi_14").alias("whole"), F.col("obv").alias("sum")), ["ticker", "date"])
    assert both.count() == want.count() and both.where("abs(rsi_14 - whole) > 1e-4 or abs(obv / sum - 1) > 1e-6").isEmpty()
