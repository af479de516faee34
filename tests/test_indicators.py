"""Indicators against hand-computed vectors and a plain Python recursion."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.operators import indicators as ind


def bars(spark, closes, ticker="T", volumes=None, start=dt.date(2000, 1, 3)):
    volumes = volumes or [100.0 * (i + 1) for i in range(len(closes))]
    rows = [
        (ticker, start + dt.timedelta(days=i), float(c), float(c) + 1, float(c) - 1,
         float(c), float(c), float(v), "nasdaq")
        for i, (c, v) in enumerate(zip(closes, volumes))
    ]
    return spark.createDataFrame(
        rows, "ticker string, date date, open float, high float, low float, close float, "
              "adj_close float, volume float, exchange string")


def column(df, name):
    return [r[name] for r in df.orderBy("ticker", "date").select(name).collect()]


def approx(values, expected, tol=1e-5):
    assert len(values) == len(expected)
    for got, want in zip(values, expected):
        if want is None:
            assert got is None
        else:
            assert got is not None and abs(got - want) < tol, (values, expected)


HAND = [10, 11, 11, 9, 12]


def test_hand_vectors_period_three(spark):
    three = ind.Periods(fast=2, slow=3, signal=2, stochastic=3, stochastic_mean=2, change=3,
                        bollinger=3, money_flow=3, volume=3)
    names = ["sma_3", "ema_3", "macd", "macd_signal", "rsi_3", "atr_3", "stoch_k", "stoch_d", "roc",
             "bollinger_h", "bollinger_l", "bollinger_w", "obv", "mfi", "vpt", "return_1d", "log_return",
             "volatility_3", "price_range_pct", "volume_delta", "volume_z"]
    df = ind.add_indicators(bars(spark, HAND), names, periods=three)
    assert set(df.columns) == {*bars(spark, HAND).columns, *names}
    got = df.orderBy("date").toPandas().astype(object)
    got = {n: [None if v != v or v is None else v for v in got[n]] for n in names}
    approx(got["sma_3"], [None, None, 10.666667, 10.333333, 10.666667])
    approx(got["ema_3"], [None, None, 10.75, 9.875, 10.9375])
    approx(got["macd"], [None, None, 0.138889, -0.245370, 0.272377])
    approx(got["macd_signal"], [None, None, None, -0.117284, 0.142490])
    approx(got["rsi_3"], [None, None, 100, 18.181818, 71.2])
    approx(got["atr_3"], [None, None, 2, 2.333333, 2.888889])
    approx(got["stoch_k"], [None, None, 66.666667, 25, 80])
    approx(got["stoch_d"], [None, None, None, 45.833333, 52.5])
    approx(got["roc"], [None, None, None, -10, 9.090909])
    approx(got["bollinger_h"], [None, None, 11.609476, 12.218951, 13.161105])
    approx(got["bollinger_l"], [None, None, 9.723858, 8.447715, 8.172228])
    approx(got["bollinger_w"], [None, None, 17.677670, 36.495834, 46.770717])
    approx(got["obv"], [100, 300, 600, 200, 700])
    approx(got["mfi"], [None, None, 100, 37.931034, 62.5])
    approx(got["vpt"], [None, 20, 20, -52.727273, 113.939394])
    approx(got["return_1d"], [None, 0.1, 0, -0.181818, 0.333333])
    approx(got["log_return"], [None, 0.095310, 0, -0.200671, 0.287682])
    approx(got["volatility_3"], [None, None, None, 0.151084, 0.245465])
    approx(got["price_range_pct"], [0.2, 0.181818, 0.181818, 0.222222, 0.166667])
    approx(got["volume_delta"], [None, 100, 100, 100, 100])
    approx(got["volume_z"], [None, None, 1, 1, 1])


def test_hand_vector_of_labels(spark):
    df = ind.clipped_label(ind.with_series_helpers(bars(spark, HAND)))
    approx(column(df, "target_log_return_1d"), [0.095310, 0, -0.2, 0.2, None])


def python_recurrence(xs, alpha, seed_row, seed, show_from):
    out, s = [], None
    for i, x in enumerate(xs, start=1):
        if i == seed_row:
            s = seed
        elif i > seed_row:
            s = (1 - alpha) * s + alpha * x
        out.append(s if i >= show_from else None)
    return out


@pytest.mark.parametrize("n", [12, 26])
def test_blocked_scan_matches_recursion_on_long_series(spark, n):
    rnd = random.Random(n)
    closes = [50.0]
    for _ in range(1500):
        closes.append(max(1.0, closes[-1] * math.exp(rnd.gauss(0, 0.03))))
    closes = [float(_f32(c)) for c in closes]
    df = ind.add_indicators(bars(spark, closes), [f"ema_{n}"])
    alpha = 2 / (n + 1)
    approx(column(df, f"ema_{n}"), python_recurrence(closes, alpha, 1, closes[0], n), tol=1e-9)


def _f32(x):
    import numpy as np
    return np.float32(x)


def test_bad_input_poisons_recursive_but_not_rolling(spark):
    closes = [10.0 + (i % 7) for i in range(70)]
    df = bars(spark, closes)
    bad_day = dt.date(2000, 1, 3) + dt.timedelta(days=25)
    df = df.withColumn("close", F.when(F.col("date") == F.lit(bad_day), F.lit(float("inf")))
                       .otherwise(F.col("close")))
    out = ind.add_indicators(df, ["ema_12", "sma_20", "obv"]).orderBy("date").collect()
    bad = 25
    assert all(r["ema_12"] is None for r in out[bad:])
    assert out[bad - 1]["ema_12"] is not None
    # The rolling mean recovers once the bad close leaves its 20-row frame.
    assert out[bad + 20]["sma_20"] is not None
    assert all(r["sma_20"] is None for r in out[bad:bad + 20])
    assert all(r["obv"] is None for r in out[bad:])


def test_series_never_mix(spark):
    a = bars(spark, HAND, ticker="A")
    b = bars(spark, [20, 21, 22, 23, 24], ticker="B")
    both = ind.add_indicators(a.unionByName(b), ["return_1d"])
    first_b = both.where("ticker = 'B'").orderBy("date").first()
    assert first_b["return_1d"] is None


def test_constant_volume_gives_zero_z(spark):
    df = bars(spark, [10 + i % 3 for i in range(25)], volumes=[500.0] * 25)
    z = column(ind.add_indicators(df, ["volume_z"]), "volume_z")
    assert z[:19] == [None] * 19 and all(v == 0 for v in z[19:])


def test_rsi_through_flat_stretches_and_bad_closes(spark):
    """The indicator set keeps RSI over 3,000 unchanged closes, and ends it at an infinite one."""
    closes = [10 + (i * 7 % 5) for i in range(40)] + [12.0] * 3000 + [13.0, 12.5]
    bad = [*closes[:30], float("inf"), *closes[30:60]]
    start = dt.date(2000, 1, 1)
    rows = [(t, start + dt.timedelta(days=i), *[float(c)] * 5, 1.0, "x")
            for t, series in (("flat", closes), ("bad", bad)) for i, c in enumerate(series)]
    df = spark.createDataFrame(rows, "ticker string, date date, open double, high double, "
                               "low double, close double, adj_close double, volume double, exchange string")
    alone = ind.add_indicators(df, ["rsi_14"]).orderBy("ticker", "date").toPandas()
    every = ind.add_indicators(df).orderBy("ticker", "date").toPandas()
    for got in (alone, every):
        flat = got[got.ticker == "flat"].rsi_14.to_numpy()
        assert np.allclose(flat[40:3040], flat[40], rtol=0, atol=1e-9) and 20 < flat[40] < 80
        ended = got[got.ticker == "bad"].rsi_14
        assert ended[:30].notna().sum() == 17 and ended[30:].isna().all()
    assert np.allclose(alone.rsi_14, every.rsi_14, equal_nan=True)
