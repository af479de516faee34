"""Forecasting: the ridge forecaster's held-out error and the LSTM forward pass."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_root
from tickframe.constants import TARGET
from tickframe.operators.sample_blocks import sample_blocks
from tickframe.plans import jobs
from tickframe.plans.dataset import lookback_samples


def test_forecaster_beats_bound_on_test(spark):
    tables = os.path.join(data_root(), "sf0.01")
    out = jobs.fit_forecaster(spark, tables)
    samples = jobs.PanelStages(spark, tables, "forecast_test").sample_index()
    train_mean = samples.where("split = 'train'").agg(F.avg("y")).first()[0]
    rows = out.toPandas()
    assert set(rows["split"]) <= {"val", "test"}
    assert rows["sample_id"].is_unique
    assert len(rows) == samples.where("split <> 'train'").count()
    assert np.isfinite(rows["y_hat"]).all() and (rows["y_hat"].abs() <= 1).all()
    test = rows[rows["split"] == "test"]
    mae = (test["y_hat"] - test["y"]).abs().mean()
    baseline = (train_mean - test["y"]).abs().mean()
    assert mae <= 1.05 * baseline


def sig(v):
    return 1 / (1 + np.exp(-v))


def naive_lstm(x, w):
    """One sample at a time, one step at a time: the textbook cell."""
    layers = sum(1 for k in w if k.startswith("weight_ih_l"))
    out = []
    for sample in x:
        seq = [row.astype(np.float64) for row in sample]
        for layer in range(layers):
            w_ih, w_hh = w[f"weight_ih_l{layer}"], w[f"weight_hh_l{layer}"]
            b = w[f"bias_ih_l{layer}"] + w[f"bias_hh_l{layer}"]
            hdim = w_hh.shape[1]
            h, c, nxt = np.zeros(hdim), np.zeros(hdim), []
            for xt in seq:
                z = w_ih @ xt + w_hh @ h + b
                i, f, g, o = (z[k * hdim:(k + 1) * hdim] for k in range(4))
                c = sig(f) * c + sig(i) * np.tanh(g)
                h = sig(o) * np.tanh(c)
                nxt.append(h)
            seq = nxt
        y = float(w["fc.weight"] @ seq[-1] + w["fc.bias"])
        out.append(max(-1.0, min(1.0, y)))
    return np.array(out)


def scaled_rows(spark):
    """Three tickers: less than, exactly and more than a window and several blocks."""
    rng = np.random.default_rng(9)
    rows = [(ticker, dt.date(2000, 1, 1) + dt.timedelta(days=i), float(rng.normal()), *map(float, rng.normal(size=4)))
            for ticker, n in (("A", 7), ("B", 9), ("C", 100)) for i in range(n)]
    return spark.createDataFrame(rows, f"ticker string, date date, {TARGET} float, a float, b float, c float, d float")
