"""Regimes against a search over all cuttings; the backtest against plain loops."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from tickframe.operators.backtest import backtest
from tickframe.operators.regimes import FLOOR, change_points, volatility_regimes


def cost(x, cuts):
    return sum((b - a) * math.log(np.mean(x[a:b] ** 2) + FLOOR) for a, b in zip(cuts, cuts[1:], strict=False)) + 2 * math.log(len(x)) * (len(cuts) - 2)


def least_cost(x, least):
    best = {0: -2 * math.log(len(x))}
    for t in range(least, len(x) + 1):
        best[t] = min(best[s] + 2 * math.log(len(x)) + (t - s) * math.log(np.mean(x[s:t] ** 2) + FLOOR) for s in best if s <= t - least)
    return best[len(x)]


@pytest.mark.parametrize("seed", range(6))
def test_cheapest_cutting(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.choice([0.005, 0.01, 0.03, 0.0], 8)
    x = np.concatenate([rng.normal(0, s, rng.integers(5, 90)) for s in sizes])
    cuts = change_points(x)
    assert cuts[0] == 0 and cuts[-1] == len(x) and min(np.diff(cuts)) >= 20
    assert cost(x, cuts) == pytest.approx(least_cost(x, 20), abs=1e-6)
    assert change_points(-x) == cuts


def test_regimes_of_each_ticker(spark):
    rng = np.random.default_rng(2)
    calm, wild = rng.normal(0, 0.005, 200), rng.normal(0, 0.05, 100)
    day = lambda i: dt.date(2001, 1, 1) + dt.timedelta(days=2 * i)
    rows = [("A", day(i), float(v)) for i, v in enumerate([*calm, *wild])] + [("B", day(i), 0.0) for i in range(30)] + [("C", day(0), 0.1)]
    got = volatility_regimes(spark.createDataFrame(rows[::-1], "ticker string, date date, log_return double")).orderBy("ticker", "regime").collect()
    assert [r.ticker for r in got] == ["A", "A", "B", "C"]
    assert abs(got[0].rows - 200) <= 5 and got[0].rows + got[1].rows == 300
    assert got[0].first_date == day(0) and got[1].first_date == day(got[0].rows) and got[1].last_date == day(299)
    assert got[1].volatility > 5 * got[0].volatility and got[2].volatility == 0 and got[3].volatility == pytest.approx(0.1)


def test_backtest_adds_up_days(spark):
    rng = np.random.default_rng(4)
    day = lambda i: dt.date(2001, 1, 1) + dt.timedelta(days=i)
    closes = {(t, day(i)): float(rng.uniform(5, 9)) for t in "ABC" for i in range(12) if (t, i) != ("B", 5)}
    hats = {(t, d): 0.0 if d == day(3) else float(rng.normal()) for t, d in closes if day(1) <= d < day(11)}
    table = lambda rows, column: spark.createDataFrame([(*k, v) for k, v in rows.items()], f"ticker string, date date, {column} double")
    got = {(r.ticker, r.date): r for r in backtest(table(hats, "y_hat"), table(closes, "close")).collect()}
    size, earned = defaultdict(float), defaultdict(float)
    for (_, d), v in hats.items():
        size[d] += abs(v)
    held = {k: closes[k[0], min(d for t, d in closes if t == k[0] and d > k[1])] / closes[k] - 1 for k in hats}
    weight = {k: v / size[k[1]] if size[k[1]] else 0.0 for k, v in hats.items()}
    for k in hats:
        earned[k[1]] += weight[k] * held[k]
    total, top, expected = 0.0, 0.0, {}
    for d in sorted(earned):
        total += earned[d]
        top = max(top, total)
        expected[d] = (earned[d], total, top - total)
    assert got.keys() == hats.keys()
    for k, r in got.items():
        assert tuple(r)[2:] == pytest.approx((hats[k], weight[k], held[k], *expected[k[1]]), abs=1e-12)
