"""Calm and turbulent regimes of a series: the cheapest cutting at changes of volatility."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickframe.constants import KEY, TIME
from tickframe.operators.series import apply_per_series

#: Rows of a regime at least, and the variance added so that flat stretches have a cost.
LEAST_ROWS, FLOOR = 20, 1e-12


def change_points(returns: np.ndarray, least: int = LEAST_ROWS) -> list[int]:
    """Starts of the regimes of a series of returns, and its length at the end.

    The cost of a regime is n ln(v + FLOOR), with v the mean square of its n returns; each
    regime after the first costs 2 ln(N) more. The best cutting of the first t returns ends
    with a regime that starts at some s, after the best cutting of the first s. A start that
    costs more than to begin anew at t can't win later on, so few starts are tried.
    """
    n = len(returns)
    if n < 2 * least:
        return [0, n]
    squares = np.concatenate([[0.0], np.cumsum(np.square(returns, dtype=float))])
    extra = 2 * np.log(n)
    best, came_from = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    starts, before, until = np.zeros(0, int), np.zeros(0), np.zeros(0)
    for t in range(least, n + 1):
        s = t - least
        if s == 0 or s >= least:
            starts, until = np.append(starts, s), np.append(until, np.inf)
            before = np.append(before, 0.0 if s == 0 else best[s] + extra)
        open_ = until > t
        if not open_.all():
            starts, before, until = starts[open_], before[open_], until[open_]
        rows = t - starts
        cost = before + rows * np.log((squares[t] - squares[starts]) / rows + FLOOR)
        at = int(np.argmin(cost))
        best[t], came_from[t] = cost[at], starts[at]
        # A regime that begins at t has ``least`` rows from then on only.
        until = np.where(cost > best[t] + extra, np.minimum(until, t + least), until)
    cuts = [n]
    while cuts[-1]:
        cuts.append(int(came_from[cuts[-1]]))
    return cuts[::-1]


def volatility_regimes(df: DataFrame, returns: str = "log_return", least: int = LEAST_ROWS) -> DataFrame:
    """``ticker``, ``regime`` (from 0), ``first_date``, ``last_date``, ``rows`` and ``volatility`` of all regimes.

    ``volatility`` is the root mean square of the regime's ``returns``. A series of less
    than two regimes' rows is one regime.
    """

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        values, dates = series[returns].to_numpy(float), series[TIME]
        cuts = change_points(values, least)
        ranges = list(zip(cuts, cuts[1:], strict=False))
        return pd.DataFrame({
            KEY: series[KEY].iloc[0], "regime": range(len(ranges)), "first_date": [dates.iloc[a] for a, _ in ranges], "last_date": [dates.iloc[b - 1] for _, b in ranges],
            "rows": [b - a for a, b in ranges], "volatility": [float(np.sqrt(np.mean(values[a:b] ** 2))) for a, b in ranges]})

    date = df.schema[TIME].dataType.simpleString()
    schema = f"{KEY} string, regime int, first_date {date}, last_date {date}, rows long, volatility double"
    return apply_per_series(df.select(KEY, TIME, returns), cut, schema, min_rows=1)
