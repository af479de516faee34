"""Technical indicators per ticker as window expressions.

Conventions shared by every indicator:

* computed per ticker over rows in date order; offsets count rows, not days;
* arithmetic in double from the stored floats;
* NaN and +-inf inputs are treated as missing, and a value is NULL before its
  first defined row, when any input it uses is missing, or when it is not
  finite itself; recursive values stay NULL after a bad input.

Rolling values are ``agg(x).over(last n rows)`` guarded by ``count(x) == n``
so that a frame holding a missing input yields NULL instead of an average of
fewer values. All window expressions share one ``partitionBy(ticker)`` so the
whole indicator set costs one shuffle; :func:`add_indicators` groups them into
as few window passes as their dependencies allow and orders every pass by
(ticker, date) so one sort serves them. The recursive ones use the blocked
scan of :mod:`tickframe.operators.recurrence`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.constants import EPS, INDICATOR_COLUMNS, KEY, LABEL_CLIP, TARGET, TIME
from tickframe.functions.numeric import clip, finite_or_null, ratio
from tickframe.operators.recurrence import (
    BLOCK, Recurrence, add_recurrences, block_length, with_blocks)

RN, C, H, L_, V, C1 = "_rn", "_c", "_h", "_l", "_v", "_c1"
_HELPERS = [RN, C, H, L_, V, C1]


def _series(key: str, time: str) -> Window:
    return Window.partitionBy(key).orderBy(time)


def _last(key: str, time: str, n: int) -> Window:
    return _series(key, time).rowsBetween(-(n - 1), 0)


@dataclass(frozen=True)
class Periods:
    """Rows that indicators use whose names carry no number."""

    fast: int = 12  # of MACD
    slow: int = 26
    signal: int = 9
    stochastic: int = 14
    stochastic_mean: int = 3
    change: int = 10
    bollinger: int = 20
    money_flow: int = 14
    volume: int = 20


def _numbered(columns: set[str], kind: str) -> dict[str, int]:
    """The columns named ``kind_N``, and their N."""
    return {x: int(x[len(kind) + 1:]) for x in sorted(columns) if re.fullmatch(kind + r"_[1-9]\d*", x)}


def _running(key: str, time: str) -> Window:
    return _series(key, time).rowsBetween(Window.unboundedPreceding, 0)


def _guarded(agg: Column, x: Column, w: Window, n: int) -> Column:
    """agg over the frame when all n inputs of the frame are present."""
    return F.when(F.count(x).over(w) == n, agg.over(w))


def with_series_helpers(df: DataFrame, key: str = KEY, time: str = TIME,
                        price: str = "close") -> DataFrame:
    """Row number and finite double views of close, high, low and volume."""
    w = _series(key, time)
    df = df.withColumns({
        RN: F.row_number().over(w),
        C: finite_or_null(price),
        H: finite_or_null("high"),
        L_: finite_or_null("low"),
        V: finite_or_null("volume"),
    })
    return df.withColumn(C1, F.lag(C).over(w))


def drop_series_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*_HELPERS)


# ---------------------------------------------------------------- trend


def ema_spec(n: int) -> Recurrence:
    """EMA seeded with the first close; alpha = 2 / (n + 1); visible from row n."""
    return Recurrence(out=f"ema_{n}", x=F.col(C), alpha=2.0 / (n + 1),
                      seed_row=1, seed=F.col(C), show_from=n)


def macd(df: DataFrame, fast: int = 12, slow: int = 26) -> DataFrame:
    """MACD line: fast EMA minus slow EMA (visible where both are)."""
    return df.withColumn("macd", finite_or_null(F.col(f"ema_{fast}") - F.col(f"ema_{slow}")))


def macd_signal_spec(n: int = 9, slow: int = 26) -> Recurrence:
    """Signal line: EMA of MACD seeded on row ``slow``, shown from its n-th MACD value."""
    return Recurrence(out="macd_signal", x=F.col("macd"), alpha=2.0 / (n + 1),
                      seed_row=slow, seed=F.col("macd"), show_from=slow + n - 1)


# ---------------------------------------------------------------- momentum


def rsi_specs(n: int = 14) -> list[Recurrence]:
    """Wilder-smoothed gains and losses (alpha = 1/n), both seeded with 0 on row 1."""
    r, c, c1 = F.col(RN), F.col(C), F.col(C1)
    diff = c - c1
    # greatest() skips NULLs, so a missing close must make both NULL.
    gain = F.when(r == 1, F.lit(0.0)).when(diff.isNotNull(), F.greatest(diff, F.lit(0.0)))
    loss = F.when(r == 1, F.lit(0.0)).when(diff.isNotNull(), F.greatest(-diff, F.lit(0.0)))
    return [
        Recurrence(out=f"_rsi_{n}_gain", x=gain, alpha=1.0 / n, seed_row=1, seed=gain, show_from=n),
        Recurrence(out=f"_rsi_{n}_loss", x=loss, alpha=1.0 / n, seed_row=1, seed=loss, show_from=n),
    ]


def rsi_from_smoothed(df: DataFrame, n: int = 14, key: str = KEY,
                      time: str = TIME) -> DataFrame:
    """RSI from the smoothed gains and losses.

    Unchanged closes damp both alike and leave RSI as it is, so it is carried
    over them; after thousands of such rows both sums are too small to divide.
    """
    g, lo = F.col(f"_rsi_{n}_gain"), F.col(f"_rsi_{n}_loss")
    w = Window.partitionBy(key).orderBy(*([BLOCK, time] if BLOCK in df.columns else [RN]))
    value = finite_or_null(F.when(lo == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / lo)))
    df = df.withColumn("_rsi_own", F.when((F.col(C) != F.col(C1)) | F.lag(g).over(w).isNull(), value))
    carried = F.last("_rsi_own", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return df.withColumn(f"rsi_{n}", F.when(g.isNotNull() & lo.isNotNull(), carried)).drop(
        f"_rsi_{n}_gain", f"_rsi_{n}_loss", "_rsi_own")


# ---------------------------------------------------------------- volatility


def true_range() -> Column:
    """max(h - l, |h - prev close|, |l - prev close|); h - l on a series' first row."""
    h, lo, c1, r = F.col(H), F.col(L_), F.col(C1), F.col(RN)
    span = h - lo
    full = F.greatest(span, F.abs(h - c1), F.abs(lo - c1))
    # greatest() skips NULLs, so require every input explicitly.
    full = F.when(h.isNotNull() & lo.isNotNull() & c1.isNotNull(), full)
    return F.when(r == 1, span).otherwise(full)


# ---------------------------------------------------------------- labels


def forward_log_return(df: DataFrame, out: str = "_raw_label", key: str = KEY,
                       time: str = TIME) -> DataFrame:
    """ln(next close) - ln(close), NULL on a series' last row or for a non-positive close."""
    c = F.col(C)
    nxt = F.lead(c).over(_series(key, time))
    raw = F.when((c > 0) & (nxt > 0), F.ln(nxt) - F.ln(c))
    return df.withColumn(out, finite_or_null(raw))


def clipped_label(df: DataFrame, out: str = TARGET, clip_at: float = LABEL_CLIP,
                  key: str = KEY, time: str = TIME) -> DataFrame:
    """The next-row log return clipped to +-clip_at; missing stays missing."""
    df = forward_log_return(df, "_raw_label", key, time)
    return df.withColumn(out, clip(F.col("_raw_label"), -clip_at, clip_at)).drop("_raw_label")


# ---------------------------------------------------------------- assembly


def _closure(columns: Iterable[str], periods: Periods) -> set[str]:
    """The columns and those they are made of."""
    need = set(columns)
    if "macd_signal" in need:
        need |= {"macd"}
    if "macd" in need:
        need |= {f"ema_{periods.fast}", f"ema_{periods.slow}"}
    if _numbered(need, "volatility"):
        need |= {"log_return"}
    if "stoch_d" in need:
        need |= {"stoch_k"}
    return need


def add_indicators(df: DataFrame, columns: Iterable[str] = INDICATOR_COLUMNS,
                   key: str = KEY, time: str = TIME, keep_helpers: bool = False,
                   periods: Periods = Periods()) -> DataFrame:
    """Adds the named indicators (default: all 24) as double columns.

    ``sma_N``, ``ema_N``, ``rsi_N``, ``atr_N`` and ``volatility_N`` take any N;
    ``periods`` has the row counts of the others.

    Expressions are grouped into as few window passes as their dependencies
    allow, all over ``partitionBy(key).orderBy(time)``: one pass of frames on
    the bar values, one of frames on derived values (stochastic %D,
    volatilities, money flow, running sums), then the recurrence passes. The
    set costs one exchange.
    """
    want = list(columns)
    need = _closure(want, periods)
    df_in_columns = set(df.columns)
    w = _series(key, time)
    last = lambda n: _last(key, time, n)
    c, h, lo, v, r = F.col(C), F.col(H), F.col(L_), F.col(V), F.col(RN)
    bollinger = need & {"bollinger_h", "bollinger_l", "bollinger_w"}

    df = df.withColumns({C: finite_or_null("close"), H: finite_or_null("high"),
                         L_: finite_or_null("low"), V: finite_or_null("volume")})

    # Pass 1: row number, lags and frames over the bar values.
    p1 = {RN: F.row_number().over(w), C1: F.lag(c).over(w)}
    if "roc" in need:
        p1["_c_back"] = F.lag(c, periods.change).over(w)
    if "mfi" in need:
        p1["_h1"], p1["_l1"] = F.lag(h).over(w), F.lag(lo).over(w)
    if "volume_delta" in need:
        p1["_v1"] = F.lag(v).over(w)
    for name, n in _numbered(need, "sma").items():
        p1[name] = _guarded(F.avg(c), c, last(n), n)
    if bollinger:
        n = periods.bollinger
        p1["_bb_m"] = _guarded(F.avg(c), c, last(n), n)
        p1["_bb_s"] = _guarded(F.stddev_pop(c), c, last(n), n)
    if "stoch_k" in need:
        frame, n = last(periods.stochastic), periods.stochastic
        p1["_st_ok"] = (F.count(h).over(frame) == n) & (F.count(lo).over(frame) == n)
        p1["_st_lo"], p1["_st_hi"] = F.min(lo).over(frame), F.max(h).over(frame)
    if "volume_z" in need:
        n = periods.volume
        p1["_vz_m"] = _guarded(F.avg(v), v, last(n), n)
        p1["_vz_s"] = _guarded(F.stddev_samp(v), v, last(n), n)
    df = df.withColumns(p1)
    c1 = F.col(C1)

    # Row-level values from pass 1.
    p2 = {}
    if "stoch_k" in need:
        # Place of the close in the range of n rows; NULL on a flat range.
        low, high = F.col("_st_lo"), F.col("_st_hi")
        p2["stoch_k"] = F.when(F.col("_st_ok") & c.isNotNull(), F.lit(100.0) * ratio(c - low, high - low))
    if "roc" in need:
        back = F.col("_c_back")
        p2["roc"] = finite_or_null(F.lit(100.0) * ratio(c - back, back))
    if bollinger:
        # Mean +- 2 population deviations, and the width of the band in percent of the mean.
        m, sd = F.col("_bb_m"), F.col("_bb_s")
        upper, lower = finite_or_null(m + 2 * sd), finite_or_null(m - 2 * sd)
        bands = {"bollinger_h": upper, "bollinger_l": lower,
                 "bollinger_w": finite_or_null(F.lit(100.0) * ratio(upper - lower, m))}
        p2 |= {name: bands[name] for name in sorted(bollinger)}
    if "return_1d" in need:
        p2["return_1d"] = F.when(r >= 2, finite_or_null(ratio(c, c1) - F.lit(1.0)))
    if "log_return" in need:
        q = ratio(c + F.lit(EPS), c1 + F.lit(EPS))
        p2["log_return"] = F.when((r >= 2) & (q > 0), finite_or_null(F.ln(q)))
    if "price_range_pct" in need:
        # A fraction despite the name.
        p2["price_range_pct"] = ratio(h - lo, c + F.lit(EPS))
    if "volume_delta" in need:
        p2["volume_delta"] = finite_or_null(v - F.col("_v1"))
    if "volume_z" in need:
        p2["volume_z"] = finite_or_null((v - F.col("_vz_m")) / (F.col("_vz_s") + F.lit(EPS)))
    if "obv" in need:
        # Volume signed by the close's move; row 1 and unchanged closes add.
        p2["_obv_x"] = F.when(r == 1, v).when(c < c1, -v).otherwise(v)
        p2["_obv_bad"] = (v.isNull() | ((r > 1) & (c.isNull() | c1.isNull()))).cast("int")
    if "vpt" in need:
        term = finite_or_null(v * (ratio(c, c1) - F.lit(1.0)))
        p2["_vpt_x"] = term
        p2["_vpt_bad"] = ((r >= 2) & term.isNull()).cast("int")
    if "mfi" in need:
        tp = (h + lo + c) / F.lit(3.0)
        tp1 = (F.col("_h1") + F.col("_l1") + c1) / F.lit(3.0)
        flow = tp * v
        p2["_mf_pos"] = F.when(tp > tp1, flow).otherwise(F.lit(0.0))
        p2["_mf_neg"] = F.when(tp < tp1, flow).otherwise(F.lit(0.0))
        p2["_mf_ok"] = (tp.isNotNull() & v.isNotNull() & ((r == 1) | tp1.isNotNull())).cast("int")
    atr = _numbered(need, "atr")
    if atr:
        p2["_tr"] = true_range()
    if p2:
        df = df.withColumns(p2)

    # Pass 2: frames over derived values.
    p3 = {}
    running = _running(key, time)
    if "stoch_d" in need:
        k, n = F.col("stoch_k"), periods.stochastic_mean
        p3["stoch_d"] = _guarded(F.avg(k), k, last(n), n)
    for name, n in _numbered(need, "volatility").items():
        lr = F.col("log_return")
        p3[name] = _guarded(F.stddev_samp(lr), lr, last(n), n)
    if "obv" in need:
        p3["obv"] = F.when(F.max("_obv_bad").over(running) == 0,
                           finite_or_null(F.sum("_obv_x").over(running)))
    if "vpt" in need:
        p3["vpt"] = F.when((r >= 2) & (F.max("_vpt_bad").over(running) == 0),
                           finite_or_null(F.sum("_vpt_x").over(running)))
    if "mfi" in need:
        frame = last(periods.money_flow)
        pos, neg = F.sum("_mf_pos").over(frame), F.sum("_mf_neg").over(frame)
        p3["mfi"] = finite_or_null(
            F.when(F.sum("_mf_ok").over(frame) < periods.money_flow, None)
            .when((pos + neg) == 0, None)
            .when(neg == 0, F.lit(100.0))
            .otherwise(F.lit(100.0) * pos / (pos + neg)))
    for name, n in atr.items():
        tr = F.col("_tr")
        p3[f"_{name}_seed"] = _guarded(F.avg(tr), tr, last(n), n)
    if p3:
        df = df.withColumns(p3)

    # Recurrence passes. ATR starts as the mean of the first n true ranges.
    rsi = _numbered(need, "rsi")
    specs = [ema_spec(n) for n in _numbered(need, "ema").values()]
    specs += [spec for n in rsi.values() for spec in rsi_specs(n)]
    specs += [Recurrence(out=name, x=F.col("_tr"), alpha=1.0 / n, seed_row=n,
                         seed=F.col(f"_{name}_seed"), show_from=n) for name, n in atr.items()]
    signal = [macd_signal_spec(periods.signal, periods.slow)] if "macd_signal" in need else []
    if specs:
        # One block layout for both recurrence rounds, so they share one sort.
        block_len = block_length([s.alpha for s in specs + signal])
        df = with_blocks(df, RN, block_len)
        df = add_recurrences(df, specs, key, RN, time, block_len)
        for n in rsi.values():
            df = rsi_from_smoothed(df, n, key, time)
        if "macd" in need:
            df = macd(df, periods.fast, periods.slow)
        if signal:
            df = add_recurrences(df, signal, key, RN, time, block_len)

    scratch = [x for x in df.columns if x.startswith("_") and x not in _HELPERS
               and x not in df_in_columns]
    df = df.drop(*scratch, *sorted(need.difference(want)))
    return df if keep_helpers else drop_series_helpers(df)
