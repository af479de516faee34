"""Robust scaler: per-feature median and interquartile range, and its application.

The exact fit interpolates linearly between order statistics (rank
``q (m - 1)`` from 0) and finds them by distributed selection in two passes:
approximate bounds around each rank, then the few values between them. ``fit_robust_scaler_approx`` uses ``percentile_approx`` alone
(bounded-size sketches, rank error ``1 / accuracy``) in one pass.
The fitted statistics hold one row per feature, so applying them inlines
their 60 numbers into a projection.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tickframe.constants import FEATURE_COLUMNS, ZERO_IQR
from tickframe.functions.numeric import is_finite
from tickframe.operators.positions import bucket_offsets
from tickframe.sources.tables import kept

QUANTILES = [0.25, 0.5, 0.75]


def _stats_from_quantiles(wide: DataFrame, cols: list[str], zero_iqr: float) -> DataFrame:
    """One row per feature from a one-row table of ``<feature>_q`` arrays (q25, q50, q75)."""
    rows = []
    for i, c in enumerate(cols, start=1):
        q = F.col(f"{c}_q")
        raw_iqr = q[2] - q[0]
        iqr = F.when(raw_iqr == 0, F.lit(zero_iqr)).otherwise(raw_iqr)
        rows.append(F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"),
                             q[1].cast("double").alias("median"), iqr.cast("double").alias("iqr")))
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def _bounds(df: DataFrame, values: dict[str, Column], qs: list[float], margin: float,
            accuracy: int) -> dict:
    """Values of each column and the values around each of its quantiles, in one pass."""
    shares = [min(1.0, max(0.0, q + side)) for q in qs for side in (-margin, margin)]
    return df.agg(*[F.count(x).alias(f"m{i}") for i, x in enumerate(values.values())],
                  *[F.percentile_approx(x, shares, accuracy).alias(f"s{i}")
                    for i, x in enumerate(values.values())]).first().asDict()


def exact_quantiles(df: DataFrame, cols: list[str], qs: list[float] = QUANTILES,
                    accuracy: int = 10_000) -> dict[str, list[float]]:
    """Exact linearly interpolated quantiles (rank ``q (m - 1)``) per column.

    The first pass over ``df`` takes two values around each quantile from
    ``percentile_approx``. The second writes only the values between those two, a few
    in ``accuracy``, and counts the values below them as it goes. The wanted order
    statistics are then found in that small table, whose distinct values are counted
    and numbered over all tasks. Should a quantile lie outside its two values, it is
    searched again between values further apart. Only counts and bounds reach the driver.
    """
    out: dict[str, list[float | None]] = {c: [None] * len(qs) for c in cols}
    missing, margin = {(c, i) for c in cols for i in range(len(qs))}, 2.0 / accuracy
    while missing:
        x = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
             for c in cols if any(c == m[0] for m in missing)}
        ends = _bounds(df, x, qs, margin, accuracy)
        # (column, quantile): the column, its values, lower and upper bound
        around = {}
        for k, c in enumerate(x):
            for i in range(len(qs)):
                if (c, i) in missing and ends[f"m{k}"]:
                    around[c, i] = (x[c], ends[f"m{k}"], *ends[f"s{k}"][2 * i:2 * i + 2])
        if not around:
            break
        found = _order_statistics(df, around, qs)
        for (c, i), (low, high) in found.items():
            part = qs[i] * (around[c, i][1] - 1) % 1
            out[c][i] = low if low == high else low + part * (high - low)
        missing, margin = set(around) - set(found), margin * 8
    return out


def _order_statistics(df: DataFrame, around: dict, qs: list[float]) -> dict:
    """The values at ranks floor and ceil of ``q (m - 1)``, where the bounds enclose both."""
    inside = [(value >= lo) & (value <= hi) for value, _, lo, hi in around.values()]
    below = Observation("values below the bounds")
    counted = df.observe(below, *[F.count_if(value < lo).alias(str(n))
                                  for n, (value, _, lo, _) in enumerate(around.values())])
    hits = F.array(*[F.when(test, F.struct(F.lit(n).alias("n"), value.alias("value")))
                     for n, (test, (value, *_)) in enumerate(zip(inside, around.values(), strict=True))])
    near = kept(counted.where(reduce(or_, inside)).select(F.explode(F.array_compact(hits)).alias("hit"))
                .select("hit.*"), "near-quantiles")
    sizes = {r["n"]: r["count"] for r in near.groupBy("n").count().collect()}
    ranks, before = [], 0
    for n, ((_, i), (_, m, _, _)) in enumerate(around.items()):
        first, size = below.get[str(n)], sizes.get(n, 0)
        wanted = [math.floor(qs[i] * (m - 1)), math.ceil(qs[i] * (m - 1))]
        if first <= wanted[0] and wanted[1] < first + size:
            ranks += [(n, r, before + r - first) for r in sorted(set(wanted))]
        before += size
    if not ranks:
        return {}
    places = df.sparkSession.createDataFrame(ranks, "n int, rank long, place long")
    numbered = bucket_offsets(near, ["n", "value"]).join(F.broadcast(places), "n")
    hit = (F.col("place") >= F.col("_offset")) & (F.col("place") < F.col("_offset") + F.col("_size"))
    values: dict[int, list] = {}
    for row in numbered.where(hit).select("n", "rank", "value").orderBy("rank").collect():
        values.setdefault(row["n"], []).append(row["value"])
    keys = list(around)
    return {keys[n]: (v[0], v[-1]) for n, v in values.items()}


def _stats_rows(spark, quantiles: dict[str, list[float]], cols: list[str],
                zero_iqr: float) -> DataFrame:
    rows = []
    for i, c in enumerate(cols, start=1):
        q25, q50, q75 = quantiles[c]
        iqr = None if q75 is None else (q75 - q25)
        rows.append((c, i, q50, zero_iqr if iqr == 0 else iqr))
    return spark.createDataFrame(rows, "feature string, position int, median double, iqr double")


def fit_robust_scaler(df: DataFrame, cols: list[str] = FEATURE_COLUMNS,
                      zero_iqr: float = ZERO_IQR) -> DataFrame:
    """Exact median and q75 - q25 per feature: columns feature, position, median, iqr.

    Uses :func:`exact_quantiles`, so no task ever holds all values of a feature.
    The result has one row per feature.
    """
    return _stats_rows(df.sparkSession, exact_quantiles(df, cols), cols, zero_iqr)


def fit_robust_scaler_single_pass(df: DataFrame, cols: list[str] = FEATURE_COLUMNS,
                                  zero_iqr: float = ZERO_IQR) -> DataFrame:
    """Exact statistics from Spark's ``percentile`` in one aggregation.

    Simple, but its buffer holds every distinct value of a feature and is
    merged in one task: for small inputs only.
    """
    pct = F.array(*[F.lit(q) for q in QUANTILES])
    wide = df.agg(*[F.percentile(F.col(c).cast("double"), pct).alias(f"{c}_q") for c in cols])
    return _stats_from_quantiles(wide, cols, zero_iqr)


def fit_robust_scaler_approx(df: DataFrame, cols: list[str] = FEATURE_COLUMNS,
                             zero_iqr: float = ZERO_IQR, accuracy: int = 10_000) -> DataFrame:
    """Median and IQR from ``percentile_approx``: each quantile is a data value whose rank
    is within ``m / accuracy`` of the exact one."""
    wide = df.agg(*[F.percentile_approx(F.col(c).cast("double"), QUANTILES, accuracy).alias(f"{c}_q")
                    for c in cols])
    return _stats_from_quantiles(wide, cols, zero_iqr)


def apply_robust_scaler(df: DataFrame, stats: DataFrame, cols: list[str] = FEATURE_COLUMNS,
                        as_float: bool = True) -> DataFrame:
    """(value - median) / iqr per feature in double; other columns unchanged.

    The statistics are one row per feature (30 rows whatever the data size), so
    they are fetched once and inlined as literals: the scaling is then a plain
    projection inside whole-stage codegen, with no join.
    """
    fitted = {r["feature"]: (r["median"], r["iqr"]) for r in stats.collect()}
    scaled = {}
    for c in cols:
        median, iqr = fitted[c]
        value = (F.col(c).cast("double") - F.lit(median)) / F.lit(iqr)
        scaled[c] = value.cast("float") if as_float else value
    return df.withColumns(scaled)


def scaled_finite(cols: list[str] = FEATURE_COLUMNS):
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(F.col(c))
    return cond
