"""Forecasts over time, each year's by a model that learned only from earlier years.

A ridge model needs no more than sums of products of its inputs and labels. One
pass over the samples adds them up for each year in which labels became known;
the sums of all years before give that year's scaling and weights, so no
year's fit reads the samples again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.constants import FEATURE_COLUMNS, KEY, LOOKBACK, PREDICTION_CLAMP, TARGET, TIME

#: Ridge penalty for each sample, on inputs of unit variance.
SHRINK = 1.0
#: Inputs further from their mean than so many deviations count as that far.
LIMIT = 4.0


def window_inputs(rows: DataFrame, known: str, lookback: int = LOOKBACK, cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """One row for each row i > ``lookback`` of a series: ``ticker``, ``date``, ``y``, ``known`` and ``inputs``.

    Inputs are each feature's last value and mean over the ``lookback`` rows
    before i, in a logarithmic scale that is the same for all data.
    """
    series = Window.partitionBy(KEY).orderBy(TIME)
    past = series.rowsBetween(-lookback, -1)
    value = lambda c: F.col(c).cast("double")
    logs = [(F.signum(value(c)) * F.log1p(F.abs(value(c)))).alias(c) for c in cols]
    small = rows.select(KEY, TIME, known, F.col(TARGET).alias("y"), *logs)
    inputs = [F.lag(c).over(series) for c in cols] + [F.avg(c).over(past) for c in cols]
    small = small.select(KEY, TIME, known, "y", F.array(*inputs).alias("inputs"), F.row_number().over(series).alias("_rn"))
    return small.where(F.col("_rn") > lookback).drop("_rn")


def _inputs(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("inputs").flatten()).reshape(batch.num_rows, -1)


def product_sums(samples: DataFrame, year: str) -> DataFrame:
    """Sums over each ``year`` of the products of (1, inputs, y): ``year``, ``place`` in the matrix and ``total``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                rows = np.column_stack([np.ones(batch.num_rows), _inputs(batch), np.asarray(batch.column("y"), float)])
                years = np.asarray(batch.column("year"))
                for y in np.unique(years).tolist():
                    own = rows[years == y]
                    sums[y] = sums.get(y, 0) + own.T @ own
        for y, total in sums.items():
            yield pa.record_batch({"year": pa.array(np.full(total.size, y, np.int32)), "place": pa.array(np.arange(total.size, dtype=np.int32)), "total": pa.array(total.ravel())})

    parts = samples.select(F.col(year).alias("year"), "inputs", "y").mapInArrow(add, "year int, place int, total double")
    return parts.groupBy("year", "place").agg(F.sum("total").alias("total"))


def solve(sums: np.ndarray, shrink: float = SHRINK) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, float]:
    """Samples, input means and deviations, weights and mean label of the ridge model that product sums give."""
    n = sums[0, 0]
    mean = sums[0, 1:] / n
    spread = sums[1:, 1:] / n - np.outer(mean, mean)
    variance = np.diag(spread)[:-1]
    varies = variance > 1e-10 * (1 + mean[:-1] ** 2)
    deviation = np.sqrt(np.where(varies, variance, 1.0))
    scaled = np.where(np.outer(varies, varies), spread[:-1, :-1] / np.outer(deviation, deviation), 0.0)
    weights = np.linalg.solve(scaled + shrink * np.eye(len(scaled)), np.where(varies, spread[:-1, -1] / deviation, 0.0))
    return round(n), mean[:-1], deviation, weights, float(mean[-1])


def yearly_models(samples: DataFrame, known: str) -> dict[int, tuple]:
    """For each calendar year the model of all samples whose label was known before it."""
    rows = product_sums(samples, known).toPandas()  # one small matrix for each calendar year
    if not len(rows):
        return {}
    by_year = {int(y): part.sort_values("place")["total"].to_numpy() for y, part in rows.groupby("year")}
    models, total = {}, 0.0
    for year in range(min(by_year), max(by_year) + 1):
        total = total + by_year.get(year, 0.0)
        width = round(len(total) ** 0.5)
        models[year + 1] = solve(total.reshape(width, width))
    return models


def walk_forward(samples: DataFrame, known: str) -> DataFrame:
    """``ticker``, ``date``, ``y``, ``train_samples`` and ``y_hat`` of all samples of years that have a model.

    ``known`` is the year in which a sample's label became known.
    """
    models = samples.sparkSession.sparkContext.broadcast(yearly_models(samples, known))

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            years, inputs = np.asarray(batch.column("year")), _inputs(batch) if batch.num_rows else None
            for year in np.unique(years).tolist():
                if year in models.value:
                    n, mean, deviation, weights, label = models.value[year]
                    at = np.flatnonzero(years == year)
                    y_hat = label + np.clip((inputs[at] - mean) / deviation, -LIMIT, LIMIT) @ weights
                    own = batch.select([KEY, TIME, "y"]).take(pa.array(at))
                    yield pa.record_batch([*own.columns, pa.array(np.full(len(at), n)), pa.array(np.clip(y_hat, -PREDICTION_CLAMP, PREDICTION_CLAMP))],
                                          names=[KEY, TIME, "y", "train_samples", "y_hat"])

    rows = samples.select(KEY, TIME, "y", "inputs", F.year(TIME).alias("year"))
    return rows.mapInArrow(forecast, f"{KEY} string, {TIME} date, y float, train_samples long, y_hat double")
