"""Lookback samples stored as blocks of rows instead of one window each.

Neighbouring windows share all rows but one, so a table of windows holds every row
``lookback`` times. A block holds a run of a series' rows once, with the rows before
it that its first windows need. Readers cut the windows out of a block as views of
one array, so a window costs no memory either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.constants import FEATURE_COLUMNS, KEY, LOOKBACK, TARGET, TIME
from tickframe.operators.positions import bucket_offsets
from tickframe.operators.splits import split_by_position

#: Rows of a series in a block, besides those copied from the block before.
BLOCK_ROWS = 512


def sample_blocks(scaled: DataFrame, lookback: int = LOOKBACK, cols: list[str] = FEATURE_COLUMNS,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The samples of ``lookback_samples``, one row for each run of up to ``block_rows`` of them.

    Columns: ``ticker``, ``sample_id`` (of the block's first sample), ``rows`` (feature rows in
    date order, the first ``lookback`` of them before the first sample), and for each sample
    ``dates``, ``y`` and ``splits``.
    """
    per_ticker = F.greatest(F.count(F.lit(1)) - F.lit(lookback), F.lit(0))
    offsets = bucket_offsets(scaled, [KEY], per_ticker).select(KEY, "_offset", "_total")
    row = F.row_number().over(Window.partitionBy(KEY).orderBy(TIME)) - 1
    rows = scaled.select(KEY, TIME, F.col(TARGET).cast("float").alias("y"), F.array(*cols).alias("x")).withColumn("_row", row)
    # Samples start at row ``lookback``; a block's samples need the ``lookback`` rows before them.
    place = F.col("_row") - lookback
    first = F.greatest(F.floor(place / block_rows), F.lit(0))
    last = F.floor(F.col("_row") / block_rows)
    blocks = rows.withColumn("_block", F.explode(F.sequence(first, last))).groupBy(KEY, "_block").agg(
        F.array_sort(F.collect_list(F.struct("_row", TIME, "y", "x"))).alias("r"))
    blocks = blocks.where(F.size("r") > lookback).join(offsets, KEY)
    sample_id = F.col("_offset") + F.col("_block") * block_rows
    own = F.slice("r", lookback + 1, block_rows)
    splits = F.transform(own, lambda r, i: split_by_position(F.col("sample_id") + i, "_total"))
    return blocks.withColumn("sample_id", sample_id.cast("long")).select(
        KEY, "sample_id", F.transform("r", lambda r: r["x"]).alias("rows"),
        F.transform(own, lambda r: r[TIME]).alias("dates"), F.transform(own, lambda r: r["y"]).alias("y"), splits.alias("splits"))


def windows_in(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """For each block of a batch its number there and its windows (sample, step, input), as a view."""
    rows, labels = batch.column("rows"), batch.column("y")
    for i in range(batch.num_rows):
        own, samples = rows[i].values, len(labels[i].values)
        values = np.asarray(own.flatten()).reshape(len(own), -1)
        windows = np.lib.stride_tricks.sliding_window_view(values, len(values) - samples, axis=0)
        yield i, windows[:samples].transpose(0, 2, 1)


def product_sums(blocks: DataFrame, part: str) -> dict[str, np.ndarray]:
    """Sums of the products of (1, inputs, y) over the samples of each part, from one pass.

    ``part`` is an array column that names each sample's part. Tasks add up their own samples;
    the rows of their matrices are then added up by Spark, each row by itself.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            parts, labels = batch.column(part), batch.column("y")
            for i, windows in windows_in(batch):
                names = np.array(parts[i].as_py(), object)
                y = np.asarray(labels[i].values, float)
                for name in {n for n in names if n is not None}:
                    own = names == name
                    rows = np.column_stack([np.ones(own.sum()), windows[own].reshape(own.sum(), -1), y[own]])
                    sums[name] = sums.get(name, 0) + rows.T @ rows
        for name, total in sums.items():
            yield pa.record_batch({"part": pa.array([name] * len(total)), "place": pa.array(np.arange(len(total), dtype=np.int32)),
                                   "total": pa.array(list(total), pa.list_(pa.float64()))})

    rows = blocks.select("rows", "y", part).mapInArrow(add, "part string, place int, total array<double>")
    sums = rows.groupBy("part", "place").agg(vector_to_array(Summarizer.sum(array_to_vector("total"))).alias("total"))
    found: dict[str, list] = {}
    for r in sums.orderBy("place").collect():  # one row for each input and part
        found.setdefault(r["part"], []).append(r["total"])
    return {name: np.array(total) for name, total in found.items()}
