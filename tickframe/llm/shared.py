"""Helpers of the text operators: tables that cut lineage, sums over partitions, folds."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.sources.tables import work_root


def keep(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder below ``spark.checkpoint.dir`` and reads it back.

    Later steps then read the written rows, so a lost executor costs only its
    running tasks, and non-repeatable plans are computed once.
    """
    path = os.path.join(work_root(df.sparkSession), "tickframe-text", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``df`` has such a column."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def held_out(doc_id: Column) -> Column:
    """True for the third of documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def partition_sum(df: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """Adds up ``measure(batch)``, float64 vectors of one length, over all rows of ``df``.

    Each task sends one vector; two more steps add those up, so neither a task
    nor the driver holds more than a few vectors. None when ``df`` has no rows.
    """

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column("total"):
                part = np.frombuffer(value.as_buffer(), np.float64)
                total = part.copy() if total is None else total + part
        if total is not None:
            yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    sums = df.mapInArrow(local, "total binary")
    sums = sums.repartition(32).mapInArrow(add, "total binary")
    rows = sums.repartition(1).mapInArrow(add, "total binary").collect()
    return np.frombuffer(bytes(rows[0].total), np.float64) if rows else None


def text_list(array: pa.Array) -> list[str]:
    """The texts of an Arrow column; null counts as empty."""
    return [t or "" for t in array.to_pylist()]


def list_array(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    """An Arrow list column from the size of each row and all values in order."""
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)
