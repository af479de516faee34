"""Global row numbering without moving every row into one task.

An unpartitioned ``row_number()`` sends the whole table to a single task.
Here rows are first grouped into buckets that are contiguous in the target
order (a ticker, a date, a hash prefix). The bucket sizes - one row per
bucket - are range-partitioned and summed up inside their partition; only the
partitions' totals are ordered globally. That gives each bucket's starting
offset; the rows are then numbered inside their bucket and shifted by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_offsets(df: DataFrame, buckets: list[str], size: Column | None = None) -> DataFrame:
    """One row per bucket: its size, the rows before it (``_offset``) and the total (``_total``).

    ``size`` is an aggregate giving a bucket's size (default: its row count).
    """
    size = size if size is not None else F.count(F.lit(1))
    counts = df.groupBy(*buckets).agg(size.cast("long").alias("_size"))
    # The checkpoint fixes which partition a bucket is in.
    counts = counts.repartitionByRange(*buckets).withColumn(
        "_part", F.spark_partition_id()).checkpoint()
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("_part").agg(F.sum("_size").alias("_part_size"))
    parts = parts.select(  # one row for each partition of the bucket sizes
        "_part", F.coalesce(F.sum("_part_size").over(before.orderBy("_part")), F.lit(0)).alias("_before"),
        F.sum("_part_size").over(Window.partitionBy()).alias("_total"))
    inside = F.sum("_size").over(before.partitionBy("_part").orderBy(*buckets))
    counts = counts.withColumn("_inside", F.coalesce(inside, F.lit(0)))
    return counts.join(F.broadcast(parts), "_part").select(
        *buckets, "_size", (F.col("_before") + F.col("_inside")).alias("_offset"), "_total")


def global_positions(df: DataFrame, buckets: list[str], order: list[Column | str],
                     out: str = "position", keep_total: str | None = None) -> DataFrame:
    """0-based position of each row in the order (buckets..., order...)."""
    offsets = bucket_offsets(df, buckets).select(*buckets, "_offset", "_total")
    df = df.join(offsets, buckets)
    rn = F.row_number().over(Window.partitionBy(*buckets).orderBy(*order))
    df = df.withColumn(out, (F.col("_offset") + rn - 1).cast("long"))
    if keep_total:
        df = df.withColumnRenamed("_total", keep_total)
    else:
        df = df.drop("_total")
    return df.drop("_offset")
