"""Sample splits and training batches.

Both need a position in a global order. They use the bucketed numbering of
:mod:`tickframe.operators.positions`: rows are grouped by a coarse key that
is contiguous in the order (a date; a hash prefix; a block of sample ids),
only the bucket sizes are ordered globally, and rows are numbered inside
their bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.constants import KEY, TIME, TRAIN_SHARE, VAL_SHARE
from tickframe.operators.positions import global_positions

# Shuffle order: 64-bit hash of (seed, sample_id); its top bits pick the bucket.
_HASH_BUCKET_BITS = 12
_ID_BUCKET = 1 << 16


def split_by_position(position: str | Column, total: str, train: float = TRAIN_SHARE,
                      val: float = VAL_SHARE):
    """train below floor(train N), val below floor((train + val) N), else test."""
    n = F.col(total).cast("double")
    p = F.col(position) if isinstance(position, str) else position
    return (F.when(p < F.floor(n * F.lit(train)), "train")
            .when(p < F.floor(n * F.lit(train + val)), "val").otherwise("test"))


def chronological_split(samples: DataFrame, train: float = TRAIN_SHARE,
                        val: float = VAL_SHARE) -> DataFrame:
    """Orders samples by (date, ticker) and cuts the earliest 80% / next 10% / rest."""
    numbered = global_positions(samples.select(KEY, TIME, "y"), [TIME], [KEY],
                                out="order_no", keep_total="_n")
    return numbered.select(KEY, TIME, "order_no", "y",
                           split_by_position("order_no", "_n", train, val).alias("split"))


def shuffle_key(seed: int):
    return F.xxhash64(F.lit(seed), F.col("sample_id"))


def shuffled_batches(samples: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Train samples shuffled by ``seed`` into full batches; the partial one is dropped."""
    train = samples.where(F.col("split") == "train").select("sample_id", "split")
    train = train.withColumn("_h", shuffle_key(seed)) \
        .withColumn("_b", F.shiftright(F.col("_h"), 64 - _HASH_BUCKET_BITS))
    train = global_positions(train, ["_b"], ["_h", "sample_id"], out="_pos", keep_total="_n")
    full = F.floor(F.col("_n") / F.lit(size))
    return train.withColumn("batch_id", F.floor(F.col("_pos") / F.lit(size)).cast("long")) \
        .where(F.col("batch_id") < full).select("sample_id", "split", "batch_id")


def training_batches(samples: DataFrame, train_size: int = 16384, val_size: int = 4096,
                     seed: int = 0) -> DataFrame:
    """Train samples shuffled by ``seed`` into full batches (the partial one dropped);
    validation samples in sample_id order, the last batch possibly partial."""
    val = samples.where(F.col("split") == "val").select("sample_id", "split")
    val = val.withColumn("_b", F.floor(F.col("sample_id") / F.lit(_ID_BUCKET)))
    val = global_positions(val, ["_b"], ["sample_id"], out="_pos")
    val = val.withColumn("batch_id", F.floor(F.col("_pos") / F.lit(val_size)).cast("long"))
    return shuffled_batches(samples, train_size, seed).unionByName(val.select("sample_id", "split", "batch_id"))
