"""Dataset stage: labeled rows to scaled 30-row lookback samples with splits.

Plan: 60-row gate and non-finite ticker drop -> global robust-scaler fit (a
barrier, so its input is written first) -> scale as a projection -> drop
tickers with a non-finite scaled value -> number the samples with per-ticker
offsets -> build the 30 x 30 arrays last, with a row-frame ``collect_list`` ->
split by sample id. The gates join a list of tickers, so rows are shuffled
once, for the arrays.

The arrays multiply the data about 30-fold, so they are built in the final
projection and never cached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.constants import (
    FEATURE_COLUMNS, KEY, LOOKBACK, MIN_DATASET_ROWS, SPLITS, TARGET, TIME,
    TRAIN_SHARE, VAL_SHARE,
)
from tickframe.operators.gates import all_finite, drop_non_finite_series_joined, keep_series
from tickframe.operators.positions import bucket_offsets
from tickframe.operators.scaler import (
    apply_robust_scaler, fit_robust_scaler, fit_robust_scaler_approx,
)
from tickframe.operators.series import feature_columns, resolve_time_column
from tickframe.operators.splits import split_by_position
from tickframe.sources.tables import kept

SAMPLE_COLUMNS = ["sample_id", KEY, TIME, "x", "y", "split"]


def scaler_input(labeled: DataFrame, min_rows: int = MIN_DATASET_ROWS,
                 cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Labeled rows of tickers with enough rows and only finite features and labels."""
    return keep_series(labeled, (F.count(F.lit(1)) >= min_rows) & F.bool_and(all_finite(cols + [TARGET])))


def fit_scaler(rows: DataFrame, approximate: bool = False,
               cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    return fit_robust_scaler_approx(rows, cols) if approximate else fit_robust_scaler(rows, cols)


def scale_labeled(rows: DataFrame, stats: DataFrame, cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Scaled features (float) with tickers holding a non-finite scaled value dropped."""
    scaled = apply_robust_scaler(rows, stats, cols)
    return drop_non_finite_series_joined(scaled, cols).select(*rows.columns)


def lookback_samples(scaled: DataFrame, lookback: int = LOOKBACK,
                     cols: list[str] = FEATURE_COLUMNS, train: float = TRAIN_SHARE,
                     val: float = VAL_SHARE) -> DataFrame:
    """One sample per row i > lookback of each ticker: x = scaled rows i-lookback .. i-1.

    Sample ids follow (ticker, date): each ticker's first id comes from a
    per-ticker offset table.
    """
    per_ticker = F.greatest(F.count(F.lit(1)) - F.lit(lookback), F.lit(0))
    offsets = bucket_offsets(scaled, [KEY], per_ticker).select(KEY, "_offset", "_total")
    w = Window.partitionBy(KEY).orderBy(TIME)
    df = scaled.join(offsets, KEY).withColumn("_rn", F.row_number().over(w))
    window_x = F.collect_list(F.array(*cols)).over(w.rowsBetween(-lookback, -1))
    df = df.withColumn("x", window_x).where(F.col("_rn") > lookback)
    df = df.withColumn("sample_id", (F.col("_offset") + F.col("_rn") - lookback - 1).cast("long"))
    df = df.withColumn("split", split_by_position("sample_id", "_total", train, val))
    return df.select("sample_id", KEY, TIME, "x", F.col(TARGET).cast("float").alias("y"), "split")


def newest_windows(scaled: DataFrame, lookback: int = LOOKBACK,
                   cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """``x`` of each ticker's last ``lookback`` rows, whose next return isn't known yet."""
    w = Window.partitionBy(KEY).orderBy(TIME)
    window_x = F.collect_list(F.array(*cols)).over(w.rowsBetween(1 - lookback, 0))
    df = scaled.select(KEY, window_x.alias("x"), F.lead(F.lit(1)).over(w).alias("_next"))
    return df.where(F.col("_next").isNull() & (F.size("x") == lookback)).drop("_next")


def scaled_rows(labeled: DataFrame, min_rows: int = MIN_DATASET_ROWS, approximate: bool = False,
                cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """The labeled rows that samples are cut from, robustly scaled."""
    rows = kept(scaler_input(labeled.select(KEY, TIME, *cols, TARGET), min_rows, cols), "scaler-rows")
    return scale_labeled(rows, fit_scaler(rows, approximate, cols), cols)


def build_dataset(labeled: DataFrame, lookback: int = LOOKBACK, min_rows: int = MIN_DATASET_ROWS,
                  approximate: bool = False) -> DataFrame:
    """Samples (sample_id, ticker, date, x, y, split) from any labeled table.

    Dates come from column ``Date``, else ``date``. Features are all numeric columns but the
    target, in table order; the metadata of ``x`` has their names as ``features``.
    """
    labeled = resolve_time_column(labeled)
    cols = feature_columns(labeled)
    samples = lookback_samples(scaled_rows(labeled, min_rows, approximate, cols), lookback, cols)
    return samples.withMetadata("x", {"features": cols})


def dataset_trace(labeled: DataFrame, min_rows: int = MIN_DATASET_ROWS,
                  lookback: int = LOOKBACK, approximate: bool = False) -> DataFrame:
    """Per ticker of ``labeled``: rows left after each dataset-stage step.

    Columns: ticker, min_rows_60, non_finite_pre_scale, non_finite_post_scale, windows.
    """
    per = labeled.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(all_finite(FEATURE_COLUMNS + [TARGET]).cast("int")).alias("ok_pre"))
    rows = kept(scaler_input(labeled, min_rows), "scaler-rows")
    stats = fit_scaler(rows, approximate)
    scaled = apply_robust_scaler(rows, stats)
    post = scaled.groupBy(KEY).agg(F.min(all_finite(FEATURE_COLUMNS).cast("int")).alias("ok_post"))
    per = per.join(post, KEY, "left")
    n = F.col("n")
    g60 = F.when(n >= min_rows, n).otherwise(0)
    pre = F.when(F.col("ok_pre") == 1, g60).otherwise(0)
    postc = F.when(F.coalesce(F.col("ok_post"), F.lit(0)) == 1, pre).otherwise(0)
    windows = F.greatest(postc - lookback, F.lit(0))
    return per.select(KEY, g60.alias("min_rows_60"), pre.alias("non_finite_pre_scale"),
                      postc.alias("non_finite_post_scale"), windows.alias("windows"))


def read_split(samples: DataFrame, split: str = "train") -> DataFrame:
    """``sample_id``, ``x`` and ``y`` of one split of a written sample table.

    The table is partitioned by split, so only that split's files are read. Fails
    for an unknown split, or if a sample lacks its input or target. The metadata
    of column ``x`` has the input ``width`` (values per step), null without samples.
    """
    if split not in SPLITS:
        raise ValueError(f"split must be one of {SPLITS}, not {split!r}")
    rows = samples.where(F.col("split") == split)
    found = rows.agg(F.count_if(F.col("x").isNull() | F.col("y").isNull()).alias("lacking"),
                     F.max(F.size(F.get("x", F.lit(0)))).alias("width")).first()
    if found["lacking"]:
        raise ValueError(f"{found['lacking']} samples of split {split} lack their input or target")
    return rows.select("sample_id", F.col("x").alias("x", metadata={"width": found["width"]}), "y")
