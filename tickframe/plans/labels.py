"""Label stage: the feature table to labeled rows.

Plan: 120-row gate -> drop tickers with a close <= 0 -> raw next-row log
return -> drop tickers with an invalid raw label before their last row ->
drop each ticker's last row -> clip to +-0.2 -> 120-row gate. All gates and
the ``lead`` share ``partitionBy(ticker)``: one exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.constants import (
    FEATURE_TABLE_COLUMNS, KEY, LABEL_CLIP, LABELED_COLUMNS, MIN_LABEL_ROWS, TARGET, TIME,
)
from tickframe.functions.numeric import clip, finite_or_null, is_finite
from tickframe.operators.gates import (
    drop_invalid_label_series, drop_non_positive_series, keep_min_rows,
)


def with_raw_label(df: DataFrame, out: str = "_raw_label", price: str = "close",
                   key: str = KEY, time: str = TIME) -> DataFrame:
    """ln(next close) - ln(close) per ticker, NULL on the last row; never crosses tickers."""
    c = F.col(price).cast("double")
    nxt = F.lead(c).over(Window.partitionBy(key).orderBy(time))
    raw = F.when((c > 0) & (nxt > 0), F.ln(nxt) - F.ln(c))
    # A non-positive close gives an invalid (NaN / infinite) log return: keep it invalid.
    invalid = F.when(c.isNotNull() & nxt.isNotNull() & ~((c > 0) & (nxt > 0)), F.lit(float("nan")))
    return df.withColumn(out, F.coalesce(finite_or_null(raw), invalid))


def build_labels(features: DataFrame, min_rows: int = MIN_LABEL_ROWS,
                 clip_at: float = LABEL_CLIP) -> DataFrame:
    """Feature rows with the clipped next-row log return as ``target_log_return_1d``."""
    df = keep_min_rows(features.select(*FEATURE_TABLE_COLUMNS), min_rows)
    df = drop_non_positive_series(df)
    df = with_raw_label(df)
    df = drop_invalid_label_series(df, "_raw_label")
    df = df.where(F.col("_raw_label").isNotNull())  # the last row of each ticker
    df = df.withColumn(TARGET, clip(F.col("_raw_label"), -clip_at, clip_at).cast("float"))
    df = keep_min_rows(df.drop("_raw_label"), min_rows)
    return df.select(*LABELED_COLUMNS)


def label_trace(features: DataFrame, min_rows: int = MIN_LABEL_ROWS) -> DataFrame:
    """Per ticker of ``features``: rows left after each label-stage step.

    Columns: ticker, min_rows_120_pre, non_positive_close, invalid_label,
    drop_last_row, min_rows_120_post.
    """
    df = with_raw_label(features.select(KEY, TIME, "close"))
    has_next = F.lead(F.lit(1)).over(Window.partitionBy(KEY).orderBy(TIME)).isNotNull()
    df = df.withColumn("_has_next", has_next)
    per = df.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.max((F.col("close") <= 0).cast("int")).alias("bad_close"),
        F.max((F.col("_has_next") & ~is_finite(F.col("_raw_label"))).cast("int")).alias("bad_label"),
    )
    n = F.col("n")
    pre = F.when(n >= min_rows, n).otherwise(0)
    pos = F.when(F.col("bad_close") == 0, pre).otherwise(0)
    lab = F.when(F.col("bad_label") == 0, pos).otherwise(0)
    last = F.greatest(lab - 1, F.lit(0))
    post = F.when(last >= min_rows, last).otherwise(0)
    return per.select(
        KEY, pre.alias("min_rows_120_pre"), pos.alias("non_positive_close"),
        lab.alias("invalid_label"), last.alias("drop_last_row"), post.alias("min_rows_120_post"))
