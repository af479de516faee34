"""Feature stage: daily bars to the 33-column feature table.

Plan: date filter (pushed into the Parquet scan) -> 60-row history gate ->
24 indicators -> drop incomplete rows -> 100-row gate -> float32 at rest.
The history gates and every indicator window share ``partitionBy(ticker)``,
so the whole stage is one exchange on ``ticker`` followed by sorts; no
Python runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.constants import (
    BAR_COLUMNS, FEATURE_TABLE_COLUMNS, INDICATOR_COLUMNS, KEY, MIN_DATE,
    MIN_FEATURE_ROWS, MIN_HISTORY, PRICE_VOLUME_COLUMNS, TIME,
)
from tickframe.operators.gates import (
    all_finite, filter_since, keep_min_rows, keep_min_rows_joined,
)
from tickframe.operators.long_series import RANGE_ROWS, add_indicators_in_ranges

FLOAT_COLUMNS = PRICE_VOLUME_COLUMNS + INDICATOR_COLUMNS


def to_float(df: DataFrame, cols: list[str]) -> DataFrame:
    """Stores the named columns as float32."""
    return df.withColumns({c: F.col(c).cast("float") for c in cols})


def annotated_features(bars: DataFrame, min_date: str = MIN_DATE, min_history: int = MIN_HISTORY,
                       long: DataFrame | None = None, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Bars since ``min_date`` of long enough tickers with all 24 indicators (double)
    and ``_complete``: whether the row holds no missing or non-finite value.

    ``long`` names the series that are too long for one task (``long_series``)."""
    df = filter_since(bars.select(*BAR_COLUMNS), min_date)
    df = keep_min_rows_joined(df, min_history) if long is not None else keep_min_rows(df, min_history, time=TIME)
    df = add_indicators_in_ranges(df, long, range_rows=range_rows)
    complete = all_finite(FLOAT_COLUMNS) & F.col(KEY).isNotNull() & F.col(TIME).isNotNull() \
        & F.col("exchange").isNotNull()
    return df.withColumn("_complete", complete)


def features_from_annotated(annotated: DataFrame, min_rows: int = MIN_FEATURE_ROWS,
                            long: DataFrame | None = None) -> DataFrame:
    """Complete rows of tickers keeping at least ``min_rows`` of them, floats stored as float."""
    df = annotated.where("_complete").drop("_complete")
    df = keep_min_rows_joined(df, min_rows) if long is not None else keep_min_rows(df, min_rows)
    return to_float(df, FLOAT_COLUMNS).select(*FEATURE_TABLE_COLUMNS)


def build_features(bars: DataFrame, min_date: str = MIN_DATE, min_history: int = MIN_HISTORY,
                   min_rows: int = MIN_FEATURE_ROWS, long: DataFrame | None = None,
                   range_rows: int = RANGE_ROWS) -> DataFrame:
    """The feature table: complete indicator rows of tickers keeping ``min_rows`` rows."""
    annotated = annotated_features(bars, min_date, min_history, long, range_rows)
    return features_from_annotated(annotated, min_rows, long)


def feature_trace(bars: DataFrame, annotated: DataFrame | None = None, min_date: str = MIN_DATE,
                  min_history: int = MIN_HISTORY, min_rows: int = MIN_FEATURE_ROWS) -> DataFrame:
    """Per ticker of ``bars``: rows left after each feature-stage step.

    Columns: ticker, rows_in, date_filter, min_history_60, complete_rows,
    min_rows_100. Pass the already computed ``annotated_features`` to avoid
    computing the indicators again.
    """
    raw = bars.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col(TIME) >= F.lit(min_date).cast("date")).alias("date_filter"),
    )
    annotated = annotated if annotated is not None else annotated_features(bars, min_date, min_history)
    complete = annotated.groupBy(KEY).agg(F.count_if("_complete").alias("complete_rows"))
    out = raw.join(complete, KEY, "left").fillna(0, ["complete_rows"])
    return out.select(
        KEY, "rows_in", "date_filter",
        F.when(F.col("date_filter") >= min_history, F.col("date_filter"))
         .otherwise(0).alias("min_history_60"),
        "complete_rows",
        F.when(F.col("complete_rows") >= min_rows, F.col("complete_rows"))
         .otherwise(0).alias("min_rows_100"),
    )
