"""Data-quality profiles: sizes, spans, missing values and history lengths.

Each profile is one or two aggregations; per-column counts are computed in a
single pass with one conditional count per column and then unpivoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.constants import KEY, TIME

_FLOATS = ("float", "double")


def normalized_ticker(col: str = "ticker"):
    """Upper-cased ticker with surrounding white space (any kind) removed."""
    return F.upper(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def _is_float(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() in _FLOATS


def missing_flag(df: DataFrame, name: str):
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_float(df, name) else c.isNull()


def table_summary(df: DataFrame, key: str = KEY, time: str = TIME) -> DataFrame:
    """Rows, distinct keys, date range and column count in one row."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(key).alias("tickers"),
        F.min(time).alias("min_date"), F.max(time).alias("max_date"),
    ).withColumn("n_columns", F.lit(len(df.columns)).cast("int"))


def table_summary_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and date span; HyperLogLog++ estimate of distinct normalised tickers."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.approx_count_distinct(normalized_ticker(), rsd).alias("tickers"),
        F.min("trade_date").alias("min_trade_date"), F.max("trade_date").alias("max_trade_date"),
    ).withColumn("n_columns", F.lit(len(df.columns)).cast("int"))


def missing_counts(df: DataFrame) -> DataFrame:
    """One row per column: column_name, position, missing (NULL, or NaN for floats)."""
    counts = df.agg(*[F.count_if(missing_flag(df, c)).alias(f"m{i}")
                      for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                     F.col(f"m{i}").cast("long").alias("missing"))
            for i, c in enumerate(df.columns)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def non_finite_report(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per value column: nulls, NaNs, +inf, -inf and finite values <= 0 (disjoint counts)."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
        aggs += [
            F.count_if(x.isNull()).alias(f"n{i}"),
            F.count_if(x.isNotNull() & F.isnan(x)).alias(f"nan{i}"),
            F.count_if(x == F.lit(float("inf"))).alias(f"pi{i}"),
            F.count_if(x == F.lit(float("-inf"))).alias(f"ni{i}"),
            F.count_if(finite & (x <= 0)).alias(f"np{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     *[F.col(f"{p}{i}").cast("long").alias(n) for p, n in
                       (("n", "nulls"), ("nan", "nans"), ("pi", "pos_inf"),
                        ("ni", "neg_inf"), ("np", "non_positive"))])
            for i, c in enumerate(cols)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def series_lengths(df: DataFrame, key: str = KEY) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def length_distribution(lengths: DataFrame) -> DataFrame:
    """tickers, min_rows, median_rows (mean of the middle two, truncated), max_rows."""
    return lengths.agg(
        F.count(F.lit(1)).alias("tickers"),
        F.min("rows").cast("long").alias("min_rows"),
        F.floor(F.percentile(F.col("rows").cast("double"), F.lit(0.5))).cast("long")
         .alias("median_rows"),
        F.max("rows").cast("long").alias("max_rows"),
    )


def first_keys(df: DataFrame, n: int = 20, key: str = KEY) -> DataFrame:
    """The n smallest distinct keys in code-point order, ranked from 1 (a distributed top-k)."""
    top = df.select(key).distinct().orderBy(key).limit(n)
    return top.select(F.row_number().over(Window.orderBy(key)).cast("int").alias("rank"), key)


def preview(df: DataFrame, n: int = 5, key: str = KEY, time: str = TIME) -> DataFrame:
    return df.orderBy(key, time).limit(n)


def profile_table(df: DataFrame, n_sample: int = 20, key: str = KEY, time: str = TIME) -> DataFrame:
    """One-row data-quality profile: size, keys, span, columns with missing values,
    the first keys and the distribution of rows per key."""
    names = df.columns
    missing = [F.count_if(missing_flag(df, c)).alias(f"m{i}") for i, c in enumerate(names)]
    base = df.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct(key).alias("tickers"),
        F.min(time).alias("min_date"), F.max(time).alias("max_date"), *missing)
    null_cols = F.filter(
        F.array(*[F.when(F.col(f"m{i}") > 0, F.lit(c)) for i, c in enumerate(names)]),
        lambda x: x.isNotNull())
    base = base.select("total_rows", "tickers", "min_date", "max_date",
                       F.lit(len(names)).cast("int").alias("n_columns"),
                       null_cols.alias("null_columns"), F.lit(1).alias("_one"))
    keys = (df.select(key).distinct().orderBy(key).limit(n_sample)
            .agg(F.array_sort(F.collect_list(key)).alias("sample_tickers"))
            .withColumn("_one", F.lit(1)))
    dist = length_distribution(series_lengths(df, key)).drop("tickers").withColumn("_one", F.lit(1))
    out = base.join(keys, "_one").join(dist, "_one")
    return out.select("total_rows", "tickers", "min_date", "max_date", "n_columns",
                      "null_columns", F.coalesce("sample_tickers", F.array().cast("array<string>"))
                      .alias("sample_tickers"), "min_rows", "median_rows", "max_rows")
