"""Column discovery, ordering, unions and the per-series pandas function surface."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tickframe.constants import KEY, TARGET, TIME
from tickframe.operators.gates import keep_min_rows


def resolve_time_column(df: DataFrame, candidates: tuple[str, ...] = ("Date", "date")) -> DataFrame:
    """Renames the first present candidate to ``date``; raises when none exists."""
    for name in candidates:
        if name in df.columns:
            return df if name == TIME else df.withColumnRenamed(name, TIME)
    raise ValueError(f"no date column among {candidates}")


def feature_columns(df: DataFrame, target: str = TARGET) -> list[str]:
    """Numeric columns other than the target, in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name != target]


def sort_bars(df: DataFrame, key: str = KEY, time: str = TIME) -> DataFrame:
    """Sorts by (ticker, date), missing dates last, so written files hold consecutive rows
    and their min / max statistics let readers of one ticker skip files. Meant for sinks,
    not between stages."""
    return df.orderBy(key, F.asc_nulls_last(time))


def union_sources(dfs: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column absent from a source is NULL there."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def changed_series(old: DataFrame, new: DataFrame, key: str = KEY) -> DataFrame:
    """The ``key`` of every series whose rows differ between two tables with the same columns.

    Each table is reduced to one checksum a series before anything is compared.
    """
    def checksums(df: DataFrame) -> DataFrame:
        row = F.xxhash64(*[F.col(c) for c in old.columns])
        return df.groupBy(key).agg(F.struct(F.count(F.lit(1)), F.bit_xor(row), F.sum(F.shiftright(row, 24))).alias("sums"))

    both = checksums(old).alias("a").join(checksums(new).alias("b"), key, "full")
    return both.where(~F.col("a.sums").eqNullSafe(F.col("b.sums"))).select(key)


def apply_per_series(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                     min_rows: int = 60, key: str = KEY, time: str = TIME) -> DataFrame:
    """Runs a pandas table -> table function on each series in date order.

    Series shorter than ``min_rows`` yield nothing. Each series is one Arrow
    batch in one Python worker, so this is for functions that cannot be
    written as window expressions and for series of bounded length.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values(time, kind="stable").reset_index(drop=True))

    return keep_min_rows(df, min_rows, key).groupBy(key).applyInPandas(run, schema)
