"""Stage reports: the gate funnel, per-ticker outcomes, invariants and summaries.

The funnel is computed from one per-ticker trace table holding, for every
ticker of the bar panel, the rows it still has after each gate. Each gate is
a per-ticker decision, so the trace is a handful of grouped aggregations over
the stage inputs instead of one pass per gate, and both the funnel and the
per-ticker outcome report are aggregations of that small table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tickframe.constants import FEATURE_COLUMNS, KEY, LABEL_CLIP, LOOKBACK, SPLITS, TARGET, TIME
from tickframe.functions.numeric import is_finite
from tickframe.plans.dataset import dataset_trace
from tickframe.plans.features import feature_trace
from tickframe.plans.labels import label_trace

STEPS = [
    "date_filter", "min_history_60", "complete_rows", "min_rows_100",
    "min_rows_120_pre", "non_positive_close", "invalid_label", "drop_last_row",
    "min_rows_120_post", "min_rows_60", "non_finite_pre_scale", "non_finite_post_scale",
    "windows",
]


def stage_trace(bars: DataFrame, features: DataFrame, labeled: DataFrame,
                annotated: DataFrame | None = None) -> DataFrame:
    """Per ticker of ``bars``: ``rows_in`` and the rows left after each of the 13 steps.

    ``annotated`` (the indicator rows with their completeness flag) saves
    computing the indicators a second time.
    """
    trace = feature_trace(bars, annotated)
    trace = trace.join(label_trace(features), KEY, "left")
    trace = trace.join(dataset_trace(labeled), KEY, "left")
    return trace.fillna(0, STEPS)


def stage_funnel(trace: DataFrame) -> DataFrame:
    """One row per step: rows and tickers entering and leaving it."""
    aggs = [F.sum("rows_in").alias("r_in"), F.count_if(F.col("rows_in") > 0).alias("t_in")]
    for i, s in enumerate(STEPS):
        aggs += [F.sum(s).alias(f"r{i}"), F.count_if(F.col(s) > 0).alias(f"t{i}")]
    wide = trace.agg(*aggs)
    rows = []
    for i, s in enumerate(STEPS):
        prev_r = "r_in" if i == 0 else f"r{i - 1}"
        prev_t = "t_in" if i == 0 else f"t{i - 1}"
        rows.append(F.struct(
            F.lit(i + 1).alias("step_no"), F.lit(s).alias("step"),
            F.coalesce(F.col(prev_r), F.lit(0)).cast("long").alias("rows_in"),
            F.coalesce(F.col(f"r{i}"), F.lit(0)).cast("long").alias("rows_out"),
            F.col(prev_t).cast("long").alias("tickers_in"),
            F.col(f"t{i}").cast("long").alias("tickers_out")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def ticker_outcomes(trace: DataFrame) -> DataFrame:
    """Per ticker: the first step that left it without rows, or 'kept', and its samples."""
    outcome = F.lit("kept")
    for s in reversed(STEPS):
        outcome = F.when(F.col(s) == 0, F.lit(s)).otherwise(outcome)
    return trace.select(KEY, outcome.alias("outcome"),
                        F.col("date_filter").cast("long").alias("rows_since_1990"),
                        F.col("windows").cast("long").alias("samples"))


def label_stats(labeled: DataFrame, clip_at: float = LABEL_CLIP) -> DataFrame:
    y = F.col(TARGET).cast("double")
    bound = F.lit(clip_at).cast("float").cast("double")
    return labeled.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(KEY).alias("tickers"),
        F.avg(y).alias("mean"), F.stddev_samp(y).alias("std"),
        F.count_if(F.abs(y) == bound).alias("clipped"),
        F.min(TIME).alias("min_date"), F.max(TIME).alias("max_date"))


def split_summary(samples: DataFrame, lookback: int = LOOKBACK,
                  width: int = len(FEATURE_COLUMNS)) -> DataFrame:
    """Per split: samples, tickers, date span, window shape and label mean / spread.

    The windows themselves aren't read: all have ``lookback`` steps of ``width`` values.
    """
    y = F.col("y").cast("double")
    per = samples.groupBy("split").agg(
        F.count(F.lit(1)).alias("samples"), F.count_distinct(KEY).alias("tickers"),
        F.min(TIME).alias("min_date"), F.max(TIME).alias("max_date"),
        F.max(F.lit(lookback)).alias("lookback"),
        F.max(F.lit(width)).alias("input_width"),
        F.avg(y).alias("y_mean"), F.stddev_samp(y).alias("y_std"))
    names = samples.sparkSession.createDataFrame([(s,) for s in SPLITS], "split string")
    out = names.join(per, "split", "left")
    return out.select("split", F.coalesce("samples", F.lit(0)).cast("long").alias("samples"),
                      F.coalesce("tickers", F.lit(0)).cast("long").alias("tickers"),
                      "min_date", "max_date", "lookback", "input_width", "y_mean", "y_std")


def sorted_file_ranges(table: DataFrame) -> DataFrame:
    """One row per file of a table written in (ticker, date) order: its place, rows and range."""
    key = F.struct(KEY, TIME)
    files = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(key).alias("first"), F.max(key).alias("last"))
    place = F.row_number().over(Window.orderBy("first")) - 1  # one row for each file
    return files.select(place.alias("file_no"), "rows",
                        *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last")
                          for c in (KEY, TIME)])


RULES = ["label_not_finite", "label_out_of_range", "close_not_positive", "x_not_finite",
         "y_not_finite", "x_bad_shape", "split_unknown"]


def labeled_rules(clip_at: float = LABEL_CLIP) -> list[Column]:
    """Counts over labeled rows: label_not_finite, label_out_of_range, close_not_positive."""
    y = F.col(TARGET)
    bound = F.lit(clip_at).cast("float")
    return [
        F.count_if(~is_finite(y)).alias("label_not_finite"),
        F.count_if(is_finite(y) & (F.abs(y) > bound)).alias("label_out_of_range"),
        F.count_if(~F.coalesce(F.col("close") > 0, F.lit(False))).alias("close_not_positive")]


def sample_rules(lookback: int = LOOKBACK, width: int = len(FEATURE_COLUMNS)) -> list[Column]:
    """Counts over samples: x_not_finite, y_not_finite, x_bad_shape, split_unknown."""
    x = F.col("x")
    shape_ok = (F.size(x) == lookback) & F.forall(x, lambda r: F.size(r) == width)
    return [
        F.count_if(~F.coalesce(F.forall(x, lambda r: F.forall(r, lambda v: is_finite(v))),
                               F.lit(False))).alias("x_not_finite"),
        F.count_if(~is_finite("y")).alias("y_not_finite"),
        F.count_if(~F.coalesce(shape_ok, F.lit(False))).alias("x_bad_shape"),
        F.count_if(~F.coalesce(F.col("split").isin(*SPLITS), F.lit(False))).alias("split_unknown")]


def _as_rule_rows(wide: DataFrame, rules: list[str]) -> DataFrame:
    rows = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations"))
            for r in rules]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def invariant_violations(labeled: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """One row per rule with its violation count (labeled rules only without samples)."""
    lab = _as_rule_rows(labeled.agg(*labeled_rules()), RULES[:3])
    if samples is None:
        return lab
    return lab.unionByName(_as_rule_rows(samples.agg(*sample_rules()), RULES[3:]))


class InvariantError(RuntimeError):
    pass


def write_checked(write: Callable[[DataFrame], DataFrame], df: DataFrame, rules: list[Column]) -> DataFrame:
    """What ``write`` returns for ``df``; raises if a rule counted violations while it wrote.

    The counts come with the write itself, so nothing is read again to check it.
    """
    seen = Observation("violations")
    written = write(df.observe(seen, *rules))
    require_none(seen.get)
    return written


def require_none(violations: dict[str, int]) -> None:
    """Raises if any rule has a count."""
    bad = {rule: n for rule, n in violations.items() if n}
    if bad:
        raise InvariantError(f"stage invariants violated: {bad}")


def assert_no_violations(violations: DataFrame) -> None:
    """Raises when any rule has a non-zero count (a seven-row check table)."""
    bad = [(r["rule"], r["violations"]) for r in violations.collect() if r["violations"]]
    if bad:
        raise InvariantError(f"stage invariants violated: {bad}")


def feature_drift(rows: DataFrame, stats: DataFrame, cols: list[str] = FEATURE_COLUMNS,
                  accuracy: int = 10_000) -> DataFrame:
    """Per feature and calendar year: rows, median and IQR of the feature, and the
    year's median shift from the fitted scaler median in units of the scaler IQR.

    Shows whether one global robust scaler suits every period. Per-year
    quantiles come from ``percentile_approx`` sketches (bounded size per year
    and feature, rank error 1 / accuracy).
    """
    probs = [0.25, 0.5, 0.75]
    per_year = rows.groupBy(F.year(TIME).alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"q{i}")
          for i, c in enumerate(cols)])
    long = per_year.select("year", "rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"),
                 F.col(f"q{i}")[1].alias("median"),
                 (F.col(f"q{i}")[2] - F.col(f"q{i}")[0]).alias("iqr"))
        for i, c in enumerate(cols)])).alias("f")).select("year", "rows", "f.*")
    fitted = stats.select("feature", F.col("median").alias("_m"), F.col("iqr").alias("_q"))
    out = long.join(F.broadcast(fitted), "feature")
    return out.select("feature", "position", F.col("year").cast("int").alias("year"),
                      F.col("rows").cast("long").alias("rows"), "median", "iqr",
                      ((F.col("median") - F.col("_m")) / F.col("_q")).alias("median_shift"))
