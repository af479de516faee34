"""Runnable jobs over an input folder of Parquet tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds the input tables
as ``<name>.parquet`` (``daily_bars``, ``bar_feed``, ``price_files``,
``exchanges``, ``predictions``). A job returns a lazy DataFrame with its
result; jobs that must persist a table write it under the shared work folder
(see :mod:`tickframe.plans.workspace`) and return a DataFrame reading it back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.constants import (
    BAR_COLUMNS, FEATURE_COLUMNS, KEY, PRICE_VOLUME_COLUMNS, TARGET, TIME,
)
from tickframe.operators import (
    forecast, gates, indicators, metrics, profile, ranking, regimes, splits, walk_forward,
)
from tickframe.operators.backtest import backtest
from tickframe.operators.long_series import (
    add_indicators_in_ranges, is_recursive, long_series,
)
from tickframe.operators.sample_blocks import sample_blocks
from tickframe.operators.series import changed_series, sort_bars
from tickframe.plans import dataset as ds
from tickframe.plans import ingest, reports
from tickframe.plans.features import (
    FLOAT_COLUMNS, annotated_features, features_from_annotated, to_float,
)
from tickframe.plans.features import build_features as features_of
from tickframe.plans.labels import build_labels as labels_of, with_raw_label
from tickframe.plans.workspace import Workspace
from tickframe.sources import bar_files
from tickframe.sources.price_directory import read_price_directory
from tickframe.sources.tables import (
    kept, read_table, read_versioned, table_path, write_new_version,
)
from tickframe.streaming.feed import FeedJobs, merge_feed_into_bars, mergeable_bars


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_bars")


def _indicator_job(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    bars = _bars(spark, tables_dir).select(*BAR_COLUMNS)
    long = long_series(bars) if any(map(is_recursive, columns)) else None
    return add_indicators_in_ranges(bars, long, columns).select(KEY, TIME, *columns)


# ---------------------------------------------------------------- indicators


def sma(spark, tables_dir):
    """Simple moving averages of close over 20 and 50 rows per ticker."""
    return _indicator_job(spark, tables_dir, ["sma_20", "sma_50"])


def ema(spark, tables_dir):
    """Exponential moving averages of close over 12 and 26 rows per ticker."""
    return _indicator_job(spark, tables_dir, ["ema_12", "ema_26"])


def macd(spark, tables_dir):
    """MACD line and its 9-row signal line per ticker."""
    return _indicator_job(spark, tables_dir, ["macd", "macd_signal"])


def rsi(spark, tables_dir):
    """14-row relative strength index with Wilder-smoothed gains and losses."""
    return _indicator_job(spark, tables_dir, ["rsi_14"])


def stochastic(spark, tables_dir):
    """Stochastic oscillator %K over 14 rows and its 3-row mean %D."""
    return _indicator_job(spark, tables_dir, ["stoch_k", "stoch_d"])


def rate_of_change(spark, tables_dir):
    """Ten-row rate of change of close, in percent."""
    return _indicator_job(spark, tables_dir, ["roc"])


def average_true_range(spark, tables_dir):
    """14-row average true range: mean seed, then Wilder smoothing."""
    return _indicator_job(spark, tables_dir, ["atr_14"])


def bollinger_bands(spark, tables_dir):
    """Bollinger bands (20 rows, two population deviations) and their width."""
    return _indicator_job(spark, tables_dir, ["bollinger_h", "bollinger_l", "bollinger_w"])


def on_balance_volume(spark, tables_dir):
    """Running on-balance volume."""
    return _indicator_job(spark, tables_dir, ["obv"])


def money_flow_index(spark, tables_dir):
    """14-row money flow index from typical price and volume."""
    return _indicator_job(spark, tables_dir, ["mfi"])


def volume_price_trend(spark, tables_dir):
    """Cumulative volume price trend."""
    return _indicator_job(spark, tables_dir, ["vpt"])


def daily_returns(spark, tables_dir):
    """Simple and log one-row returns of close."""
    return _indicator_job(spark, tables_dir, ["return_1d", "log_return"])


def rolling_volatility(spark, tables_dir):
    """Sample standard deviation of log returns over 5 and 20 rows."""
    return _indicator_job(spark, tables_dir, ["volatility_5", "volatility_20"])


def volume_change(spark, tables_dir):
    """Day-over-day volume change and 20-row volume z-score."""
    return _indicator_job(spark, tables_dir, ["volume_delta", "volume_z"])


def price_range_pct(spark, tables_dir):
    """Daily high-low range as a fraction of close."""
    return _indicator_job(spark, tables_dir, ["price_range_pct"])


def forward_return_labels(spark, tables_dir):
    """Next-row log return of close, clipped to +-0.2."""
    bars = _bars(spark, tables_dir).select(*BAR_COLUMNS)
    df = indicators.clipped_label(indicators.with_series_helpers(bars))
    return df.select(KEY, TIME, TARGET)


def daily_signal_slice(spark, tables_dir):
    """Since 1990, tickers with 60+ rows: 20-row mean close, 20-row volatility and the
    clipped next-row return, complete rows only."""
    bars = gates.filter_since(_bars(spark, tables_dir).select(*BAR_COLUMNS))
    bars = gates.keep_min_rows(bars, 60)
    df = indicators.add_indicators(bars, ["sma_20", "volatility_20"], keep_helpers=True)
    df = indicators.clipped_label(df)
    cols = ["sma_20", "volatility_20", TARGET]
    return df.where(gates.all_finite(cols)).select(KEY, TIME, *cols)


# ---------------------------------------------------------------- gates


def filter_since_1990(spark, tables_dir):
    """Bars dated on or after 1990-01-01."""
    return gates.filter_since(_bars(spark, tables_dir)).select(*BAR_COLUMNS)


def keep_long_series(spark, tables_dir, n: int = 100):
    """All bars of tickers with at least n bars."""
    return gates.keep_min_rows_joined(_bars(spark, tables_dir).select(*BAR_COLUMNS), n)


def drop_non_positive_series(spark, tables_dir):
    """All bars of tickers whose closes are all above zero."""
    return gates.drop_non_positive_series_joined(_bars(spark, tables_dir).select(*BAR_COLUMNS))


def drop_invalid_label_series(spark, tables_dir):
    """Bars of tickers whose raw next-row log return is valid on every row but the last."""
    df = with_raw_label(_bars(spark, tables_dir).select(*BAR_COLUMNS))
    df = gates.drop_invalid_label_series(df, "_raw_label")
    return df.withColumn(TARGET, F.col("_raw_label")).select(*BAR_COLUMNS, TARGET)


def drop_non_finite_rows(spark, tables_dir):
    """Bars whose six values are finite and whose other columns are present."""
    return gates.drop_non_finite_rows(_bars(spark, tables_dir).select(*BAR_COLUMNS),
                                      PRICE_VOLUME_COLUMNS)


def drop_non_finite_series(spark, tables_dir):
    """All bars of tickers whose six values are finite on every row."""
    return gates.drop_non_finite_series_joined(_bars(spark, tables_dir).select(*BAR_COLUMNS))


# ---------------------------------------------------------------- stages


class PanelStages:
    """Features, labels and samples of one input, each written before the next reads it."""

    def __init__(self, spark: SparkSession, tables_dir: str, job: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.ws = Workspace(spark, tables_dir, job)

    def bars(self) -> DataFrame:
        return _bars(self.spark, self.tables_dir).select(*BAR_COLUMNS)

    def features(self) -> DataFrame:
        bars = self.bars()
        return self.ws.write(features_of(bars, long=long_series(bars)), "features")

    def labeled(self, features: DataFrame | None = None) -> DataFrame:
        rows = labels_of(features if features is not None else self.features())
        return reports.write_checked(lambda df: self.ws.write(df, "labeled"), rows, reports.labeled_rules())

    def sample_index(self) -> DataFrame:
        """The samples without their windows."""
        index = ds.lookback_samples(ds.scaled_rows(self.labeled())).drop("x")
        return self.ws.write(index, "sample_index")

    def sample_blocks(self, labeled: DataFrame | None = None) -> DataFrame:
        """The samples for readers that cut windows themselves: each row is stored once."""
        labeled = labeled if labeled is not None else self.labeled()
        return self.ws.write(sample_blocks(ds.scaled_rows(labeled)), "sample_blocks")

    def samples(self, labeled: DataFrame | None = None) -> DataFrame:
        labeled = labeled if labeled is not None else self.labeled()
        finite = reports.sample_rules()[:2]
        return reports.write_checked(lambda df: self.ws.write(df, "samples", ["split"]), ds.build_dataset(labeled), finite)


def build_features(spark, tables_dir):
    """The 33-column feature table, written as Parquet."""
    return PanelStages(spark, tables_dir, "build_features").features()


def build_labels(spark, tables_dir):
    """Feature rows with the clipped next-row label, written as Parquet."""
    return PanelStages(spark, tables_dir, "build_labels").labeled()


def build_dataset(spark, tables_dir):
    """Scaled 30-row lookback samples with splits, written partitioned by split."""
    return PanelStages(spark, tables_dir, "build_dataset").samples()


def _scaler_rows(spark, tables_dir, job):
    labeled = PanelStages(spark, tables_dir, job).labeled()
    return ds.scaler_input(labeled)


def robust_scaler_stats(spark, tables_dir):
    """Exact median and IQR per model feature over the rows used for samples."""
    return ds.fit_scaler(_scaler_rows(spark, tables_dir, "robust_scaler_stats"))


def robust_scaler_stats_approx(spark, tables_dir):
    """Median and IQR per feature from bounded-size quantile sketches."""
    return ds.fit_scaler(_scaler_rows(spark, tables_dir, "robust_scaler_stats_approx"),
                         approximate=True)


def scale_features(spark, tables_dir):
    """Labeled rows with robustly scaled features (label unscaled)."""
    rows = kept(_scaler_rows(spark, tables_dir, "scale_features"), "scaler-rows")
    return ds.scale_labeled(rows, ds.fit_scaler(rows))


def load_split(spark, tables_dir, split: str = "train"):
    """Input windows and targets of one split of the table that ``build_dataset`` writes.

    The table is built first if it isn't there yet for this input.
    """
    stages = PanelStages(spark, tables_dir, "build_dataset")
    samples = spark.read.parquet(stages.ws.path("samples")) if stages.ws.done("samples") \
        else stages.samples()
    return ds.read_split(samples, split)


def publish_sorted_features(spark, tables_dir):
    """Writes the feature table sorted by ticker and date and lists the ranges of its files."""
    stages = PanelStages(spark, tables_dir, "publish_sorted_features")
    return reports.sorted_file_ranges(
        stages.ws.write(sort_bars(stages.features()), "sorted_features"))


def rank_features(spark, tables_dir):
    """Per feature: how well its daily ranking of tickers agrees with that of their next returns."""
    labeled = PanelStages(spark, tables_dir, "rank_features").labeled()
    return ranking.rank_features(labeled, FEATURE_COLUMNS, TARGET)


def _samples(spark, tables_dir, job):
    return PanelStages(spark, tables_dir, job).sample_index()


def chronological_split(spark, tables_dir):
    """Samples split by time: earliest 80% train, next 10% validation, rest test."""
    return splits.chronological_split(_samples(spark, tables_dir, "chronological_split"))


def split_summary(spark, tables_dir):
    """Per split: sample count, tickers, date span, window shape and label spread."""
    return reports.split_summary(_samples(spark, tables_dir, "split_summary"))


def training_batches(spark, tables_dir, train_size: int = 16384, val_size: int = 4096,
                     seed: int = 7):
    """Shuffled full training batches and ordered validation batches."""
    return splits.training_batches(_samples(spark, tables_dir, "training_batches"),
                                   train_size, val_size, seed)


def check_invariants(spark, tables_dir):
    """Violation counts of the labeled-row and sample invariants; fails on any."""
    stages = PanelStages(spark, tables_dir, "check_invariants")
    labeled = stages.labeled()
    samples = stages.ws.write(ds.build_dataset(labeled), "samples", ["split"])
    out = reports.invariant_violations(labeled, samples)
    reports.assert_no_violations(out)
    return out


def label_stats(spark, tables_dir):
    """Count, mean, sample deviation and clip share of the labels."""
    return reports.label_stats(PanelStages(spark, tables_dir, "label_stats").labeled())


def _trace(spark, tables_dir, job):
    stages = PanelStages(spark, tables_dir, job)
    complete = to_float(annotated_features(stages.bars()).where("_complete"), FLOAT_COLUMNS)
    annotated = stages.ws.write(complete, "complete_rows")
    features = stages.ws.write(features_from_annotated(annotated), "features")
    labeled = stages.labeled(features)
    trace = reports.stage_trace(stages.bars(), features, labeled, annotated)
    return stages.ws.write(trace, "trace")


def stage_funnel(spark, tables_dir):
    """Rows and tickers entering and leaving every gate of the three stages."""
    return reports.stage_funnel(_trace(spark, tables_dir, "stage_funnel"))


def ticker_exclusion_reasons(spark, tables_dir):
    """Per ticker: the gate that removed it, or kept, with its sample count."""
    return reports.ticker_outcomes(_trace(spark, tables_dir, "ticker_exclusion_reasons"))


def profile_features(spark, tables_dir):
    """Data-quality profile of the feature table."""
    features = PanelStages(spark, tables_dir, "profile_features").features()
    return profile.profile_table(features)


# ---------------------------------------------------------------- profiles


def table_summary(spark, tables_dir):
    """Rows, tickers, date range and column count of the bar panel."""
    return profile.table_summary(_bars(spark, tables_dir))


def table_summary_approx(spark, tables_dir):
    """Rows, approximate distinct tickers and trade-date span of the feed."""
    return profile.table_summary_approx(read_table(spark, tables_dir, "bar_feed"))


def null_columns(spark, tables_dir):
    """Missing values (NULL or NaN) per feed column."""
    return profile.missing_counts(read_table(spark, tables_dir, "bar_feed"))


def non_finite_report(spark, tables_dir):
    """Nulls, NaNs, infinities and non-positive values per feed value column."""
    feed = read_table(spark, tables_dir, "bar_feed").dropDuplicates(["msg_id"])
    return profile.non_finite_report(feed, PRICE_VOLUME_COLUMNS)


def rows_per_series(spark, tables_dir):
    """Minimum, median and maximum bars per ticker."""
    return profile.length_distribution(profile.series_lengths(_bars(spark, tables_dir)))


def sample_tickers(spark, tables_dir, n: int = 20):
    """The first n tickers in code-point order."""
    return profile.first_keys(_bars(spark, tables_dir), n)


def preview_bars(spark, tables_dir, n: int = 5):
    """The first n bars by ticker and date."""
    return profile.preview(_bars(spark, tables_dir).select(*BAR_COLUMNS), n)


# ---------------------------------------------------------------- evaluation


def _scores(spark, tables_dir):
    return metrics.latest_scores(read_table(spark, tables_dir, "predictions"))


def huber_loss(spark, tables_dir):
    """Mean Huber training loss per checkpoint over batches with finite losses."""
    return metrics.huber_loss(_scores(spark, tables_dir))


def mean_absolute_error(spark, tables_dir):
    """Mean absolute error per checkpoint and split (non-finite errors count as 0)."""
    return metrics.mean_absolute_error(_scores(spark, tables_dir))


def directional_accuracy(spark, tables_dir):
    """Share of matching up / not-up directions per checkpoint and split."""
    return metrics.directional_accuracy(_scores(spark, tables_dir))


def direction_confusion(spark, tables_dir):
    """Up / down label against up / down forecast counts per checkpoint and split."""
    return metrics.direction_confusion(_scores(spark, tables_dir))


def evaluate_checkpoints(spark, tables_dir):
    """Per-checkpoint metrics log, also written as CSV with a header."""
    out = metrics.checkpoint_metrics(_scores(spark, tables_dir))
    ws = Workspace(spark, tables_dir, "evaluate_checkpoints")
    path = ws.path("metrics_csv")
    # One line per checkpoint: a small table, written as a single ordered file.
    out.orderBy("run_id", "step").coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    schema = "run_id string, step int, train_loss double, val_mae double, " \
             "val_dir_acc double, non_finite bigint"
    return spark.read.schema(schema).option("header", True).csv(path)


def best_checkpoints(spark, tables_dir, k: int = 3):
    """Per run: the k lowest-error checkpoints and the latest one."""
    return metrics.best_checkpoints(metrics.checkpoint_metrics(_scores(spark, tables_dir)), k)


def test_split_metrics(spark, tables_dir):
    """Held-out error and direction accuracy of each run's final scored checkpoint."""
    return metrics.test_split_metrics(_scores(spark, tables_dir))


# ---------------------------------------------------------------- ingest


def _file_drop(spark, tables_dir):
    return read_table(spark, tables_dir, "price_files"), read_table(spark, tables_dir, "exchanges")


def parse_bar_lines(spark, tables_dir):
    """Every non-blank data line of the readable price files, typed (unparseable -> NULL)."""
    return ingest.parsed_lines(*_file_drop(spark, tables_dir))


def classify_bar_files(spark, tables_dir):
    """Ingest status (kept, duplicate, invalid, short) and complete rows of each file."""
    return ingest.file_statuses(*_file_drop(spark, tables_dir))


def _ingest(files: DataFrame, venues: DataFrame, ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """Writes and returns the per-file statuses and the bars of the files that are kept.

    Only kept files are parsed a second time, so parsed lines are never stored.
    """
    statuses = ws.write(ingest.file_statuses(files, venues), "files")
    ingest.require_kept(statuses)
    own = files.join(statuses.where("status = 'kept'").select("path"), "path", "left_semi")
    return statuses, ws.write(ingest.ingest_bars(own, venues, statuses), "bars")


def ingest_directory(spark, root: str, exchanges: DataFrame, out: Workspace) -> DataFrame:
    """The clean bar table of a directory tree of price files, ``<root>/<venue>/csv/<stem>.csv``."""
    return _ingest(read_price_directory(root, exchanges), exchanges, out)[1]


def ingest_bar_files(spark, tables_dir):
    """The clean bar table of a file drop, written with its per-file status table."""
    ws = Workspace(spark, tables_dir, "ingest_bar_files")
    statuses, bars = _ingest(*_file_drop(spark, tables_dir), ws)
    ws.write(bar_files.audit(statuses, bars), "audit")
    return bars


def ingest_audit(spark, tables_dir):
    """Files scanned, skipped and short; tickers, rows and date range of the bar table."""
    ws = Workspace(spark, tables_dir, "ingest_audit")
    statuses, bars = _ingest(*_file_drop(spark, tables_dir), ws)
    return bar_files.audit(statuses, bars)


def upsert_files_into_bars(spark, tables_dir):
    """Merges the bars of all file drops so far into the bar panel; file values win."""
    ws = Workspace(spark, tables_dir, "upsert_files_into_bars", lasting=True)
    _, new = _ingest(*_file_drop(spark, tables_dir),
                     Workspace(spark, tables_dir, "upsert_files_into_bars"))
    dropped = read_versioned(spark, ws.path("file_bars"))
    write_new_version(new if dropped is None else ingest.merge_bars(dropped, new),
                      ws.path("file_bars"))
    merged = ingest.merge_bars(_bars(spark, tables_dir), read_versioned(spark, ws.path("file_bars")))
    write_new_version(merged, ws.path("panel"))
    return read_versioned(spark, ws.path("panel"))


def write_once_checked(ws: Workspace, rows: Callable[[], DataFrame], name: str, rules: list[Column],
                       partition_by: list[str] | None = None) -> DataFrame:
    """Table ``name``, written unless an earlier run committed it; fails if its rows break a rule.

    Rules are counted while the table is written. Only a table of an earlier run, which may
    have failed its checks, is read for them.
    """
    if not ws.done(name):
        return reports.write_checked(lambda df: ws.write(df, name, partition_by), rows(), rules)
    table = ws.spark.read.parquet(ws.path(name))
    reports.require_none(table.agg(*rules).first().asDict())
    return table


def run_data_stages(spark, tables_dir):
    """Ingest, features, labels and dataset in order, each written before the next reads it.

    A stage whose table already committed on this input is not rerun, so a
    restart after a stop only runs the unfinished stages.
    """
    ws = Workspace(spark, tables_dir, "run_data_stages")
    if not ws.done("bars"):
        _ingest(*_file_drop(spark, tables_dir), ws)
    bars = spark.read.parquet(ws.path("bars"))
    features = ws.write_once(lambda: features_of(bars), "features")
    labeled = write_once_checked(ws, lambda: labels_of(features), "labeled", reports.labeled_rules())
    samples = write_once_checked(ws, lambda: ds.build_dataset(labeled), "samples", reports.sample_rules(), ["split"])
    parts = []
    for no, (name, table) in enumerate(
            [("bars", bars), ("features", features), ("labeled", labeled), ("samples", samples)], 1):
        parts.append(table.agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(KEY).alias("tickers"),
            F.min(TIME).alias("min_date"), F.max(TIME).alias("max_date"),
        ).select(F.lit(name).alias("stage"), F.lit(no).alias("stage_no"), "rows", "tickers",
                 "min_date", "max_date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- feed streams


def _feed_jobs(spark, tables_dir, job):
    ws = Workspace(spark, tables_dir, job, lasting=True)
    return FeedJobs(spark, table_path(tables_dir, "bar_feed"), ws.root), ws


def stream_feed_dedupe(spark, tables_dir):
    """Streams the feed into a table holding each message exactly once."""
    return _feed_jobs(spark, tables_dir, "stream_feed_dedupe")[0].dedupe()


def stream_feed_quarantine(spark, tables_dir):
    """Streams the feed: messages that break a rule go to a quarantine table, the others to the bar table."""
    feed, _ = _feed_jobs(spark, tables_dir, "stream_feed_quarantine")
    bad, _valid = feed.quarantine()
    feed.valid_bars()
    return bad


def stream_late_messages(spark, tables_dir):
    """Streams the feed, keeping messages received more than an hour after their event."""
    return _feed_jobs(spark, tables_dir, "stream_late_messages")[0].late()


def stream_feed_counts(spark, tables_dir):
    """Streams message counts per ticker and UTC hour of event time."""
    return _feed_jobs(spark, tables_dir, "stream_feed_counts")[0].hourly_counts()


def stream_feed_bars(spark, tables_dir):
    """Streams the feed into a table of each ticker's final bar per trading day."""
    return _feed_jobs(spark, tables_dir, "stream_feed_bars")[0].final_bars()


def _fed_panel(bars: DataFrame, final: DataFrame, ws: Workspace) -> DataFrame:
    """``bars`` with the final feed bars merged in, those of earlier runs included.

    Only merged bars are stored from run to run, so new rows of ``bars`` always count.
    """
    fed = read_versioned(bars.sparkSession, ws.path("feed_bars"))
    merged = merge_feed_into_bars(bars if fed is None else ingest.merge_bars(bars, fed), final)
    days = mergeable_bars(final).select(KEY, F.col("trade_date").alias(TIME))
    days = days if fed is None else days.union(fed.select(KEY, TIME))
    write_new_version(merged.join(days, [KEY, TIME], "left_semi"), ws.path("feed_bars"))
    return ingest.merge_bars(bars, read_versioned(bars.sparkSession, ws.path("feed_bars")))


def upsert_feed_into_bars(spark, tables_dir):
    """Merges each day's final valid feed bar into the bar panel."""
    jobs_, ws = _feed_jobs(spark, tables_dir, "upsert_feed_into_bars")
    panel = _fed_panel(_bars(spark, tables_dir), jobs_.final_bars(), ws)
    write_new_version(panel, ws.path("panel"))
    return read_versioned(spark, ws.path("panel"))


def refresh_features(spark, tables_dir):
    """Merges the feed into the bar panel and recomputes the features of changed tickers.

    A ticker has changed if its rows differ from those of the stored panel, be it by the
    feed or by new bars. The feature table is written before the panel. A run stopped in
    between leaves the old panel, so the next one finds the same changes again.
    """
    jobs_, ws = _feed_jobs(spark, tables_dir, "refresh_features")
    panel_root, features_root = ws.path("panel"), ws.path("features")
    bars = _bars(spark, tables_dir).select(*BAR_COLUMNS)
    panel = read_versioned(spark, panel_root)
    panel = panel.select(*BAR_COLUMNS) if panel is not None else bars
    if read_versioned(spark, features_root) is None:
        write_new_version(features_of(panel), features_root)
    features = read_versioned(spark, features_root)
    merged = kept(_fed_panel(bars, jobs_.final_bars(), ws), "merged-bars")
    changed = kept(changed_series(panel, merged), "changed-tickers")
    if changed.isEmpty():
        return features
    fresh = features_of(merged.join(changed, KEY, "left_semi"))
    write_new_version(features.join(changed, KEY, "left_anti").select(*fresh.columns)
                      .unionByName(fresh), features_root)
    write_new_version(merged, panel_root)
    return read_versioned(spark, features_root)


# ---------------------------------------------------------------- forecasting


def fit_forecaster(spark, tables_dir):
    """Ridge forecaster fitted on the train split; clamped val and test forecasts.

    The fitted model is saved beside the job's tables.
    """
    stages = PanelStages(spark, tables_dir, "fit_forecaster")
    blocks = stages.sample_blocks()
    model, _ = forecast.fit_forecaster(blocks)
    forecast.save_ridge(spark, model, stages.ws.path("model"))
    return forecast.forecast(model, blocks)


def trained_weights(spark, tables_dir) -> dict:
    """Weights of the epoch with the lowest validation error that training saved for this input.

    Trains first if no run has finished yet.
    """
    ws = Workspace(spark, tables_dir, "train_sequence_model")
    log = spark.read.parquet(ws.path("log")) if ws.done("log") \
        else train_sequence_model(spark, tables_dir)
    best = log.orderBy(F.asc_nulls_last("val_mae"), "epoch").first()
    return forecast.load_weights(spark, f"{ws.path('weights')}/epoch={best['epoch']}")


def score_sequences(spark, tables_dir, weights_path: str | None = None):
    """Stacked-LSTM forecasts for every lookback sample.

    The network's size is that of the saved weights at ``weights_path``, by
    default the best epoch that training saved. Labeled rows that training wrote
    for this input are read instead of computed again.
    """
    weights = forecast.load_weights(spark, weights_path) if weights_path \
        else trained_weights(spark, tables_dir)
    trained = Workspace(spark, tables_dir, "train_sequence_model")
    labeled = spark.read.parquet(trained.path("labeled")) if trained.done("log") else None
    return forecast.score_sequences(
        PanelStages(spark, tables_dir, "score_sequences").sample_blocks(labeled), weights)


def forecast_next_day(spark, tables_dir):
    """Every ticker's next return and the held-out test samples, forecast by the best trained network."""
    weights = trained_weights(spark, tables_dir)
    stages = PanelStages(spark, tables_dir, "forecast_next_day")
    features = stages.features()
    scaled = stages.ws.write(ds.scaled_rows(stages.labeled(features)), "scaled")
    tests = ds.lookback_samples(scaled).where("split = 'test'").select(KEY, TIME, "y", "x")
    last = features.groupBy(KEY).agg(F.max(TIME).alias(TIME))
    newest = ds.newest_windows(scaled).join(last, KEY).withColumn("y", F.lit(None).cast("float"))
    return forecast.score_windows(tests.unionByName(newest), weights)


def _walk_forward(stages: PanelStages, features: DataFrame) -> DataFrame:
    labeled = stages.labeled(features)
    tickers = ds.scaled_rows(labeled).select(KEY).distinct()
    # A label is known on its ticker's next feature row; after the last labeled row that is the last one.
    last = features.groupBy(KEY).agg(F.max(TIME).alias("_last"))
    following = F.lead(TIME).over(Window.partitionBy(KEY).orderBy(TIME))
    rows = labeled.join(tickers, KEY, "left_semi").join(last, KEY) \
        .withColumn("known", F.year(F.coalesce(following, "_last")))
    samples = stages.ws.write(walk_forward.window_inputs(rows, "known"), "window_inputs")
    return walk_forward.walk_forward(samples, "known")


def walk_forward_forecast(spark, tables_dir):
    """Each calendar year's samples, forecast by a model that learned from earlier years alone."""
    stages = PanelStages(spark, tables_dir, "walk_forward_forecast")
    return _walk_forward(stages, stages.features())


def backtest_forecasts(spark, tables_dir):
    """Daily positions on the walk-forward forecasts, their returns, running total and drawdown."""
    stages = PanelStages(spark, tables_dir, "backtest_forecasts")
    features = stages.features()
    forecasts = stages.ws.write(_walk_forward(stages, features), "forecasts")
    return backtest(forecasts.select(KEY, TIME, "y_hat"), features)


def volatility_regimes(spark, tables_dir):
    """Each ticker's history cut into calm and turbulent regimes."""
    return regimes.volatility_regimes(
        PanelStages(spark, tables_dir, "volatility_regimes").features())


def feature_drift(spark, tables_dir):
    """Per feature and year: median, IQR and the median's shift from the global scaler."""
    rows = kept(_scaler_rows(spark, tables_dir, "feature_drift"), "scaler-rows")
    return reports.feature_drift(rows, ds.fit_scaler(rows))


def train_sequence_model(spark, tables_dir, epochs: int = 10, hidden: int = 32, layers: int = 4):
    """Trains the four-layer recurrent forecaster on the train split for ten epochs,
    validating each epoch; weights of every epoch are saved, the best kept ones marked."""
    stages = PanelStages(spark, tables_dir, "train_sequence_model")
    samples = stages.samples()
    log = forecast.train_sequence_model(samples, stages.ws.path("weights"), epochs=epochs,
                                        hidden=hidden, layers=layers)
    return stages.ws.write(log, "log")
