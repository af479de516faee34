"""Structured Streaming jobs over the vendor feed of bar snapshots.

Every job reads the feed as a file stream and runs to the end of the
available input (``trigger(availableNow=True)``), with its progress in a
checkpoint folder, so a restart after a stop resumes where the last committed
micro-batch ended and never writes a message twice.

* Redelivered copies share a ``msg_id``; ``dropDuplicates("msg_id")`` keeps
  the first copy in the state store. No watermark is set: a correction may
  arrive days late and must still count, so that state keeps one key per
  message (use the RocksDB state store provider for large feeds).
* Append-only results (deduplicated messages, quarantine, late messages) go
  to the Parquet file sink, which commits each micro-batch exactly once.
* Results that change as messages arrive (each ticker's final bar per day,
  hourly counts) are update-mode aggregations. Each micro-batch writes the
  rows it updated into its own ``batch_id=N`` folder (rewritten identically
  if the batch is replayed), and readers resolve the table as the newest row
  per key: a merge-on-read upsert that never rewrites earlier batches.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.profile import normalized_ticker
from tickframe.sources.tables import is_directory, path_exists

FEED_COLUMNS = ["msg_id", "ticker", "exchange", "trade_date", "event_time", "received_at",
                "open", "high", "low", "close", "adj_close", "volume"]
BAR_VALUES = ["open", "high", "low", "close", "adj_close", "volume"]
MAX_DELAY_SECONDS = 3600


# ---------------------------------------------------------------- source and runs


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed at ``path`` (a Parquet file or folder of files) as a stream."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    # A file stream watches a folder; a single file is picked out of its folder.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def run_available(writer, checkpoint: str) -> None:
    """Runs a stream over all input available now, then stops; raises if it failed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def distinct_messages(feed: DataFrame) -> DataFrame:
    """Each message once: copies with the same msg_id collapse to one row."""
    return feed.dropDuplicates(["msg_id"])


def with_normalized_ticker(feed: DataFrame) -> DataFrame:
    return feed.withColumn("ticker", normalized_ticker("ticker"))


# ---------------------------------------------------------------- message rules


def quarantine_reason() -> Column:
    """The first rule a message breaks, or NULL for a valid message."""
    missing = F.lit(False)
    for c in ("open", "high", "low", "close", "volume"):
        missing = missing | F.col(c).isNull() | F.isnan(F.col(c))
    non_positive = ((F.col("open") <= 0) | (F.col("high") <= 0) | (F.col("low") <= 0)
                    | (F.col("close") <= 0))
    return (F.when(missing, "missing_value")
            .when(non_positive, "non_positive_price")
            .when(F.col("high") < F.col("low"), "inverted_range")
            .when(F.col("volume") < 0, "negative_volume"))


def delay_seconds() -> Column:
    """received_at - event_time in seconds, to the microsecond."""
    micros = F.unix_micros("received_at") - F.unix_micros("event_time")
    return micros.cast("double") / F.lit(1_000_000.0)


# ---------------------------------------------------------------- merge-on-read upsert sink


class UpsertTable:
    """A keyed table written by micro-batches of updated rows.

    ``write_batch`` stores a batch's rows under ``batch_id=N``; ``read``
    returns the newest row per key. A replayed batch rewrites its own folder
    with the same rows, so the table is the same whether or not a run stopped.
    """

    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = keys

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(os.path.join(self.path, f"batch_id={batch_id}"))

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        if not path_exists(spark, self.path):
            # No micro-batch ran (empty input): the table is empty.
            return spark.createDataFrame([], schema)
        log = spark.read.parquet(self.path)
        cols = [c for c in log.columns if c != "batch_id"]
        values = [c for c in cols if c not in self.keys]
        newest = F.max_by(F.struct(*values), "batch_id").alias("_v")
        return log.groupBy(*self.keys).agg(newest).select(*self.keys, "_v.*").select(*cols)


# ---------------------------------------------------------------- jobs


def dedupe_stream(feed: DataFrame) -> DataFrame:
    return distinct_messages(feed).select(*FEED_COLUMNS)


def quarantine_stream(feed: DataFrame) -> DataFrame:
    """Distinct messages with ``reason`` (NULL when valid) and a normalised ticker."""
    msgs = with_normalized_ticker(distinct_messages(feed))
    return msgs.withColumn("reason", quarantine_reason())


def late_stream(feed: DataFrame, max_delay: float = MAX_DELAY_SECONDS) -> DataFrame:
    msgs = with_normalized_ticker(distinct_messages(feed)).withColumn("delay_seconds", delay_seconds())
    return msgs.where(F.col("delay_seconds") > F.lit(float(max_delay))).select(
        "msg_id", "ticker", "trade_date", "event_time", "received_at", "delay_seconds")


def final_bars_stream(feed: DataFrame) -> DataFrame:
    """Per (ticker, trade_date): the latest message by event time (ties: larger msg_id)
    with every field as delivered, and the count of distinct messages."""
    msgs = with_normalized_ticker(distinct_messages(feed))
    fields = ["exchange"] + BAR_VALUES + ["event_time", "msg_id"]
    latest = F.max_by(F.struct(*fields), F.struct("event_time", "msg_id")).alias("_last")
    agg = msgs.groupBy("ticker", "trade_date").agg(latest, F.count(F.lit(1)).alias("n_messages"))
    return agg.select("ticker", "trade_date", *[F.col(f"_last.{c}").alias(c) for c in fields],
                      "n_messages")


def hourly_counts_stream(feed: DataFrame) -> DataFrame:
    """Per (ticker, UTC hour of event time): messages, first / last event, largest volume."""
    msgs = with_normalized_ticker(distinct_messages(feed))
    volume = F.when(~F.isnan("volume"), F.col("volume"))
    agg = msgs.groupBy("ticker", F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"), F.max(volume).alias("max_volume"))
    return agg.select("ticker", F.col("w.start").alias("window_start"), "messages",
                      "first_event", "last_event", "max_volume")


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table written by micro-batches, or an empty one when no batch ran."""
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


class FeedJobs:
    """Runs the feed streams of one input into tables under ``root``."""

    def __init__(self, spark: SparkSession, feed_path: str, root: str,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.feed_path = feed_path
        self.root = root
        self.max_files = max_files_per_trigger

    def _feed(self) -> DataFrame:
        return read_feed_stream(self.spark, self.feed_path, self.max_files)

    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def dedupe(self) -> DataFrame:
        out = self._path("dedupe", "table")
        run_available(dedupe_stream(self._feed()).writeStream.format("parquet")
                      .option("path", out), self._path("dedupe", "checkpoint"))
        return self.spark.read.parquet(out)

    def quarantine(self) -> tuple[DataFrame, DataFrame]:
        """Writes invalid messages with their reason and passes valid ones on."""
        bad_path, ok_path = self._path("quarantine", "table"), self._path("quarantine", "valid")

        def route(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            batch.where(F.col("reason").isNotNull()).select(
                "msg_id", "ticker", "trade_date", "reason").write.mode("overwrite").parquet(
                os.path.join(bad_path, f"batch_id={batch_id}"))
            batch.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
                os.path.join(ok_path, f"batch_id={batch_id}"))
            batch.unpersist()

        stream = quarantine_stream(self._feed())
        run_available(stream.writeStream.foreachBatch(route), self._path("quarantine", "checkpoint"))
        bad_schema = stream.select("msg_id", "ticker", "trade_date", "reason").schema
        ok_schema = stream.drop("reason").schema
        return (_read_or_empty(self.spark, bad_path, bad_schema).drop("batch_id"),
                _read_or_empty(self.spark, ok_path, ok_schema).drop("batch_id"))

    def valid_bars(self) -> DataFrame:
        """Final bars of the valid messages that :meth:`quarantine` passed on.

        They are read as a stream of their own. A replayed batch writes its valid
        messages again, which then count as copies.
        """
        source = self._path("quarantine", "valid")
        if not path_exists(self.spark, source):
            return final_bars_stream(self.spark.read.parquet(self.feed_path)).limit(0)
        feed = read_feed_stream(self.spark, source, self.max_files).drop("batch_id")
        return self._upsert("valid_bars", final_bars_stream(feed), ["ticker", "trade_date"])

    def late(self, max_delay: float = MAX_DELAY_SECONDS) -> DataFrame:
        out = self._path("late", "table")
        run_available(late_stream(self._feed(), max_delay).writeStream.format("parquet")
                      .option("path", out), self._path("late", "checkpoint"))
        return self.spark.read.parquet(out)

    def _upsert(self, name: str, stream: DataFrame, keys: list[str]) -> DataFrame:
        table = UpsertTable(self._path(name, "table"), keys)
        run_available(stream.writeStream.outputMode("update")
                      .foreachBatch(lambda df, bid: table.write_batch(df, bid)),
                      self._path(name, "checkpoint"))
        return table.read(self.spark, stream.schema)

    def final_bars(self) -> DataFrame:
        return self._upsert("final_bars", final_bars_stream(self._feed()), ["ticker", "trade_date"])

    def hourly_counts(self) -> DataFrame:
        return self._upsert("hourly_counts", hourly_counts_stream(self._feed()),
                            ["ticker", "window_start"])


# ---------------------------------------------------------------- batch merge into the panel


def mergeable_bars(final_bars: DataFrame) -> DataFrame:
    """Final bars passing the message rules with a present adjusted close."""
    ok = quarantine_reason().isNull() & F.col("adj_close").isNotNull() & ~F.isnan("adj_close")
    return final_bars.where(ok)


def merge_feed_into_bars(stored: DataFrame, final_bars: DataFrame) -> DataFrame:
    """Stored bars with each valid final feed bar replacing or adding its ticker-day."""
    bars = mergeable_bars(final_bars).select(
        "ticker", F.col("trade_date").alias("date"),
        *[F.col(c).cast("float").alias(c) for c in BAR_VALUES], F.col("exchange").alias("_feed_ex"))
    stored = stored.select("ticker", "date", "open", "high", "low", "close", "adj_close",
                           "volume", "exchange")
    old_ex = stored.select("ticker", "date", F.col("exchange").alias("_old_ex"))
    merged = bars.join(old_ex, ["ticker", "date"], "left").select(
        "ticker", "date", *BAR_VALUES, F.coalesce("_feed_ex", "_old_ex").alias("exchange"))
    untouched = stored.join(bars.select("ticker", "date"), ["ticker", "date"], "left_anti")
    return merged.unionByName(untouched)
