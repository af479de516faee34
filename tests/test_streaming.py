"""Feed streams: results equal a brute-force batch computation, whatever the batching,
and a run stopped half-way then restarted equals an uninterrupted one."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from compare import assert_same, data_root
from tickframe.streaming.feed import FeedJobs, final_bars_stream


def feed_path():
    odd = os.path.join(data_root(), "odd", "bar_feed.parquet")
    return odd if os.path.exists(odd) else os.path.join(data_root(), "sf0.001", "bar_feed.parquet")


@pytest.fixture(scope="module")
def feed_pdf(spark):
    return spark.read.parquet(feed_path()).toPandas()


def split_feed(spark, parts: int, folder: str, upto: int | None = None) -> str:
    """Writes the feed in arrival order as ``parts`` files (optionally only the first ``upto``)."""
    df = spark.read.parquet(feed_path())
    pdf = df.toPandas()
    chunks = np.array_split(np.arange(len(pdf)), parts)
    os.makedirs(folder, exist_ok=True)
    for i, idx in enumerate(chunks[:upto]):
        part = spark.createDataFrame(pdf.iloc[idx], schema=df.schema)
        part.coalesce(1).write.parquet(os.path.join(folder, f"_tmp{i:03d}"))
        inner = [f for f in os.listdir(os.path.join(folder, f"_tmp{i:03d}")) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, f"_tmp{i:03d}", inner[0]), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def brute_force_final_bars(pdf: pd.DataFrame) -> pd.DataFrame:
    df = pdf.drop_duplicates("msg_id").copy()
    df["ticker"] = df["ticker"].str.strip().str.upper()
    df = df.sort_values(["event_time", "msg_id"])
    last = df.groupby(["ticker", "trade_date"], as_index=False).last()
    counts = df.groupby(["ticker", "trade_date"]).size().rename("n_messages").reset_index()
    out = last.merge(counts, on=["ticker", "trade_date"])
    return out[["ticker", "trade_date", "exchange", "open", "high", "low", "close", "adj_close",
                "volume", "event_time", "msg_id", "n_messages"]]


def test_final_bars_match_brute_force_in_small_batches(spark, feed_pdf):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    src = split_feed(spark, 4, os.path.join(root, "src"))
    got = FeedJobs(spark, src, os.path.join(root, "out"), max_files_per_trigger=1).final_bars()
    want = brute_force_final_bars(feed_pdf)
    # groupby().last() skips NULLs; take the values of the latest message as they are.
    df = feed_pdf.drop_duplicates("msg_id").copy()
    df["ticker"] = df["ticker"].str.strip().str.upper()
    idx = df.sort_values(["event_time", "msg_id"]).groupby(["ticker", "trade_date"]).tail(1)
    want = idx.merge(want[["ticker", "trade_date", "n_messages"]], on=["ticker", "trade_date"])[want.columns]
    assert_same(got.toPandas(), want.reset_index(drop=True))


def test_restart_equals_uninterrupted_run(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    one_shot = FeedJobs(spark, split_feed(spark, 4, os.path.join(root, "all")),
                        os.path.join(root, "one")).final_bars().toPandas()
    src = os.path.join(root, "growing")
    split_feed(spark, 4, src, upto=2)
    jobs = FeedJobs(spark, src, os.path.join(root, "two"), max_files_per_trigger=1)
    jobs.final_bars()
    split_feed(spark, 4, os.path.join(root, "rest"))
    for name in sorted(os.listdir(os.path.join(root, "rest")))[2:]:
        os.rename(os.path.join(root, "rest", name), os.path.join(src, name))
    again = jobs.final_bars().toPandas()
    assert_same(again, one_shot)


def test_dedupe_keeps_each_message_once(spark, feed_pdf):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    got = FeedJobs(spark, feed_path(), root).dedupe()
    assert got.count() == feed_pdf["msg_id"].nunique()
    assert got.select("msg_id").distinct().count() == got.count()


def test_quarantine_reasons_in_rule_order(spark, feed_pdf):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    bad, valid = FeedJobs(spark, feed_path(), root).quarantine()
    bad_pdf = bad.toPandas().set_index("msg_id")
    df = feed_pdf.drop_duplicates("msg_id").set_index("msg_id")
    missing = df[["open", "high", "low", "close", "volume"]].isna().any(axis=1)
    non_pos = (df[["open", "high", "low", "close"]] <= 0).any(axis=1) & ~missing
    inverted = (df["high"] < df["low"]) & ~missing & ~non_pos
    negvol = (df["volume"] < 0) & ~missing & ~non_pos & ~inverted
    expected = pd.Series(None, index=df.index, dtype=object)
    expected[missing] = "missing_value"
    expected[non_pos] = "non_positive_price"
    expected[inverted] = "inverted_range"
    expected[negvol] = "negative_volume"
    expected = expected.dropna()
    assert sorted(bad_pdf.index) == sorted(expected.index)
    assert (bad_pdf.loc[expected.index, "reason"] == expected).all()
    assert valid.count() + bad.count() == len(df)


def test_valid_messages_reach_the_bar_table(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    src = split_feed(spark, 3, os.path.join(root, "src"), upto=2)
    jobs = FeedJobs(spark, src, os.path.join(root, "out"), max_files_per_trigger=1)
    jobs.quarantine()
    jobs.valid_bars()
    split_feed(spark, 3, os.path.join(root, "rest"))
    os.rename(os.path.join(root, "rest", "part-002.parquet"), os.path.join(src, "part-002.parquet"))
    _, valid = jobs.quarantine()
    assert_same(jobs.valid_bars().toPandas(), final_bars_stream(valid).toPandas())


def test_late_messages_strictly_over_an_hour(spark, feed_pdf):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    got = FeedJobs(spark, feed_path(), root).late().toPandas()
    df = feed_pdf.drop_duplicates("msg_id")
    delay = (df["received_at"] - df["event_time"]).dt.total_seconds()
    assert sorted(got["msg_id"]) == sorted(df.loc[delay > 3600, "msg_id"])


def test_hourly_counts(spark, feed_pdf):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    got = FeedJobs(spark, feed_path(), root, max_files_per_trigger=1).hourly_counts().toPandas()
    df = feed_pdf.drop_duplicates("msg_id").copy()
    df["ticker"] = df["ticker"].str.strip().str.upper()
    df["window_start"] = df["event_time"].dt.floor("h")
    want = df.groupby(["ticker", "window_start"]).agg(
        messages=("msg_id", "count"), first_event=("event_time", "min"),
        last_event=("event_time", "max"), max_volume=("volume", "max")).reset_index()
    assert_same(got, want)


def test_empty_feed_gives_empty_tables(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    src = os.path.join(root, "src")
    # A feed folder holding one file with the feed's columns and no rows.
    spark.read.parquet(feed_path()).limit(0).coalesce(1).write.parquet(src)
    jobs = FeedJobs(spark, src, os.path.join(root, "out"))
    assert jobs.final_bars().count() == 0
    bad, valid = jobs.quarantine()
    assert bad.count() == 0 and valid.count() == 0
    assert "n_messages" in jobs.final_bars().columns
