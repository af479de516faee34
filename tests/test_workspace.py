"""Where jobs keep their tables: new input gives new stages, lasting state goes on."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tickframe.plans import jobs, workspace
from tickframe.plans.features import build_features
from tickframe.plans.workspace import Workspace


def test_input_and_defaults_decide_the_folder(spark, tmp_path, monkeypatch):
    drop = tmp_path / "price_files.parquet" / "venue=a"
    drop.mkdir(parents=True)
    (drop / "one.parquet").write_bytes(b"x")
    root = lambda **lasting: Workspace(spark, str(tmp_path), "job", **lasting).root
    first, lasting = root(), root(lasting=True)
    assert root() == first
    (drop / "two.parquet").write_bytes(b"x")
    second = root()
    (drop / "two.parquet").write_bytes(b"xy")
    third = root()
    monkeypatch.setattr(workspace.constants, "LABEL_CLIP", 0.3)
    assert len({first, second, third, root()}) == 4
    assert root(lasting=True) == lasting


def test_new_feed_file_adds_to_the_stored_panel(spark, sf_small, tmp_path):
    """Bars of a first feed stay in the panel when the next feed file lacks them; merging twice changes nothing."""
    shutil.copytree(os.path.join(sf_small, "daily_bars.parquet"), tmp_path / "daily_bars.parquet") if os.path.isdir(
        os.path.join(sf_small, "daily_bars.parquet")) else shutil.copy(os.path.join(sf_small, "daily_bars.parquet"), tmp_path)
    feed = spark.read.parquet(os.path.join(sf_small, "bar_feed.parquet")).where("ticker is not null")
    path = str(tmp_path / "bar_feed.parquet")
    feed.where("msg_id % 2 = 0").coalesce(1).write.parquet(path)
    one = {(r.ticker, r.date) for r in jobs.upsert_feed_into_bars(spark, str(tmp_path)).collect()}
    feed.where("msg_id % 2 = 1").coalesce(1).write.mode("append").parquet(path)
    two = jobs.upsert_feed_into_bars(spark, str(tmp_path)).collect()
    assert one <= {(r.ticker, r.date) for r in two}
    again = jobs.upsert_feed_into_bars(spark, str(tmp_path)).collect()
    assert sorted(map(str, again)) == sorted(map(str, two))


@pytest.mark.parametrize("job", ["upsert_feed_into_bars", "upsert_files_into_bars", "refresh_features"])
def test_bars_added_between_runs_arrive(spark, sf_small, tmp_path, job):
    """A new ticker and a new date in the bar table reach the stored tables at the next run."""
    for name in ("price_files", "exchanges", "bar_feed"):
        os.symlink(os.path.join(sf_small, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    bars = spark.read.parquet(os.path.join(sf_small, "daily_bars.parquet"))
    series = bars.groupBy("ticker").agg(F.count("*").alias("n"), F.max("date").alias("last"), F.min("close").alias("least"))
    one = series.where("least > 0").orderBy(F.desc("n"), "ticker").first()
    longer = bars.where(F.col("ticker") == one.ticker)
    path = str(tmp_path / "daily_bars.parquet")
    bars.where((F.col("ticker") != one.ticker) | (F.col("date") < one["last"])).coalesce(1).write.parquet(path)
    run = lambda: getattr(jobs, job)(spark, str(tmp_path))
    run().count()
    last = longer.where(F.col("date") == one["last"])
    last.unionByName(longer.withColumn("ticker", F.lit("ADDED"))).coalesce(1).write.mode("append").parquet(path)
    got = run()
    assert not got.where("ticker = 'ADDED'").isEmpty()
    if job == "refresh_features":
        merged = jobs.upsert_feed_into_bars(spark, str(tmp_path))
        expected = build_features(merged)
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    else:
        assert got.where((F.col("ticker") == one.ticker) & (F.col("date") == one["last"])).count() == 1
        assert got.where("ticker = 'ADDED'").count() == longer.count()
