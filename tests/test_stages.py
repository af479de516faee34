"""Stage gates, scaler, splits, batches and metrics against hand-worked values."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_root
from tickframe.operators import scaler, splits
from tickframe.plans import dataset as ds
from tickframe.plans import jobs, reports
from tickframe.plans.features import build_features
from tickframe.plans.labels import build_labels
from tickframe.plans.workspace import Workspace


def clean_bars(spark, n, ticker="T", start=dt.date(2000, 1, 3)):
    rows = []
    for i in range(n):
        c = 50 + 5 * math.sin(i / 7.0) + (i % 5) * 0.3
        rows.append((ticker, start + dt.timedelta(days=i), c, c + 1, c - 1, c, c, 1000.0 + 37 * (i % 11), "nyse"))
    return spark.createDataFrame(rows, "ticker string, date date, open float, high float, low float, "
                                       "close float, adj_close float, volume float, exchange string")


@pytest.mark.parametrize("n,features,labeled", [(148, 0, 0), (149, 100, 0), (169, 120, 0), (170, 121, 120)])
def test_history_length_boundaries(spark, n, features, labeled):
    f = build_features(clean_bars(spark, n))
    assert f.count() == features
    assert build_labels(f).count() == labeled


def test_170_bars_give_90_samples(spark):
    labeled = build_labels(build_features(clean_bars(spark, 170)))
    samples = ds.build_dataset(labeled)
    assert samples.count() == 90


def test_first_sample_window(spark):
    # A feature equal to the row number, unscaled: the first sample holds rows 1-30, y from row 31.
    rows = [("T", dt.date(2001, 1, 1) + dt.timedelta(days=i), float(i + 1), float(i) / 100) for i in range(40)]
    df = spark.createDataFrame(rows, "ticker string, date date, f float, target_log_return_1d float")
    out = ds.lookback_samples(df, 30, ["f"]).orderBy("sample_id").first()
    assert [r[0] for r in out["x"]] == [float(i) for i in range(1, 31)]
    assert out["y"] == pytest.approx(0.30)


def test_nineteen_samples_split_15_2_2(spark):
    df = spark.createDataFrame([(i,) for i in range(19)], "position long").withColumn("n", F.lit(19))
    got = [r[0] for r in df.select(splits.split_by_position("position", "n")).collect()]
    assert got.count("train") == 15 and got.count("val") == 2 and got.count("test") == 2


def test_scaler_example(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0)], "a double, b double")
    stats = {r["feature"]: r for r in scaler.fit_robust_scaler(df, ["a", "b"]).collect()}
    assert stats["a"]["median"] == 2.5 and stats["a"]["iqr"] == 3.0
    assert stats["b"]["iqr"] == 1e-6
    scaled = scaler.apply_robust_scaler(df, scaler.fit_robust_scaler(df, ["a", "b"]), ["a", "b"])
    assert all(r["b"] == 0 for r in scaled.collect())


def test_approx_scaler_within_one_percent_rank(spark):
    vals = np.random.default_rng(3).normal(size=5000)
    df = spark.createDataFrame([(float(v),) for v in vals], "a double")
    got = scaler.fit_robust_scaler_approx(df, ["a"]).first()
    s = np.sort(vals)
    lo, hi = np.quantile(s, 0.49), np.quantile(s, 0.51)
    assert lo <= got["median"] <= hi


def scored(spark):
    rows = [(1, "r", 0, "val", 0, 0, 0.1, 0.2), (2, "r", 0, "val", 0, 1, 0.0, -0.1),
            (3, "r", 0, "val", 0, 2, -0.2, 1.0), (4, "r", 0, "val", 0, 3, 0.1, float("nan"))]
    return spark.createDataFrame(rows, "pred_id long, run_id string, step int, split string, "
                                       "batch_id long, sample_id long, y float, y_hat float")


def test_training_batches_full_and_deterministic(spark):
    samples = spark.range(0, 1000).select(
        F.col("id").alias("sample_id"),
        F.when(F.col("id") < 800, "train").when(F.col("id") < 900, "val").otherwise("test").alias("split"))
    a = splits.training_batches(samples, train_size=64, val_size=32, seed=1)
    b = splits.training_batches(samples, train_size=64, val_size=32, seed=1)
    c = splits.training_batches(samples, train_size=64, val_size=32, seed=2)
    sizes = [r["count"] for r in a.where("split = 'train'").groupBy("batch_id").count().collect()]
    assert len(sizes) == 800 // 64 and set(sizes) == {64}
    val = sorted((r["sample_id"], r["batch_id"]) for r in a.where("split = 'val'").collect())
    assert val == [(800 + i, i // 32) for i in range(100)]
    assert a.exceptAll(b).count() == 0 and a.exceptAll(c).count() > 0
    assert a.where("split = 'test'").count() == 0


def test_funnel_is_consistent(spark):
    tables = os.path.join(data_root(), "sf0.01")
    funnel = jobs.stage_funnel(spark, tables).orderBy("step_no").collect()
    assert [r["step"] for r in funnel] == reports.STEPS
    for prev, cur in zip(funnel, funnel[1:]):
        assert cur["rows_in"] == prev["rows_out"] and cur["tickers_in"] == prev["tickers_out"]
    outcomes = jobs.ticker_exclusion_reasons(spark, tables).groupBy("outcome").count().collect()
    by = {r["outcome"]: r["count"] for r in outcomes}
    for r in funnel:
        assert by.get(r["step"], 0) == r["tickers_in"] - r["tickers_out"]
    assert by.get("kept", 0) == funnel[-1]["tickers_out"]


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_exact_quantiles_match_numpy(spark, accuracy):
    rng = np.random.default_rng(11)
    a = rng.normal(size=3000)
    b = np.round(rng.exponential(size=3000), 1)  # many ties
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, b)], "a double, b double")
    got = scaler.exact_quantiles(df, ["a", "b"], accuracy=accuracy)
    for col, vals in (("a", a), ("b", b)):
        want = np.quantile(vals, [0.25, 0.5, 0.75])
        assert np.allclose(got[col], want, rtol=0, atol=1e-12)


def test_exact_quantiles_of_heavily_repeated_values(spark):
    """Ranks at the edge of runs longer than any sketch, and infinite values."""
    df = spark.range(200_002).selectExpr(
        "cast(id >= 100001 as double) as half", "cast(floor(id / 50000.5) as double) as quarters",
        "if(id < 60000, double('-inf'), if(id % 2 = 0, double('nan'), double('inf'))) as infinite",
        "cast(null as double) as none")
    got = scaler.exact_quantiles(df, df.columns)
    pdf = df.toPandas()
    assert got["half"] == [0.0, 0.5, 1.0]
    assert got["quarters"] == np.quantile(pdf["quarters"], [0.25, 0.5, 0.75]).tolist()
    assert got["infinite"] == [-np.inf, np.inf, np.inf]
    assert got["none"] == [None, None, None]


def test_scaler_matches_single_pass_percentile(spark):
    labeled = build_labels(build_features(spark.read.parquet(
        os.path.join(data_root(), "sf0.01", "daily_bars.parquet"))))
    rows = ds.scaler_input(labeled)
    got = {r["feature"]: r for r in scaler.fit_robust_scaler(rows).collect()}
    want = {r["feature"]: r for r in scaler.fit_robust_scaler_single_pass(rows).collect()}
    assert got.keys() == want.keys()
    for f in got:
        assert got[f]["median"] == pytest.approx(want[f]["median"], rel=1e-12, abs=1e-12)
        assert got[f]["iqr"] == pytest.approx(want[f]["iqr"], rel=1e-9, abs=1e-12)


def test_series_helpers(spark):
    from tickframe.operators import series
    from tickframe.operators.gates import drop_incomplete
    df = spark.createDataFrame([("A", 1.0, None), ("A", float("nan"), 2.0), ("B", float("inf"), 3.0)],
                               "ticker string, a double, b double")
    assert drop_incomplete(df, ["a", "b"]).count() == 1
    assert series.feature_columns(df) == ["a", "b"]
    renamed = series.resolve_time_column(spark.createDataFrame([(1,)], "Date int"))
    assert renamed.columns == ["date"]
    with pytest.raises(ValueError):
        series.resolve_time_column(df)
    u = series.union_sources([df.select("ticker", "a"), df.select("ticker", "b")])
    assert u.columns == ["ticker", "a", "b"] and u.count() == 6


def test_apply_per_series_skips_short_series(spark):
    from tickframe.operators import series
    rows = [("A", dt.date(2000, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(70)]
    rows += [("B", dt.date(2000, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(10)]
    df = spark.createDataFrame(rows[::-1], "ticker string, date date, v double")

    def cumulative(pdf):
        return pdf.assign(c=pdf["v"].cumsum())

    out = series.apply_per_series(df, cumulative, "ticker string, date date, v double, c double")
    got = out.orderBy("date").toPandas()
    assert set(got["ticker"]) == {"A"} and got["c"].iloc[-1] == sum(range(70))


def test_feature_drift_against_numpy(spark):
    rng = np.random.default_rng(2)
    rows = []
    for year, shift in ((2001, 0.0), (2002, 3.0)):
        for i, v in enumerate(rng.normal(loc=shift, size=2000)):
            rows.append((dt.date(year, 1, 1) + dt.timedelta(days=i % 360), float(v)))
    df = spark.createDataFrame(rows, "date date, a double")
    stats = scaler.fit_robust_scaler(df, ["a"])
    out = {r["year"]: r for r in reports.feature_drift(df, stats, ["a"]).collect()}
    vals = np.array([v for _, v in rows])
    med, iqr = np.median(vals), np.subtract(*np.quantile(vals, [0.75, 0.25]))
    for year, lo, hi in ((2001, 0, 2000), (2002, 2000, 4000)):
        part = vals[lo:hi]
        assert out[year]["rows"] == 2000
        assert out[year]["median"] == pytest.approx(np.median(part), abs=0.01)
        assert out[year]["median_shift"] == pytest.approx((np.median(part) - med) / iqr, abs=0.01)


def test_sorted_table_lists_its_files(spark, tmp_path):
    from tickframe.operators import series
    from tickframe.plans.reports import sorted_file_ranges

    df = spark.range(500).selectExpr("concat('T', id % 7) ticker", "date_add(date'2000-01-01', cast(id as int)) date")
    series.sort_bars(df).write.option("maxRecordsPerFile", 60).parquet(str(tmp_path / "t"))
    files = sorted_file_ranges(spark.read.parquet(str(tmp_path / "t"))).orderBy("file_no").collect()
    assert [f["file_no"] for f in files] == list(range(len(files))) and len(files) >= 9
    assert sum(f["rows"] for f in files) == 500
    for a, b in zip(files, files[1:]):
        assert (a["last_ticker"], a["last_date"]) < (b["first_ticker"], b["first_date"])


def test_split_loading_checks_its_samples(spark):
    schema = "sample_id long, x array<array<float>>, y float, split string"
    df = spark.createDataFrame([(0, [[1.0, 2.0]], 0.1, "train"), (1, None, 0.1, "val"), (2, [[1.0, 2.0]], 0.3, "train")], schema)
    train = ds.read_split(df)
    assert train.count() == 2 and train.columns == ["sample_id", "x", "y"]
    assert train.schema["x"].metadata["width"] == 2
    assert ds.read_split(df, "test").count() == 0
    for bad in ("val", "holdout"):
        with pytest.raises(ValueError):
            ds.read_split(df, bad)


def test_newest_window_is_the_last_rows(spark):
    df = spark.createDataFrame([("A", dt.date(2020, 1, i), float(i)) for i in range(1, 9)] + [("B", dt.date(2020, 1, 1), 1.0)], "ticker string, date date, v double")
    got = ds.newest_windows(df, 3, ["v"]).collect()
    assert [(r["ticker"], r["x"]) for r in got] == [("A", [[6.0], [7.0], [8.0]])]


def test_global_numbering_over_many_partitions(spark):
    from tickframe.operators.positions import global_positions

    df = spark.range(3000).selectExpr("id * 7919 % 3000 v").selectExpr("v", "floor(v / 11) b")
    got = global_positions(df, ["b"], ["v"], keep_total="n").collect()
    assert len(got) == 3000 and all(r["position"] == r["v"] and r["n"] == 3000 for r in got)


def test_dataset_of_an_extended_table(spark):
    """Further numeric columns widen the windows and change nothing else; text columns don't count."""
    labeled = build_labels(build_features(spark.read.parquet(
        os.path.join(data_root(), "sf0.001", "daily_bars.parquet"))))
    plain = ds.build_dataset(labeled)
    more = labeled.withColumnRenamed("date", "Date").withColumns({
        "note": F.lit("own"), "day": F.dayofyear("Date").cast("long")})
    wide = ds.build_dataset(more)
    names = wide.schema["x"].metadata["features"]
    assert names == [*plain.schema["x"].metadata["features"], "day"] and len(names) == 31
    cut = wide.withColumn("x", F.transform("x", lambda r: F.slice(r, 1, 30)))
    assert plain.count() > 0 and cut.exceptAll(plain).isEmpty() and plain.exceptAll(cut).isEmpty()
    with pytest.raises(ValueError):
        ds.build_dataset(labeled.drop("date"))


def test_violations_are_counted_while_writing(spark, tmp_path):
    rows = spark.createDataFrame([(1.0, 0.1), (2.0, float("nan")), (-1.0, 0.5)], "close double, target_log_return_1d double")

    def write(df, name):
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    with pytest.raises(reports.InvariantError, match="label_not_finite.*1.*label_out_of_range.*1.*close_not_positive.*1"):
        reports.write_checked(lambda df: write(df, "all"), rows, reports.labeled_rules())
    good = reports.write_checked(lambda df: write(df, "good"), rows.where("close = 1.0"), reports.labeled_rules())
    assert good.count() == 1


def test_only_tables_of_earlier_runs_are_read_to_check_them(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(1.0, 0.1), (-1.0, 0.1)], "close double, target_log_return_1d double")
    ws = Workspace(spark, str(tmp_path), "checked_tables")
    for _ in range(2):  # the second run finds the table that failed
        with pytest.raises(reports.InvariantError, match="close_not_positive.*1"):
            jobs.write_once_checked(ws, lambda: rows, "bad", reports.labeled_rules())
    good = rows.where("close > 0")
    with monkeypatch.context() as patched:
        patched.setattr(type(rows), "agg", lambda *_: pytest.fail("read the table it has just written"))
        jobs.write_once_checked(ws, lambda: good, "good", reports.labeled_rules())
    assert jobs.write_once_checked(ws, lambda: rows, "good", reports.labeled_rules()).count() == 1
