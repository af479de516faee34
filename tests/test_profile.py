"""Profiles of small tables against counts done by hand."""

import datetime as dt

from tickframe.operators import profile

DAY = dt.date(2020, 1, 1)


def test_profile_table(spark):
    nan = float("nan")
    rows = [("B", 1, 1.0, None), ("B", 2, nan, 1), ("B", 3, 1.0, 1), ("A", 2, 2.0, 1), ("C", 9, 3.0, 1), ("C", 5, 3.0, 1)]
    df = spark.createDataFrame([(t, DAY + dt.timedelta(days=d), x, n, "x") for t, d, x, n in rows],
                               "ticker string, date date, close double, volume int, exchange string")
    got = profile.profile_table(df, n_sample=2).collect()
    assert [r.asDict() for r in got] == [{
        "total_rows": 6, "tickers": 3, "min_date": dt.date(2020, 1, 2), "max_date": dt.date(2020, 1, 10),
        "n_columns": 5, "null_columns": ["close", "volume"], "sample_tickers": ["A", "B"],
        "min_rows": 1, "median_rows": 2, "max_rows": 3}]


def test_profile_of_an_empty_table(spark):
    df = spark.createDataFrame([], "ticker string, date date, close double")
    row, = profile.profile_table(df).collect()
    assert (row.total_rows, row.tickers, row.null_columns, row.sample_tickers, row.max_rows) == (0, 0, [], [], None)


def test_approximate_summary_counts_spellings_of_a_ticker_once(spark):
    names = [f"T{i}" for i in range(500)]
    rows = [(s, DAY + dt.timedelta(days=i)) for i, t in enumerate(names) for s in (t, t.lower(), f" {t}\t")]
    row, = profile.table_summary_approx(spark.createDataFrame(rows, "ticker string, trade_date date")).collect()
    assert (row.total_rows, row.n_columns) == (1500, 2)
    assert (row.min_trade_date, row.max_trade_date) == (DAY, DAY + dt.timedelta(days=499))
    assert abs(row.tickers - 500) <= 15
