"""Ingest of a dirty file drop: statuses, bars and audit against hand-worked expectations.

All file contents below are made up for the test.
"""

import datetime as dt

import pytest

HEADER = "Date,Open,High,Low,Close,Volume,Adj Close"


def rows(n, start=dt.date(2001, 1, 1), fmt="iso"):
    out = []
    for i in range(n):
        d = start + dt.timedelta(days=i)
        ds = d.isoformat() if fmt == "iso" else d.strftime("%d-%m-%Y")
        p = 10 + i * 0.01
        out.append([ds, f"{p:.2f}", f"{p + 1:.2f}", f"{p - 1:.2f}", f"{p + .5:.2f}", str(1000 + i),
                    f"{p + .25:.2f}"])
    return out


def csv(header, lines, eol="\n"):
    return eol.join([header] + [",".join(x) for x in lines]) + eol


def dirty_drop():
    files = {}
    files["forbes2000/csv/aaa.csv"] = csv(HEADER, rows(120))
    files["nasdaq/csv/AAA.csv"] = csv(HEADER, rows(200))
    files["forbes2000/csv/BBB.csv"] = csv(HEADER, rows(99))
    # Reordered, padded, mixed-case header; values follow the header order.
    reordered = [[r[4], r[0], r[5], r[1], r[2], r[3], r[6]] for r in rows(100)]
    files["nyse/csv/BBB.csv"] = csv(" CLOSE ,date,Volume, open,HIGH ,Low,adj_close", reordered,
                                    eol="\r\n")
    files["nasdaq/csv/CCC.csv"] = csv("Date,Open,High,Low,Close,Adj Close",
                                      [r[:5] + [r[6]] for r in rows(150)])
    ddd = [[r[0], r[1], r[2], r[3], r[4], r[5], r[6]] for r in rows(103)]
    ddd[10][0] = "2001-13-45"
    ddd[20][3] = "1.2.3"
    ddd[30][6] = ""
    files["nasdaq/csv/DDD.csv"] = csv("Date,Open,High,Low,Close,Volume,Adjusted Close", ddd)
    eee = rows(100, fmt="dmy")
    eee[50][0] = eee[49][0]
    eee[50][4] = "99.00"
    files["nasdaq/csv/EEE.csv"] = csv(HEADER, eee)
    fff = rows(150)
    fff[70] = fff[70] + ["extra"]
    files["nyse/csv/FFF.csv"] = csv(HEADER, fff)
    files["nyse/csv/brk.b.csv"] = csv("Date,Open,High,Low,Close,Volume,Source",
                                      [r[:6] + ["feed"] for r in rows(100)])
    # Ignored: a venue without priority, a file outside csv/, and a non-csv file.
    files["otc/csv/ZZZ.csv"] = csv(HEADER, rows(150))
    files["nasdaq/raw/YYY.csv"] = csv(HEADER, rows(150))
    files["nasdaq/csv/XXX.txt"] = csv(HEADER, rows(150))
    return files


@pytest.fixture(scope="module")
def drop(spark):
    files = dirty_drop()
    pf = spark.createDataFrame([(p, b) for p, b in files.items()], "path string, body string")
    ex = spark.createDataFrame(
        [("forbes2000", 1), ("nasdaq", 2), ("nyse", 3), ("sp500", 4), ("otc", None)],
        "code string, priority int")
    return pf, ex


def test_directory_reads_like_the_table(spark, tmp_path):
    from tickframe.sources.price_directory import read_price_directory

    # Made-up file names, some with characters that patterns or hidden files use.
    names = ["nyse/csv/_A.csv", "nyse/csv/.b.csv", "nyse/csv/C[1] %20#x.csv", "nyse/csv/empty.csv", "nyse/other/D.csv", "nyse/csv/E.txt", "otc/csv/F.csv"]
    for name in names:
        (tmp_path / "a root" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "a root" / name).write_bytes(b"" if "empty" in name else f"Date\r\n{name}\n".encode())
    venues = spark.createDataFrame([("nyse", 1), ("nasdaq", 2), ("otc", None)], "code string, priority int")
    for root in (str(tmp_path / "a root"), f"file://{tmp_path}/a root"):
        got = {r["path"]: r["body"] for r in read_price_directory(root, venues).collect()}
        assert got == {n: "" if "empty" in n else f"Date\r\n{n}\n" for n in names[:4]}
