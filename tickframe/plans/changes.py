"""Ingest of file drops that follow each other: only changed files are parsed.

A ledger keeps every file of the last drop with its size, time and status. Files that
stand in it unchanged aren't read again; the others are parsed and the choice of one file
for each ticker is made anew on the narrow ledger. Only tickers whose chosen file is
another one, or has changed, get new bars.

A run writes its bar table first and its ledger last. The ledger names the bar table, so
a run that stops half-way changes nothing, and the next one does its work again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.constants import BAR_COLUMNS, KEY, MIN_FILE_ROWS, TIME
from tickframe.plans.ingest import require_kept
from tickframe.sources import bar_files
from tickframe.sources.tables import kept, read_versioned, write_new_version, write_table

#: A file with the same path, size and time counts as unchanged.
IDENTITY = ["path", "size_bytes", "modified_at"]
FACTS = ["missing_required", "too_many_fields", "valid_rows"]


def same(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Whether rows of two tables agree in ``cols``; nulls agree with each other."""
    return F.forall(F.array(*(left[c].eqNullSafe(right[c]) for c in cols)), lambda equal: equal)


def read_ledger(spark, root: str) -> DataFrame | None:
    """The files of the last drop: path, size, time, facts, status and the bar table's folder."""
    return read_versioned(spark, os.path.join(root, "ledger"))


def read_bars(spark, root: str) -> DataFrame | None:
    """The bar table of the last drop."""
    ledger = read_ledger(spark, root)
    return None if ledger is None else spark.read.parquet(os.path.join(root, ledger.first()["bars"]))


def bar_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Bars that differ between two tables: change (added, removed, revised), old_close, new_close."""
    values = F.struct(*(c for c in BAR_COLUMNS if c not in (KEY, TIME)))
    both = old.select(KEY, TIME, values.alias("old")).join(new.select(KEY, TIME, values.alias("new")), [KEY, TIME], "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("revised")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        KEY, TIME, change.alias("change"), F.col("old.close").alias("old_close"), F.col("new.close").alias("new_close"))


def ingest_changes(price_files: DataFrame, exchanges: DataFrame, root: str, min_rows: int = MIN_FILE_ROWS) -> DataFrame:
    """Makes ``price_files`` the current drop below ``root`` and returns the bars that changed.

    ``price_files`` has ``path``, ``body``, ``size_bytes`` and ``modified_at``. The first drop
    adds every bar. Files that are gone give their ticker to the next file in line. A drop
    without any usable file raises ``NoFileKept`` and leaves the last one current.
    """
    spark = price_files.sparkSession
    listed = bar_files.considered_files(price_files, exchanges, ("size_bytes", "modified_at")).drop("stem").dropDuplicates(["path"])
    ledger = read_ledger(spark, root)
    unread = listed
    if ledger is not None:
        known = listed.join(ledger.select(*IDENTITY, *FACTS).withColumnRenamed("path", "known_path"),
                            (listed["path"] == F.col("known_path")) & same(listed, ledger, IDENTITY[1:])).select(listed["*"], *FACTS)
        unread = listed.join(known.select("path"), "path", "left_anti")
    changed = price_files.join(unread.select("path"), "path", "left_semi")
    changed = bar_files.considered_files(changed, exchanges)
    facts = bar_files.file_facts(changed, bar_files.parse_files(changed)).select("path", *FACTS).dropDuplicates(["path"])
    facts = unread.join(facts, "path")
    facts = kept(facts if ledger is None else facts.unionByName(known), "file-facts")
    statuses = bar_files.choose_files(facts, min_rows).select("path", "status")
    files = kept(facts.join(statuses, "path"), "file-statuses")
    require_kept(files)

    sources = files.where("status = 'kept'").select(KEY, *IDENTITY, "exchange")
    if ledger is None:
        renewed, gone = sources, None
    else:
        before = ledger.where("status = 'kept'").select(KEY, *IDENTITY, "exchange")
        renewed, gone = sources.exceptAll(before), before.exceptAll(sources)
    own = bar_files.considered_files(price_files.join(renewed.select("path"), "path", "left_semi"), exchanges)
    new = kept(bar_files.kept_bars(bar_files.parse_files(own), files), "renewed-bars")
    if ledger is None:
        bars, old = new, new.limit(0)
    else:
        stored, tickers = read_bars(spark, root), gone.select(KEY).distinct()
        bars, old = stored.join(tickers, KEY, "left_anti").select(*BAR_COLUMNS).unionByName(new), stored.join(tickers, KEY, "left_semi")
    changes = kept(bar_changes(old, new), "bar-changes")
    name = f"bars-{uuid.uuid4().hex}"
    write_table(bars, os.path.join(root, name))
    write_new_version(files.withColumn("bars", F.lit(name)), os.path.join(root, "ledger"))
    return changes
