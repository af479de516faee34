"""Parquet tables: reading the input set, writing stage tables, versioned replacement.

Stage outputs live under the shared folder the cluster names in
``spark.checkpoint.dir``. A table that must be replaced in place (the bar
panel after an upsert) is kept as numbered versions: each write lands in a
new ``version=N`` folder and becomes current only once Spark has written its
``_SUCCESS`` marker, so a job stopped half-way leaves the previous version
current and a rerun simply writes the next number. Nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Loads one table of an input set (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


#: Partition values that a task writes side by side; if it meets more, it sorts the rest.
OPEN_FILES = 4


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes keep a file open for each value instead of sorting all rows by it first."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def parquet_options(schema: StructType) -> dict[str, str]:
    """Snappy, or for a table with windows of rows (arrays of arrays) zstd, its windows without a dictionary.

    Neighbouring windows share all rows but one. As plain values these repeat byte for
    byte, so each row is stored about once; numbers of dictionary entries don't.
    """
    windows = [f.name for f in schema if isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, ArrayType)]
    plain = {f"parquet.enable.dictionary#{name}.list.element.list.element": "false" for name in windows}
    return {"compression": "zstd" if windows else "snappy"} | plain


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrites a Parquet table."""
    writer = df.write.mode("overwrite").options(**parquet_options(df.schema))
    if partition_by:
        with unsorted_partitions(df.sparkSession):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)


def work_root(spark: SparkSession) -> str:
    """Shared folder for stage tables, stream checkpoints and lineage cuts.

    Taken from ``spark.checkpoint.dir`` (or the checkpoint directory set on the
    SparkContext); a cluster must name a folder every executor can reach.
    """
    sc = spark.sparkContext
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if sc.master.startswith("local"):
        # A single-machine session may use a private scratch folder.
        scratch = tempfile.mkdtemp(prefix="tickframe-", dir="/tmp")
        sc.setCheckpointDir(os.path.join(scratch, "checkpoints"))
        return os.path.join(scratch, "checkpoints")
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder; stage tables and stream "
        "checkpoints are written there")


def kept(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder of the shared work folder and returns a DataFrame reading it.

    Cuts the lineage like ``checkpoint``, but later steps read only the columns they need.
    """
    path = os.path.join(work_root(df.sparkSession), "tickframe", "steps", f"{name}-{uuid.uuid4().hex}")
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return fs.exists(jpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def is_complete(spark: SparkSession, path: str) -> bool:
    """True once a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Short stable id of input files: paths, sizes and modification times, at any depth."""
    h = hashlib.sha1()
    for p in paths:
        fs, jpath = _hadoop_fs(spark, p)
        if not fs.exists(jpath):
            h.update(f"{p}|missing".encode())
            continue
        files, found = fs.listFiles(jpath, True), []
        while files.hasNext():
            s = files.next()
            found.append((str(s.getPath()), s.getLen(), s.getModificationTime()))
        h.update(repr(sorted(found)).encode())
    return h.hexdigest()[:16]


_VERSION = re.compile(r"version=(\d+)$")


def _versions(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    fs, jpath = _hadoop_fs(spark, root)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        path = str(status.getPath())
        m = _VERSION.search(path.rstrip("/"))
        if m and status.isDirectory():
            found.append((int(m.group(1)), path, is_complete(spark, path)))
    return sorted(found)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version of a versioned table, if any."""
    done = [p for _, p, ok in _versions(spark, root) if ok]
    return done[-1] if done else None


def write_new_version(df: DataFrame, root: str) -> str:
    """Writes ``df`` as the next version of the table at ``root`` and returns its path."""
    spark = df.sparkSession
    versions = _versions(spark, root)
    nxt = (versions[-1][0] + 1) if versions else 1
    path = os.path.join(root, f"version={nxt:06d}")
    df.write.mode("errorifexists").option("compression", "snappy").parquet(path)
    return path


def read_versioned(spark: SparkSession, root: str) -> DataFrame | None:
    path = current_version(spark, root)
    return spark.read.parquet(path) if path else None
