"""Price files in a directory tree, ``<root>/<venue>/csv/<stem>.csv``, as a table.

Spark's own file readers pass over names that start with ``_`` or ``.``, and
tickers may. So folders are listed and files read in tasks through Arrow's file
systems, which know local and mounted folders, HDFS and object stores.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def open_root(root: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as path or address."""
    if root.startswith("file:"):
        root = "/" + root.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root)


def read_price_directory(root: str, exchanges: DataFrame) -> DataFrame:
    """``path`` (below ``root``) and ``body`` of the price files of all venues that have a priority.

    A venue without a folder has no files. Names count literally; bytes that
    aren't UTF-8 become replacement characters.
    """

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_root(root)
        for batch in batches:
            for venue in batch.column("code").to_pylist():
                found = store.get_file_info(fs.FileSelector(f"{base}/{venue}/csv", allow_not_found=True))
                names = [f"{venue}/csv/{f.base_name}" for f in found if f.type == fs.FileType.File and f.base_name.endswith(".csv")]
                yield pa.record_batch({"path": pa.array(names, pa.string())})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_root(root)
        for batch in batches:
            for path in batch.column("path").to_pylist():  # a batch for each file, so a task holds one at a time
                with store.open_input_stream(f"{base}/{path}") as file:
                    body = file.read().decode("utf-8", "replace")
                yield pa.record_batch({"path": pa.array([path]), "body": pa.array([body])})

    venues = exchanges.where(F.col("priority").isNotNull()).select("code").distinct()
    paths = venues.mapInArrow(list_files, "path string")
    tasks = int(exchanges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return paths.repartition(tasks, "path").mapInArrow(read_files, "path string, body string")
