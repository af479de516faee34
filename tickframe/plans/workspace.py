"""Where a job writes its tables.

Every job writes under ``<spark.checkpoint.dir>/tickframe/<input id>/<job>/``
where the input id fingerprints the input folder (paths, sizes and times of
all its files) and the stage defaults. Reruns on the same input reuse the same
folders, which is what lets a restarted multi-stage run skip stages that
already committed. Jobs that go on from an earlier run when data arrives, like
streams and upserted panels, have an input id made from the folder's path alone.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from tickframe import constants
from tickframe.sources.tables import input_fingerprint, is_complete, work_root, write_table


# Raised when a stage's result changes for the same input and defaults.
STAGE_VERSION = 2


def stage_defaults() -> str:
    """All stage defaults and the version of the stages, as text."""
    return repr([STAGE_VERSION, *sorted((k, v) for k, v in vars(constants).items() if k.isupper())])


class Workspace:
    def __init__(self, spark: SparkSession, tables_dir: str, job: str, lasting: bool = False):
        self.spark = spark
        data = os.path.normpath(tables_dir) if lasting else (
            input_fingerprint(spark, tables_dir) + stage_defaults())
        self.root = os.path.join(work_root(spark), "tickframe",
                                 hashlib.sha1(data.encode()).hexdigest()[:16], job)

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Overwrites table ``name`` with ``df`` and returns a DataFrame reading it back."""
        path = self.path(name)
        write_table(df, path, partition_by)
        return self.spark.read.parquet(path)

    def write_once(self, df_factory, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Writes table ``name`` unless an earlier run already committed it."""
        path = self.path(name)
        if not is_complete(self.spark, path):
            write_table(df_factory(), path, partition_by)
        return self.spark.read.parquet(path)

    def done(self, name: str) -> bool:
        return is_complete(self.spark, self.path(name))
