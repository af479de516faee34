"""Exact duplicates of a growing corpus.

A snapshot is the immutable record of all texts delivered so far: one row for
each distinct text in exact buckets, and a small static filter for each bucket.
The digests of a new delivery are screened by the filters, so only texts that
may be known are compared with the buckets, byte by byte; copies within the
delivery are grouped on their own. Copies collapse in each task before they
are shuffled, so a text that makes up a third of the corpus costs one row a task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import fuse
from tickframe.llm.shared import documents, free_name, keep

#: Distinct texts a filter covers, about.
BUCKET_KEYS = 20_000
SPACES = "[\\x20\\x09-\\x0D]+"


def normalised(text: Column) -> Column:
    """Text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@dataclass
class Snapshot:
    """Distinct texts (``digest``, ``norm``, ``least_id``, ``rows``, ``bucket``) and their filters."""

    texts: DataFrame
    filters: DataFrame
    buckets: int


def distinct_texts(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """One row for each distinct normalised text: ``digest``, ``norm``, ``least_id``, ``rows``."""
    texts = docs.select("doc_id", normalised(F.col("text")).alias("norm")).select("doc_id", "norm", digest(F.col("norm")).alias("digest"))
    return keep(texts.groupBy("digest", "norm").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("rows")), "distinct-texts")


def filter_key() -> Column:
    return F.xxhash64("digest")


def take_snapshot(texts: DataFrame) -> Snapshot:
    """Adds the filters to a table of distinct texts."""
    buckets = 1 + texts.count() // BUCKET_KEYS
    texts = texts.withColumn("bucket", F.pmod(filter_key(), F.lit(buckets)))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(rows["key"].to_numpy().view(np.uint64))
        return pd.DataFrame({"bucket": rows["bucket"][:1].to_numpy(), "filter": [fuse.build(keys)]})

    filters = texts.select("bucket", filter_key().alias("key")).groupBy("bucket").applyInPandas(build, "bucket long, filter binary")
    return Snapshot(texts, keep(filters, "filters"), buckets)


def screen(texts: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Digests of ``texts`` that the filters let through: all known ones and a few others."""

    def check(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(filters):
            return pd.DataFrame({"digest": []}, dtype=object)
        return rows.loc[fuse.may_contain(filters["filter"].iloc[0], rows["key"].to_numpy().view(np.uint64)), ["digest"]]

    keyed = texts.select("digest", filter_key().alias("key")).distinct().withColumn("bucket", F.pmod("key", F.lit(snapshot.buckets)))
    return keyed.groupBy("bucket").cogroup(snapshot.filters.groupBy("bucket")).applyInPandas(check, "digest binary")


def add_delivery(texts: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Distinct texts of the snapshot and a new delivery together, without the text.

    Columns ``digest``, ``norm_hash``, ``keep_id`` (smallest ``doc_id`` of equal
    texts in both) and ``group_size``.
    """
    likely = texts.join(screen(texts, snapshot), "digest", "left_semi")
    known = likely.alias("new").join(snapshot.texts.alias("old"), ["digest", "norm"]).select(
        "digest", F.xxhash64("norm").alias("norm_hash"), F.col("new.least_id").alias("least_id"), F.col("new.rows").alias("rows"), F.lit(True).alias("is_known"))
    small = lambda t: t.select("digest", F.xxhash64("norm").alias("norm_hash"), "least_id", "rows")
    fresh = small(texts).join(known, ["digest", "norm_hash"], "left_anti")
    # Known texts join their snapshot row's group, new ones stand alone.
    every = small(snapshot.texts).union(known.drop("is_known")).union(fresh)
    return every.groupBy("digest", "norm_hash").agg(F.min("least_id").alias("keep_id"), F.sum("rows").alias("group_size"))


def classes(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Classes of equal texts of a whole table, taken as a first and a second delivery.

    A quarter of the documents, by a hash of ``doc_id``, is the first delivery.
    """
    first = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    snapshot = take_snapshot(distinct_texts(docs.where(first), digest))
    return keep(add_delivery(distinct_texts(docs.where(~first), digest), snapshot), "classes")


def label_duplicates(docs: DataFrame, name: str = "duplicate", digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``docs`` with a struct column: ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    Equal texts keep the row with the smallest ``doc_id``; rows that repeat it
    with the same text all count as it (``drop_duplicates`` leaves one). Null and
    empty texts are equal; a null ``doc_id`` is kept only if the group has no other.
    """
    text = normalised(F.col("text"))
    own = docs.select(F.struct(*docs.columns).alias("row"), digest(text).alias("digest"), F.xxhash64(text).alias("norm_hash"))
    found = F.struct("digest", "keep_id", "group_size", F.col("row.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))
    return own.join(classes(docs, digest), ["digest", "norm_hash"]).select("row.*", found.alias(name))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text, with the columns of ``docs``."""
    name = free_name(docs, "duplicate")
    kept = label_duplicates(docs, name).where(F.col(name).kept)
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        kept = kept.withColumn(name, F.col(name).digest).dropDuplicates([name, "doc_id"])
    return kept.select(docs.columns)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the row that stays of its equal texts, and their number."""
    labelled = label_duplicates(documents(spark, tables_dir).select("doc_id", "text"))
    return labelled.select("doc_id", "duplicate.keep_id", "duplicate.group_size", "duplicate.kept", F.lower(F.hex("duplicate.digest")).alias("text_sha256"))
