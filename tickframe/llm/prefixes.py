"""The tree of shared beginnings of conversations.

Conversations with the same turns collapse into one weighted sequence, so the
tree is built from distinct sequences only. A beginning is known by a digest of
its turns: each turn is hashed with its place, and the hashes of all turns so
far are combined by exclusive or, a running window. Sequences that don't begin a
longer one are the leaves. Each node of the tree belongs to one leaf's path, so
sums over subtrees are running sums along the paths, added up by node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.shared import keep

NODE = ["high", "low", "depth"]  # two halves of the digest, and the number of turns


def beginnings(turns: DataFrame) -> DataFrame:
    """Each turn with the digest of its conversation up to it, its size, and whether it's the last."""
    texts = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = texts.withColumn("depth", F.row_number().over(order))
    digest = lambda half: F.bit_xor(F.xxhash64(F.lit(half), "depth", "role", "text")).over(so_far).alias(half)
    return placed.select("conv_id", digest("high"), digest("low"), "depth", F.octet_length("text").alias("bytes"),
                         F.lead("depth").over(order).isNull().alias("is_end"))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ``conv_id`` values of each sequence, ascending and joined by commas.

    Rows are sorted by sequence and ``conv_id`` over all tasks, which join runs of them
    to texts; a sequence's texts are then hashed one by one, never held together.
    """

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in (*NODE, "conv_id")), strict=True))
            runs: dict[tuple, list] = {}
            for *node, conv_id in rows:
                runs.setdefault(tuple(node), []).append(conv_id)
            columns = [*zip(*runs, strict=True)] if runs else [[], [], []]
            yield pa.record_batch({
                "high": pa.array(columns[0], pa.int64()), "low": pa.array(columns[1], pa.int64()), "depth": pa.array(columns[2], pa.int32()),
                "first_id": pa.array([ids[0] for ids in runs.values()], pa.int64()), "ids": pa.array([",".join(map(str, ids)) for ids in runs.values()], pa.string())})

    def digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, total = None, None
        as_batch = lambda rows: pa.RecordBatch.from_pylist(
            [{"high": n[0], "low": n[1], "depth": n[2], "ends_sha256": t.hexdigest()} for n, t in rows],
            pa.schema([("high", pa.int64()), ("low", pa.int64()), ("depth", pa.int32()), ("ends_sha256", pa.string())]))
        for batch in batches:
            done = []
            for *here, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids")), strict=True):
                if here != node:
                    if node is not None:
                        done.append((node, total))
                    node, total = here, hashlib.sha256(ids.encode())
                else:
                    total.update(b"," + ids.encode())
            yield as_batch(done)
        if node is not None:
            yield as_batch([(node, total)])

    sorted_ends = ends.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    runs = sorted_ends.mapInArrow(join_runs, "high long, low long, depth int, first_id long, ids string")
    runs = runs.repartition(*NODE).sortWithinPartitions(*NODE, "first_id")
    return runs.mapInArrow(digest_runs, "high long, low long, depth int, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` lists every
    ``conv_id``, for those without turns (default: those of ``turns``). A node is known by
    its ``depth`` (turns) and ``conv_id``, its smallest member; its members are all
    conversations that begin with it. Columns: ``conv_id``, ``depth``, ``parent_conv_id``
    (null for the root, which has no turns), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included), ``saved_tokens``
    (over the subtree, UTF-8 bytes of a node's last text that members after the first
    repeat) and ``ends_sha256`` (of the sorted ``conv_id`` values that end here).

    Turns are in order of ``turn``, null first; equal ones by role and text, and repeated
    rows are repeated turns. Null role and text count as empty; turns without ``conv_id``
    are left out. Without conversations there is no node. Other columns are ignored.
    """
    steps = keep(beginnings(turns), "beginnings")
    if conversations is None:
        conversations = steps.where("is_end")
    every = conversations.where("conv_id is not null").select("conv_id").distinct()
    with_turns = steps.where("is_end").select("conv_id", *NODE)
    no_turns = every.join(with_turns, "conv_id", "left_anti").select("conv_id", F.lit(0).cast("long").alias("high"), F.lit(0).cast("long").alias("low"), F.lit(0).alias("depth"))
    ends = keep(with_turns.union(no_turns), "ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).first()

    sequences = keep(ends.where("depth > 0").groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")), "sequences")
    paths = keep(steps.join(sequences.select("conv_id", "weight"), "conv_id"), "paths")
    leaves = sequences.join(paths.where("not is_end"), NODE, "left_anti").select("conv_id", F.lit(True).alias("is_leaf"))
    paths = keep(paths.join(leaves, "conv_id", "left").withColumnRenamed("conv_id", "path"), "weighted-paths")
    nodes = keep(paths.groupBy(*NODE).agg(
        F.min("path").alias("conv_id"), F.sum("weight").alias("n_convs"), F.max("bytes").alias("bytes"), F.min(F.when(F.col("is_leaf"), F.col("path"))).alias("owner")), "nodes")

    # From the leaf up: the row before is the child, the row after the parent.
    upwards = Window.partitionBy("path").orderBy(F.desc("depth"))
    below = upwards.rowsBetween(Window.unboundedPreceding, 0)
    is_own = (F.col("owner") == F.col("path")).cast("int")
    on_paths = paths.where("is_leaf").select("path", *NODE).join(nodes, NODE).select(
        *NODE, "conv_id", "n_convs", F.lead("conv_id").over(upwards).alias("parent"), F.coalesce(F.lag(is_own).over(upwards), F.lit(0)).alias("children"),
        F.sum(is_own * (F.col("n_convs") - 1) * F.col("bytes")).over(below).alias("saved"))
    tree = keep(on_paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.coalesce(F.min("parent"), F.lit(root.conv_id).cast("long")).alias("parent_conv_id"), F.min("n_convs").alias("n_convs"),
        F.sum("children").alias("n_children"), F.count("*").alias("n_leaves"), F.sum("saved").alias("saved_tokens")), "tree")
    top = tree.where("depth = 1").agg(
        F.lit(0).cast("long").alias("high"), F.lit(0).cast("long").alias("low"), F.lit(0).alias("depth"), F.lit(root.conv_id).cast("long").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(root.n_convs).cast("long").alias("n_convs"), F.count("*").alias("n_children"), F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"))
    no_end = F.lit(hashlib.sha256(b"").hexdigest())
    found = tree.unionByName(top.where("n_convs > 0")).join(end_digests(ends), NODE, "left")
    return found.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", no_end).alias("ends_sha256"))
