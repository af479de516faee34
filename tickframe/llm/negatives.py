"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are exact integer inner products, found by table lookups. An anchor's
components are summed up in advance for every subset of each eight dimensions;
a candidate's components are cut into bit planes, so that eight bits of a plane
are one byte, which picks the sum of the dimensions that have the bit. Adding
the planes' sums, doubled from plane to plane, gives the inner product. Anchors
are scored in blocks: each task scores its share of all rows against the whole
block and passes on only the best of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.shared import free_name, keep

#: Anchors scored in one pass over all rows, and those whose tables a task holds at a time.
BLOCK_ANCHORS, TABLE_ANCHORS = 16_384, 256
#: Rows scored at a time; rows and scores of one task, about.
BLOCK_ROWS, TASK_ROWS, TASK_SCORES = 2_048, 500_000, 200_000_000
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def quantised(vectors: DataFrame, vector: str, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``values`` (``floor(scale * x)``) of all rows that take part."""
    known = F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & known)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), values.alias("values"))).alias("row"))
    return rows.select("vec_id", "row.*")


def matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The rows' values; vectors shorter than ``width`` are filled up with zeros."""
    lists = batch.column("values")
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bytes by (plane, group of eight dimensions, row); the last plane has the signs."""
    bits = (values[None] >> np.arange(planes)[:, None, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").transpose(0, 2, 1)


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """Sums by (group of eight dimensions, byte, anchor)."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).reshape(len(anchors), -1, 8)
    sums = np.zeros((padded.shape[1], 256, len(anchors)), kind)
    for bit in range(8):  # the subsets with this bit are those without it, and the dimension
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + padded[:, None, :, bit].transpose(2, 1, 0).astype(kind)
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products by (row, anchor)."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    part = np.empty_like(total)
    for number, plane in enumerate(planes[::-1]):
        total += total
        for group, byte in enumerate(plane):
            np.take(sums[group], byte, axis=0, out=part, mode="clip")
            (np.subtract if number == 0 else np.add)(total, part, out=total)
    return total


def best(group: np.ndarray, score: np.ndarray, vec_id: np.ndarray, most: int) -> np.ndarray:
    """Indices of each group's ``most`` rows of highest score, then smallest id."""
    order = np.lexsort((vec_id, -score, group))
    ranked = group[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(order) else np.zeros(0, int)
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.r_[first, len(order)]))
    return order[rank < most]


def best_rows(rows: DataFrame, width: int, planes: int, kind: type, anchors: tuple, bounds: tuple | None, most: int, tasks: int) -> DataFrame:
    """The ``most`` best rows of every group, as far as one task sees them.

    Columns ``group`` (number of an anchor, or of an anchor's positive), ``score``
    and ``vec_id``. Without ``bounds``, a group is an anchor and takes other rows of
    its label; else it takes rows of other labels with a score between its bounds.
    """
    shared = rows.sparkSession.sparkContext.broadcast((anchors, bounds))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ids, labels, values), limits = shared.value
        parts = [b.slice(at, BLOCK_ROWS) for b in batches for at in range(0, b.num_rows, BLOCK_ROWS)]
        parts = [(p.column("vec_id").to_numpy(), p.column("label").to_numpy(), bit_planes(matrix(p, width), planes)) for p in parts]
        for start in range(0, len(ids), TABLE_ANCHORS):
            own = slice(start, start + TABLE_ANCHORS)
            sums = subset_sums(values[own], kind)
            # groups: number, place of the anchor among these, lowest and highest score
            if limits is None:
                number = np.arange(start, start + sums.shape[2])
                at, low, high = number - start, np.full(len(number), np.iinfo(np.int64).min), None
            else:
                number = np.flatnonzero((limits[0] >= start) & (limits[0] < start + TABLE_ANCHORS))
                at, low, high = limits[0][number] - start, limits[1][number].copy(), limits[2][number]
            found = [np.zeros((3, 0), np.int64)]
            for vec_id, label, packed in parts:
                score = scores(packed, sums)[:, at]
                other = label[:, None] != labels[own][at]
                hit = score >= low
                hit &= (other & (score <= high)) if limits is not None else ~other & (vec_id[:, None] != ids[own][at])
                row, group = np.nonzero(hit)
                found.append(np.stack([group, score[row, group], vec_id[row]]).astype(np.int64))
                if len(row):
                    every = np.concatenate(found, axis=1)
                    every = every[:, best(*every, most)]
                    found = [every]
                    full = np.bincount(every[0], minlength=len(number)) == most
                    last = np.r_[every[0][1:] != every[0][:-1], True]
                    low[full] = every[1][last & full[every[0]]]  # lower scores can't enter any more
            every = np.concatenate(found, axis=1)
            yield pa.record_batch({"group": pa.array(number[every[0]]), "score": pa.array(every[1]), "vec_id": pa.array(every[2])})

    near = rows.repartition(tasks).mapInArrow(search, "group long, score long, vec_id long")
    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, vector: str = "embedding", scale: int = 256,
                   positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """The hardest negatives for each anchor and each of its nearest rows of the same label.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``; ``is_anchor`` tells by
    ``vec_id`` or ``label`` which rows are anchors. A row's score is its inner product
    with the anchor over components ``floor(scale * x)``. For the ``positives`` best rows
    of the anchor's label, the result has the ``negatives`` best rows of other labels
    whose score is ``low`` to ``high`` percent of the positive's; ties go to the smaller
    ``vec_id``. Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without ``vec_id`` or label, and vectors that are null or have a null or
    non-finite component, take no part. Shorter vectors count as filled up with zeros.
    Of rows that repeat a ``vec_id``, the one with the smallest label, then vector,
    counts. Other columns are ignored. Scores must fit into 64 bits.
    """
    spark = vectors.sparkSession
    rows = keep(quantised(vectors, vector, scale), "quantised")
    measure = rows.agg(F.count("*"), F.max(F.size("values")), F.max(F.array_max("values")), F.min(F.array_min("values")), F.count_if(is_anchor)).first()
    total, width, largest, anchors = measure[0], measure[1] or 1, max(measure[2] or 0, -(measure[3] or 0)), measure[4]
    planes = int(largest).bit_length() + 1
    # Tables, partial sums and scores stay below this bound.
    kind = np.int32 if largest * 2 ** planes * width < 2 ** 31 else np.int64
    blocks = -(-anchors // BLOCK_ANCHORS)
    found = spark.createDataFrame([], FOUND)
    number = free_name(rows, "block")
    numbered = keep(rows.where(is_anchor).withColumn(number, F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks)))), "anchors")
    for block in range(blocks):
        own = numbered.where(F.col(number) == block).drop(number).toArrow().combine_chunks()
        if not own.num_rows:
            continue
        own = own.to_batches()[0]
        ids, labels, values = own.column("vec_id").to_numpy(), own.column("label").to_numpy(), matrix(own, width)
        tasks = 1 + max(total // TASK_ROWS, total * len(ids) // TASK_SCORES, min(total // BLOCK_ROWS, spark.sparkContext.defaultParallelism))
        search = lambda bounds, most: best_rows(rows, width, planes, kind, (ids, labels, values), bounds, most, tasks)
        near = search(None, positives).toArrow()  # a few rows for each anchor of the block
        anchor, positive, score = (near.column(c).to_numpy() for c in ("group", "vec_id", "score"))
        # Integers between low % and high % of the positive's score.
        bounds = (anchor, -(-low * score // 100), high * score // 100)
        pairs = spark.createDataFrame(pa.table({"group": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score}))
        hard = search(bounds, negatives).join(F.broadcast(pairs), "group")
        found = found.union(keep(hard.select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "hard-negatives"))
    return found
