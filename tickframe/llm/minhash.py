"""Near-duplicate documents by the similarity of their word shingles.

One hash function orders all shingles. A document keeps its smallest values, a
bottom-k sketch, which is a fair sample of its set. Documents with equal sets are
one node from the start. A near copy shares most values of its sketch, so sets
whose values stand in no other sketch drop out early, as do those that share
nothing but a passage with others. The rest meet in inverted lists of their
smallest values. There, the sketch of two sets' union estimates their similarity
and joins them to candidate classes, and within such a class full sets are
compared. Lists and classes too large for a task are cut into blocks, and each two
blocks compared in a task of their own. Tasks return a star for each class found
instead of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tickframe.llm.graph import components
from tickframe.llm.shared import documents, keep, list_array, text_list

#: Values in a sketch; those looked up first, to drop most documents.
SKETCH, FIRST = 64, 16
#: Chance that a sketch misses two sets which are just similar enough.
MISS = 1e-6
#: Members and values that are compared in one task, at most about twice.
BLOCK_MEMBERS, BLOCK_VALUES = 2_000, 2_000_000
#: Values with more holders in a block are compared as a matrix, others pair by pair.
MATRIX_HOLDERS, MATRIX_COLUMNS = 32, 4_096
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingle_set(text: str, shingle: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles; with fewer words, of all words."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    size = min(shingle, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        total = (total ^ hashes[at:at + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


def sketches(text: str | Column, shingle: int) -> Column:
    """``set`` (digest of the shingle set), ``n`` (its size) and ``sketch`` of a text column."""

    @arrow_udf("struct<set:binary,n:long,sketch:array<long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(t, shingle) for t in text_list(texts)]
        low = [s[:SKETCH] for s in sets]
        values = pa.array(np.concatenate([*low, np.zeros(0, np.uint64)]).view(np.int64))
        return pa.StructArray.from_arrays([
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
            list_array(np.array([len(s) for s in low], np.int64), values)], ["set", "n", "sketch"])

    return sketch(text)


def full_sets(texts: DataFrame, shingle: int) -> DataFrame:
    """``set`` and all ``hashes`` of every row of ``texts`` (column ``text``)."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, shingle) for t in text_list(batch.column("text"))]
            values = pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64))
            yield pa.record_batch({"set": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), "hashes": list_array(np.array([len(s) for s in sets], np.int64), values)})

    return texts.select("text").mapInArrow(hashes, "set binary, hashes array<long>")


def least_shared(drawn: int, percent: int) -> int:
    """Of ``drawn`` values, so many at least are in a set's near copy, but for a chance of ``MISS``."""
    share, chance = percent / 100, 0.0
    for n in range(drawn + 1):
        chance += math.comb(drawn, n) * share**n * (1 - share) ** (drawn - n)
        if chance > MISS:
            return n
    return drawn


def with_partners(sets: DataFrame, drawn: int, percent: int) -> DataFrame:
    """Sets of whose ``drawn`` smallest values enough are also among those of other sets."""
    values = sets.select("set", "n", F.explode(F.slice("sketch", 1, drawn)).alias("value"))
    repeated = keep(values.groupBy("value").count().where("count > 1").select("value"), "repeated-values")
    needed = F.when(F.col("n") <= drawn, F.ceil(F.col("n") * percent / 100)).otherwise(least_shared(drawn, percent))
    enough = values.join(repeated, "value").groupBy("set").agg(F.count("*").alias("shared"), F.first("n").alias("n")).where(F.col("shared") >= needed)
    return keep(sets.join(enough.select("set"), "set", "left_semi"), "sets-with-partners")


def common_values(members: list[np.ndarray]) -> np.ndarray:
    """Matrix of how many values each two members have in common (none on the diagonal)."""
    n = len(members)
    owner = np.repeat(np.arange(n), [len(m) for m in members])
    values = np.concatenate(members)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    holders = np.diff(np.r_[starts, len(values)])
    common = np.zeros((n, n), np.float32)
    for size in np.unique(holders[(holders > 1) & (holders <= MATRIX_HOLDERS)]):
        own = owner[starts[holders == size][:, None] + np.arange(size)]
        for i in range(1, size):  # owners ascend
            common += np.bincount((own[:, :-i] * n + own[:, i:]).ravel(), minlength=n * n).reshape(n, n)
    common += common.T
    often = np.flatnonzero(holders > MATRIX_HOLDERS)
    for at in range(0, len(often), MATRIX_COLUMNS):
        part = often[at:at + MATRIX_COLUMNS]
        column = np.repeat(np.arange(len(part)), holders[part])
        row = owner[np.concatenate([np.arange(starts[p], starts[p] + holders[p]) for p in part])]
        has = np.zeros((n, len(part)), np.float32)
        has[row, column] = 1
        common += has @ has.T
    np.fill_diagonal(common, 0)
    return common


def is_alike(members: list[np.ndarray], percent: int) -> np.ndarray:
    """True where full sets are similar enough."""
    common, size = common_values(members), np.array([len(m) for m in members], np.float64)
    return 100 * common.astype(np.float64) >= percent * (size[:, None] + size - common)


def may_be_alike(members: list[np.ndarray], percent: int) -> np.ndarray:
    """True where the sketch of two sets' union allows that they're similar enough.

    Up to the smaller of two sketches' largest values, both show all of their set.
    """
    common, size = common_values(members), np.array([len(m) for m in members])
    last = np.array([m[-1] if len(m) == SKETCH else np.iinfo(np.uint64).max for m in members])
    up_to = np.stack([np.searchsorted(m, last, "right") for m in members], 1)  # [x, y]: values of y up to x's last
    one_side = size[:, None] + up_to
    union = np.where(last[:, None] <= last, one_side, one_side.T) - common
    return common >= union * (least_shared(SKETCH, percent) / SKETCH)


def stars(linked: np.ndarray) -> np.ndarray:
    """For every member the first one that it's connected with."""
    least = np.arange(len(linked))
    while True:
        near = np.minimum(least, np.where(linked, least, len(linked)).min(1))
        near = np.minimum(near, near[near])
        if (near == least).all():
            return least
        least = near


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The groups (column ``group``) of sorted batches, one after the other."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        group = batch.column("group").to_numpy()
        ends = [*np.flatnonzero(group[1:] != group[:-1]) + 1, len(group)] if len(group) else []
        start = 0
        for end in ends:
            if rest and rest[0].column("group")[0].as_py() != group[start]:
                yield pa.Table.from_batches(rest)
                rest = []
            rest.append(batch.slice(start, end - start))
            start = end
    if rest:
        yield pa.Table.from_batches(rest)


def links_in(members: DataFrame, group: str, blocks: Column, compare: Callable[[list[np.ndarray], int], np.ndarray], percent: int) -> DataFrame:
    """Links ``a``, ``b`` between sets that ``compare`` connects within a group.

    ``members`` has ``set``, its ``hashes`` and ``group``, which is cut into ``blocks``.
    """
    own = F.pmod(F.xxhash64("set"), F.col("blocks"))
    both = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.xxhash64(group, F.least(own, other), F.greatest(own, other))))
    dealt = members.withColumn("blocks", blocks).select(both.alias("group"), "set", "hashes")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            if len(rows) > 1:
                sets = rows.column("set").to_pylist()
                hashes = [np.frombuffer(h.values.to_numpy(), np.uint64) for h in rows.column("hashes")]
                first = stars(compare(hashes, percent))
                linked = np.flatnonzero(first != np.arange(len(first)))
                if len(linked):
                    yield pa.record_batch({"a": pa.array([sets[i] for i in linked], pa.binary()), "b": pa.array([sets[i] for i in first[linked]], pa.binary())})

    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(link, "a binary, b binary")


def candidate_classes(sets: DataFrame, percent: int) -> DataFrame:
    """``set`` and ``root`` of all sets that may be similar to others, by inverted lists of their smallest values."""
    keys = math.ceil(math.log(MISS) / math.log(1 - percent / 100)) if percent < 100 else 1
    listed = sets.select("set", F.col("sketch").alias("hashes"), F.explode(F.slice("sketch", 1, keys)).alias("value"))
    lists = keep(listed.groupBy("value").count().where("count > 1"), "lists")
    found = links_in(listed.join(lists, "value"), "value", F.ceil(F.col("count") / BLOCK_MEMBERS), may_be_alike, percent)
    return components(found).select(F.col("node").alias("set"), "root")


def near_links(docs: DataFrame, sets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links that connect all similar sets; ``sets`` has ``set``, ``n``, ``sketch`` and a ``least_id``, whose text is read again."""
    for drawn in (FIRST, SKETCH):
        sets = with_partners(sets, drawn, percent)
    likely = keep(candidate_classes(sets, percent).join(sets.select("set", "n", "least_id"), "set"), "candidates")
    sizes = keep(likely.groupBy("root").agg(F.greatest(F.ceil(F.count("*") / BLOCK_MEMBERS), F.ceil(F.sum("n") / BLOCK_VALUES)).alias("parts")), "candidate-sizes")
    texts = docs.select("doc_id", "text").join(likely.select("least_id").distinct(), F.col("doc_id").eqNullSafe(F.col("least_id")), "left_semi")
    members = full_sets(texts, shingle).join(likely.select("set", "root"), "set").join(sizes, "root")
    return links_in(members, "root", F.col("parts"), is_alike, percent)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    A document's set has its distinct shingles of ``shingle`` words, A-Z in lower case;
    with fewer words, all of them as one. Documents are linked if their sets have at
    least ``percent`` percent of their union in common; ``component_id`` is the smallest
    ``doc_id`` reachable over links, and that row is ``kept``. Null texts and texts without
    words have an empty set and are linked with nothing. Repeated rows stay repeated; a
    null ``doc_id`` counts only where a class has no other. Other columns are ignored.
    """
    prints = keep(docs.select("doc_id", sketches("text", shingle).alias("own")).select("doc_id", "own.*"), "sketches")
    sets = keep(prints.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("least_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "distinct-sets")
    roots = components(near_links(docs, sets, shingle, percent))
    rooted = keep(sets.select("set", "least_id").join(roots.withColumnRenamed("node", "set"), "set", "left"), "rooted-sets")
    least = keep(rooted.where("root is not null").groupBy("root").agg(F.min("least_id").alias("class_id")), "class-ids")
    classes = keep(rooted.join(least, "root", "left").select("set", F.coalesce("class_id", "least_id").alias("component_id")), "classes")
    found = prints.select("doc_id", "set", "n").join(classes, "set", "left")
    class_id = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), class_id.alias("component_id"), F.col("doc_id").eqNullSafe(class_id).alias("kept"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document: five-word shingles, 85 percent."""
    return near_duplicates(documents(spark, tables_dir), 5, 85)
