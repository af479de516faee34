"""Passages that repeat within and across documents, by content-defined chunks.

A gear hash rolls over the bytes; of every ``WINDOW`` places in a row the one with the
least hash becomes a cut. So cuts depend on the bytes near them alone, an insertion
moves no cut but those next to it, and a repeated passage falls into the same chunks
wherever it stands, but for less than ``REACH`` bytes at either end. Chunks are compared
by digest, with counts built up before the shuffle. Repeated chunks in a row make a
passage, which is then extended byte by byte to both sides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tickframe.llm.shared import documents, keep, list_array, text_list

#: Bytes of a passage worth reporting: about forty words.
LEAST_PASSAGE = 220
#: A chunk's digest covers so many bytes before it too, since short chunks agree by chance.
BEFORE = 40
#: Any passage of ``LEAST_PASSAGE`` bytes has two whole windows behind these, so a chunk of its own.
WINDOW = (LEAST_PASSAGE - BEFORE - 1) // 2
#: The outermost cuts of a passage are less than this many bytes away from its ends.
REACH = WINDOW + BEFORE + 1
GEAR = np.random.default_rng(13).integers(0, 1 << 32, 256, np.uint32)


def cuts(data: np.ndarray) -> list[int]:
    """Ends of the chunks of a text's bytes; letters of several bytes stay whole."""
    size = len(data)
    if size <= WINDOW:
        return [size] if size else []
    roll = GEAR[data]
    for span in (1, 2, 4, 8):  # the hash of 2n bytes from two hashes of n
        roll[span:] += roll[:-span] << np.uint32(span)
    never = (data[1:] & 0xC0) == 0x80
    never[1:] |= roll[1:-1] == roll[:-2]  # one byte over and over
    # The later of two equal hashes counts as less.
    least = np.where(never, np.uint64(1 << 32), roll[:-1].astype(np.uint64)) << np.uint64(31) | np.arange(size - 1, 0, -1).astype(np.uint64)
    span = 1
    while 2 * span <= WINDOW:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < WINDOW:
        least = np.minimum(least[:span - WINDOW], least[WINDOW - span:])
    least = least[np.r_[True, least[1:] != least[:-1]]]
    least = least[least >> np.uint64(31) < 1 << 32]
    return [*(size - (least & np.uint64((1 << 31) - 1)).astype(np.int64)).tolist(), size]


def chunks(text: str | Column) -> Column:
    """Column of chunks (``digest``, ``start``, ``size`` in UTF-8 bytes) of a text column."""

    @arrow_udf("array<struct<digest:long,start:int,size:int>>")
    def cut(texts: pa.Array) -> pa.Array:
        digests, starts, sizes, counts = [], [], [], []
        for text in text_list(texts):
            data = text.encode()
            ends = cuts(np.frombuffer(data, np.uint8))
            begins = [0, *ends[:-1]] if ends else []
            digests += [xxhash.xxh3_64_intdigest(data[max(0, a - BEFORE):b]) for a, b in zip(begins, ends, strict=True)]
            starts += begins
            sizes += [b - a for a, b in zip(begins, ends, strict=True)]
            counts.append(len(ends))
        columns = [pa.array(np.array(digests, np.uint64).view(np.int64)), pa.array(starts, pa.int32()), pa.array(sizes, pa.int32())]
        return list_array(np.array(counts, np.int64), pa.StructArray.from_arrays(columns, ["digest", "start", "size"]))

    return cut(text)


def bytes_beside(text: str | Column, places: str | Column) -> Column:
    """The bytes next to each of a text's ``places`` (``at``, ``after``), nearest first."""

    @arrow_udf("array<binary>")
    def beside(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for text, wanted in zip(text_list(texts), places.to_pylist(), strict=True):
            data, row = text.encode(), []
            for place in wanted:
                at = place["at"]
                end = min(at + REACH, len(data))
                while at < end < len(data) and data[end] & 0xC0 == 0x80:
                    end -= 1
                row.append(data[at:end] if place["after"] else data[max(0, at - REACH):at][::-1])
            rows.append(row)
        return pa.array(rows, pa.list_(pa.binary()))

    return beside(text, places)


def bytes_shared(own: str | Column, other: str | Column, after: str | Column) -> Column:
    """How many bytes two places have in common, in whole letters."""

    @arrow_udf("int")
    def shared(own: pa.Array, other: pa.Array, after: pa.Array) -> pa.Array:
        counts = []
        for a, b, forward in zip(own.to_pylist(), other.to_pylist(), after.to_pylist(), strict=True):
            n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            edge = 0 if forward else -1  # the byte that must begin a letter
            while 0 < n < len(a) - edge and a[n + edge] & 0xC0 == 0x80:
                n -= 1
            counts.append(n)
        return pa.array(counts, pa.int32())

    return shared(own, other, after)


def extend(passages: DataFrame, docs: DataFrame) -> DataFrame:
    """``passages`` with the bytes around them that stand around their first places too.

    ``left`` and ``right`` are the places (``text_hash``, ``at``) where a passage's first
    and last chunk stood first. Only the bytes near the ends of passages are compared, and
    each text is read once for all its places.
    """
    side = lambda after, at, first: F.struct(F.lit(after).alias("after"), F.col(at).alias("at"), F.col(f"{first}.text_hash").alias("first_hash"), F.col(f"{first}.at").alias("first_at"))
    sides = passages.select("doc_id", "text_hash", "start", "end", "first_doc_id", F.explode(F.array(side(False, "start", "left"), side(True, "end", "right"))).alias("side"))
    sides = sides.select("doc_id", "text_hash", "start", "end", "first_doc_id", "side.*")
    places = sides.select("text_hash", "at", "after").union(sides.select("first_hash", "first_at", "after")).distinct()
    places = places.groupBy("text_hash").agg(F.collect_list(F.struct("at", "after")).alias("places"))
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text").dropDuplicates(["text_hash"])
    beside = texts.join(places, "text_hash").select("text_hash", F.explode(F.arrays_zip("places", bytes_beside("text", "places").alias("bytes"))).alias("place"))
    beside = keep(beside.select("text_hash", "place.places.*", F.col("place.bytes").alias("own")), "passage-ends")
    first = beside.select(F.col("text_hash").alias("first_hash"), F.col("at").alias("first_at"), "after", F.col("own").alias("other"))
    both = sides.join(beside, ["text_hash", "at", "after"]).join(first, ["first_hash", "first_at", "after"])
    both = both.withColumn("more", bytes_shared("own", "other", "after"))
    more = lambda after: F.max(F.when(F.col("after") == after, F.col("more")))
    return both.groupBy("doc_id", "text_hash", "start", "end", "first_doc_id").agg(more(False).alias("before"), more(True).alias("behind")).select(
        "doc_id", (F.col("start") - F.col("before")).alias("start"), (F.col("end") - F.col("start") + F.col("before") + F.col("behind")).alias("size"), "first_doc_id")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row for each passage of ``docs`` that stands earlier in the corpus too.

    Earlier is the smaller ``doc_id``, or an earlier place in the same document;
    that first place stays and isn't reported. Columns ``doc_id``, ``start``, ``size``
    (UTF-8 bytes) and ``first_doc_id``, the smallest document that has a part of it.
    Every passage of ``LEAST_PASSAGE`` bytes or more has repeated chunks. Its ends are
    compared with the first places of its outermost chunks, so they come out short if those
    chunks stood elsewhere before. Passages that stood first in different documents may overlap.
    Null and empty texts have no passages. Rows that repeat a ``doc_id`` and text are
    one document; of rows without ``doc_id`` the passages count as last.
    """
    cut = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(chunks("text")).alias("chunk"))
    all_chunks = keep(cut.select("doc_id", "text_hash", "chunk.*"), "chunks")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "start")
    repeated = all_chunks.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    # Written first, so that Spark can split a chunk that very many documents have.
    again = all_chunks.join(keep(repeated, "repeated-chunks"), "digest").where(place > F.col("first"))
    of_text = Window.partitionBy("doc_id", "text_hash").orderBy("start")
    again = again.select("doc_id", "text_hash", "start", "size", "first").distinct()
    again = again.withColumn("begins", (F.col("start") != F.coalesce(F.lag(F.col("start") + F.col("size")).over(of_text), F.lit(-1))).cast("int"))
    first = lambda at: F.struct("first.text_hash", at.alias("at"))
    passages = again.withColumn("passage", F.sum("begins").over(of_text)).groupBy("doc_id", "text_hash", "passage").agg(
        F.min("start").alias("start"), F.max(F.col("start") + F.col("size")).alias("end"), F.min("first.doc_id").alias("first_doc_id"),
        F.min_by(first(F.col("first.start")), "start").alias("left"), F.max_by(first(F.col("first.start") + F.col("size")), "start").alias("right"))
    return extend(keep(passages, "passages"), docs).where(F.col("size") >= LEAST_PASSAGE)


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(documents(spark, tables_dir))
