"""Near-duplicate documents by SimHash, found by meeting in the middle.

Two fingerprints that differ in at most ``2 r`` bits have a common variant
within ``r`` bits of each. So every distinct fingerprint stands for all its
variants within ``r`` bits, variants are dealt out to slots, and fingerprints
that meet at a variant are linked. A variant's slot is the XOR of a code for
each set bit, so it's known without writing the variant down: only the
fingerprint travels to a slot, and the slot's task expands the variants that
belong to it. Equal fingerprints are one node of the graph, so groups of copies
of any size cost no more than one document.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tickframe.llm.graph import components
from tickframe.llm.shared import documents, keep, text_list

SEED = 42
#: Variants in a slot, at most on average.
SLOT_VARIANTS = 2_000_000
LEAST_SLOTS = 64
#: Shingles hashed at a time, and variants expanded at a time, about.
BLOCK_SHINGLES = 100_000
BLOCK_VARIANTS = 4_000_000


def text_fingerprint(text: str, shingle: int) -> int:
    """64-bit SimHash: a bit is set if over half the shingles' hashes have it; no words: zero."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK_SHINGLES):
        part = words[start:min(start + BLOCK_SHINGLES, n) + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in grams], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


#: Lower-cases A-Z; bytes.split() then cuts at space and \t to \r.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | Column, shingle: int) -> Column:
    """SimHash column (long, the bits as signed) of a text column; null counts as empty."""

    @arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([text_fingerprint(t, shingle) for t in text_list(texts)], np.uint64).view(np.int64))

    return bits(text)


@functools.lru_cache(8)
def masks_by_slot(slots: int, radius: int, blocks: int = 1) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Slot code of each bit, and the masks of up to ``radius`` bits by their slot.

    ``slots`` and ``blocks`` are powers of two. Each bit flips one digit of the slot's number,
    so a fingerprint's variants lie in few slots: with n digits, in 1 + n + n (n - 1) / 2 of
    them for two bits. With ``blocks``, higher digits cut each slot into that many blocks.
    """
    digits, more = slots.bit_length() - 1, blocks.bit_length() - 1
    codes = np.array([1 << bit % digits | (1 << digits + bit * 29 % 64 % more if more else 0) for bit in range(64)], np.int64)
    found: dict[int, list[int]] = {}
    for n in range(radius + 1):
        for bits in combinations(range(64), n):
            slot = int(np.bitwise_xor.reduce(codes[list(bits)])) if n else 0
            found.setdefault(slot, []).append(sum(1 << b for b in bits))
    return codes, {s: np.array(m, np.uint64) for s, m in found.items()}


def slot_of(prints: np.ndarray, codes: np.ndarray) -> np.ndarray:
    out = np.zeros(len(prints), np.int64)
    for bit in range(64):
        out ^= np.where(prints >> np.uint64(bit) & np.uint64(1), codes[bit], 0)
    return out


def variants_in(slot: int, prints: np.ndarray, own: np.ndarray, masks: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The variants that lie in ``slot``, and whose they are; ``prints`` are in the order of their slots ``own``."""
    wanted = np.array([slot ^ s for s in masks], np.int64)
    starts, ends = np.searchsorted(own, wanted), np.searchsorted(own, wanted, "right")
    parts = [(prints[a:b], m) for a, b, m in zip(starts, ends, masks.values(), strict=True) if b > a]
    if not parts:
        return np.array([], np.uint64), np.array([], np.uint64)
    return np.concatenate([(p[:, None] ^ m).ravel() for p, m in parts]), np.concatenate([np.repeat(p, len(m)) for p, m in parts])


def links_in_slot(prints: np.ndarray, slot: int, slots: int, max_bits: int) -> np.ndarray:
    """Links (rows of two) of the fingerprints that share a variant in ``slot``.

    Variants are expanded block by block, so memory doesn't grow with their number.
    """
    codes, masks = masks_by_slot(slots, max_bits // 2)
    there, counts = np.unique(slot_of(prints, codes) ^ slot, return_counts=True)
    total = sum(n * len(masks.get(s, ())) for s, n in zip(there.tolist(), counts.tolist(), strict=True))
    blocks = 1
    while total > BLOCK_VARIANTS * blocks:
        blocks *= 2
    codes, masks = masks_by_slot(slots, max_bits // 2, blocks)
    own = slot_of(prints, codes)
    order = np.argsort(own)
    prints, own = prints[order], own[order]
    links = [np.zeros((0, 2), np.uint64)]
    for block in range(blocks):
        v, o = variants_in(slot + slots * block, prints, own, masks)
        by = np.argsort(v)
        v, o = v[by], o[by]
        same = np.r_[False, v[1:] == v[:-1]]
        if same.any():
            begins = np.flatnonzero(~same)
            least = np.repeat(np.minimum.reduceat(o, begins), np.diff(np.r_[begins, len(v)]))
            linked = o != least
            links.append(np.unique(np.stack([o[linked], least[linked]], 1), axis=0))
    return np.concatenate(links)


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints (column ``fp``) within ``max_bits`` bits.

    Fingerprints that share a variant lie within ``max_bits`` of each other, so
    each is linked to the smallest of them instead of to all: the links are
    fewer than the pairs, and reach the same documents. ``max_bits`` is even.
    """
    radius, n = max_bits // 2, prints.count()
    slots = LEAST_SLOTS
    each = sum(comb(64, bits) for bits in range(radius + 1))
    while n * each > SLOT_VARIANTS * slots:
        slots *= 2

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, masks = masks_by_slot(slots, radius)
        for batch in batches:
            values = batch.column("fp").to_numpy()
            own = slot_of(values.view(np.uint64), codes)
            for slot in masks:
                yield pa.record_batch({"slot": pa.array(own ^ slot), "fp": pa.array(values)})

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = links_in_slot(rows["fp"].to_numpy().view(np.uint64), int(key[0]), slots, max_bits).view(np.int64)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    dealt = prints.select("fp").mapInArrow(deal, "slot long, fp long")
    return dealt.groupBy("slot").applyInPandas(meet, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, null only if
    all of them are null. Null and empty texts have fingerprint zero and are
    linked like others. Repeated rows stay repeated; other columns are ignored.
    """
    prints = keep(docs.select("doc_id", fingerprint("text", shingle).alias("fp")), "fingerprints")
    return prints.join(classes(prints, max_bits), "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def classes(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fp`` and ``component_id`` of every distinct fingerprint of ``prints`` (``doc_id``, ``fp``)."""
    nodes = keep(prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    roots = components(near_links(nodes, max_bits))
    rooted = nodes.join(roots, nodes.fp == roots.node, "left").select("fp", "least_id", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return rooted.join(least, "root").select("fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` for each class of near-duplicates, with the columns of ``docs``.

    The row with the class's smallest ``doc_id`` stays; of rows that repeat it, one.
    """
    prints = keep(docs.select("doc_id", fingerprint("text", shingle).alias("fp")), "fingerprints")
    found = keep(classes(prints, max_bits), "near-classes")
    repeated = not docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    if not repeated:  # a document is then known by its id
        return docs.join(found, docs.doc_id.eqNullSafe(found.component_id), "left_semi")
    own = docs.select(F.struct(*docs.columns).alias("row"), fingerprint("text", shingle).alias("fp"))
    kept = own.join(found, "fp").where(F.col("row.doc_id").eqNullSafe(F.col("component_id")))
    return kept.dropDuplicates(["component_id"]).select("row.*")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document: 4-word shingles, 4 bits."""
    found = near_duplicates(documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
