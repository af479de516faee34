"""Personal data, and the words that give it away.

Email and IP addresses, card and phone numbers are found by their form. Words
near them can reveal them even when the entity itself is removed: the corpus
tells how strongly. A word's disclosure of an entity is their pointwise mutual
information over the entity's own information, 1 if the word never stands
without it. Most entities stand in too few documents for that, so words are rated
against each kind of entity as a whole too. Words over a threshold are spans
wherever they stand, removed if they disclose almost always, else generalised.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tickframe.llm.shared import documents, keep, text_list

#: Words on each side of an entity that may disclose it.
CONTEXT_WORDS = 10
#: Documents in which word and entity must stand together, and the least disclosure.
LEAST_DOCUMENTS, DISCLOSES, REMOVED = 3, 0.8, 0.95
#: Slots of the table by which most words that disclose nothing are passed over.
SLOTS = 1 << 20
KINDS = ["email", "ip", "card", "phone", "term"]

LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"\w+")
NOT_DIGITS = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of email addresses, found from each @ outwards."""
    last, at = 0, text.find("@")
    while at >= 0:
        before = text[last:at]
        size = LOCAL.match(before[::-1]).end()
        if size and (domain := DOMAIN.match(text, at + 1)):
            yield at - size, domain.end()
            last = domain.end()
        else:
            last = at + 1
        at = text.find("@", last)


def entities(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end (code points) and plain form of all personal data in a text."""
    found = [("email", a, b, text[a:b].lower()) for a, b in emails(text)]
    found += [("ip", m.start(), m.end(), m[0]) for m in IP.finditer(text) if all(len(p := g.lstrip("0")) < 4 and int(p or 0) < 256 for g in m.groups())]
    for kind, pattern, least, most in (("card", CARD, 16, 19), ("phone", PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = NOT_DIGITS.sub("", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                found.append((kind, m.start(), m.end(), digits))
    return found


def joined(found: list[tuple[str, int, int, str]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Spans that entities cover, in order and without overlaps, and their ends."""
    taken: list[tuple[int, int]] = []
    for start, end in sorted((a, b) for _, a, b, _ in found):
        if taken and start < taken[-1][1]:
            first, last = taken.pop()
            start, end = first, max(end, last)
        taken.append((start, end))
    return taken, [end for _, end in taken]


def near_words(text: str, found: list[tuple[str, int, int, str]]) -> list[dict]:
    """Words near each entity, outside all entities."""
    (taken, ends), out = joined(found), []
    for kind, start, end, entity in found:
        first = max(0, start - 40 * CONTEXT_WORDS)
        sides = [(first, list(WORD.finditer(text[first:start]))[-CONTEXT_WORDS:]), (end, list(WORD.finditer(text[end:end + 40 * CONTEXT_WORDS]))[:CONTEXT_WORDS])]
        for offset, words in sides:
            for m in words:
                a, b = offset + m.start(), offset + m.end()
                after = bisect_right(ends, a)  # the first entity that ends behind the word's start
                if after == len(taken) or taken[after][0] >= b:
                    out.append({"kind": kind, "entity": entity, "term": m[0].lower()})
    return out


SPAN = "kind:string,start:int,end:int"


def find_near(text: str | Column) -> Column:
    """Column of the words near each entity of a text column."""
    kind = pa.list_(pa.struct({"kind": pa.string(), "entity": pa.string(), "term": pa.string()}))

    @arrow_udf("array<struct<kind:string,entity:string,term:string>>")
    def near(texts: pa.Array) -> pa.Array:
        return pa.array([near_words(text, entities(text)) for text in text_list(texts)], kind)

    return near(text)


def find_spans(text: str | Column, slots: bytes) -> Column:
    """Struct column of a text column: ``spans`` of entities, and places of other ``words`` whose slot is set."""
    span = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    word = pa.struct({"term": pa.string(), "places": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))})

    @arrow_udf(f"struct<spans:array<struct<{SPAN}>>,words:array<struct<term:string,places:array<struct<start:int,end:int>>>>>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for text in text_list(texts):
            own, places = entities(text), defaultdict(list)
            taken, ends = joined(own)
            wanted = {w for w in set(WORD.findall(text)) if slots[zlib.crc32(w.lower().encode()) % SLOTS]}
            for m in WORD.finditer(text) if wanted else ():
                if m[0] in wanted:
                    after = bisect_right(ends, m.start())
                    if after == len(taken) or taken[after][0] >= m.end():
                        places[m[0].lower()].append({"start": m.start(), "end": m.end()})
            rows.append({"spans": [{"kind": k, "start": a, "end": b} for k, a, b, _ in own], "words": [{"term": t, "places": p} for t, p in places.items()]})
        return pa.array(rows, pa.struct({"spans": pa.list_(span), "words": pa.list_(word)}))

    return found(text)


def document_counts(docs: DataFrame) -> DataFrame:
    """``term`` and ``with_term``, the number of documents that have each word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        rows = lambda: pa.record_batch({"term": pa.array(list(total), pa.string()), "n": pa.array(list(total.values()), pa.int64())})
        for batch in batches:
            for text in text_list(batch.column("text")):
                total.update(set(WORD.findall(text.lower())))
                if len(total) > 500_000:
                    yield rows()
                    total.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("with_term"))


def disclosures(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``term`` and ``disclosure`` of words that disclose an entity of ``found``, or a kind of entity."""
    near = found.select("row", F.explode("near").alias("near")).select("row", "near.*")

    def counts(of: str) -> tuple[DataFrame, DataFrame]:
        pairs = near.select("row", F.col(of).alias("entity"), "term").distinct()
        together = pairs.groupBy("entity", "term").agg(F.count("*").alias("together")).where(F.col("together") >= LEAST_DOCUMENTS)
        return together, pairs.select("row", "entity").distinct().groupBy("entity").agg(F.count("*").alias("with_entity"))

    (together, with_entity), (with_kind, kinds) = counts("entity"), counts("kind")
    pairs = together.join(with_entity, "entity").union(with_kind.join(F.broadcast(kinds), "entity"))
    n = F.lit(float(found.count()))
    information = F.log(n / F.col("with_entity"))
    shared = F.log(n * F.col("together") / F.col("with_entity") / F.col("with_term"))
    rated = pairs.join(document_counts(docs), "term").where(information > 0).select("term", (shared / information).alias("disclosure"))
    return rated.where(F.col("disclosure") >= DISCLOSES).groupBy("term").agg(F.max("disclosure").alias("disclosure"))


def find_private(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``.

    A span has ``kind``, ``start`` and ``end`` in code points, and ``disclosure``,
    which is null for entities themselves; spans are in order of kind, then start.
    Null and empty texts have none. Repeated rows stay repeated, and count as
    documents of their own.
    """
    near = keep(docs.select(F.monotonically_increasing_id().alias("row"), find_near("text").alias("near")), "personal-data")
    known = keep(disclosures(near, docs), "disclosures")
    slots = np.zeros(SLOTS, np.uint8)
    slots[known.select((F.crc32(F.col("term").cast("binary")) % SLOTS).alias("slot")).distinct().toArrow()["slot"].to_numpy()] = 1
    found = keep(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), find_spans("text", slots.tobytes()).alias("found")), "personal-data")
    words = found.select("row", F.explode("found.words").alias("word")).select("row", "word.*").join(known, "term")
    spans = F.transform("places", lambda p: F.struct(F.lit("term").alias("kind"), p.start.alias("start"), p.end.alias("end"), F.col("disclosure").alias("disclosure")))
    terms = words.groupBy("row").agg(F.sort_array(F.flatten(F.collect_list(spans))).alias("terms"))
    base = F.transform("found.spans", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"), F.lit(None).cast("double").alias("disclosure")))
    return found.join(terms, "row", "left").select("doc_id", F.concat(base, F.coalesce("terms", F.array().cast(f"array<struct<{SPAN},disclosure:double>>"))).alias("spans"))


def sanitise(text: str | Column, spans: str | Column) -> Column:
    """Text column with entities and generalised words named by kind, and disclosing words removed."""

    @arrow_udf("string")
    def clean(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(text_list(texts), found.to_pylist(), strict=True):
            parts, last = [], 0
            for s in sorted(spans or [], key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= last:
                    parts += [text[last:s["start"]], "" if (s["disclosure"] or 0) >= REMOVED else f"[{s['kind']}]"]
                last = max(last, s["end"])
            out.append("".join([*parts, text[last:]]))
        return pa.array(out, pa.string())

    return clean(text, spans)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and disclosing words of every document."""
    found = find_private(documents(spark, tables_dir))
    of_kind = lambda kind: F.filter("spans", lambda s: s.kind == kind)
    named = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    return found.select(
        "doc_id", *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS[:4]),
        F.sha2(named(F.filter("spans", lambda s: s.kind != "term")), 256).alias("base_sha256"), named(F.col("spans")).alias("spans"))
