"""Language of each document and of its parts, for texts of mixed language.

Each word gets a score for every language: the log-probability of its letter
triples. Languages that don't use the word's script are ruled out first. Viterbi
then labels the words so that changing language costs ``SWITCH``, which keeps a
label over single odd words but not over a sentence in another language.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tickframe.llm.shared import documents, held_out, text_list

#: Documents of each language that the letter triples are learned from, about.
SAMPLE = 5000
SWITCH = 12.0
#: Lowest log-probability that a triple may cost, and the cost of a foreign script.
RARE, FOREIGN = -14.0, -60.0
#: Cells of the Viterbi table worked on at a time.
BLOCK_CELLS = 1_000_000
#: Runs of letters, but for signs like ½ and ① that count as word characters too.
LETTERS = re.compile(r"[^\W\d_]+")

#: First code point of Unicode ranges and the script there.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "devanagari"), (0x0980, "other"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
]
STARTS = [start for start, _ in SCRIPTS]


def script(letter: str) -> str:
    return SCRIPTS[bisect_right(STARTS, ord(letter)) - 1][1]


def triples(word: str) -> list[str]:
    marked = f" {word} "
    return [marked[i:i + 3] for i in range(len(word))]


def words_of(text: str) -> list[str]:
    words = LETTERS.findall(text.lower())
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


@dataclass
class LanguageModel:
    """Log-probability of letter triples by language (columns), and the scripts each language uses."""

    languages: list[str]
    rows: dict[str, int]
    table: np.ndarray  # the last row is for unknown triples
    scripts: dict[str, np.ndarray]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Score of each word in each language."""
        unknown, get = len(self.rows), self.rows.get
        sizes = np.array([len(w) for w in words])
        found = np.array([get(t, unknown) for w in words for t in triples(w)])
        scores = np.add.reduceat(self.table[found], np.r_[0, np.cumsum(sizes)[:-1]])
        none = np.zeros(len(self.languages), np.float32)
        use = {s: v if v.any() else none + 1 for s, v in self.scripts.items()}
        fits = np.stack([use.get(script(w[0]), none + 1) for w in words])
        return (scores + FOREIGN * (1 - fits)).astype(np.float32)

    def label(self, scores: np.ndarray, numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Language number of every word by Viterbi; ``numbers`` has the score rows of the texts' words in turn."""
        starts, labels = np.r_[0, np.cumsum(sizes)], np.zeros(len(numbers), np.int16)
        padded = np.vstack([scores, np.zeros((1, scores.shape[1]), np.float32)])
        order, at = np.argsort(-sizes, kind="stable"), 0
        while at < len(order) and sizes[order[at]]:
            longest = int(sizes[order[at]])
            texts = order[at:at + max(1, BLOCK_CELLS // longest)]
            at += len(texts)
            steps = np.arange(longest)[:, None]
            inside = steps < sizes[texts]
            cells = np.full(inside.shape, len(scores))
            places = (starts[texts] + steps)[inside]
            cells[inside] = numbers[places]
            best, origin = padded[cells[0]], np.zeros((longest, len(texts), scores.shape[1]), np.int16)
            stay = np.arange(scores.shape[1], dtype=np.int16)
            for t in range(1, longest):
                top = best.argmax(1)
                switched = np.take_along_axis(best, top[:, None], 1) - SWITCH
                origin[t] = np.where(best >= switched, stay, top[:, None])
                best = np.maximum(best, switched) + padded[cells[t]]
            path, now, each = np.zeros(inside.shape, np.int16), best.argmax(1), np.arange(len(texts))
            for t in range(longest - 1, -1, -1):
                path[t] = now
                now = origin[t, each, now]
            labels[places] = path[inside]
        return labels

    def spans(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """First word, number of words and language number of the parts of each text."""
        by_text = [words_of(t) for t in texts]
        sizes = np.array([len(w) for w in by_text])
        distinct = {w: i for i, w in enumerate(set(chain.from_iterable(by_text)))}
        if not distinct:
            return [(np.zeros(0, int),) * 3 for _ in texts]
        numbers = np.fromiter(map(distinct.__getitem__, chain.from_iterable(by_text)), np.int64, sizes.sum())
        labels, out, end = self.label(self.word_scores(list(distinct)), numbers, sizes), [], 0
        for size in sizes.tolist():
            own, end = labels[end:end + size], end + size
            first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]]) if size else np.zeros(0, int)
            out.append((first, np.diff(np.r_[first, size]), own[first]))
        return out


def fit(docs: DataFrame) -> LanguageModel:
    """Learns letter triples from ``text`` and ``lang`` of ``docs``, from up to about SAMPLE documents of a language."""
    known = docs.where("lang is not null and text is not null").select("text", "lang", F.pmod(F.xxhash64("text"), F.lit(1 << 30)).alias("draw"))
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}  # one row for each language
    limit = F.lit(0)
    for lang, n in sizes.items():
        limit = F.when(F.col("lang") == lang, int(min(1.0, SAMPLE / n) * (1 << 30))).otherwise(limit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                found.setdefault(lang, Counter()).update(words_of(text))
        for lang, words in found.items():
            total: Counter = Counter()
            for word, n in words.items():
                for t in triples(word):
                    total[t] += n
            yield pa.record_batch({"lang": pa.array([lang] * len(total), pa.string()), "triple": pa.array(list(total), pa.string()), "n": pa.array(list(total.values()), pa.int64())})

    counted = known.where(F.col("draw") < limit).select("text", "lang").mapInArrow(count, "lang string, triple string, n long")
    rows = counted.groupBy("lang", "triple").agg(F.sum("n").alias("n")).collect()  # bounded by the sample
    languages = sorted(sizes)
    place, numbers = {lang: i for i, lang in enumerate(languages)}, {t: i for i, t in enumerate(sorted({r.triple for r in rows}))}
    table, letters = np.zeros((len(numbers) + 1, len(languages))), {}
    for r in rows:
        table[numbers[r.triple], place[r.lang]] = r.n
        letters.setdefault(script(r.triple[1]), np.zeros(len(languages)))[place[r.lang]] += r.n
    total = table.sum(0)
    table = np.maximum(np.log((table + 0.5) / (total + 0.5 * len(table))), RARE)
    scripts = {s: (n > 0.01 * np.maximum(total, 1)).astype(np.float32) for s, n in letters.items()}
    return LanguageModel(languages, numbers, table.astype(np.float32), scripts)


def detect(text: str | Column, model: LanguageModel) -> Column:
    """Struct column of a text column: ``lang``, ``score`` and ``spans`` (first word, words, lang).

    ``lang`` is the language of most words (of equals the first by name) and ``score``
    their share. Texts that are
    null or have no letter, and all texts if no language was learned, are ``und``
    with score 0 and no spans.
    """
    part = pa.struct({"first": pa.int32(), "words": pa.int32(), "lang": pa.string()})

    @arrow_udf("struct<lang:string,score:double,spans:array<struct<first:int,words:int,lang:string>>>")
    def found(texts: pa.Array) -> pa.Array:
        names, out = model.languages, []
        for first, words, langs in model.spans(text_list(texts)) if names else [((), (), ())] * len(texts):
            if not len(first):
                out.append({"lang": "und", "score": 0.0, "spans": []})
                continue
            share = np.bincount(langs, words, len(names)) / words.sum()
            spans = [{"first": f, "words": n, "lang": names[i]} for f, n, i in zip(first.tolist(), words.tolist(), langs.tolist(), strict=True)]
            out.append({"lang": names[int(share.argmax())], "score": float(share.max()), "spans": spans})
        return pa.array(out, pa.struct({"lang": pa.string(), "score": pa.float64(), "spans": pa.list_(part)}))

    return found(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those that aren't held out."""
    docs = documents(spark, tables_dir)
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), detect("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")
