"""Documents that hold benchmark items, found in a latent semantic space.

Texts become numbers of the benchmark's words; other words only take a place.
Passages of the corpus, weighted by TF-IDF, are reduced by a randomised SVD
whose sketch is summed over partitions. Items longer than a passage are cut into
parts, since no passage could have enough of them. Passages close to a part by
cosine are candidates. The longest common word sequence of the whole item and the
text around decides: enough of the item alone, or less of it together with its
answer (column ``answer`` of the benchmark if it has one, else the item's last words).

The benchmark is taken in blocks of parts, so what a task holds doesn't depend
on how many items there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tickframe.llm.shared import documents, free_name, keep, list_array, partition_sum, text_list

#: Directions of the latent space; a block has fewer parts than that.
RANK = 256
#: Words of half a passage; passages overlap by half.
HALF = 32
#: A part's vector has its rarest words, up to so much of their squared weight: all but the likes of "the".
ITEM_ENERGY = 0.98
LEAST_COSINE = 0.35
#: Share of a part's weight that a candidate passage must have in the part's direction.
LEAST_WEIGHT = 0.4
#: Share of an item's words in order that a text must have, alone or with the answer.
LEAST_ALONE, LEAST_WITH_ANSWER, LEAST_ANSWER = 0.75, 0.6, 0.6
ANSWER_WORDS = 8
BLOCK_PARTS = 250
SKETCH_TOKENS = 10_000

#: ASCII letters in lower case; digits and bytes over 127 stay; all else cuts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b > 127 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def common_length(mask: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``mask`` has the places of each word of the item."""
    full = (1 << length) - 1
    state = full
    for word in words:
        if found := mask.get(word):
            at = state & found
            state = ((state + at) | (state - at)) & full
    return length - state.bit_count()


def places(words: list[int]) -> dict[int, int]:
    """The places of each word, as bits of a number."""
    mask: dict[int, int] = {}
    for i, word in enumerate(words):
        mask[word] = mask.get(word, 0) | 1 << i
    return mask


def parts_of(length: int) -> list[tuple[int, int]]:
    """First and last word of equal parts of an item, none longer than a passage."""
    count = -(-length // (2 * HALF))
    return [(k * length // count, (k + 1) * length // count) for k in range(count)]


@dataclass
class Items:
    """A block of benchmark items as word numbers, and their parts' place in the latent space."""

    ids: list
    words: dict[bytes, int]
    texts: list[list[int]]
    answers: list[list[int]]
    parts: list[tuple[int, int, int]]  # item, first and last word
    terms: np.ndarray | None = None  # a row for each word number
    vectors: np.ndarray | None = None  # a row of length 1 for each part
    weights: np.ndarray | None = None  # the length each row had

    def __post_init__(self) -> None:
        self.masks, self.answer_masks = [places(t) for t in self.texts], [places(t) for t in self.answers]

    def part_words(self) -> list[list[int]]:
        return [self.texts[item][begin:end] for item, begin, end in self.parts]

    def check(self, item: int, words: list[int]) -> tuple[float, float]:
        """Share of the item's and of its answer's words that stand in order in ``words``.

        Taken over stretches half as long again as the item, since a long text has
        many sequences by chance.
        """
        text, answer = self.texts[item], self.answers[item]
        step, best = len(text) // 2 + 1, (0.0, 0.0)
        for begin in range(0, max(1, len(words) - len(text)), step):
            stretch = words[begin:begin + len(text) + step]
            share = common_length(self.masks[item], len(text), stretch) / len(text)
            if share > best[0]:
                best = share, common_length(self.answer_masks[item], len(answer), stretch) / len(answer)
        return best

    def search(self, numbers: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, float, float, float, int]]:
        """Row, item, cosine, the two shares and first word of every match; ``numbers`` has the rows' words in turn."""
        starts = np.r_[0, np.cumsum(sizes)]
        halves = -(-sizes // HALF)
        first_half = np.r_[0, np.cumsum(halves)]
        row_of_half = np.repeat(np.arange(len(sizes)), halves)
        at = np.flatnonzero(self.terms.any(1)[numbers])
        row = np.searchsorted(starts, at, "right") - 1
        half = first_half[row] + (at - starts[row]) // HALF
        sums = np.zeros((len(row_of_half) + 1, self.terms.shape[1]), np.float32)
        for k in range(0, len(at), SKETCH_TOKENS):
            h = half[k:k + SKETCH_TOKENS]
            begins = np.flatnonzero(np.r_[True, h[1:] != h[:-1]])
            sums[h[begins]] += np.add.reduceat(self.terms[numbers[at[k:k + SKETCH_TOKENS]]], begins)
        same = np.r_[row_of_half[1:] == row_of_half[:-1], False] if len(row_of_half) else np.zeros(0, bool)
        item_of_part = np.array([item for item, _, _ in self.parts])
        best: dict[tuple[int, int], tuple] = {}
        for k in range(0, len(row_of_half), 20_000):
            part = slice(k, min(k + 20_000, len(row_of_half)))
            pair = sums[part] + sums[part.start + 1:part.stop + 1] * same[part, None]
            length = np.linalg.norm(pair, axis=1)
            heavy = np.flatnonzero(length >= max(1e-9, LEAST_WEIGHT * self.weights.min()))
            along = pair[heavy] @ self.vectors.T
            cosine = along / length[heavy, None]
            close: dict[tuple[int, int, int, int], float] = {}
            for q, piece in zip(*np.nonzero((cosine >= LEAST_COSINE) & (along >= LEAST_WEIGHT * self.weights)), strict=True):
                p, item = heavy[q], int(item_of_part[piece])
                r = int(row_of_half[k + p])
                # Parts of a long item that lie near each other share one comparison.
                span = max(1, len(self.texts[item]) // (2 * HALF))
                place = r, item, int(k + p - first_half[r] + 1) // span * span, span
                close[place] = max(close.get(place, 0.0), float(cosine[q, piece]))
            for (r, item, place, span), nearest in close.items():
                size, middle = len(self.texts[item]), starts[r] + place * HALF
                begin, end = max(starts[r], middle - HALF - size), min(starts[r + 1], middle + span * HALF + size)
                near = numbers[begin:end].tolist()
                if sum(map(set(near).__contains__, self.texts[item])) < LEAST_WITH_ANSWER * size:
                    continue  # too few of the item's words for any order of them
                share, answer = self.check(item, near)
                if (share >= LEAST_ALONE or share >= LEAST_WITH_ANSWER and answer >= LEAST_ANSWER) and share > best.get((r, item), (0, 0))[1]:
                    best[r, item] = nearest, share, answer, int(begin - starts[r])
        return ((r, item, *found) for (r, item), found in best.items())


def word_numbers(text: str | Column, items: Items) -> Column:
    """Column of benchmark word numbers (array of int; 0: another word) of a text column."""
    words = items.words

    @arrow_udf("array<int>")
    def numbers(texts: pa.Array) -> pa.Array:
        rows = [np.array([words.get(w, 0) for w in words_of(t)], np.int32) for t in text_list(texts)]
        return list_array(np.array([len(r) for r in rows], np.int64), pa.array(np.concatenate(rows) if rows else np.array([], np.int32)))

    return numbers(text)


def flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return np.asarray(column.flatten()), np.diff(np.asarray(column.offsets))


def passages(numbers: np.ndarray, sizes: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Passage and word number of every ``used`` word, by passage; passages don't overlap here."""
    starts, counts = np.r_[0, np.cumsum(sizes)], -(-sizes // (2 * HALF))
    at = np.flatnonzero(used[numbers])
    row = np.searchsorted(starts, at, "right") - 1
    return np.r_[0, np.cumsum(counts)][row] + (at - starts[row]) // (2 * HALF), numbers[at]


def fit(numbers: DataFrame, items: Items) -> Items:
    """Places the benchmark's words and items in the latent space of the corpus (column ``numbers``)."""
    width = len(items.words) + 1

    def frequency(batch: pa.RecordBatch) -> np.ndarray:
        rows, sizes = flat(batch.column("numbers"))
        passage, word = passages(rows, sizes, np.arange(width) > 0)
        total, count = np.zeros(width + 1), int((-(-sizes // (2 * HALF))).sum())
        for first in range(0, count, 1000):
            begin, end = np.searchsorted(passage, (first, first + 1000))
            seen = np.zeros((1000, width), bool)
            seen[passage[begin:end] - first, word[begin:end]] = True
            total[:-1] += seen.sum(0)
        total[-1] = count
        return total

    counts = partition_sum(numbers, frequency)
    counts = np.zeros(width + 1) if counts is None else counts
    weight = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 0.01
    used = np.zeros(width, bool)
    for text in items.part_words():
        terms = np.array(sorted(set(text), key=lambda w: -weight[w]))
        energy = np.cumsum(weight[terms] ** 2)
        used[terms[:np.searchsorted(energy, ITEM_ENERGY * energy[-1]) + 1]] = True
    weight = np.where(used, weight, 0).astype(np.float32)
    rank = min(RANK, width)
    random = np.random.default_rng(11).normal(size=(width, rank)).astype(np.float32)

    def sketch(batch: pa.RecordBatch) -> np.ndarray:
        """Rows A'A R of the weighted passage-word matrix A."""
        passage, word = passages(*flat(batch.column("numbers")), used)
        total = np.zeros((width, rank))
        weighted = weight[:, None] * random
        k = 0
        while k < len(word):
            end = min(k + SKETCH_TOKENS, len(word))
            if end < len(word):  # whole passages
                end = max(np.searchsorted(passage, passage[end]), np.searchsorted(passage, passage[k], "right"))
            begins = np.flatnonzero(np.r_[True, passage[k + 1:end] != passage[k:end - 1]])
            rows = np.repeat(np.add.reduceat(weighted[word[k:end]], begins), np.diff(np.r_[begins, end - k]), axis=0)
            order = np.argsort(word[k:end], kind="stable")
            sorted_words = word[k:end][order]
            first = np.flatnonzero(np.r_[True, sorted_words[1:] != sorted_words[:-1]])
            total[sorted_words[first]] += np.add.reduceat(rows[order], first)
            k = end
        return (total * weight[:, None]).ravel()

    total = partition_sum(numbers, sketch)
    total = (np.zeros((width, rank)) if total is None else total.reshape(width, rank)) + 1e-3 * random * used[:, None]
    # A'A is about S (R'S)^-1 S' for the sketch S = A'A R, so its main directions are those of S (R'S)^-1/2.
    middle = random.astype(float).T @ total
    values, vectors = np.linalg.eigh((middle + middle.T) / 2)
    solid = values > 1e-9 * values.max()
    directions, strength, _ = np.linalg.svd(total @ (vectors[:, solid] / np.sqrt(values[solid])), full_matrices=False)
    items.terms = (weight[:, None] * directions[:, strength > 0]).astype(np.float32)
    rows = np.stack([items.terms[t].sum(0) for t in items.part_words()])
    items.weights = np.linalg.norm(rows, axis=1)
    items.vectors = rows / np.maximum(items.weights, 1e-9)[:, None]
    return items


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's items, ``BLOCK_PARTS`` parts at a time; items without words are left out.

    An item with more parts stands in several blocks.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    rows = benchmark.select("item_id", F.col("text"), answer.cast("string").alias("answer")).where("text is not null").distinct()
    block: list = []

    def made() -> Items:
        words: dict[bytes, int] = {}
        number = lambda seq: [words.setdefault(w, len(words) + 1) for w in seq]
        texts = [number(words_of(r.text)) for r, _ in block]
        answers = [number(words_of(r.answer or "")) or t[-ANSWER_WORDS:] for (r, _), t in zip(block, texts, strict=True)]
        return Items([r.item_id for r, _ in block], words, texts, answers, [(i, *part) for i, (_, parts) in enumerate(block) for part in parts])

    for row in rows.toLocalIterator():
        parts = parts_of(len(words_of(row.text)))
        for k in range(0, len(parts), BLOCK_PARTS):
            some = parts[k:k + BLOCK_PARTS]
            if sum(len(p) for _, p in block) + len(some) > BLOCK_PARTS:
                yield made()
                block = []
            block.append((row, some))
    if block:
        yield made()


def matches(numbers: str | Column, items: Items) -> Column:
    """Column of matches of a column of word numbers: item's place in the block, cosine, shares, first word."""

    @arrow_udf("array<struct<item:int,cosine:double,share:double,answer_share:double,first_word:int>>")
    def found(column: pa.Array) -> pa.Array:
        rows: list[list[dict]] = [[] for _ in range(len(column))]
        for row, item, cosine, share, answer, first in items.search(*flat(column)):
            rows[row].append({"item": item, "cosine": cosine, "share": share, "answer_share": answer, "first_word": first})
        return pa.array(rows, pa.list_(pa.struct({"item": pa.int32(), "cosine": pa.float64(), "share": pa.float64(), "answer_share": pa.float64(), "first_word": pa.int32()})))

    return found(numbers)


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item it holds.

    Columns ``doc_id``, ``item_id``, ``cosine`` of the closest passage,
    ``item_share`` and ``answer_share`` (words of the item and answer that stand
    there in order), and ``first_word`` of the passage compared. Null and empty
    texts hold nothing; repeated rows give one row; no items give no rows.
    """
    kinds = dict(benchmark.dtypes)
    out = None
    for items in item_blocks(benchmark):
        numbers = keep(docs.select("doc_id", word_numbers("text", items).alias("numbers")), "word-numbers")
        fit(numbers.select("numbers"), items)
        names = docs.sparkSession.createDataFrame(list(enumerate(items.ids)), f"item int, item_id {kinds['item_id']}")
        hits = numbers.select("doc_id", F.explode(matches("numbers", items)).alias("hit")).select("doc_id", "hit.*").join(F.broadcast(names), "item")
        out = hits if out is None else out.union(hits)
    if out is None:
        return docs.sparkSession.createDataFrame([], f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {kinds['item_id']}, cosine double, item_share double, answer_share double, first_word int")
    best = out.groupBy("doc_id", "item_id").agg(F.max(F.struct("share", "cosine", "answer_share", "first_word")).alias("best"))
    return best.select("doc_id", "item_id", "best.cosine", F.col("best.share").alias("item_share"), "best.answer_share", "best.first_word")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs`` that hold no benchmark item, with the columns of ``docs``."""
    kept = docs
    for items in item_blocks(benchmark):
        fit(keep(docs.select(word_numbers("text", items).alias("numbers")), "word-numbers"), items)
        name = free_name(docs, "matches")
        kept = kept.withColumn(name, matches(word_numbers("text", items), items)).where(F.size(name) == 0).drop(name)
    return kept


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark table."""
    return find_items(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
