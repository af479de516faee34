"""Token counts of a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton finds every piece that ends at each place of a word,
and dynamic programming carries the best score up to there and its number of
pieces. Of equal scores the one whose last piece starts first wins, as in the
``tokenizers`` library; letters that no piece covers count as their UTF-8 bytes.
Words are cut before each space, which stands at the start of its word.
"""

from __future__ import annotations

import functools
import math
import os

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tickframe.llm.shared import documents, text_list

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 800_000


def read_pieces(path: str | None = None) -> tuple[tuple[str, float], ...]:
    """Pieces of a sentencepiece file and their log-probabilities.

    A unigram model has them. The scores of a BPE model, like the default
    ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``, are whole numbers that only rank its
    pieces by frequency, so these get the probabilities of Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    scores = [model.get_score(i) for i in range(len(pieces))]
    if not all(float(score).is_integer() for score in scores):
        return tuple(zip(pieces, scores, strict=True))
    total = math.log(sum(1 / (i + 2.7) for i in range(len(pieces))))
    return tuple((p, -math.log(i + 2.7) - total) for i, p in enumerate(pieces))


class Counter:
    """Counts the pieces of the best segmentation of words."""

    def __init__(self, pieces: tuple[tuple[str, float], ...]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {p for p, _ in pieces if len(p) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.words: dict[str, int] = {}

    def count(self, word: str) -> int:
        best, pieces = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        done = 0  # places whose best score is final

        def pass_unknown(until: int) -> None:
            for at in range(done, until):
                if word[at] not in self.single and (score := best[at] + self.unknown) > best[at + 1]:
                    best[at + 1], pieces[at + 1] = score, pieces[at] + len(word[at].encode())

        for last, (size, score) in self.automaton.iter(word):  # by end, longest first
            if last > done:
                pass_unknown(last)
                done = last
            start = last + 1 - size
            if (total := best[start] + score) > best[last + 1]:
                best[last + 1], pieces[last + 1] = total, pieces[start] + 1
        pass_unknown(len(word))
        return pieces[-1]

    def count_texts(self, texts: list[str]) -> list[int]:
        counts = []
        for text in texts:
            marked = text.replace(" ", SPACE)
            first, *rest = marked.split(SPACE)
            words = [SPACE + w for w in rest] if not first and rest or not text else [SPACE + first, *(SPACE + w for w in rest)]
            new = set(words).difference(self.words)
            if len(self.words) + len(new) > CACHED_WORDS:
                self.words.clear()
                new = set(words)
            self.words.update((w, self.count(w)) for w in new)
            counts.append(sum(map(self.words.__getitem__, words)))
        return counts


@functools.lru_cache(2)
def counter(pieces: tuple[tuple[str, float], ...]) -> Counter:
    """One counter for each vocabulary and Python process."""
    return Counter(pieces)


def token_count(spark: SparkSession, text: str | Column, pieces: tuple[tuple[str, float], ...]) -> Column:
    """Column of token counts (long) of a text column; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(pieces)  # a vocabulary: a few MB, whatever the corpus

    @arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array(counter(shared.value).count_texts(text_list(texts)), pa.int64())

    return counts(text)


def count_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``docs``."""
    return docs.select("doc_id", token_count(docs.sparkSession, "text", read_pieces(path)).alias("n_tokens"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return count_tokens(documents(spark, tables_dir))
