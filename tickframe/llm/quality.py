"""Quality scores: a kernel classifier over statistics of the text.

Random Fourier features stand for a Gaussian kernel, so that fitting is a ridge
regression whose normal equations are sums over partitions. The sums are kept
for each of a few folds; leaving one out gives scores of documents the model
hasn't seen, on which isotonic regression learns how a score relates to the
share of good documents.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from tickframe.llm.shared import documents, free_name, held_out, keep, partition_sum, text_list

FEATURES = 256
FOLDS = 4
RIDGE = 1.0
BINS = 2048
STATISTICS = 15


def text_statistics(text: str) -> list[float]:
    """Numbers that describe a text's form: length, letters, marks, repetition."""
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(data):
        return [0.0] * STATISTICS
    counts = np.bincount(data, minlength=256) / len(data)
    words = text.split()
    by_word, lines = Counter(words), [line for line in text.split("\n") if line]
    n, distinct = max(1, len(words)), counts[counts > 0]
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    return [
        np.log1p(len(data)), np.log1p(len(words)), len(data) / n if len(words) else 0.0,
        upper / (upper + lower + 1e-9), lower, counts[48:58].sum(), counts[[9, 10, 13, 32]].sum(),
        counts[[33, 35, 36, 37, 38, 42, 43, 60, 61, 62, 64, 94, 95, 96, 123, 124, 125, 126]].sum(), counts[[44, 46, 58, 59, 63]].sum(),
        counts[128:].sum(), -(distinct * np.log2(distinct)).sum(),
        len(by_word) / n, max(by_word.values(), default=0) / n, sum(v * v for v in by_word.values()) / n / n, 1 - len(set(lines)) / max(1, len(lines)),
    ]


@arrow_udf(ArrayType(DoubleType()))
def statistics(texts: pa.Array) -> pa.Array:
    rows = [text_statistics(t) for t in text_list(texts)]
    return pa.array(rows, pa.list_(pa.float64()))


@dataclass
class QualityModel:
    """Scaling of the statistics, the Fourier features' weights and the calibration curve."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Fourier features of a Gaussian kernel, and a constant."""
        rng = np.random.default_rng(7)
        directions = rng.normal(size=(STATISTICS, FEATURES)) / np.sqrt(STATISTICS)
        shifts = rng.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((stats - self.mean) / self.spread, -8, 8)
        return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(scaled @ directions + shifts), np.ones(len(stats))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Likelihood that a document is good; a trace of the raw score orders equal ones."""
        raw = self.features(stats) @ self.weights
        return 0.999 * np.interp(raw, *self.curve) + 0.001 * np.clip(raw, 0, 1)


def matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, STATISTICS)


def isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rising sequence closest to sums / counts, weighted by counts."""
    blocks: list[list[float]] = []
    for total, n in zip(sums.tolist(), counts.tolist(), strict=True):
        blocks.append([total, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, size = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + size]
    return np.concatenate([np.full(size, total / n) for total, n, size in blocks])


def fit(stats: DataFrame, labelled: DataFrame) -> QualityModel:
    """Fits on ``labelled`` (``stats``, ``label`` 0 or 1, ``fold``); ``stats`` gives the scaling.

    Without labelled rows every score is about 0.5.
    """
    sums = partition_sum(stats.select("stats"), lambda b: np.concatenate([[b.num_rows], (m := matrix(b.column("stats"))).sum(0), (m * m).sum(0)]))
    if sums is None:
        sums = np.r_[1.0, np.zeros(2 * STATISTICS)]
    mean = sums[1:STATISTICS + 1] / sums[0]
    spread = np.sqrt(np.maximum(sums[STATISTICS + 1:] / sums[0] - mean**2, 0)) + 1e-6
    width = FEATURES + 1
    model = QualityModel(mean, spread, np.zeros(width), (np.array([0.0, 1.0]), np.array([0.5, 0.5])))

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        x, y, fold = model.features(matrix(batch.column("stats"))), np.asarray(batch.column("label"), float), np.asarray(batch.column("fold"))
        return np.concatenate([np.concatenate([(x[fold == f].T @ x[fold == f]).ravel(), x[fold == f].T @ y[fold == f]]) for f in range(FOLDS)])

    labelled = labelled.select("stats", "label", "fold")
    total = partition_sum(labelled, equations)
    if total is None:
        return model
    by_fold = total.reshape(FOLDS, width * width + width)

    def solve(part: np.ndarray) -> np.ndarray:
        return np.linalg.solve(part[:width * width].reshape(width, width) + RIDGE * np.diag(np.r_[np.full(width - 1, 1.0), 1e-6]), part[width * width:])

    others = np.stack([solve(by_fold.sum(0) - part) for part in by_fold])

    def unseen(batch: pa.RecordBatch) -> np.ndarray:
        x, y, fold = model.features(matrix(batch.column("stats"))), np.asarray(batch.column("label"), float), np.asarray(batch.column("fold"))
        place = (np.clip(((x * others[fold]).sum(1) + 0.5) / 2, 0, 1) * (BINS - 1)).round().astype(int)
        return np.concatenate([np.bincount(place, y, BINS), np.bincount(place, minlength=BINS)])

    good, counts = partition_sum(labelled, unseen).reshape(2, BINS)
    full = counts > 0
    model.curve = (np.linspace(-0.5, 1.5, BINS)[full], isotonic(good[full], counts[full]))
    model.weights = solve(by_fold.sum(0))
    return model


def fit_on_documents(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, QualityModel]:
    """Statistics of every document (``doc_id``, ``stats``), and the model they give.

    Labels are learned only from documents that aren't held out. Labels that are
    null, and documents without a label, count for the scaling alone.
    """
    stats = keep(docs.select("doc_id", statistics("text").alias("stats")), "statistics")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("label"))
    learn = stats.where(~held_out(F.col("doc_id"))).join(known, "doc_id").withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int"))
    return stats, fit(stats, keep(learn, "labelled-statistics"))


def score(stats: str | Column, model: QualityModel) -> Column:
    """Score column (0 to 1) of a column of statistics."""

    @arrow_udf("double")
    def scores(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(matrix(rows)))

    return scores(stats)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose score is at least 0.5; null and empty texts are scored like others."""
    _, model = fit_on_documents(docs, labels)
    name = free_name(docs, "score")
    return docs.withColumn(name, score(statistics("text"), model)).where(F.col(name) >= 0.5).select(docs.columns)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    stats, model = fit_on_documents(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = stats.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("stats", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
