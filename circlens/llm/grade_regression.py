"""Grades of documents by ordinal regression on hashed text.

Raters give documents ordered grades.  One weight for each hashed text feature
makes a document's score, shared by all grades; ordered thresholds on the score
separate one grade from the next.  The chance of a grade or a better one is the
logistic function of the score's distance to a threshold, which gives both an
expected grade and a tail probability to select by.

Features are a text's distinct words and signs, and a few coarse measures
(length, repetition, signs and lines); each counts once, so one telling word
weighs the same in a long text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circlens.llm.storage import documents, release_memory

#: Hash buckets, each with a weight.
BUCKETS = 1 << 20
#: Graded documents that the model learns from, chosen by a hash of their id.
SAMPLE = 20_000
#: A feature in fewer documents of the sample has no weight.
LEAST_DOCUMENTS = 3
STEPS = 300
RATE = 0.05
#: Pull of each weight towards zero; chance correlations, and with them the pull, shrink with the root of the sample.
SPARSITY = 0.03
PIECES = re.compile(r"[^\W\d_]+|[^\w\s]+")
#: Words whose buckets a worker remembers.
REMEMBERED_WORDS = 100_000


class Buckets(dict):
    """The bucket of each word seen."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = found = crc32(word.encode("utf-8", "replace")) % BUCKETS
        return found


class GradeModel(NamedTuple):
    """Weights by bucket, and the threshold below each grade but the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray


buckets = Buckets()


def features(text: str | None) -> np.ndarray:
    """The buckets of a text, each once; a missing text is like an empty one."""
    lower = (text or "").lower()
    pieces = PIECES.findall(lower)
    distinct = set(pieces)
    n = len(pieces)
    signs = n - sum(map(str.isalpha, pieces))
    lines = lower.split("\n")
    measures = (f"\nlength {n.bit_length()}", f"\nrepetition {10 * (n - len(distinct)) // max(n, 1)}",
                f"\nsigns {10 * signs // max(n, 1)}", f"\nlines {5 * (len(lines) - len(set(lines))) // len(lines)}")
    return np.unique(np.fromiter(map(buckets.__getitem__, (*distinct, *measures)), np.int32))


def tails(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The chance of at least each grade, from the second grade on: one column for each threshold."""
    return 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50)))


def fit(documents_features: list[np.ndarray], grades: np.ndarray, n_grades: int) -> GradeModel:
    """Fit weights and thresholds by Adam with soft thresholding, over all documents in each step."""
    sizes = np.array([len(x) for x in documents_features])
    columns = np.concatenate(documents_features)
    frequent = np.bincount(columns, minlength=BUCKETS) >= LEAST_DOCUMENTS
    place = np.cumsum(frequent) - 1
    row = np.repeat(np.arange(len(sizes)), sizes)[frequent[columns]]
    column = place[columns[frequent[columns]]]
    n, width = len(grades), int(frequent.sum())
    share = np.array([(grades >= k).mean() for k in range(1, n_grades)]).clip(1 / (n + 1), n / (n + 1))
    # Parameters: weights, the first threshold, and the logs of the gaps between thresholds.
    first = np.log((1 - share) / share)
    parameters = np.r_[np.zeros(width), first[:1], np.log(np.maximum(np.diff(first), 0.1))]
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    at_least = np.arange(1, n_grades) == grades[:, None]
    below = np.arange(1, n_grades) == grades[:, None] + 1
    for step in range(1, STEPS + 1):
        thresholds = np.cumsum(np.r_[parameters[width], np.exp(parameters[width + 1:])])
        score = np.bincount(row, parameters[column], minlength=n)
        tail = tails(score, thresholds)
        ends = np.c_[np.ones(n), tail, np.zeros(n)]
        upper, lower = ends[np.arange(n), grades], ends[np.arange(n), grades + 1]
        by_score = upper + lower - 1
        slope = tail * (1 - tail) / np.maximum(upper - lower, 1e-9)[:, None]
        by_threshold = (slope * at_least).sum(axis=0) - (slope * below).sum(axis=0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.r_[np.bincount(column, by_score[row], minlength=width),
                         later[0], later[1:] * np.exp(parameters[width + 1:])] / n
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        pace = RATE / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        parameters = parameters - pace * mean / (1 - 0.9 ** step)
        pull = SPARSITY / np.sqrt(n) * pace[:width]
        parameters[:width] = np.sign(parameters[:width]) * np.maximum(np.abs(parameters[:width]) - pull, 0)
    weights = np.zeros(BUCKETS, np.float32)
    weights[frequent] = parameters[:width]
    return GradeModel(weights, np.cumsum(np.r_[parameters[width], np.exp(parameters[width + 1:])]))


def train(docs: DataFrame, ratings: DataFrame, n_grades: int, sample: int = SAMPLE) -> GradeModel | None:
    """Learn from ``ratings`` (doc_id, grade from 0 to ``n_grades`` - 1) of ``docs`` (doc_id, text).

    About ``sample`` ratings are used at most.  Ratings without a grade or document don't
    count; without any, there is no model.
    """
    graded = ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).dropna()
    share = sample / max(graded.count(), 1)
    chosen = graded.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.list_(pa.int32()))], ["grade", "features"])

    # The sample's ids are few by their bound, so they are sent to the texts.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade")
            .mapInArrow(hashed, "grade int, features array<int>").toArrow())
    if not len(rows):
        return None
    return fit([x.values.to_numpy() for x in rows["features"]], rows["grade"].to_numpy(), n_grades)


def grade_of(text: Column, model: GradeModel | None, keep_from: int, least_chance: float = 0.5) -> Column:
    """For a text: expected_grade, tail_probability and kept.

    tail_probability is the chance of grade ``keep_from`` or better; a document
    is kept if it is at least ``least_chance``.  Without a model, both numbers
    are null and every document is kept.
    """
    if model is None:
        return F.struct(F.lit(None).cast("double").alias("expected_grade"),
                        F.lit(None).cast("double").alias("tail_probability"), F.lit(True).alias("kept"))

    def score(column: pa.Array) -> pa.Array:
        release_memory()
        scores = np.array([model.weights[features(text.as_py())].sum(dtype=np.float64) for text in column])
        tail = tails(scores, model.thresholds)
        chance = tail[:, keep_from - 1]
        return pa.StructArray.from_arrays([pa.array(tail.sum(axis=1)), pa.array(chance), pa.array(chance >= least_chance)],
                                          ["expected_grade", "tail_probability", "kept"])

    score.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "expected_grade double, tail_probability double, kept boolean")(text)


def graded_labels(labels: DataFrame) -> DataFrame:
    """Grades from the labels table: 0 for toxic documents, 1 for others of low quality, 2 for good ones."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality")).alias("grade"))


def grades_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grade of every document, learnt from those with labels; good ones are kept."""
    docs = documents(spark, data_dir)
    model = train(docs, graded_labels(spark.read.parquet(f"{data_dir}/labels.parquet")), n_grades=3)
    return docs.select("doc_id", grade_of(F.col("text"), model, keep_from=2).alias("found")).select("doc_id", "found.*")
