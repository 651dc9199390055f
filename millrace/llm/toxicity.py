"""Toxicity grades by ordinal regression on words."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import materialize

_WORD = re.compile(r"[^\W_]+")
_STEMS = range(3, 7)


def features_of(text: str | None) -> set[str]:
    """The distinct lower-cased words of a text and their beginnings (``abc*``),
    which also catch inflected and disguised forms."""
    words = set(_WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in _STEMS))


@dataclass
class SeverityModel:
    """P(grade > k) = sigmoid(score - cuts[k]), with one score for all cuts."""

    weights: dict[str, float]
    cuts: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """Probability of exceeding each threshold, from the whole text."""
        score = sum(map(self.weights.get, features_of(text) & self.weights.keys()))
        return 1 / (1 + np.exp(self.cuts - score))


def fit_severity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000,
                 levels: int = 1,
                 ridge: float = 5e-5, steps: int = 1000) -> SeverityModel:
    """Fit the cumulative-link model to graded documents.

    ``labels`` has ``doc_id`` and ``grade`` (0 is harmless, higher is worse).
    At most ``max_rows`` labels, the first by a hash of the document, are used.
    Features are words and stems spread so unevenly over harmless and other documents
    that chance would produce less than one of them (a Chernoff bound over the
    whole vocabulary). All of them are kept; the labelled texts bound their number.

    Where labels only tell harmless from toxic, ``levels`` over 1 splits the
    toxic ones into that many equal grades by how many of the features they
    hold.
    """
    chosen = (labels.where("doc_id is not null and grade is not null")
              .select("doc_id", F.col("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rows))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted(features_of(t.as_py())) for t in batch.column("text")]
            yield pa.record_batch([batch.column("grade"), pa.array(words, pa.list_(pa.string()))],
                                  names=["grade", "words"])

    # max_rows bounds the labels, so the documents need no shuffle to meet them.
    rows = materialize(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("grade", "text").mapInArrow(split, "grade int, words array<string>"))
    sizes = dict(rows.groupBy("grade").count().collect())
    if len(sizes) < 2:  # one grade only: every text gets it
        return SeverityModel({}, np.full(max([1, *sizes]), np.inf if sizes.get(0, 1) else -np.inf))
    share = sum(n for g, n in sizes.items() if g > 0) / sum(sizes.values())
    share = min(max(share, 1e-6), 1 - 1e-6)
    counts = materialize(
        rows.select("grade", F.explode("words").alias("word")).groupBy("word")
        .agg(F.count("*").alias("n"), F.sum((F.col("grade") > 0).cast("int")).alias("bad")))
    part = lambda k, p: F.when(k > 0, k * F.log(k / (F.col("n") * p))).otherwise(0.0)
    surprise = part(F.col("bad"), share) + part(F.col("n") - F.col("bad"), 1 - share)
    vocabulary = [r[0] for r in (
        counts.withColumn("surprise", surprise)
        .where(F.col("surprise") > math.log(max(2, counts.count())))
        .orderBy(F.desc("surprise"), "word").collect())]
    place = {w: i for i, w in enumerate(vocabulary)}

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[place[w] for w in ws if w in place]
                     for ws in batch.column("words").to_pylist()]
            yield pa.record_batch([batch.column("grade"), pa.array(found, pa.list_(pa.int32()))],
                                  names=["grade", "at"])

    table = rows.mapInArrow(locate, "grade int, at array<int>").toPandas()
    grades = table["grade"].to_numpy().copy()
    if levels > 1:
        toxic = grades > 0
        found = table["at"].map(len)[toxic].to_numpy()
        limits = np.quantile(found, np.arange(1, levels) / levels)
        grades[toxic] = 1 + np.searchsorted(limits, found, "left")
    weights, cuts = _fit(grades, list(table["at"]), len(vocabulary),
                         ridge, steps)
    return SeverityModel(dict(zip(vocabulary, weights.tolist(), strict=True)), cuts)


def _fit(grades: np.ndarray, features: list, size: int, ridge: float,
         steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ordered cuts that maximise the ordinal likelihood.

    Accelerated gradient steps; grade k has probability F(cut k+1 - score) -
    F(cut k - score) with the logistic F. Grades nobody has get no cut of
    their own.
    """
    levels, grade = np.unique(grades, return_inverse=True)
    count, top = grade.size, levels.size - 1
    lengths = np.array([len(f) for f in features])
    row = np.repeat(np.arange(count), lengths)
    words = np.concatenate([np.asarray(f, dtype=np.int64) for f in features])
    logistic = lambda z: 1 / (1 + np.exp(-np.clip(z, -35, 35)))
    at_most = np.array([np.mean(grade <= k) for k in range(top)])
    weights, cuts = np.zeros(size), np.log(at_most / (1 - at_most))
    ahead_w, ahead_c, pace = weights, cuts, 1.0
    rate = 4 / (1 + lengths.mean())
    for _ in range(steps):
        score = np.bincount(row, ahead_w[words], count)
        edge = np.r_[-np.inf, ahead_c, np.inf]
        low, high = logistic(edge[grade] - score), logistic(edge[grade + 1] - score)
        inside = np.maximum(high - low, 1e-9)
        grad_w = np.bincount(words, (1 - low - high)[row], size) / count + ridge * ahead_w
        grad_c = np.array([
            np.sum((low * (1 - low) / inside)[grade == k + 1])
            - np.sum((high * (1 - high) / inside)[grade == k]) for k in range(top)]) / count
        new_w, new_c = ahead_w - rate * grad_w, np.maximum.accumulate(ahead_c - rate * grad_c)
        next_pace = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        push = (pace - 1) / next_pace
        ahead_w = new_w + push * (new_w - weights)
        ahead_c = np.maximum.accumulate(new_c + push * (new_c - cuts))
        weights, cuts, pace = new_w, new_c, next_pace
    return weights, np.repeat(cuts, np.diff(levels))


def grade_toxicity(docs: DataFrame, model: SeverityModel, threshold: float = 0.5) -> DataFrame:
    """Expected severity of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``severity`` (the expected grade), ``toxic_share`` (the
    probability of any grade above 0) and ``toxic`` (that it reaches
    ``threshold``). Null and empty texts are graded like a text without any
    known word. Repeated rows are graded one by one, rows without a ``doc_id``
    too; other columns are ignored, and no rows give no rows.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = np.array([model.above(t.as_py()) for t in batch.column("text")])
            above = above.reshape(-1, model.cuts.size)
            yield pa.record_batch([batch.column("doc_id"), pa.array(above.sum(axis=1)),
                                   pa.array(above[:, 0]), pa.array(above[:, 0] >= threshold)],
                                  names=["doc_id", "severity", "toxic_share", "toxic"])
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(score, "doc_id long, severity double, toxic_share double, toxic boolean"))
