"""Document quality by co-training on text and metadata.

Two classifiers see different sides of a document: one its text, the other its
metadata. In each round every classifier labels the documents it is surest of
for the other, so both learn from far more than the labelled documents.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.session import materialize

TEXT = ["words", "word_length", "long_words", "capitals", "digits", "symbols", "points",
        "distinct_words", "distinct_lines", "line_length"]
METADATA = ["known_size", "size", "size_squared", "source_rate", "lang_rate"]

_PLAIN = (string.ascii_letters + string.digits + " \t\r\n\v\f.,;:'\"?()-").encode()
_NOT_CAPITAL = bytes(set(range(256)) - set(string.ascii_uppercase.encode()))
_NOT_DIGIT = bytes(set(range(256)) - set(string.digits.encode()))
_LETTERS = bytes(range(128, 256))  # of other alphabets, in UTF-8


def text_features(text: bytes | None) -> list[float]:
    """Shares and averages that describe how a whole text is written."""
    text = text or b""
    words, lines, size = text.split(), text.split(b"\n"), max(1, len(text))
    count = max(1, len(words))
    return [np.log1p(len(words)), len(text) / count, sum(len(w) > 6 for w in words) / count,
            len(text.translate(None, _NOT_CAPITAL)) / size,
            len(text.translate(None, _NOT_DIGIT)) / size,
            len(text.translate(None, _PLAIN + _LETTERS)) / count,
            (text.count(b".") + text.count(b",")) / count,
            len(set(words)) / count ** 0.9, len(set(lines)) / len(lines),
            np.log1p(len(text) / len(lines))]


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``lang`` and the features that need no labels."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "source", "lang", "n_chars"]
        for batch in batches:
            rows = np.array([text_features(t.as_py()) for t in batch.column("text")])
            yield pa.record_batch(
                [*(batch.column(n) for n in names),
                 *(pa.array(c) for c in rows.reshape(-1, len(TEXT)).T)], names=names + TEXT)
    size = F.log1p(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0)).cast("double"))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang",
                        F.col("n_chars").cast("long").alias("n_chars"),
                        F.col("text").cast("binary").alias("text"))
            .mapInArrow(scan, "doc_id long, source string, lang string, n_chars long, "
                        + ", ".join(f"{c} double" for c in TEXT))
            .withColumns({"known_size": F.col("n_chars").isNotNull().cast("double"),
                          "size": size, "size_squared": size * size}).drop("n_chars"))


class Logistic:
    """Ridge-penalised logistic regression on a few dense features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1e-2):
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-9
        z = np.c_[(x - self.mean) / self.scale, np.ones(len(x))]
        w = np.zeros(z.shape[1])
        for _ in range(25):  # Newton steps
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            slope = z.T @ (p - y) + ridge * len(y) * np.r_[w[:-1], 0] * 0.1
            curve = (z * (p * (1 - p) + 1e-6)[:, None]).T @ z + ridge * len(y) * 0.1 * np.eye(len(w))
            step = np.linalg.solve(curve, slope)
            w = w - step
            if np.abs(step).max() < 1e-6:
                break
        self.weights = w[:-1] / self.scale
        self.offset = float(w[-1] - self.weights @ self.mean)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.offset

    def column(self, names: list[str]) -> Column:
        """The same logit as an expression over columns."""
        total = F.lit(self.offset)
        for name, weight in zip(names, self.weights.tolist(), strict=True):
            total = total + F.col(name) * weight
        return total


def score_quality(docs: DataFrame, labels: DataFrame, turns: int = 3, sure: float = 0.95,
                  per_turn: int = 2_000, max_rows: int = 20_000,
                  threshold: float = 0.5) -> DataFrame:
    """Score every row of ``docs`` for quality.

    ``docs`` has ``doc_id``, ``text``, ``source``, ``lang`` and ``n_chars``,
    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Of the labels, at most
    ``max_rows`` are used, the first by a hash of the document; a fifth of them
    is set aside to calibrate. In each of ``turns`` rounds each classifier
    passes on up to ``per_turn`` documents of each kind that it is ``sure`` of,
    the surest among all unlabelled ones.

    Returns ``doc_id``, ``text_score``, ``metadata_score`` (log-odds of each
    view), ``quality`` (the calibrated probability of both together) and
    ``kept`` (that it reaches ``threshold``).

    Null texts count as empty, and null metadata is a value of its own.
    Repeated rows are scored one by one. Labels of only one kind, or none, give
    all documents that kind's quality, 1 where there are none.
    """
    rows = materialize(describe(docs))
    known = (labels.where("doc_id is not null and quality is not null")
             .select("doc_id", F.col("quality").cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    # max_rows bounds the labelled rows here and the tables of rates below.
    known = materialize(rows.join(F.broadcast(known), "doc_id"))
    kinds = dict(known.groupBy("label").count().collect())
    if len(kinds) < 2:
        only = float(max(kinds, default=1))
        return rows.select("doc_id", *[F.lit(None).cast("double").alias(c) for c in (
            "text_score", "metadata_score")], F.lit(only).alias("quality"),
            F.lit(only >= threshold).alias("kept"))
    held_out = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(5)) == 0
    overall = kinds[1] / sum(kinds.values())
    tables = {c: known.where(~held_out).groupBy(c).agg(
        ((F.sum("label") + 20 * overall) / (F.count("*") + 20)).alias(c + "_rate"))
        .where(F.col(c).isNotNull()) for c in ("source", "lang")}

    def rated(df):
        for c, table in tables.items():
            df = df.join(F.broadcast(table), c, "left").fillna(overall, [c + "_rate"])
        return df

    everything = materialize(rated(rows).drop("source", "lang"))
    train = rated(known).withColumn("held_out", held_out).toPandas()
    test, train = train[train.held_out], train[~train.held_out]
    views = [TEXT, METADATA]
    taught = [(train[v].to_numpy(float), train["label"].to_numpy(float)) for v in views]
    open_rows = everything.join(F.broadcast(known.select("doc_id").distinct()), "doc_id", "left_anti")
    limit = float(np.log(sure / (1 - sure)))
    for _ in range(turns):
        models = [Logistic(*t) for t in taught]
        lessons = []
        for model, own, other in zip(models, views, reversed(views), strict=True):
            sure_rows = open_rows.select(*other, model.column(own).alias("score"))
            picked = [sure_rows.where(F.col("score") * sign >= limit)
                      .orderBy(F.desc(F.col("score") * sign), *other).limit(per_turn).toPandas()
                      for sign in (1, -1)]
            lessons.append((np.concatenate([p[other].to_numpy(float) for p in picked]),
                            np.repeat([1.0, 0.0], [len(p) for p in picked])))
        taught = [(np.concatenate([train[v].to_numpy(float), x]),
                   np.r_[train["label"].to_numpy(float), y])
                  for v, (x, y) in zip(views, reversed(lessons), strict=True)]
    models = [Logistic(*t) for t in taught]
    if test["label"].nunique() < 2:
        test = train
    both = np.c_[tuple(m.logit(test[v].to_numpy(float)) for m, v in zip(models, views, strict=True))]
    joint = Logistic(both, test["label"].to_numpy(float))
    return (everything.select("doc_id", *[
        m.column(v).alias(n) for m, v, n in zip(models, views, ("text_score", "metadata_score"),
                                                strict=True)])
        .withColumn("quality", 1 / (1 + F.exp(-joint.column(["text_score", "metadata_score"]))))
        .withColumn("kept", F.col("quality") >= threshold))
