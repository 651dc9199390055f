"""Toxicity grades and document quality on held-out rows."""

import os
import random

from pyspark.sql import functions as F

from millrace.llm.quality import score_quality
from millrace.llm.toxicity import fit_severity, grade_toxicity


def split(labels):
    held_out = F.pmod(F.xxhash64(F.lit(9), "doc_id"), F.lit(4)) == 0
    return labels.where(~held_out), labels.where(held_out)


def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")]


def test_toxic_documents_are_found(spark, data_dir):
    docs, labels = tables(spark, data_dir)
    learn, test = split(labels)
    model = fit_severity(docs, learn.withColumnRenamed("toxic", "grade"), levels=3)
    assert list(model.cuts) == sorted(model.cuts) and len(model.cuts) == 3
    got = (grade_toxicity(docs, model).withColumnRenamed("toxic", "flagged")
           .join(test, "doc_id").groupBy("flagged", "toxic").count().collect())
    n = {(r.flagged, r.toxic): r["count"] for r in got}
    assert n[True, 1] > 0.85 * (n[True, 1] + n[False, 1])
    assert n.get((True, 0), 0) < 0.02 * n[False, 0]


def test_severity_follows_ordered_grades(spark):
    draw = random.Random(2)  # made-up texts whose grade shows in one word each
    rows = [(i, " ".join(draw.choices(["sun", "rain", "wind", "hill"], k=8)
                         + [["calm"], ["rude"], ["rude", "vile"]][i % 3]), i % 3) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, grade int")
    model = fit_severity(docs.select("doc_id", "text"), docs.select("doc_id", "grade"))
    got = {r.doc_id: r.severity for r in grade_toxicity(docs, model).collect()}
    means = [sum(v for i, v in got.items() if i % 3 == g) / 200 for g in range(3)]
    assert means[0] < 0.3 and 0.7 < means[1] < 1.3 and means[2] > 1.7


def test_grades_of_odd_rows(odd_docs, no_docs, spark):
    labels = spark.createDataFrame([(1, 0), (2, 1), (2, 1), (3, None), (None, 1), (99, 1)],
                                   "doc_id long, grade int")
    assert grade_toxicity(odd_docs, fit_severity(odd_docs, labels)).count() == odd_docs.count()
    harmless = fit_severity(odd_docs, labels.where("grade = 0"))
    assert grade_toxicity(odd_docs, harmless).where("toxic or severity > 0").count() == 0
    assert grade_toxicity(no_docs, fit_severity(no_docs, labels)).count() == 0


def test_low_quality_is_told_apart(spark, data_dir):
    docs, labels = tables(spark, data_dir)
    learn, test = split(labels)
    rows = score_quality(docs, learn).withColumnRenamed("quality", "p").join(test, "doc_id").collect()
    good, bad = [r for r in rows if r.quality], [r for r in rows if not r.quality]
    assert sum(r.kept for r in good) > 0.97 * len(good)
    assert sum(not r.kept for r in bad) > 0.7 * len(bad)


def test_quality_of_odd_rows(odd_docs, no_docs, spark):
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, 0), (5, 1), (6, 0), (None, 1)],
                                   "doc_id long, quality int")
    got = score_quality(odd_docs, labels)
    assert got.count() == odd_docs.count() and got.where("quality is null").count() == 0
    assert score_quality(odd_docs, labels.limit(0)).where("kept").count() == odd_docs.count()
    assert score_quality(no_docs, labels).count() == 0
