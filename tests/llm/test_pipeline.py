"""The pipeline from documents to shards."""

import os
from collections import Counter

import corpus_pipeline


def test_stages_remove_what_they_should(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        left = {r.doc_id for r in kept.select("doc_id").collect()}
        assert left <= ids
        assert left == ids if name == "mixing" else 0.7 * len(ids) < len(left) < len(ids)


def test_pipeline_gives_equal_shards(spark, data_dir):
    got = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.01")).select("shard").collect()
    sizes = Counter(r.shard for r in got)
    assert len(sizes) == 40 and max(sizes.values()) - min(sizes.values()) <= 1


def test_stages_take_odd_rows(spark, data_dir, odd_docs, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_docs, os.path.join(data_dir, "sf0.001")).count() > 0
        assert stage(spark, no_docs, os.path.join(data_dir, "sf0.001")).count() == 0


def test_stages_judge_rows_not_numbers(spark, data_dir):
    """Made-up rows with missing and repeated numbers."""
    folder = os.path.join(data_dir, "sf0.01")
    tables = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels", "benchmark")}
    graded = (tables["documents"].join(tables["labels"].where("toxic = 1"), "doc_id")
              .orderBy("doc_id").select("text").limit(40).collect())
    toxic = [r.text for r in graded]
    leaked = [f"So it said: {r.text} The end." for r in tables["benchmark"].collect()]
    fine = "The ferry leaves the small harbour at seven and reaches the island before noon."
    other = "Bread needs flour, water, salt and yeast, and some hours of patience to rise well."

    def left(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
        return Counter(tuple(r) for r in dict(corpus_pipeline.STAGES)[stage](spark, docs, folder).collect())

    clean = [(1, fine, "a"), (None, other, "a"), (1, other, "b"), (1, None, "b")]
    got = left("toxicity", clean + [(i, t, "a") for t in toxic for i in (1, None)])
    assert got.keys() >= set(clean)
    missed = [{t for n, t, _ in got if n == number and t in toxic} for number in (1, None)]
    assert missed[0] == missed[1]
    assert len(missed[0]) < 0.4 * len(toxic)  # few labels teach only the most common words
    assert left("decontamination", clean + [(i, t, "a") for t in leaked for i in (1, None)]) == Counter(clean)

    copies = [(1, fine, "a"), (2, fine, "a"), (None, fine, "b"), (2, other, "a"), (2, other, "a"),
              (None, None, "a"), (None, None, "a"), (3, "", "a")]
    got = left("near_duplicates", copies)
    assert got.keys() <= set(copies)
    assert Counter(text or "" for _, text, _ in got.elements()) == Counter([fine, other, ""])
