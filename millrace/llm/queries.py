"""The corpus jobs over a folder of tables, with their usual settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.centroids import cluster_vectors
from millrace.llm.codebooks import compress_vectors
from millrace.llm.decontaminate import find_passages
from millrace.llm.exact_dedup import DigestIndex
from millrace.llm.main_text import extract_main_text
from millrace.llm.mixing import mix_sources
from millrace.llm.quality import score_quality
from millrace.llm.sharding import interleave_into_shards
from millrace.llm.simhash import near_duplicates
from millrace.llm.similar_sets import similar_documents as group_similar
from millrace.llm.toxicity import fit_severity, grade_toxicity
from millrace.llm.url_filter import Rule, judge_urls
from millrace.llm.warc import read_archives, write_archives
from millrace.session import scratch_path
from millrace.sources.tables import scan_table

URL_RULES = [Rule("allow", "org/"), Rule("block", "example.org/es/"),
             Rule("block", "example.org/en/1"), Rule("allow", "com/fr/"),
             Rule("block", "com/de/")]
SHARDS = 40
MAX_PASSES = 2.0
SEVERITIES = 3


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every fetched page by its URL."""
    return judge_urls(scan_table(spark, root, "pages", ["page_id", "url"]), URL_RULES)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every place where a document repeats a benchmark item."""
    return find_passages(scan_table(spark, root, "documents", ["doc_id", "text"]),
                         scan_table(spark, root, "benchmark"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts, with a new index."""
    path = scratch_path(spark, "digest_index")
    index = DigestIndex(spark, path.rpartition("/")[2].replace("-", "_"), path)
    return index.deduplicate(scan_table(spark, root, "documents", ["doc_id", "text"]))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The order and repetition in which training reads the documents."""
    return mix_sources(scan_table(spark, root, "documents", ["doc_id", "source", "text"]),
                       max_passes=MAX_PASSES).drop("text")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Store all fetched pages in WARC archives and report what these hold."""
    path = scratch_path(spark, "warc")
    archive = write_archives(scan_table(spark, root, "pages", ["page_id", "url", "html"]), path)
    return read_archives(spark, path, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def toxicity_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every document, learned from the toxicity labels."""
    return _graded(spark, scan_table(spark, root, "documents", ["doc_id", "text"]), root)


def _graded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    labels = scan_table(spark, root, "labels").withColumnRenamed("toxic", "grade")
    labelled = scan_table(spark, root, "documents", ["doc_id", "text"])
    return grade_toxicity(docs, fit_severity(labelled, labels, levels=SEVERITIES))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the quality labels."""
    return score_quality(scan_table(spark, root, "documents"), scan_table(spark, root, "labels"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates(scan_table(spark, root, "documents", ["doc_id", "text"]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every fetched page."""
    return extract_main_text(scan_table(spark, root, "pages", ["page_id", "url", "html"]))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and place of every document, shards equal in rows and mixture."""
    docs = scan_table(spark, root, "documents", ["doc_id", "source", "text"])
    return interleave_into_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of documents sharing most of their shingles, for each document."""
    return group_similar(scan_table(spark, root, "documents", ["doc_id", "text"]))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """A short code for every embedding, with its error."""
    return compress_vectors(scan_table(spark, root, "embeddings"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The centroid that every embedding belongs to."""
    return cluster_vectors(scan_table(spark, root, "embeddings"))


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__row``, which tells rows apart by number and text.

    Document numbers alone may be missing or repeat with another text.
    """
    return docs.withColumn("__row", F.xxhash64("doc_id", "text"))


def _texts(docs: DataFrame) -> DataFrame:
    """What the operators read, with the row key as the number."""
    return _keyed(docs).select(F.col("__row").alias("doc_id"), "text")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written out, so that the planner knows their size in joins."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    return _keyed(docs).join(rows.select("__row"), "__row", "left_anti").select(*docs.columns)


def harmless_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without those graded toxic."""
    toxic = _graded(spark, _texts(docs), root).where("toxic")
    return _without(docs, _stored(toxic.select(F.col("doc_id").alias("__row")).distinct(), "toxic"))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group, the first by a hash.

    Where that row is itself repeated, one of its repeats stays.
    """
    rows = near_duplicates(_texts(docs)).groupBy(F.col("doc_id").alias("__row")).agg(
        F.count("*").alias("times"), F.min("component_id").alias("first"))
    surplus = _stored(rows.where("__row <> first or times > 1"), "near_duplicates")
    single = _without(docs, surplus)
    repeated = surplus.where("__row = first")
    if repeated.isEmpty():
        return single
    return single.union(_keyed(docs).join(repeated.select("__row"), "__row", "left_semi")
                        .select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without those that repeat a benchmark item."""
    leaked = find_passages(_texts(docs), scan_table(spark, root, "benchmark"))
    return _without(docs, _stored(leaked.select(F.col("doc_id").alias("__row")).distinct(), "leaked"))


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with small sources repeated up to the limit; all rows stay."""
    return mix_sources(docs, max_passes=MAX_PASSES).select(*docs.columns)


def sharded_corpus(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with their ``shard`` and ``slot``."""
    return interleave_into_shards(docs, SHARDS)
