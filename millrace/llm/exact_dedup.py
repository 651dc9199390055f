"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.large_groups import join_groups
from millrace.session import materialize


class DigestIndex:
    """A table of the digests seen so far, bucketed and sorted by digest.

    New batches meet it in a sort-merge join that need not shuffle the index. It
    lives in the catalog under ``name`` with its files in ``path``,
    and outlasts the session that created it where the catalog does.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = 64):
        self.spark, self.name, self.path, self.buckets = spark, name, path, buckets
        if not spark.catalog.tableExists(name):
            self._append(spark.createDataFrame([], "digest binary, keep_id long"))

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _append(self, rows: DataFrame) -> None:
        (rows.repartition(self.buckets, "digest")
         .write.mode("append").option("path", self.path)
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.name))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Decide for every row of ``docs`` (``doc_id``, ``text``) if it stays.

        Texts are equal when identical after lower-casing A-Z; null counts as
        empty. A text that the index holds already was kept earlier, so all its
        new copies go. Of texts new to the index, the row with the largest
        ``doc_id`` stays and its digest is appended. Running a batch again
        gives the same decisions.

        Returns ``doc_id``, ``keep_id`` (the row that stays), ``group_size``
        (rows of the batch with this text), ``kept`` and ``text_sha256``. Rows
        repeating a ``doc_id`` and its text share the decision. A text of which
        no row has a ``doc_id`` keeps those rows. No rows give no rows.
        """
        lowered = F.translate(F.coalesce(F.col("text"), F.lit("")),
                              string.ascii_uppercase, string.ascii_lowercase)
        rows = materialize(docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.unhex(F.sha2(lowered, 256)).alias("digest")))
        groups = rows.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        self._append(groups.join(self.read(), "digest", "left_anti")
                     .select("digest", "keep_id"))
        decided = materialize(groups.drop("keep_id").join(self.read(), "digest"))
        return (join_groups(rows, decided, "digest", "group_size")
                .select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256")))
