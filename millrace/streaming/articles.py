"""Article extraction as fetched pages arrive.

A page of a paper with HTML issues is an article when it links nowhere, since
issue and section pages do. A page of a listing site is an article once a
listing names it, which may arrive in an earlier or a later batch than the page.
Pages of listing sites are therefore stored and extracted when both are there.

Fetches are stored too. Reading the articles gives those of the latest fetch of
each URL, as extracting all pages at once would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import articles as A
from ..plans.articles import (ARTICLE_COLUMNS, articles_from_fields, audit_rows,
                              extract_article_fields)
from ..sources.tables import SCHEMAS
from .sinks import write_batch


_STORED = T.StructType([*SCHEMAS["stored_pages"].fields, T.StructField("batch_id", T.LongType())])
# Named, since the first batches may hold no article to read the types from.
_ARTICLES = ("source string, content string, public_time timestamp_ntz, url string, title string, "
             f"author string, crawl_time {SCHEMAS['stored_pages']['fetched_at'].dataType.simpleString()}, "
             "html_size long, page_id long, batch_id long")


class ArticleStream:
    """Articles and audit rows of stored pages read as a stream of files."""

    def __init__(self, spark: SparkSession, rules: DataFrame, state_dir: str):
        self.spark = spark
        self.rules = rules
        self.articles_path = f"{state_dir}/articles"
        self.audit_path = f"{state_dir}/audit"
        self.fetches_path = f"{state_dir}/fetches"
        self.listed_path = f"{state_dir}/listing_site_pages"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Extract what ``batch`` completes; running a batch again replaces it."""
        batch = batch.persist()
        try:
            listing_sites = self.rules.filter("time_style = 'epoch'").select("site")
            write_batch(batch.select("page_id", "site", "url", "status", "fetched_at"),
                        batch_id, self.fetches_path)
            write_batch(batch.filter("status = 200").join(listing_sites, "site", "left_semi"),
                        batch_id, self.listed_path)
            stored = (self.spark.read.schema(_STORED).parquet(self.listed_path)
                      .filter(F.col("batch_id") <= batch_id))
            new = stored.filter(F.col("batch_id") == batch_id)
            named = A.explode_json_listing(stored).select("url")
            named_now = A.explode_json_listing(new).select("url")
            listed = (new.join(named, "url", "left_semi").unionByName(
                stored.filter(F.col("batch_id") < batch_id).join(named_now, "url", "left_semi"))
                .drop("batch_id").select(*batch.columns))
            linked = (batch.filter(F.col("status") == 200)
                      .join(listing_sites, "site", "left_anti")
                      .filter(~F.regexp_like("html", F.lit(A.ANCHOR_HREF)))
                      .select(*batch.columns))
            fields = extract_article_fields(linked.unionByName(listed), self.rules,
                                            listings=stored.drop("batch_id")).persist()
            try:
                write_batch(articles_from_fields(fields), batch_id, self.articles_path)
                write_batch(audit_rows(batch, fields), batch_id, self.audit_path)
            finally:
                fields.unpersist()
        finally:
            batch.unpersist()

    def run(self, source_dir: str, checkpoint: str, files_per_batch: int = 1):
        stream = (self.spark.readStream.schema(SCHEMAS["stored_pages"])
                  .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
        query = (stream.writeStream.option("checkpointLocation", checkpoint)
                 .foreachBatch(self.process).trigger(availableNow=True).start())
        query.awaitTermination()
        return query

    def articles(self) -> DataFrame:
        """The current article of every URL whose latest fetch gave one."""
        latest = A.latest_fetch_per_url(self.spark.read.parquet(self.fetches_path))
        # A later listing makes a page be extracted again; the last result counts.
        newest = F.max_by(F.struct(*ARTICLE_COLUMNS), "batch_id").alias("article")
        return (self.spark.read.schema(_ARTICLES).parquet(self.articles_path)
                .join(latest.select("page_id"), "page_id", "left_semi")
                .groupBy("page_id").agg(newest).select("article.*"))
