"""Articles and new issues of papers whose pages are kept as received bytes.

Pages come in several character sets. What to read in them is given by site as
element paths, so a new paper needs a row of rules and no code.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.element_paths import decode_page, find_elements
from .articles import TITLE_ERROR

ISSUE_LINKS = [[("td", None, None), ("a", None, None)], [("area", None, None)]]


def _steps(path: list[dict]) -> list[tuple]:
    return [(s["tag"], s["attr"], s["value"]) for s in path]


def archived_articles(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Title and text of each successfully fetched page with text of its site's
    paths; ``error`` is the title error where there is text but no title."""
    names = ["page_id", "site", "url", "source", "title", "content"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            titles, contents = [], []
            for row in batch.select(["body", "content_type", "title_path", "body_path",
                                     "body_mode"]).to_pylist():
                title, text = find_elements(decode_page(row["body"] or b"", row["content_type"]),
                                            [_steps(row["title_path"]), _steps(row["body_path"])])
                titles.append((title.pieces[0][0].strip() if title.pieces else "") or None)
                contents.append(text.text(row["body_mode"] == "deep"))
            yield pa.record_batch([*(batch.column(c) for c in names[:4]), pa.array(titles, pa.string()),
                                   pa.array(contents, pa.string())], names=names)

    rules = rules.select("site", "source", "title_path", "body_path", "body_mode")
    return (pages.filter("status = 200").join(rules, "site")
            .select("page_id", "site", "url", "source", "body", "content_type", "title_path",
                    "body_path", "body_mode")
            .mapInArrow(read, ", ".join(["page_id long", *(f"{c} string" for c in names[1:])]))
            .filter(F.col("content") != "")
            .withColumn("error", F.when(F.col("title").isNull(), F.lit(TITLE_ERROR))))


def page_links(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and links of pages: ``newest``, the last one in a table
    cell, and ``areas``, all those of image maps in page order."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            newest, areas = [], []
            for body, kind in zip(batch.column("body"), batch.column("content_type"), strict=True):
                cells, maps = find_elements(decode_page(body.as_py() or b"", kind.as_py()), ISSUE_LINKS)
                newest.append(cells.elements[-1].get("href") if cells.elements else None)
                areas.append([a["href"] for a in maps.elements if "href" in a])
            yield pa.record_batch(
                [batch.column("page_id"), batch.column("url"), pa.array(newest, pa.string()),
                 pa.array(areas, pa.list_(pa.string()))], names=["page_id", "url", "newest", "areas"])
    return pages.select("page_id", "url", "body", "content_type").mapInArrow(
        read, "page_id long, url string, newest string, areas array<string>")


def newest_issue_articles(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Articles of the newest issue that each stored index page names.

    The index lists issues with the newest last. An issue's articles are linked
    from image maps; rules say how a link becomes a URL: appended to
    ``link_root``, or its file name to the folder of the issue, in which
    ``folder_from`` is replaced. ``fetched`` tells articles stored already. An
    issue that is not stored, or has no links, gives one row without an article.
    """
    stored = pages.filter("status = 200")
    folder = lambda url: F.regexp_extract(url, r"(?s)^(.*/)", 1)
    index = stored.join(rules.select("site", F.col("index_url").alias("url")), ["site", "url"], "left_semi")
    issues = (page_links(index).join(stored.select("page_id", "site"), "page_id")
              .filter(F.col("newest").isNotNull())
              .select("page_id", "site", F.concat(folder("url"), "newest").alias("issue_url")))
    latest = (stored.join(issues.select(F.col("issue_url").alias("url")), "url", "left_semi")
              .groupBy("url").agg(F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id")))
    links = page_links(stored.join(latest.select("page_id"), "page_id", "left_semi")).select(
        F.col("url").alias("issue_url"), F.explode("areas").alias("link")).distinct()
    link = F.replace("link", F.lit("../../"), F.lit(""))
    moved = F.when(F.col("folder_from").isNull(), folder("issue_url")).otherwise(
        F.replace(folder("issue_url"), F.col("folder_from"), F.coalesce("folder_to", F.lit(""))))
    article = F.coalesce(F.concat("link_root", "link"),
                         F.concat(moved, F.regexp_extract("link", r"(?s)([^/]*)$", 1)))
    found = (issues.join(links.withColumn("link", link), "issue_url").join(rules, "site")
             .filter(F.col("link_keep").isNull() | F.startswith("link", "link_keep"))
             .select("page_id", article.alias("article_url")).distinct()
             .join(stored.select(F.col("url").alias("article_url"), F.lit(True).alias("fetched")).distinct(),
                   "article_url", "left")
             .withColumn("fetched", F.coalesce("fetched", F.lit(False))))
    return issues.join(found, "page_id", "left").select(
        "page_id", "site", "issue_url", "article_url", "fetched")
