"""Page text, the walk through a site and the search export on made-up pages."""

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from millrace.functions.html_text import extract
from millrace.operators import articles as A
from millrace.plans import articles as jobs
from millrace.sources.sinks import write_bulk_documents

RULES = ("site string, source string, url_template string, link_cut string, link_drop string, "
         "link_keep string, time_style string")


def test_titles_and_bodies_by_rule():
    page = ("<h1>A\n<i>b</i></h1><h2>c</h2><h2>d</h2><div class='x'>no</div><div class='t'>own"
            "<p>one<span>in</span><p>two</div><script>'<div class=\"t\">'</script><div class='t'>later")
    take = lambda mode, rule, tags: extract(page, "div", "class", "t", mode, rule, tags)
    assert take("direct", "first", ["h2", "h1"]) == ("Ab", "ownonetwo", False, False)
    assert take("deep", "joined", ["h1", "h2"]) == ("Abcd", "ownoneintwo", False, False)
    assert take("deep", "concat", ["h2", "h1"])[0] == "cAb"
    assert take("deep", "concat", ["h2", "h3"])[0::2] == (None, True)
    assert extract(None, "div", None, None, "deep", "first", ["h1"]) == (None, None, True, True)


@pytest.fixture(scope="module")
def site(spark):
    """Pages, rules and seeds of a made-up paper and a listing site."""
    link = lambda *urls: "".join(f'<a href="{u}">x</a>' for u in urls)
    pages = [("s", "http://s/1/node_1.htm", 200, link("node_2.htm", "node_2.htm", "http://ads/x")),
             ("s", "http://s/1/node_2.htm", 200, link("c_1.htm", "c_2.htm", "c_3.htm")),
             ("s", "http://s/1/c_1.htm", 500, ""), ("s", "http://s/1/c_1.htm", 200, "<p>text"),
             ("s", "http://s/1/c_2.htm", 404, ""), ("s", "http://s/1/alone.htm", 200, "nobody links here"),
             ("metro", "http://m/list/1", 200, '{"data": [{"url": "http://m/a"}, {"url": "http://m/gone"}]}'),
             ("metro", "http://m/a", 200, "<p>text")]
    start = dt.datetime(2020, 1, 1)
    pages = spark.createDataFrame([Row(page_id=i, site=s, url=u, status=c, html=h,
                                       fetched_at=start + dt.timedelta(hours=i))
                                   for i, (s, u, c, h) in enumerate(pages, 1)])
    rules = spark.createDataFrame([("s", "S", "", "node", None, None, "iso"),
                                   ("metro", "M", "", None, None, None, "epoch")], RULES)
    seeds = spark.createDataFrame([("s", "http://s/1/node_1.htm"), ("s", "http://s/2/node_1.htm"),
                                   ("metro", "http://m/list/1")], "site string, url string")
    return pages, rules, seeds


def test_a_walk_reaches_linked_pages_once(site):
    got = sorted((r.kind, r.url, r.page_id, r.status, r.from_page_id)
                 for r in jobs.walk_sites(*site).collect() if r.page_id)
    assert got == [("article", "http://m/a", 8, 200, 7), ("article", "http://s/1/c_1.htm", 4, 200, 2),
                   ("article", "http://s/1/c_2.htm", 5, 404, 2), ("issue", "http://s/1/node_1.htm", 1, 200, None),
                   ("listing", "http://m/list/1", 7, 200, None), ("section", "http://s/1/node_2.htm", 2, 200, 1)]


def test_coverage_counts_pages_of_stored_issues(site):
    pages, rules, seeds = site
    again = pages.union(pages.filter("page_id < 3").withColumn("page_id", F.col("page_id") + 50))
    for rows in (pages, again):  # fetching a page again changes nothing
        got = sorted(tuple(r) for r in A.issue_coverage(seeds, rows, rules).collect())
        assert got == [("metro", "http://m/list/1", 2, 1, 0, 1), ("s", "http://s/1/node_1.htm", 4, 2, 1, 1)]


def test_exported_files_hold_an_action_and_a_document_each(spark, tmp_dir):
    day = dt.datetime(2020, 5, 1, 8)
    articles = spark.createDataFrame([Row(source="报", content="好事。坏事！好事。", public_time=day, url=f"http://h.x/{i}",
                                          title=f"T\n{i}", author="a", crawl_time=day, html_size=9)
                                      for i in range(5)])
    words = spark.createDataFrame([("好事", 1, 2.0), ("坏事", -1, 1.0)], "word string, polarity int, weight double")
    docs = jobs.search_documents(articles, words)
    write_bulk_documents(docs, tmp_dir + "/out", "news", "data_id", max_records_per_file=2)
    found = {}
    for path in glob.glob(tmp_dir + "/out/part-*"):
        with open(path, encoding="utf-8") as lines:
            lines = [json.loads(line) for line in lines]
        assert len(lines) in (2, 4)
        for action, doc in zip(lines[::2], lines[1::2], strict=True):
            assert action == {"index": {"_index": "news", "_id": doc["data_id"]}}
            found[doc["url"]] = doc
    assert len(found) == 5 and all(len(d) == 18 for d in found.values())
    assert {(d["positive"], d["negative"], d["polarity"], d["domain"], d["public_time"])
            for d in found.values()} == {(4.0, 1.0, 0.6, "h.x", "2020-05-01 08:00:00")}
