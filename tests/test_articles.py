import datetime as dt
import re

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from millrace.operators import articles as A
from millrace.plans import articles as jobs
from millrace.plans.sql import read_sql
from millrace.sources.tables import scan_table
from millrace.streaming.articles import ArticleStream

from . import article_reference as ref
from .oracle import assert_same_rows

SQL_CASES = ["fetch_status_labels", "latest_fetch_per_url", "seed_urls_by_date",
             "seed_urls_by_number", "missing_issue_pages", "extract_links",
             "dedupe_frontier", "extract_publish_time", "article_quality_gate",
             "score_sentiment", "extract_keywords", "seed_urls_by_day_and_page"]


@pytest.mark.parametrize("root", ["sf0.01", "sf0.1"])
def test_time_and_byline_match_reference(spark, data_dir, root):
    path = f"{data_dir}/{root}"
    pages = {r.page_id: r for r in scan_table(spark, path, "stored_pages").collect()}
    rules = {r.site: r for r in scan_table(spark, path, "site_rules").collect()}
    times = {r.page_id: r for r in jobs.extract_publish_time(spark, path).collect()}
    authors = {r.page_id: r for r in jobs.extract_byline(spark, path).collect()}
    expected_authors = {}
    for pid, p in pages.items():
        rule = rules.get(p.site)
        if p.status != 200 or rule is None or rule.time_style == "epoch":
            assert pid not in times
            continue
        value, m = ref.publish_time(p.html, rule.time_style)
        assert times[pid].public_time == value, pid
        assert times[pid].error_code == (8 if value is None else None)
        if value is not None:
            expected_authors[pid] = ref.byline(p.html, m, rule.byline_rule,
                                               rule.byline_start, rule.byline_end,
                                               rule.source)
    got = {pid: (r.author, r.error_code) for pid, r in authors.items()}
    assert got == expected_authors


def test_summaries_match_reference(spark, sf001):
    texts = {r.doc_id: r.text for r in scan_table(spark, sf001, "documents").collect()}
    w = ref.weights(texts)
    got = {r.doc_id: r.summary for r in jobs.summarise_articles(spark, sf001).collect()}
    assert set(got) == set(texts)
    bad = [d for d, t in texts.items() if got[d] != ref.summary(t, w[d])]
    assert not bad, bad[:5]


def test_listing_epoch_is_local_time(spark):
    # A made-up listing page for the test.
    pages = spark.createDataFrame([Row(
        page_id=1, site="metro", url="u", status=200,
        fetched_at=dt.datetime(2019, 5, 15),
        html='{"page": 1, "data": [{"url": "a", "published": 1557900000, "author": null},'
             ' {"published": 1}]}'), Row(
        page_id=2, site="metro", url="v", status=200,
        fetched_at=dt.datetime(2019, 5, 15), html="<html>not json")])
    rows = A.explode_json_listing(pages).collect()
    assert [(r.page_id, r.url, r.published, r.author) for r in rows] == \
        [(1, "a", dt.datetime(2019, 5, 15, 14, 0), None)]


def test_link_resolution_example(spark):
    pages = spark.createDataFrame([Row(
        page_id=1, site="s", url="http://h/a/node_1.htm", status=200,
        fetched_at=dt.datetime(2019, 1, 1),
        html='<a href="./node_2.htm">x</a><a class="c" href="http://o/p">y</a>'
             '<A href="./no.htm">z</A><a data-x="1" href=\'q\'>w</a>')])
    rules = spark.createDataFrame([Row(site="s", link_cut="node", link_drop="./",
                                       link_keep="node")])
    rows = A.extract_links(pages, rules).orderBy("pos").collect()
    assert [(r.pos, r.resolved, r.kept) for r in rows] == [
        (1, "http://h/a/node_2.htm", True), (2, "http://o/p", False)]


def test_quality_gate_boundary(spark):
    df = spark.createDataFrame([(1, "x" * 50), (2, "y" * 51), (3, None)],
                               "doc_id long, text string")
    assert [r.doc_id for r in A.quality_gate(df).collect()] == [2]


def test_every_article_passes_gate_and_has_fields(spark, sf001):
    arts = jobs.article_extraction(spark, sf001)
    assert arts.filter(F.char_length("content") <= 50).count() == 0
    assert arts.filter(F.col("public_time").isNull() | F.col("author").isNull()
                       | F.col("title").isNull()).count() == 0


def test_audit_counts_outcomes(spark, sf001):
    audit = jobs.crawl_audit_log(spark, sf001)
    fetch_errors = scan_table(spark, sf001, "stored_pages").filter("status != 200").count()
    assert audit.filter("status between 2 and 5").count() == fetch_errors
    assert audit.filter("message = 'SUCCESS'").count() == \
        jobs.article_extraction(spark, sf001).count()


def test_sentiment_model_beats_the_larger_class(spark, data_dir):
    scored = jobs.article_sentiment_model(spark, f"{data_dir}/sf0.1", seed=11)
    held_out = scored.filter("split = 'test' AND label IS NOT NULL").collect()
    share = sum(r.label for r in held_out) / len(held_out)
    right = sum(r.prediction == r.label for r in held_out) / len(held_out)
    assert len(held_out) > 50 and right >= max(share, 1 - share) + 0.15


def test_streamed_articles_wait_for_their_listing(spark, data_dir, tmp_dir):
    root = f"{data_dir}/sf0.1"
    pages = scan_table(spark, root, "stored_pages").filter("site = 'metro'")
    rules = scan_table(spark, root, "site_rules")
    stream = ArticleStream(spark, rules, tmp_dir)
    is_listing = F.startswith("html", F.lit("{"))
    stream.process(pages.filter(~is_listing), 0)
    assert stream.articles().count() == 0
    stream.process(pages.filter(is_listing), 1)
    stream.process(pages.filter(is_listing), 1)  # as after a failure
    whole = jobs.article_extraction(spark, root).join(
        rules.filter("site = 'metro'").select("source"), "source", "left_semi")
    got = stream.articles()
    assert got.count() > 0
    assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0


def test_monthly_sentiment_matches_reference_sql(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    assert assert_same_rows(jobs.paper_sentiment_by_month(spark, root), root,
                            read_sql("paper_sentiment_by_month")) > 7


def test_rewritten_links(spark):
    # A made-up section page with an image map.
    html = ('<map><area shape="rect" href="../../layout/07/content_1.htm">'
            '<area href="http://other.example/content_9.htm"></map>'
            '<a href="content_1.htm">again</a><a class="x" href="./content_2.htm?p=1">two</a>'
            '<a href="node_3.htm">next</a>')
    pages = spark.createDataFrame([Row(page_id=1, site="s", status=200, html=html,
                                       url="http://p.example/layout/07/node_2.htm")])
    rules = spark.createDataFrame([Row(site="s", link_cut="node", link_keep="content")])
    got = A.resolve_rewritten_links(pages, rules, {"s": ("layout", "c")}).orderBy("pos").collect()
    assert [(r.article_url, r.pos) for r in got] == [
        ("http://p.example/c/07/content_1.htm", 1), ("http://p.example/c/07/content_2.htm", 4)]


def test_page_numbers_longer_than_the_padding_stay_whole(spark):
    seeds = spark.createDataFrame([Row(site="s", day=dt.date(2019, 5, 7),
                                       url="http://h.example/07/node_1.htm")])
    rules = spark.createDataFrame([Row(site="s", link_cut="node")])
    urls = lambda *a: [r.url[-11:] for r in
                       A.seed_urls_by_day_and_page(seeds, rules, *a).orderBy("n").collect()]
    assert urls(99, 100, 2) == ["node_99.htm", "ode_100.htm"]
    assert urls(2, 2, 2) == ["node_02.htm"] and urls(3, 2) == []


@pytest.mark.parametrize("unit", ["day", "hour"])
def test_published_in_previous(spark, data_dir, unit):
    root = f"{data_dir}/sf0.1"
    times = {r.page_id: r.public_time for r in jobs.extract_publish_time(spark, root).collect()
             if r.public_time}
    step = dt.timedelta(**{f"{unit}s": 1})
    start = max(times.values()).replace(minute=0, second=0)
    start = start.replace(hour=0) if unit == "day" else start
    got = jobs.published_in_previous(spark, root, str(start + step * 1.5), unit).collect()
    assert {r.page_id for r in got} == {p for p, t in times.items() if start <= t < start + step}
    assert got


def test_numbers_longer_than_their_padding_stay_whole(spark):
    rules = spark.createDataFrame([Row(site="s", seed_kind="number", url_template="http://a/{n}",
                                       num_lo=9, num_hi=11, num_pad=pad) for pad in (1, 3)]
                                  + [Row(site="t", seed_kind="number", url_template="http://b/{n}",
                                         num_lo=7, num_hi=7, num_pad=None)])
    assert sorted(r.url for r in A.seed_urls_by_number(rules).collect()) == [
        "http://a/009", "http://a/010", "http://a/011", "http://a/10", "http://a/11", "http://a/9",
        "http://b/7"]
