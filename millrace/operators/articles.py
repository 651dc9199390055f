"""Newspaper article extraction from stored pages, driven by per-site rules.

The crawl itself is not repeated: pages were fetched and stored already. The
same work the crawlers did per page is expressed over the page table:

* seeds (issue URLs by date or listing URLs by number) are generated with
  ``explode(sequence(...))`` from the rule table;
* links are pulled out of pages with a native regular expression, resolved
  against the page URL by the site's cut/drop/keep rules and followed by
  equi-joins on URL (issue -> section -> article, or listing -> article);
* the publish time and byline come from native regular expressions over the
  raw page; title and body text use a small HTML text helper in an Arrow
  batched UDF;
* failures carry the legacy field codes (6 title, 7 content, 8 time,
  9 author) and feed the audit log; short bodies are dropped without one.

The rule table is tiny (one row per site) and is broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import as_col
from ..functions.html_text import extract

# HTTP status and processing-stage codes to audit status numbers and labels.
FETCH_STATUS = {200: (1, "200_SUCCESS"), 403: (2, "403_Forbidden"),
                404: (3, "404_NotFound"), 301: (4, "301_Redirect")}
STAGE_STATUS = {6: (6, "Title_AnalysisError"), 7: (7, "Content_AnalysisError"),
                8: (8, "Time_AnalysisError"), 9: (9, "Author_AnalysisError"),
                10: (10, "Other_AnalysisError"), 11: (11, "Save_Error")}
OTHER_STATUS = (5, "Other_RequestError")
SUCCESS_LABEL = "SUCCESS"

TITLE_ERROR, CONTENT_ERROR, TIME_ERROR, AUTHOR_ERROR = 6, 7, 8, 9
MIN_CONTENT_CHARS = 50
LOCAL_ZONE = "Asia/Shanghai"

# Publish-time patterns per style: year, month, day[, hour, minute[, second]].
D = "([0-9]{4})"
N = "([0-9]{1,2})"
TIME_PATTERNS = {
    "iso": f"{D}-{N}-{N}",
    "cjk": f"{D}年{N}月{N}",
    "cjk_day": f"{D}年{N}月{N}日",
    "slash": f"{D}/{N}/{N} {N}:{N}:{N}",
    "minute": f"{D}-{N}-{N} {N}:{N}",
}
WS = r"(?U)\s"
NON_WS = r"(?U)\S"


def status_label(code) -> tuple[Column, Column]:
    """Audit status number and label of an HTTP or stage code."""
    code = as_col(code)
    table = {**FETCH_STATUS, **STAGE_STATUS}
    nums = F.create_map(*[x for k, (n, _) in table.items()
                          for x in (F.lit(k), F.lit(n))])
    labels = F.create_map(*[x for k, (_, lab) in table.items()
                            for x in (F.lit(k), F.lit(lab))])
    return (F.coalesce(F.try_element_at(nums, code), F.lit(OTHER_STATUS[0])),
            F.coalesce(F.try_element_at(labels, code), F.lit(OTHER_STATUS[1])))


def fetch_status_labels(pages: DataFrame) -> DataFrame:
    """Status number, label, whether it goes on to extraction, and size."""
    http = F.col("status")
    fetch_num = F.create_map(*[x for k, (n, _) in FETCH_STATUS.items()
                               for x in (F.lit(k), F.lit(n))])
    fetch_lab = F.create_map(*[x for k, (_, lab) in FETCH_STATUS.items()
                               for x in (F.lit(k), F.lit(lab))])
    return pages.select(
        "page_id", "url",
        F.coalesce(F.try_element_at(fetch_num, http),
                   F.lit(OTHER_STATUS[0])).alias("status_no"),
        F.coalesce(F.try_element_at(fetch_lab, http),
                   F.lit(OTHER_STATUS[1])).alias("label"),
        (http == 200).alias("to_extract"),
        F.octet_length("html").cast("long").alias("html_bytes"))


def latest_fetch_per_url(pages: DataFrame) -> DataFrame:
    """The latest fetch of each URL (ties: greatest page id) and fetch count."""
    best = F.max(F.struct("fetched_at", "page_id", "site", "status"))
    return (pages.groupBy("url")
            .agg(best.alias("_b"), F.count(F.lit(1)).alias("fetches"))
            .select("url", "_b.page_id", "_b.site", "_b.status", "_b.fetched_at",
                    "fetches"))


# ------------------------------------------------------------------ seeds ---

def seed_urls_by_date(rules: DataFrame, until) -> DataFrame:
    """One issue URL per date-seeded site and day, first day to ``until``."""
    day = F.col("day")
    url = F.col("url_template")
    for token, fmt in (("{yyyy}", "yyyy"), ("{MM}", "MM"), ("{dd}", "dd")):
        url = F.replace(url, F.lit(token), F.date_format(day, fmt))
    return (rules.filter((F.col("seed_kind") == "date") & F.col("first_day").isNotNull()
                         & (F.col("first_day") <= F.lit(until)))
            .select("site", "url_template",
                    F.explode(F.sequence("first_day", F.lit(until))).alias("day"))
            .select("site", "day", url.alias("url")))


def _padded(number: str, digits) -> Column:
    """A number with zeros in front up to ``digits``; longer ones stay whole."""
    text = F.col(number).cast("string")
    return F.lpad(text, F.greatest(F.length(text), as_col(digits)), "0")


def seed_urls_by_number(rules: DataFrame) -> DataFrame:
    """Listing or issue URLs over each number-seeded site's range."""
    return (rules.filter((F.col("seed_kind") == "number")
                         & (F.col("num_lo") <= F.col("num_hi")))
            .select("site", "url_template", "num_pad",
                    F.explode(F.sequence("num_lo", "num_hi")).alias("n"))
            .select("site", "n", F.replace("url_template", F.lit("{n}"), _padded("n", "num_pad"))
                    .alias("url")))


def seed_urls_by_day_and_page(seeds: DataFrame, rules: DataFrame, lo: int, hi: int,
                              pad: int = 0) -> DataFrame:
    """Section pages ``lo`` to ``hi`` of every dated issue in ``seeds``.

    The page number, padded to ``pad`` digits, follows the site's ``link_cut`` in
    the issue URL. Sites whose URL lacks it number their pages otherwise and give
    none.
    """
    cut = F.col("link_cut")
    number = _padded("n", F.lit(pad))
    numbers = F.sequence(F.lit(lo), F.lit(hi)) if lo <= hi else F.array().cast("array<int>")
    return (seeds.join(rules.select("site", "link_cut").filter(cut != ""), "site")
            .filter(F.contains("url", "link_cut"))
            .withColumn("n", F.explode(numbers))
            .select("site", "day", "n", F.concat(
                F.expr("substring_index(url, link_cut, 1)"), cut, F.lit("_"), number,
                F.lit(".htm")).alias("url")))


def missing_issue_pages(seeds: DataFrame, pages: DataFrame) -> DataFrame:
    """Seed URLs with no successful stored fetch, with the latest status."""
    ok = pages.filter(F.col("status") == 200).select("url")
    latest = latest_fetch_per_url(pages).select("url", F.col("status")
                                                .alias("last_status"))
    return (seeds.select("site", "url").join(ok, "url", "left_anti")
            .join(latest, "url", "left")
            .select("site", "url", "last_status"))


# ------------------------------------------------------------------ links ---

LISTING_SCHEMA = T.StructType([T.StructField("data", T.ArrayType(T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("published", T.LongType()),
    T.StructField("author", T.StringType())])))])


def epoch_to_local(seconds, zone: str = LOCAL_ZONE) -> Column:
    """Epoch seconds to the wall-clock time in ``zone``, without zone."""
    utc = (F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
           + F.make_dt_interval(secs=as_col(seconds).cast("decimal(18,6)")))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def explode_json_listing(pages: DataFrame, site: str = "metro",
                         zone: str = LOCAL_ZONE) -> DataFrame:
    """One row per entry of JSON listing pages; unparsable pages give none."""
    parsed = F.from_json("html", LISTING_SCHEMA, {"mode": "PERMISSIVE"})
    return (pages.filter((F.col("site") == site) & (F.col("status") == 200))
            .select("page_id", F.explode(parsed["data"]).alias("e"))
            .filter(F.col("e.url").isNotNull())
            .select("page_id", F.col("e.url").alias("url"),
                    epoch_to_local(F.col("e.published"), zone).alias("published"),
                    F.col("e.author").alias("author")))


# Anchor start tags written '<a ...>' with a double-quoted href attribute.
ANCHOR_HREF = r'<a [^>]*?(?<=[\s"\'])href="([^"]*)"'


def extract_links(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Edge table of links of HTML pages, resolved and filtered by site rules.

    ``resolved``: absolute links stay; others lose ``link_drop`` from their
    start and are appended to the page URL cut before ``link_cut`` (or up to
    its last '/'). ``kept``: no ``link_keep`` rule, or the link (after the
    drop) starts with it.
    """
    r = rules.select("site", "link_cut", "link_drop",
                     "link_keep")
    hrefs = F.regexp_extract_all("html", F.lit(ANCHOR_HREF), 1)
    links = (pages.filter((F.col("status") == 200) & (F.col("site") != "metro"))
             .select("page_id", "site", "url",
                     F.posexplode(hrefs).alias("pos0", "href"))
             .join(r, "site"))
    href, url = F.col("href"), F.col("url")
    drop = F.col("link_drop")
    dropped = F.when(drop.isNotNull() & href.startswith(drop),
                     href.substr(F.length(drop) + 1, F.lit(1 << 30))).otherwise(href)
    cut = F.col("link_cut")
    base = F.when(cut.isNotNull() & (F.position(cut, url) > 0),
                  F.expr("substring_index(url, link_cut, 1)")) \
        .otherwise(F.regexp_extract(url, r"^(.*/)", 1))
    absolute = href.startswith("http://") | href.startswith("https://")
    keep = F.col("link_keep")
    return links.select(
        "page_id", "site", (F.col("pos0") + 1).cast("int").alias("pos"), "href",
        F.when(absolute, href).otherwise(F.concat(base, dropped)).alias("resolved"),
        (keep.isNull() | dropped.startswith(keep)).alias("kept"))


# Start tags of anchors and of the areas of an image map.
MAP_OR_ANCHOR_HREF = r'<(?:a|area) [^>]*?(?<=[\s"\'])href="([^"]*)"'


def resolve_rewritten_links(pages: DataFrame, rules: DataFrame,
                            rewrites: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Article URLs of pages whose links name only the article's file reliably.

    Some papers link articles from image maps, through folders that do not exist,
    or with another folder in the path than articles have. Of each link to the
    page's own host the base name is kept and appended to the page URL cut as in
    :func:`extract_links`. ``rewrites`` gives, by site, a part of that path and
    its replacement, such as ``("layout", "c")``. Links must pass the site's
    ``link_keep``; a URL linked twice from a page is returned once, with the
    position of its first link.
    """
    found = F.regexp_extract_all("html", F.lit(MAP_OR_ANCHOR_HREF), 1)
    url, href = F.col("url"), F.col("href")
    base = F.when(F.contains("url", "link_cut"), F.expr("substring_index(url, link_cut, 1)")) \
        .otherwise(F.regexp_extract(url, r"^(.*/)", 1))
    for site, (part, replacement) in (rewrites or {}).items():
        base = F.when(F.col("site") == site, F.replace(base, F.lit(part), F.lit(replacement))) \
            .otherwise(base)
    host = F.regexp_extract(href, "^https?://([^/?#]*)", 1)
    own_host = (host == "") | (host == F.regexp_extract(url, "^https?://([^/?#]*)", 1))
    name = F.regexp_extract(href, r"([^/?#]+)(?:[?#].*)?$", 1)
    keep = F.col("link_keep")
    return (pages.filter((F.col("status") == 200) & (F.col("site") != "metro"))
            .select("page_id", "site", "url", F.posexplode(found).alias("pos", "href"))
            .join(rules.select("site", "link_cut", "link_keep"), "site")
            .withColumn("name", name)
            .filter(own_host & (F.col("name") != "")
                    & (keep.isNull() | F.startswith("name", keep)))
            .groupBy("page_id", "site", F.concat(base, "name").alias("article_url"))
            .agg((F.min("pos") + 1).cast("int").alias("pos")))


def dedupe_frontier(pages: DataFrame, rules: DataFrame, t0, t1) -> DataFrame:
    """Kept links of pages fetched in ``[t0, t1)``, once per URL, minus URLs
    already fetched before ``t0``. Only the pages of that time are read."""
    fetched = F.col("fetched_at")
    links = extract_links(pages.filter((fetched >= F.lit(t0)) & (fetched < F.lit(t1))), rules)
    seen = pages.filter(fetched < F.lit(t0)).select("url")
    return (links.filter("kept").groupBy(F.col("resolved").alias("url"))
            .agg(F.min("page_id").alias("first_page_id"), F.count(F.lit(1)).alias("links"))
            .join(seen, "url", "left_anti"))


def issue_coverage(seeds: DataFrame, pages: DataFrame, rules: DataFrame,
                   listing: str = "metro") -> DataFrame:
    """How many pages of each stored issue in ``seeds`` were stored, failed or were
    never fetched.

    An issue's pages are those on its host that one or two links lead to: its
    sections and their articles. For the ``listing`` site they are its entries.
    """
    state = (pages.groupBy("url").agg(F.max(F.when(F.col("status") == 200, "stored").otherwise("failed"))
                                      .alias("state")))
    issues = (seeds.select("site", "url").distinct()
              .join(state.filter("state = 'stored'").select("url"), "url"))
    address = pages.select("page_id", "url")
    host = lambda url: F.regexp_extract(url, "^((?:[^/]*/){3})", 1)
    links = (extract_links(pages, rules).select("page_id", F.col("resolved").alias("to"))
             .join(address, "page_id").filter((host("url") != "") & (host("url") == host("to")))
             .select("url", "to").distinct())
    first = issues.filter(F.col("site") != listing).join(links, "url")
    second = first.join(links.toDF("to", "next"), "to").select("url", "site", F.col("next").alias("to"))
    entries = explode_json_listing(pages, listing).select("page_id", F.col("url").alias("to"))
    listed = issues.filter(F.col("site") == listing).join(address.join(entries, "page_id").drop("page_id"), "url")
    found = (first.union(second).filter(F.col("to") != F.col("url")).union(listed.select("url", "site", "to"))
             .distinct().join(state.toDF("to", "state"), "to", "left"))
    count = lambda name, hit: F.count_if(hit).alias(name)
    known = F.col("to").isNotNull()
    return (issues.join(found, ["url", "site"], "left").groupBy("site", "url")
            .agg(count("pages", known), count("stored", F.col("state") == "stored"),
                 count("failed", F.col("state") == "failed"),
                 count("unfetched", known & F.col("state").isNull())))


# ------------------------------------------------------------- time, byline ---

def _time_match(html: Column, style: Column) -> Column:
    """First match of the style's date pattern in the raw page, or null."""
    expr = F.lit(None).cast("string")
    for name, pattern in TIME_PATTERNS.items():
        expr = F.when(style == name, F.regexp_substr(html, F.lit(pattern))) \
            .otherwise(expr)
    return expr


def _time_value(match: Column, style: Column) -> Column:
    """Timestamp encoded by a match; null when the date or time is impossible."""
    def g(i):
        return F.regexp_extract(match, r"([0-9]+)\D*" * (i - 1) + r"([0-9]+)", i) \
            .cast("int")
    hms = style.isin("slash", "minute")
    hour = F.when(hms, g(4)).otherwise(F.lit(0))
    minute = F.when(hms, g(5)).otherwise(F.lit(0))
    second = F.when(style == "slash", g(6)).otherwise(F.lit(0))
    return F.try_make_timestamp_ntz(g(1), g(2), g(3), hour, minute, second)


def publish_times(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Publish time of each fetched page of a site dated in its HTML.

    Adds ``public_time``, ``error_code`` (8 when nothing matches or the date
    is impossible) and ``time_match`` (the matched text, for the byline).
    """
    r = rules.select("site", "source", "time_style",
                     "byline_rule", "byline_start",
                     "byline_end")
    p = (pages.filter(F.col("status") == 200).join(r, "site")
         .filter(F.col("time_style") != "epoch")
         .withColumn("time_match", _time_match(F.col("html"), F.col("time_style"))))
    value = F.when(F.col("time_match").isNotNull(),
                   _time_value(F.col("time_match"), F.col("time_style")))
    return (p.withColumn("public_time", value)
            .withColumn("error_code", F.when(F.col("public_time").isNull(),
                                             F.lit(TIME_ERROR))))


def _after_first(s: Column, marker: Column) -> Column:
    return s.substr(F.position(marker, s) + F.length(marker), F.lit(1 << 30))


def _up_to_space(s: Column) -> Column:
    return F.regexp_extract(s, f"^({NON_WS}*)", 1)


def _trim_ws(s: Column) -> Column:
    return F.regexp_replace(s, F.lit(f"^{WS}+|{WS}+$"), "")


def bylines(timed: DataFrame) -> DataFrame:
    """Author of each dated page by its site's byline rule.

    The byline segment runs from the end of the time match to the next '<'.
    Rules: fixed (the paper), after_once, between, after, joined, token;
    listing sites take the author from the listing instead. An empty result
    falls back to the paper's name; some rules fail with error 9.
    """
    html, m = F.col("html"), F.col("time_match")
    rest = html.substr(F.position(m, html) + F.length(m), F.lit(1 << 30))
    seg = F.substring_index(rest, "<", 1)
    start, end, rule = F.col("byline_start"), F.col("byline_end"), F.col("byline_rule")
    occurs = F.position(start, seg) > 0
    count = (F.length(seg) - F.length(F.replace(seg, start, F.lit("")))) / F.length(start)
    after = _after_first(seg, start)
    between = F.when(F.position(end, after) > 0,
                     after.substr(F.lit(1), F.position(end, after) - 1)) \
        .otherwise(after)
    token = F.regexp_extract(seg, f"^{WS}*{NON_WS}+{WS}+({NON_WS}+)", 1)
    value = (F.when(rule == "fixed", F.col("source"))
             .when(rule == "after_once", F.when(count == 1, _up_to_space(after)))
             .when(rule == "between", F.when(occurs, _trim_ws(between)))
             .when(rule == "after", F.when(occurs, _up_to_space(after)))
             .when(rule == "joined", seg)
             .when(rule == "token", F.when(token != "", token)))
    fails = ((rule.isin("between", "after") & ~F.coalesce(occurs, F.lit(False)))
             | ((rule == "token") & (token == "")))
    author = F.when(fails, F.lit(None)) \
        .otherwise(F.when(F.coalesce(value, F.lit("")) == "", F.col("source"))
                   .otherwise(value))
    return (timed.filter(F.col("public_time").isNotNull())
            .select("page_id", author.alias("author"),
                    F.when(fails, F.lit(AUTHOR_ERROR)).alias("error_code")))


def published_in_previous(timed: DataFrame, run_ts, unit: str = "day") -> DataFrame:
    """Pages published in the hour or day before the one holding ``run_ts``."""
    from ..functions.calendar import in_previous_period
    now = F.lit(run_ts).cast("timestamp_ntz")
    return (timed.filter(in_previous_period(F.col("public_time"), now, unit))
            .select("page_id", "public_time"))


def quality_gate(df: DataFrame, text: str = "text",
                 min_chars: int = MIN_CONTENT_CHARS) -> DataFrame:
    """Keep texts longer than ``min_chars`` characters (nulls dropped)."""
    n = F.char_length(F.col(text))
    return df.filter(n > min_chars).withColumn("n_chars", n.cast("int"))


# ------------------------------------------------------------- page text ---

TEXT_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("title_failed", T.BooleanType()),
    T.StructField("content_failed", T.BooleanType())])


@F.pandas_udf(TEXT_SCHEMA)
def _page_text(html: pd.Series, tag: pd.Series, attr: pd.Series,
               value: pd.Series, mode: pd.Series, title_rule: pd.Series,
               title_tags: pd.Series) -> pd.DataFrame:
    rows = [extract(h, t, a if isinstance(a, str) else None,
                    v if isinstance(v, str) else None, m, tr, tt)
            for h, t, a, v, m, tr, tt in zip(html, tag, attr, value, mode,
                                             title_rule, title_tags)]
    return pd.DataFrame(rows, columns=["title", "content", "title_failed",
                                       "content_failed"])


def extract_page_text(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Title and body text of each fetched page by its site's selectors."""
    r = rules.select("site", "body_tag", "body_attr",
                     "body_value", "body_mode", "title_rule",
                     "title_tags")
    t = _page_text("html", "body_tag", "body_attr", "body_value", "body_mode",
                   "title_rule", "title_tags")
    return (pages.filter(F.col("status") == 200).join(r, "site")
            .select("page_id", "site", "url", t.alias("t"))
            .select("page_id", "site", "url", "t.*"))
