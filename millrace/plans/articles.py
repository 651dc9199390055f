"""Article jobs over a folder of tables (stored pages and site rules)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import archived as P
from ..operators import articles as A
from ..operators import enrich as E
from ..session import materialize, scratch_path
from ..sources.sinks import append_table, write_bulk_documents
from ..sources.tables import scan_table

UNTIL = "2020-12-31"
FRONTIER_FROM = "2019-01-01 00:00:00"
FRONTIER_TO = "2021-01-01 00:00:00"
PREVIOUS_RUN_TS = "2019-06-01 10:30:00"
SEARCH_INDEX = "news"
CLAUSE_END = r"[，。！？,.!?\s]+"


def _pages(spark, root, columns=None):
    return scan_table(spark, root, "stored_pages", columns)


def _rules(spark, root):
    return scan_table(spark, root, "site_rules")


# ------------------------------------------------------------ page level ---

def fetch_status_labels(spark: SparkSession, root: str) -> DataFrame:
    """Audit status and label of every fetch, and whether it is extracted."""
    return A.fetch_status_labels(_pages(spark, root))


def latest_fetch_per_url(spark: SparkSession, root: str) -> DataFrame:
    """Latest fetch of every URL and how often it was fetched."""
    return A.latest_fetch_per_url(_pages(spark, root, ["page_id", "site", "url",
                                                       "status", "fetched_at"]))


def seed_urls_by_date(spark: SparkSession, root: str, until=UNTIL) -> DataFrame:
    """Issue URLs of date-seeded sites through ``until``."""
    return A.seed_urls_by_date(_rules(spark, root), until)


def seed_urls_by_number(spark: SparkSession, root: str) -> DataFrame:
    """Listing or issue URLs of number-seeded sites."""
    return A.seed_urls_by_number(_rules(spark, root))


def seed_urls_by_day_and_page(spark: SparkSession, root: str, until=UNTIL, lo: int = 2,
                              hi: int = 9, pad: int = 0) -> DataFrame:
    """Section page URLs of every issue of the date-seeded papers."""
    return A.seed_urls_by_day_and_page(seed_urls_by_date(spark, root, until),
                                       _rules(spark, root), lo, hi, pad)


def _seeds(spark, root, until):
    rules = _rules(spark, root)
    return (A.seed_urls_by_date(rules, until).select("site", "url")
            .unionByName(A.seed_urls_by_number(rules).select("site", "url")))


def missing_issue_pages(spark: SparkSession, root: str, until=UNTIL) -> DataFrame:
    """Seed URLs never fetched successfully, with the last status seen."""
    pages = _pages(spark, root, ["page_id", "site", "url", "status", "fetched_at"])
    return A.missing_issue_pages(_seeds(spark, root, until), pages)


def issue_coverage(spark: SparkSession, root: str, until=UNTIL) -> DataFrame:
    """Pages stored, failed and never fetched of every issue, to see which to crawl again."""
    return A.issue_coverage(_seeds(spark, root, until), _pages(spark, root), _rules(spark, root))


def explode_json_listing(spark: SparkSession, root: str) -> DataFrame:
    """Entries of stored JSON listing pages."""
    return A.explode_json_listing(_pages(spark, root))


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Resolved and filtered links of every fetched HTML page."""
    return A.extract_links(_pages(spark, root), _rules(spark, root))


def resolve_rewritten_links(spark: SparkSession, root: str,
                            rewrites: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Article URLs from image maps, base names and rewritten paths."""
    return A.resolve_rewritten_links(_pages(spark, root), _rules(spark, root), rewrites)


def dedupe_frontier(spark: SparkSession, root: str, t0=FRONTIER_FROM,
                    t1=FRONTIER_TO) -> DataFrame:
    """Article URLs still to visit in a fetch window."""
    return A.dedupe_frontier(_pages(spark, root), _rules(spark, root), t0, t1)


def _timed(spark, root):
    return A.publish_times(_pages(spark, root), _rules(spark, root))


def extract_publish_time(spark: SparkSession, root: str) -> DataFrame:
    """Publish time of each fetched page, error 8 when absent or impossible."""
    return _timed(spark, root).select("page_id", "public_time", "error_code")


def extract_byline(spark: SparkSession, root: str) -> DataFrame:
    """Author of each dated page by its site's byline rule."""
    return A.bylines(_timed(spark, root))


def published_in_previous(spark: SparkSession, root: str, run_ts=PREVIOUS_RUN_TS,
                          unit: str = "day") -> DataFrame:
    """Pages published in the hour or day before the run time."""
    return A.published_in_previous(_timed(spark, root), run_ts, unit)


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    """Title and body text of every fetched page by its site's selectors."""
    return A.extract_page_text(_pages(spark, root), _rules(spark, root))


# ------------------------------------------------------------- documents ---

def article_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose text is longer than 50 characters."""
    docs = scan_table(spark, root, "documents", ["doc_id", "text"])
    return A.quality_gate(docs, "text").select("doc_id", "n_chars")


def _documents(spark, root):
    return scan_table(spark, root, "documents", ["doc_id", "text"])


def extract_keywords(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top TF-IDF keywords of every document and their fingerprint."""
    docs = _documents(spark, root)
    return E.top_keywords(docs, E.keyword_weights(docs), k)


def summarise_articles(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Three best sentences of every document, in original order."""
    docs = _documents(spark, root)
    return E.summarise(docs, E.keyword_weights(docs), n)


def score_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon sentiment of every fetched page."""
    pages = _pages(spark, root, ["page_id", "status", "html"]).filter("status = 200")
    return E.score_sentiment(pages, scan_table(spark, root, "sentiment_words"),
                             "html", "page_id")


def paper_sentiment_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Tone of each paper by the month its articles were published.

    Of a URL fetched more than once, the latest successful fetch counts.
    """
    pages, rules = _pages(spark, root).filter("status = 200"), _rules(spark, root)
    current = _latest_pages(pages)
    listed = (A.explode_json_listing(pages).groupBy("url")
              .agg(F.min("published").alias("public_time")))
    dated = A.publish_times(current, rules).select("page_id", "public_time").unionByName(
        current.filter("site = 'metro'").join(listed, "url").select("page_id", "public_time"))
    mood = E.score_sentiment(current.select("page_id", "html"),
                             scan_table(spark, root, "sentiment_words"), "html", "page_id")
    total = F.col("positive") + F.col("negative")
    return (current.select("page_id", "site").join(dated.filter("public_time is not null"),
                                                   "page_id")
            .join(mood, "page_id").join(rules.select("site", "source"), "site")
            .groupBy("site", F.trunc("public_time", "MM").alias("month"), "source")
            .agg(F.count(F.lit(1)).alias("articles"), F.sum("positive").alias("positive"),
                 F.sum("negative").alias("negative"))
            .withColumn("polarity", F.when(total != 0, F.round(
                (F.col("positive") - F.col("negative")) / total, 6))))


# -------------------------------------------------------- archived papers ---

def archived_articles(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Articles of papers archived as received bytes, by element paths.

    Pages with text but no title are added to the table ``failures`` under
    ``target`` as audit rows.
    """
    found = materialize(P.archived_articles(scan_table(spark, root, "archived_pages"),
                                            scan_table(spark, root, "archive_rules")))
    number, label = A.status_label(F.col("error"))
    append_table(found.filter("error is not null").select(
        "page_id", "url", number.alias("status"), label.alias("message")),
        f"{target or scratch_path(spark, 'archived_articles')}/failures")
    return A.quality_gate(found.filter("error is null"), "content").select(
        "page_id", "site", "url", "source", "title", "content")


def newest_issue_articles(spark: SparkSession, root: str) -> DataFrame:
    """Articles of each paper's newest issue, marking those still to fetch."""
    return P.newest_issue_articles(scan_table(spark, root, "archived_pages"),
                                   scan_table(spark, root, "archive_rules"))


# ------------------------------------------------------------- site walk ---

def _latest_pages(pages: DataFrame) -> DataFrame:
    """Stored pages restricted to the latest fetch of each URL."""
    latest = A.latest_fetch_per_url(pages).select("page_id")
    return pages.join(latest, "page_id", "left_semi")


def walk_sites(pages: DataFrame, rules: DataFrame, seeds: DataFrame) -> DataFrame:
    """Pages reached from the seeds: issue -> section -> article for HTML
    sites, listing -> article for listing sites.

    Each level is an equi-join of resolved link URLs (visited once) with the
    latest fetch of each URL. A link is followed when it passes the site's
    keep rule or stays on the page's own host (so off-site advertising is
    left out). Returns (site, kind, url, page_id, status, from_page_id);
    page_id is null for links never fetched.
    """
    current = _latest_pages(pages)
    by_url = current.select("url", "page_id", "status")
    issue = (seeds.join(current.select("url", "page_id", "status", "site"),
                        ["site", "url"])
             .select("site", "url", "page_id", "status",
                     F.lit(None).cast("long").alias("from_page_id")))
    listing_sites = rules.filter(F.col("time_style") == "epoch").select("site")
    html_issue = issue.join(listing_sites, "site", "left_anti")
    listing = issue.join(listing_sites, "site", "left_semi")

    def follow(level: DataFrame) -> DataFrame:
        ok = level.filter("status = 200").select("page_id")
        src = current.join(ok, "page_id", "left_semi")
        host = F.parse_url(F.col("resolved"), F.lit("HOST"))
        page_host = F.parse_url(F.col("url"), F.lit("HOST"))
        links = (A.extract_links(src.select("page_id", "site", "url", "status", "html"),
                                 rules)
                 .join(src.select("page_id", "url"), "page_id")
                 .filter(F.col("kept") | (host == page_host))
                 .groupBy("site", F.col("resolved").alias("url"))
                 .agg(F.min("page_id").alias("from_page_id")))
        return (links.join(by_url, "url", "left")
                .select("site", "url", "page_id", "status", "from_page_id"))

    sections = follow(html_issue)
    articles = follow(sections)
    entries = A.explode_json_listing(
        current.join(listing.filter("status = 200").select("page_id"),
                     "page_id", "left_semi"))
    listed = (entries.groupBy("url").agg(F.min("page_id").alias("from_page_id"))
              .join(current.select("url", "page_id", "status", "site"), "url", "left")
              .join(listing.select("site").distinct(), "site", "left_semi"))
    return (html_issue.withColumn("kind", F.lit("issue"))
            .unionByName(listing.withColumn("kind", F.lit("listing")))
            .unionByName(sections.withColumn("kind", F.lit("section")))
            .unionByName(articles.withColumn("kind", F.lit("article")))
            .unionByName(listed.withColumn("kind", F.lit("article")))
            .select("site", "kind", "url", "page_id", "status", "from_page_id"))


def site_crawl_walk(spark: SparkSession, root: str, until=UNTIL) -> DataFrame:
    """Every page reached from the seeds, by level."""
    return walk_sites(_pages(spark, root), _rules(spark, root),
                      _seeds(spark, root, until))


ARTICLE_COLUMNS = ["source", "content", "public_time", "url", "title", "author",
                   "crawl_time", "html_size"]


def extract_article_fields(pages: DataFrame, rules: DataFrame,
                           listings: DataFrame | None = None) -> DataFrame:
    """All fields of article pages with the list of failed field codes.

    ``listings`` holds the stored pages whose JSON listings give publish time
    and author to listing sites' articles (default: ``pages`` itself).
    """
    text = A.extract_page_text(pages, rules).select(
        "page_id", "title", "content", "title_failed", "content_failed")
    timed = A.publish_times(pages, rules)
    html_time = timed.select("page_id", "public_time")
    html_author = A.bylines(timed).withColumnRenamed("error_code", "author_error")
    listed = A.explode_json_listing(pages if listings is None else listings).select(
        "url", F.col("published").alias("listed_time"),
        F.col("author").alias("listed_author"))
    r = rules.select("site", "source", "time_style")
    base = (pages.filter("status = 200")
            .select("page_id", "site", "url", "html", "fetched_at").join(r, "site"))
    joined = (base.join(text, "page_id", "left")
              .join(html_time, "page_id", "left")
              .join(html_author, "page_id", "left")
              .join(listed.groupBy("url").agg(F.max_by("listed_time", "listed_time")
                                              .alias("listed_time"),
                                              F.max_by("listed_author", "listed_time")
                                              .alias("listed_author")), "url", "left"))
    epoch = F.col("time_style") == "epoch"
    public_time = F.when(epoch, F.col("listed_time")).otherwise(F.col("public_time"))
    author = F.when(epoch, F.coalesce(F.nullif(F.col("listed_author"), F.lit("")),
                                      F.col("source"))).otherwise(F.col("author"))
    errors = F.array_compact(F.array(
        F.when(F.col("title_failed"), F.lit(A.TITLE_ERROR)),
        F.when(F.col("content_failed"), F.lit(A.CONTENT_ERROR)),
        F.when(public_time.isNull(), F.lit(A.TIME_ERROR)),
        F.when(~epoch & public_time.isNotNull() & F.col("author_error").isNotNull(),
               F.lit(A.AUTHOR_ERROR))))
    return joined.select(
        "page_id", "site", "url", "source", "title", "content",
        public_time.alias("public_time"), author.alias("author"),
        F.col("fetched_at").alias("crawl_time"),
        F.octet_length("html").cast("long").alias("html_size"),
        errors.alias("errors"))


def _walked_articles(spark, root, until):
    pages, rules = _pages(spark, root), _rules(spark, root)
    walk = walk_sites(pages, rules, _seeds(spark, root, until))
    ids = walk.filter((F.col("kind") == "article") & (F.col("status") == 200)) \
        .select("page_id").distinct()
    return extract_article_fields(pages.join(ids, "page_id", "left_semi"), rules,
                                  listings=pages)


def articles_from_fields(fields: DataFrame) -> DataFrame:
    """Articles whose fields all extracted and whose body passes the gate."""
    ok = fields.filter(F.size("errors") == 0)
    return A.quality_gate(ok, "content").select(*ARTICLE_COLUMNS, "page_id", "site")


def article_extraction(spark: SparkSession, root: str, until=UNTIL) -> DataFrame:
    """Articles extracted from the pages reached by walking each site."""
    return articles_from_fields(_walked_articles(spark, root, until)).select(
        *ARTICLE_COLUMNS)


def audit_rows(pages: DataFrame, fields: DataFrame, index: str = SEARCH_INDEX,
               ip: str | None = None) -> DataFrame:
    """One audit row per outcome: fetch error, field failure or stored article."""
    status_no, label = A.status_label(F.col("status"))
    fetch_errors = (pages.filter(F.col("status") != 200)
                    .select("url", F.col("fetched_at").alias("time"),
                            status_no.alias("status"), label.alias("message")))
    stage_no, stage_label = A.status_label(F.col("code"))
    failures = (fields.select("url", F.col("crawl_time").alias("time"),
                              F.explode("errors").alias("code"))
                .select("url", "time", stage_no.alias("status"),
                        stage_label.alias("message")))
    stored = (articles_from_fields(fields)
              .select("url", F.col("crawl_time").alias("time"), "html_size",
                      F.octet_length(F.concat_ws("", "title", "source", "author",
                                                 "url")).cast("long").alias("es_size"),
                      F.lit(1).alias("status"), F.lit(A.SUCCESS_LABEL).alias("message")))
    zero = F.lit(0).cast("long")
    failed = (fetch_errors.unionByName(failures)
              .withColumn("html_size", zero).withColumn("es_size", zero))
    return (stored.unionByName(failed)
            .withColumn("index", F.lit(index))
            .withColumn("ip", F.lit(ip).cast("string"))
            .select("index", "time", "html_size", "ip", "es_size", "url", "status",
                    "message"))


def crawl_audit_log(spark: SparkSession, root: str, until=UNTIL) -> DataFrame:
    """Audit rows of every stored fetch and every article extraction."""
    fields = _walked_articles(spark, root, until)
    return audit_rows(_pages(spark, root), fields)


def search_documents(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The 18-field search document of every article."""
    docs = articles.select(F.md5("url").alias("data_id"), *ARTICLE_COLUMNS)
    weights = E.keyword_weights(docs, "data_id", "content", E.HAN_PAIRS)
    keywords = E.top_keywords(docs, weights, 5, "data_id")
    summary = E.summarise(docs, weights, 3, "data_id", "content", E.HAN_PAIRS,
                          ends="。！？.!?")
    mood = E.score_sentiment(docs, lexicon, "content", "data_id")
    return (docs.join(keywords, "data_id").join(summary, "data_id")
            .join(mood, "data_id")
            .select("title", "source", "data_id", "author",
                    F.date_format("public_time", "yyyy-MM-dd HH:mm:ss").alias("public_time"),
                    "content", F.parse_url("url", F.lit("HOST")).alias("domain"),
                    F.lit(0).cast("long").alias("praise_num"), "url",
                    F.lit(None).cast("string").alias("ip"),
                    F.date_format("crawl_time", "yyyy-MM-dd HH:mm:ss").alias("crawl_time"),
                    "negative", "polarity", "positive", "keywords", "summary",
                    F.lit("paper").alias("source_type"), "keyword_md5"))


def article_search_export(spark: SparkSession, root: str, until=UNTIL,
                          target: str | None = None) -> DataFrame:
    """Enrich articles and write them as bulk-index files; returns the documents."""
    articles = materialize(article_extraction(spark, root, until))
    docs = materialize(search_documents(
        articles, scan_table(spark, root, "sentiment_words")))
    write_bulk_documents(docs, target or scratch_path(spark, "search_export"),
                         SEARCH_INDEX, "data_id")
    return docs


def article_sentiment_model(spark: SparkSession, root: str, until=UNTIL,
                            seed: int = 7) -> DataFrame:
    """Learn the polarity of articles from their text with a ridge regression.

    The model learns how much each pair of neighbouring characters adds to a
    clause's lexicon score. Clauses show this better than whole articles: there
    are many, few lexicon words share one, and those without any tell which pairs
    mean nothing. An article scores the sum over its pairs.

    Clauses come from four fifths of the articles; the others are held out.
    Returns every article with its ``split``, the ``label`` by the lexicon (1
    positive, 0 negative, null if neither), the learned ``score`` and the
    ``prediction`` that follows from its sign.
    """
    from pyspark.ml.feature import HashingTF
    from pyspark.ml.regression import LinearRegression

    lexicon = scan_table(spark, root, "sentiment_words")
    arts = materialize(article_extraction(spark, root, until).select(
        F.md5("url").alias("data_id"), "content",
        F.when(F.pmod(F.xxhash64(F.lit(seed), F.md5("url")), F.lit(5)) > 0, "train")
        .otherwise("test").alias("split")))
    clauses = (arts.filter("split = 'train'")
               .select(F.explode(F.split("content", CLAUSE_END)).alias("clause")).distinct()
               .withColumn("clause_id", F.md5("clause")))
    scored = E.score_sentiment(clauses, lexicon, "clause", "clause_id")
    pairs = HashingTF(inputCol="pairs", outputCol="features", numFeatures=1 << 20)
    lessons = materialize(clauses.join(scored, "clause_id").select(
        E.char_bigrams("clause").alias("pairs"),
        (F.col("positive") - F.col("negative")).alias("label")))
    model = LinearRegression(regParam=0.003, fitIntercept=False, standardization=False,
                             maxIter=50, solver="l-bfgs", predictionCol="score"
                             ).fit(pairs.transform(lessons))
    mood = E.score_sentiment(arts, lexicon, "content", "data_id")
    data = (arts.join(mood, "data_id").withColumn("pairs", E.char_bigrams("content"))
            .withColumn("label", F.when(F.col("polarity") > 0, 1.0)
                        .when(F.col("polarity") < 0, 0.0)))
    return model.transform(pairs.transform(data)).select(
        "data_id", "split", "label", "score",
        (F.col("score") > 0).cast("double").alias("prediction"))
