"""URL filtering by rules and by a model of how URLs are written."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.session import materialize


FEATURES = ["url_length", "host_length", "path_depth", "host_depth", "digit_ratio",
            "mark_ratio", "entropy", "parameters", "longest_word", "has_fragment",
            "is_secure", "host_suffix_rate", "first_folder_rate"]


@dataclass(frozen=True)
class Rule:
    """``site`` is a host and the start of a path, as in ``example.org/en/``."""

    verdict: str
    site: str


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/ ? #``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``site`` and ``verdict``.

    A rule fits its host and all subdomains where the path starts as its own.
    """
    found = F.lit(None).cast("struct<site:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        name, _, start = rule.site.partition("/")
        fits = (((host == name) | host.endswith("." + name)) & path.startswith("/" + start))
        found = F.when(fits, F.struct(F.lit(rule.site).alias("site"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(df: DataFrame) -> DataFrame:
    """Add what a URL looks like, from its ``url``, ``host`` and ``path``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.greatest(F.length(url), F.lit(1)).cast("double")
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                          lambda acc, c: acc - F.when(c != "", share(c) * F.log2(share(c)))
                          .otherwise(0.0))
    parts = F.split(F.col("host"), r"\.")
    return df.withColumns({
        "url_length": length,
        "host_length": F.length("host").cast("double"),
        "path_depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double"),
        "host_depth": F.size(parts).cast("double"),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / length,
        "mark_ratio": F.regexp_count(url, F.lit(r"[-_%~+]")) / length,
        "entropy": entropy,
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "longest_word": F.array_max(F.transform(
            F.split(url, "[^A-Za-z0-9]+"), lambda w: F.length(w))).cast("double"),
        "has_fragment": url.contains("#").cast("double"),
        "is_secure": url.startswith("https:").cast("double"),
        "host_suffix": F.array_join(F.slice(parts, F.greatest(F.size(parts) - 1, F.lit(1)), 2), "."),
        "first_folder": F.element_at(F.split(F.concat("path", F.lit("//")), "/"), 2),
    })


class UrlModel:
    """Boosted trees over lexical features and suffix statistics."""

    def __init__(self, tables, rate, assembler, trees):
        self._tables, self._rate = tables, rate
        self._assembler, self._trees = assembler, trees

    @classmethod
    def fit(cls, labelled: DataFrame, max_rows: int = 50_000, rounds: int = 10,
            depth: int = 4, seed: int = 0) -> UrlModel | None:
        """Learn from ``url``, ``host``, ``path`` and ``blocked`` (0 or 1).

        Each URL counts once. Of larger inputs about ``max_rows`` URLs, picked
        by their hash, are used. Statistics of a suffix are its smoothed share of blocked
        URLs. Gives None when there are no rows of both kinds to learn from.
        """
        labelled = labelled.dropDuplicates(["url", "blocked"])
        count = labelled.count()
        if count > max_rows:
            labelled = labelled.where(
                F.pmod(F.xxhash64(F.lit(seed), "url", "host"), F.lit(1_000_000))
                < int(1_000_000 * max_rows / count))
        rows = lexical_features(labelled).cache()
        kinds = {r[0]: r[1] for r in rows.groupBy("blocked").count().collect()}
        if len(kinds) < 2:
            rows.unpersist()
            return None
        rate = kinds[1] / sum(kinds.values())
        tables = {}
        for name in ("host_suffix", "first_folder"):
            tables[name] = materialize(rows.groupBy(name).agg(
                ((F.sum("blocked") + 10 * rate) / (F.count("*") + 10)).alias(name + "_rate")))
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="__features")
        model = cls(tables, rate, assembler, None)
        model._trees = GBTClassifier(
            featuresCol="__features", labelCol="blocked", maxIter=rounds, maxDepth=depth,
            seed=seed).fit(assembler.transform(model._with_rates(rows)))
        model._trees.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("__p")
        rows.unpersist()
        return model

    def _with_rates(self, rows: DataFrame) -> DataFrame:
        for name, table in self._tables.items():
            # At most one row per training URL, so max_rows bounds the table.
            rows = (rows.join(F.broadcast(table), name, "left")
                    .fillna(self._rate, [name + "_rate"]))
        return rows

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``block_score``, the probability that a URL is unwanted."""
        keep = [c for c in df.columns if c != "block_score"]
        scored = self._trees.transform(
            self._assembler.transform(self._with_rates(lexical_features(df))))
        return scored.select(*keep, vector_to_array("__p")[1].alias("block_score"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.5,
               max_rows: int = 50_000) -> DataFrame:
    """Allow or block every row of ``pages`` (``page_id``, ``url``).

    Hand-written rules decide first, the longest that fits. The URLs they
    decide are also the labelled examples from which a model learns to judge
    the others. Returns ``page_id``, ``host``, ``path``, ``rule`` (null where
    none fits), ``verdict`` and ``block_score`` (null where a rule decides).

    Null URLs and those without ``://`` have an empty host and path and are
    judged by the model like any other. Where the rules give no examples of
    both kinds, what they leave open is allowed. Repeated rows are judged one
    by one, other columns are ignored, and no rows give no rows.
    """
    rows = (pages.select("page_id", "url")
            .withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
            .withColumn("__rule", match_rule(F.col("host"), F.col("path"), rules)))
    decided = F.col("__rule").isNotNull()
    examples = rows.where(decided).select(
        "url", "host", "path", (F.col("__rule.verdict") == "block").cast("int").alias("blocked"))
    model = UrlModel.fit(examples, max_rows)
    scored = model.score(rows) if model else rows.withColumn("block_score", F.lit(0.0))
    return scored.select(
        "page_id", "host", "path", F.col("__rule.site").alias("rule"),
        F.coalesce(F.col("__rule.verdict"), F.when(F.col("block_score") >= threshold, "block")
                   .otherwise("allow")).alias("verdict"),
        F.when(~decided, F.col("block_score")).alias("block_score"))
