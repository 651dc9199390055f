"""Mixing sources to tempered weights."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.running import running_total, slice_of_hash
from millrace.session import materialize

OUTPUT = ["tokens", "weight", "pass", "block", "slot"]
BYTES_PER_TOKEN = 4


@dataclass(frozen=True)
class Temperature:
    """How a source of ``t`` tokens is weighted: ``t ** exponent / norm``.

    A plan of ``budget`` tokens gives every source at least one full pass.
    """

    exponent: float
    norm: float
    budget: float


def fit_temperature(sources: DataFrame, min_entropy: float | None = None,
                    max_passes: float | None = None,
                    precision: float = 1e-6) -> Temperature:
    """Find the exponent for a table of sources with their ``tokens``.

    Exponent 1 keeps the natural shares, 0 makes all sources equal. The result
    is the smallest exponent at which no source is repeated over ``max_passes``
    times while every source is used in full once; or, with ``min_entropy``
    (a share of the entropy of equal weights), the largest one that reaches it.
    When both are given the repetition limit wins.

    Each job evaluates 15 exponents inside the bracket, four bisection steps at
    once, so the sources never leave the executors.
    """
    if min_entropy is None and max_passes is None:
        raise ValueError("give min_entropy or max_passes")
    log_t = F.log(F.col("tokens").cast("double"))
    top, low, count = sources.agg(F.max(log_t), F.min(log_t), F.count("*")).first()
    if not count:
        return Temperature(1.0, 1.0, 0.0)

    def passes(a):
        return math.exp((1 - a) * (top - low))

    def norms(points):
        """Sums of t^a and t^a log t, with t relative to the largest source."""
        rel = log_t - top
        return sources.agg(*[F.sum(F.exp(rel * a)) for a in points],
                           *[F.sum(F.exp(rel * a) * rel) for a in points]).first()

    def search(ok_at_high, keep_high):
        """Last exponent on the wanted side of the point where the test turns."""
        lo, hi = 0.0, 1.0
        while hi - lo > precision:
            points = [lo + (hi - lo) * i / 16 for i in range(1, 16)]
            good = ok_at_high(points)
            first = next((i for i, g in enumerate(good) if g), 15)
            lo, hi = ([lo, *points][first], [*points, hi][first])
        return hi if keep_high else lo

    exponent = 1.0
    if min_entropy is not None:
        goal = min_entropy * math.log(count)

        def too_uneven(points):
            got = norms(points)
            half = len(points)
            return [math.log(got[i]) - a * got[half + i] / got[i] < goal
                    for i, a in enumerate(points)]
        exponent = search(too_uneven, keep_high=False)
    if max_passes is not None:
        limit = 0.0 if passes(0.0) <= max_passes else search(
            lambda points: [passes(a) <= max_passes for a in points], keep_high=True)
        exponent = limit if min_entropy is None else max(exponent, limit)
    relative = norms([exponent])[0]
    norm = relative * math.exp(exponent * top)
    return Temperature(exponent, norm, norm * math.exp((1 - exponent) * top))


def mix_sources(docs: DataFrame, min_entropy: float | None = None,
                max_passes: float | None = None, block_tokens: int = 1_000_000,
                seed: int = 0) -> DataFrame:
    """Repeat and order ``docs`` so that sources appear in tempered shares.

    Weights follow :func:`fit_temperature`. The plan is a sequence of blocks of
    about ``block_tokens`` tokens in which each source fills its weight. A
    source runs through its documents in a seeded order, starts each further
    pass elsewhere in that order, and stops at its budget; rows of a block are
    permuted. Every document appears at least once.

    Returns one row per use of a document: all input columns, ``tokens`` (a
    fourth of the text's bytes, at least 1), ``weight`` of its source, ``pass``
    (from 0), ``block`` and ``slot`` (gapless from 0 within a block). These
    replace input columns of the same names.

    Null texts count as empty, rows without a source form a source of their
    own, repeated rows count one by one, and no rows give no rows.
    """
    size = F.octet_length(F.coalesce(F.col("text"), F.lit("")))
    rows = (docs.drop(*[c for c in OUTPUT if c in docs.columns])
            .withColumns({"tokens": F.greatest(
                F.ceil(size / BYTES_PER_TOKEN), F.lit(1)).cast("long"),
                "__source": F.struct("source"),
                "__hash": F.xxhash64(F.lit(seed), "doc_id", size)})
            .withColumn("__cut", slice_of_hash(F.col("__hash"))))
    sources = materialize(rows.groupBy("__source").agg(F.sum("tokens").alias("tokens")))
    plan = fit_temperature(sources, min_entropy, max_passes)
    blocks = max(1, math.ceil(plan.budget / block_tokens))

    rows = running_total(rows, ["__source"], "__cut", ["__hash"], F.col("tokens"),
                         "__before", "__total")
    total = F.col("__total")
    weight = F.pow(total.cast("double"), F.lit(plan.exponent)) / plan.norm
    rows = (rows.withColumn("weight", weight)
            # rounding keeps a full pass full
            .withColumn("__passes", F.greatest(F.lit(1.0), F.round(
                F.col("weight") * plan.budget / total, 6)))
            .withColumn("pass", F.explode(F.sequence(
                F.lit(0), F.ceil("__passes").cast("int") - 1)))
            .withColumn("__start", F.pmod(F.xxhash64(F.lit(seed), "__source", "pass"), total))
            .withColumn("__at", F.col("pass") * total
                        + F.pmod(F.col("__before") + F.col("__start"), total))
            .where(F.col("__at") < F.col("__passes") * total)
            .withColumn("block", F.floor(
                F.col("__at") / (F.col("__passes") * total) * blocks))
            .withColumn("__shuffled", F.xxhash64(F.lit(seed), "pass", "__hash")))
    # A block is bounded by its token budget, so one task can order it.
    place = F.row_number().over(Window.partitionBy("block").orderBy("__shuffled"))
    return (rows.withColumn("slot", place.cast("long") - 1)
            .select(*[c for c in docs.columns if c not in OUTPUT], *OUTPUT))
