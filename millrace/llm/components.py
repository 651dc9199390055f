"""Connected components of a graph held as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every node of ``links`` (``a``, ``b``).

    Randomised contraction: in each round every node joins the member of its
    neighbourhood, itself included, that comes first in a fresh random order,
    and the links are rewritten to those members. The graph shrinks by a
    constant share per round, so chains of any length end after a number of
    rounds logarithmic in their size. Links and labels stay distributed.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct())
    labels, turn = None, 0
    while not links.isEmpty():
        rank = lambda c, t=turn: F.struct(F.xxhash64(F.lit(t), c).alias("h"), F.col(c).alias("n"))
        both = links.union(links.select("b", "a"))
        chosen = materialize(
            both.groupBy("a").agg(F.min(rank("b")).alias("near"))
            .select(F.col("a").alias("node"), F.least("near", rank("a"))["n"].alias("root")))
        moved = chosen.withColumnRenamed("root", "next")
        if labels is None:
            labels = chosen
        else:
            labels = materialize(
                labels.join(moved.withColumnRenamed("node", "root"), "root", "left")
                .select("node", F.coalesce("next", "root").alias("root")))
        links = materialize(
            links.join(moved.select(F.col("node").alias("a"), F.col("next").alias("a2")), "a")
            .join(moved.select(F.col("node").alias("b"), F.col("next").alias("b2")), "b")
            .where("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct())
        turn += 1
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels
