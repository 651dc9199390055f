"""Shards that all match the mixture of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.running import running_total, slice_of_hash, slice_of_share

OUTPUT = ["size", "text_crc32", "shard", "slot"]
ROW_OVERHEAD = 16


def interleave_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Cut ``docs`` into ``shards`` parts of equal row counts and equal mixture.

    Rows of a source are put in a seeded random order and dealt in turn to as
    many piles as there are shards, so that repeats of a row, which follow each
    other, part. A row's place in these piles, one after the other, divided by
    the size of its source, is its fractional rank. Sorting all rows
    by that rank interleaves the sources in proportion, and equal cuts of the
    sorted rows are the shards, so each holds its share of every source to
    within a few rows. Places count from an offset below 1 that differs by source,
    which spreads sources of few rows over all shards.

    Returns all input columns and ``size`` (bytes of the text and 16 for the
    row), ``text_crc32``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless
    from 0 within a shard). These replace input columns of the same names.

    Null texts count as empty, and rows without a source form a source of
    their own. Repeated rows are placed one by one. An empty table gives an
    empty result, and with fewer rows than shards some shards stay empty.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = (docs.drop(*[c for c in OUTPUT if c in docs.columns])
            .withColumns({"size": F.octet_length(body).cast("long") + ROW_OVERHEAD,
                          "text_crc32": F.crc32(body.cast("binary")),
                          "__source": F.struct("source")})
            .withColumn("__hash", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size"))
            .withColumn("__cut", slice_of_hash(F.col("__hash"))))
    one = F.lit(1).cast("long")
    rows = running_total(rows, ["__source"], "__cut", ["__hash"], one,
                         "__rank", "__of_source")
    offset = F.pmod(F.xxhash64(F.lit(seed), "__source"), F.lit(1 << 20)) / (1 << 20)
    dealt = F.expr(f"__rank % {shards} * (__of_source div {shards}) + __rank div {shards} "
                   f"+ least(__rank % {shards}, __of_source % {shards})")
    rows = (rows.withColumn("__share", (dealt + offset) / F.col("__of_source"))
            .withColumn("__cut", slice_of_share(F.col("__share"))))
    rows = running_total(rows, [], "__cut", ["__share", "__hash"], one,
                         "__place", "__rows")
    return (rows
            .withColumn("shard", F.expr(f"(__place * {shards}) div __rows").cast("int"))
            .withColumn("slot", F.expr(
                f"__place - (shard * __rows + {shards - 1}) div {shards}"))
            .select(*[c for c in docs.columns if c not in OUTPUT], *OUTPUT))
