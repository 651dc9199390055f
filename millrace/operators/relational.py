"""Small relational helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first in ``order`` (put newest first).

    Implemented as a single aggregation of ``max(struct(order..., row))`` so
    a hot key is combined map-side instead of being sorted in one task.
    """
    cols = [c for c in df.columns]
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      F.struct(*cols).alias("_row"))
    return (df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
              .select("_best._row.*"))
