"""Running totals over keys of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices per key. A key holding a third of 10^10 rows leaves under a million
# rows to one window partition; the table of slice totals stays small.
SLICES = 4096


def slice_of_hash(hashed: Column) -> Column:
    """Slice number, non-decreasing in a 64-bit hash."""
    return F.shiftright(hashed, 52)


def slice_of_share(share: Column) -> Column:
    """Slice number, non-decreasing in a share from 0 up to 1."""
    return F.least(F.floor(share * SLICES), F.lit(SLICES - 1))


def running_total(df: DataFrame, keys: Sequence[str], cut: str,
                  order: Sequence[str], value: Column, before: str,
                  total: str) -> DataFrame:
    """Add ``before``, the sum of ``value`` over earlier rows of the key, and
    ``total``, its sum over the whole key.

    ``cut`` splits each key into slices along ``order``. Rows are summed within
    a slice; the sums of earlier slices come from a table with one row per key
    and slice, so no task has to hold a whole key. Keys must not be null.
    """
    slices = df.groupBy(*keys, cut).agg(F.sum(value).alias("__slice"))
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy(cut).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        *keys, cut,
        F.coalesce(F.sum("__slice").over(earlier), F.lit(0)).alias("__earlier"),
        F.sum("__slice").over(whole).alias(total))
    inside = (Window.partitionBy(*keys, cut).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.join(slices, [*keys, cut])
            .withColumn(before, F.col("__earlier")
                        + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("__earlier"))
