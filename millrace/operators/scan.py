"""Distributed prefix scans (running sum, running minimum, forward fill).

A window ``partitionBy(key).orderBy(...)`` puts every row of a key in one
task. When one key holds a large share of the data (one institutional fund
position can hold a third of all trades) that task becomes the whole job.
These helpers split each key into ordered *buckets*, scan each bucket in its
own window partition, and add a carry computed from the totals of earlier
buckets of the same key (a small table: one row per key and bucket).

The bucket column must be non-decreasing along the scan order within a key,
for example the trade date when scanning trades ordered by date and serial.
``keys`` must hold no nulls; callers pack nullable key parts into a struct,
which compares null fields as equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CARRY = "_scan_carry"


def _frame(keys, bucket, order, inclusive):
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    upper = Window.currentRow if inclusive else -1
    return w.rowsBetween(Window.unboundedPreceding, upper)


def _bucket_frame(keys, bucket):
    return (Window.partitionBy(*keys).orderBy(bucket)
            .rowsBetween(Window.unboundedPreceding, -1))


def _with_carry(df: DataFrame, keys, bucket, carry: DataFrame) -> DataFrame:
    return df.join(carry, [*keys, bucket], "left")


def prefix_sum(df: DataFrame, keys: Sequence[str], bucket: str,
               order: Sequence[Column | str], value: Column | str, out: str,
               inclusive: bool = True) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows of the key.

    ``inclusive`` counts the current row too. Nulls count as nothing.
    """
    v = F.col(value) if isinstance(value, str) else value
    totals = df.groupBy(*keys, bucket).agg(F.sum(v).alias("_bucket_sum"))
    carry = totals.select(
        *keys, bucket,
        F.sum("_bucket_sum").over(_bucket_frame(keys, bucket)).alias(_CARRY))
    inner = F.sum(v).over(_frame(keys, bucket, order, inclusive))
    return (_with_carry(df, keys, bucket, carry)
            .withColumn(out, F.coalesce(F.col(_CARRY), F.lit(0))
                        + F.coalesce(inner, F.lit(0)))
            .drop(_CARRY))


def prefix_min(df: DataFrame, keys: Sequence[str], bucket: str,
               order: Sequence[Column | str], value: Column | str, out: str,
               out_exclusive: str | None = None) -> DataFrame:
    """Add ``out``: the minimum of ``value`` over rows of the key up to and
    including this one; and, when ``out_exclusive`` is given, over the rows
    strictly before it (null on the first row). One carry serves both.
    """
    v = F.col(value) if isinstance(value, str) else value
    totals = df.groupBy(*keys, bucket).agg(F.min(v).alias("_bucket_min"))
    carry = totals.select(
        *keys, bucket,
        F.min("_bucket_min").over(_bucket_frame(keys, bucket)).alias(_CARRY))
    out_df = (_with_carry(df, keys, bucket, carry)
              .withColumn(out, F.least(F.col(_CARRY), F.min(v).over(
                  _frame(keys, bucket, order, True)))))
    if out_exclusive:
        out_df = out_df.withColumn(out_exclusive, F.least(F.col(_CARRY), F.min(v).over(
            _frame(keys, bucket, order, False))))
    return out_df.drop(_CARRY)


def forward_fill(df: DataFrame, keys: Sequence[str], bucket: str,
                 order: Sequence[Column | str],
                 values: dict[str, str]) -> DataFrame:
    """Add, for each ``out: value`` pair, the last non-null ``value`` at or
    before each row.

    Values may be structs, so several fields travel together; all pairs share
    one summary, one carry and one join.
    """
    order_cols = [(F.col(o) if isinstance(o, str) else o).alias(f"_k{i}")
                  for i, o in enumerate(order)]
    # One summary row per bucket: for each value its last non-null entry.
    summary = df.groupBy(*keys, bucket).agg(*[
        F.max(F.when(F.col(v).isNotNull(),
                     F.struct(*order_cols, F.col(v).alias("_v")))).alias(f"_b_{o}")
        for o, v in values.items()])
    bucket_w = _bucket_frame(keys, bucket)
    carry = summary.select(*keys, bucket, *[
        F.last(f"_b_{o}._v", ignorenulls=True).over(bucket_w).alias(f"_c_{o}")
        for o in values])
    row_w = _frame(keys, bucket, order, True)
    out = _with_carry(df, keys, bucket, carry)
    for o, v in values.items():
        out = out.withColumn(o, F.coalesce(F.last(v, ignorenulls=True).over(row_w),
                                           F.col(f"_c_{o}")))
    return out.drop(*[f"_c_{o}" for o in values])
