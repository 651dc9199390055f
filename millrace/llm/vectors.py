"""Embedding vectors as whole numbers, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import scratch_path

# Squared distances of vectors within this range fit into 64 bits.
LARGEST = 1 << 24


def whole_vectors(rows: DataFrame, scale: int, length: int) -> DataFrame:
    """Add ``v``: floor(``scale`` * x) of every component x of ``embedding``.

    Rows go whose vector is null, has another ``length``, or holds a null or
    non-finite component. Components beyond ``LARGEST`` raise an error.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = lambda x: F.when(F.abs(x) * scale < LARGEST, F.floor(x.cast("double") * scale)
                             ).otherwise(F.raise_error(F.lit("a component is too large")))
    return (rows.where(F.col("embedding").isNotNull() & (F.size("embedding") == length) & finite)
            .withColumn("v", F.transform("embedding", lambda x: whole(x).cast("int"))))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length, one row each."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def lists(values: np.ndarray) -> pa.Array:
    """The rows of ``values`` as lists."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


def sum_arrays(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Sum over all batches of the integers that ``measure`` returns for one.

    Each task adds up its own batches; the size of the arrays bounds what is
    shuffled and what reaches the driver. No rows give an empty array.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(batch).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total)],
                                  names=["cell", "total"])
    cells = (rows.mapInArrow(add, "cell long, total long")
             .groupBy("cell").agg(F.sum("total").alias("total")).collect())
    found = np.zeros(len(cells), dtype=np.int64)
    for cell, total in cells:
        found[cell] = total
    return found


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder, so that they are worked out once
    and the planner knows their size."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
