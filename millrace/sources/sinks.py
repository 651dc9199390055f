"""Table writers.

Writers take explicit paths. Nothing here deletes anything except through
Spark's own overwrite of the target it is asked to write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").format(fmt).save(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append the rows of ``df`` to the table at ``path``."""
    df.write.mode("append").format(fmt).save(path)


def overwrite_partitions(df: DataFrame, path: str, by: str | Sequence[str],
                         cluster: bool = True) -> None:
    """Replace only the partitions of ``path`` present in ``df``.

    ``cluster`` first repartitions on the partition columns so every task
    writes whole partitions (one file per partition instead of one per task).
    """
    cols = [by] if isinstance(by, str) else list(by)
    out = df.repartition(*cols) if cluster else df
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols).parquet(path))


def write_bulk_documents(docs: DataFrame, path: str, index: str,
                         id_column: str,
                         max_records_per_file: int = 1000) -> None:
    """Write documents as newline-delimited bulk-index files.

    Each record is an action line ``{"index": {"_index", "_id"}}`` followed by
    the document as JSON; files hold at most ``max_records_per_file``
    documents so each file is one bulk request.
    """
    action = F.to_json(F.struct(F.struct(
        F.lit(index).alias("_index"),
        F.col(id_column).cast("string").alias("_id")).alias("index")))
    body = F.to_json(F.struct(*docs.columns), {"ignoreNullFields": "false"})
    (docs.select(F.concat_ws("\n", action, body).alias("value"))
         .write.mode("overwrite")
         .option("maxRecordsPerFile", max_records_per_file)
         .text(path))
