"""From raw documents to training shards, stage by stage.

Each stage takes the documents its predecessor kept. Its result is written to
the shared folder of the session and read again, so a stage that fails or loses
executors starts from stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.llm import queries as stages
from millrace.session import scratch_path
from millrace.sources.tables import scan_table

STAGES = [
    ("toxicity", stages.harmless_documents),
    ("near_duplicates", stages.distinct_documents),
    ("decontamination", stages.clean_of_benchmarks),
    ("mixing", stages.mixed_documents),
    ("sharding", stages.sharded_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = scan_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
