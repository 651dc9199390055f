from pyspark.sql import functions as F

from millrace.llm.large_groups import join_groups


def test_large_and_small_groups_join_alike(spark):
    rows = spark.range(5000).selectExpr("id", "if(id % 3 = 0, -1, id div 2) as key")
    groups = rows.groupBy("key").agg(F.count("*").alias("size"), F.min("id").alias("first")).where("key <> 7")
    plain, got = rows.join(groups, "key"), join_groups(rows, groups, "key", "size")
    assert got.columns == plain.columns and got.count() == plain.count() > 4000
    assert got.exceptAll(plain).isEmpty()
    assert join_groups(rows.limit(0), groups.limit(0), "key", "size").count() == 0
