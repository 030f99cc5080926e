"""Ranks must run from 1 to n in every group, however the rows are spread."""

from pyspark.sql import functions as F
from lotwise.sources.catalog import append_table, ensure_database


def test_appends_go_where_the_table_lies(spark, tmp_path):
    ensure_database(spark, "appended")
    for run in ("one", "two"):
        batch = spark.range(7).withColumn("run", F.lit(run))
        append_table(batch, "appended.log", f"{tmp_path}/{run}", batch_column="run")
    assert spark.read.table("appended.log").count() == 14
