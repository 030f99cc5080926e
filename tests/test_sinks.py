import pytest
from pyspark.sql import functions as F

from lotwise.plans.lake import open_lake


def latest(df):
    return df.groupBy("k").agg(F.max("v").alias("v"))


@pytest.mark.parametrize("step", ["write", "switch"])
def test_a_failed_replacement_leaves_the_old_table(spark, tmp_path, monkeypatch, step):
    lake = open_lake(spark, f"crash_{step}", str(tmp_path / step))
    lake.overwrite(spark.range(5), "numbers")
    rows = lake.read("numbers").select((F.col("id") + 1).alias("id"))  # reads the table it replaces
    if step == "write":
        rows = rows.withColumn("id", F.col("id") + F.udf(lambda i: 1 // (i - 5), "long")("id"))
        with pytest.raises(Exception):
            lake.overwrite(rows, "numbers")
    else:
        with monkeypatch.context() as broken:
            sql = type(spark).sql
            broken.setattr(type(spark), "sql", lambda self, text, *a, **k: 1 // 0 if "SET LOCATION" in text else sql(self, text, *a, **k))
            with pytest.raises(ZeroDivisionError):
                lake.overwrite(rows, "numbers")
    assert sorted(r.id for r in lake.read("numbers").collect()) == [0, 1, 2, 3, 4]
    lake.overwrite(lake.read("numbers").select((F.col("id") + 1).alias("id")), "numbers")
    assert sorted(r.id for r in lake.read("numbers").collect()) == [1, 2, 3, 4, 5]
    lake.overwrite(spark.range(2).withColumn("more", F.lit("x")), "numbers")
    assert lake.read("numbers").columns == ["id", "more"]
