"""Helpers that compare Spark results with DuckDB over the test tables."""

import math
import os

TABLES = [
    "car_listings", "landed_files", "model_versions", "model_weights", "model_trees",
    "stage_transitions", "registry_events", "automl_trials",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    """Folder of one scale ("0.001", "0.01", "0.1") or of the odd-rows copy ("odd")."""
    return os.path.join(data_root(), sf if sf == "odd" else f"sf{sf}")


def duck_views(con, root):
    for t in TABLES:
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")


def normalise(value, digits=6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    return value


def rows_of(records, digits=6):
    return sorted((tuple(normalise(v, digits) for v in r) for r in records), key=repr)


def assert_same_rows(spark_df, con, sql, digits=6):
    expected = con.sql(sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == [c for c in expected.columns], (spark_df.columns, expected.columns)
    exp_rows = rows_of(expected.fetchall(), digits)
    got_rows = rows_of([tuple(r) for r in got], digits)
    assert len(got_rows) == len(exp_rows)
    assert got_rows == exp_rows
