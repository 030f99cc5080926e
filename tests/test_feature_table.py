import pytest

from lotwise.functions import listing as L
from lotwise.operators.feature_table import check_key, conflicting_keys, key_agreement, keyed_rows
from lotwise.plans.features import CONFLICTS_TABLE, publish_feature_table
from lotwise.plans.lake import open_lake

KEYS = ["ab12", "AB12", "aB12", "ab1", "0ab1", "a", "61", "", "no hash", None]


def test_keys_of_any_form_keep_their_value(spark):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(KEYS)] + [("61", 99), ("a", 5)], "k string, x int")
    found = {r.k: (r.rows, r.conflict) for r in key_agreement(rows, "k", ["x", "k"]).collect()}
    assert found == {k: (2, k == "61") if k in ("a", "61") else (1, False) for k in KEYS}
    assert {tuple(r) for r in keyed_rows(rows, "k", ["x", "k"]).collect()} == {(k, i) for i, k in enumerate(KEYS) if k != "61"}
    assert [tuple(r) for r in conflicting_keys(rows, "k", ["x", "k"]).collect()] == [("61", 2)]


def test_hashes_are_grouped_as_bytes(spark):
    rows = spark.range(3).selectExpr("sha2(string(id), 256) k", "id x")
    plan = key_agreement(rows, "k", ["k", "x"])._jdf.queryExecution().optimizedPlan().toString()
    assert "min(struct(x," in plan and "unhex" in plan


def test_check_key(spark):
    keys = lambda *values: spark.createDataFrame([(v,) for v in values], "k string")
    check_key(keys(*KEYS[:-1]), "k")
    check_key(spark.range(5), "id")
    for bad in (keys("ab12", "ab12"), keys("x", "x"), keys("x", None)):
        with pytest.raises(ValueError):
            check_key(bad, "k")


def test_publishing_groups_the_listings_once(spark, tmp_path):
    lake, scans = open_lake(spark, "publish_check", str(tmp_path / "lake")), spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            scans.add(batch.num_rows)
            yield batch

    row = {c: "x" for c in L.SILVER_COLUMNS} | {"YOM": 1, "Mileage": 2}
    for keys, kept, conflicts in (("aab", ["b"], [("a", 2)]), ("aa", [], [("a", 2)]), ("bc", ["b", "c"], []), ("", [], [])):
        silver = spark.createDataFrame(
            [{**row, "uid": k, "Price": i} for i, k in enumerate(keys)], ", ".join(f"{c} {'int' if c in ('YOM', 'Mileage', 'Price') else 'string'}" for c in L.SILVER_COLUMNS))
        before = scans.value
        table = publish_feature_table(lake, silver.mapInArrow(seen, silver.schema))
        assert scans.value - before == len(keys)
        assert sorted(r.uid for r in table.collect()) == sorted(r.uid for r in lake.read("listing_features").collect()) == kept
        assert [tuple(r) for r in lake.read(CONFLICTS_TABLE).collect()] == conflicts
        assert table.columns == ["uid", *[c for c in L.SILVER_COLUMNS if c != "uid"]]
