import math

import pytest
from pyspark.sql import functions as F

from table_helpers import assert_same_rows, duck_views, scale_dir
from lotwise.functions import listing as L
from lotwise.operators import listing_state as LS
from lotwise.operators.cleaning import build_silver
from lotwise.plans import state
from lotwise.plans.lake import open_lake

CASES = [
    (state.merge_latest_listings, state.LATEST_LISTINGS_SQL),
    (state.upsert_listing_features, state.MONTHLY_FEATURE_MERGE_SQL),
    (state.profile_listings, state.LISTING_PROFILE_SQL),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_state_jobs_match_sql(spark, duck, sf, job, sql):
    root = scale_dir(sf)
    duck_views(duck, root)
    assert_same_rows(job(spark, root), duck, sql)


def test_sequential_monthly_merges_equal_one_pass(spark):
    root = scale_dir("0.001")
    silver = build_silver(state.raw_listings(spark, root), keep=("scraped_at",)).withColumn(
        "m", F.date_format("scraped_at", "yyyy-MM"))
    months = sorted(r.m for r in silver.select("m").distinct().collect())
    table = LS.merged_by_batches(silver.limit(0), "m")
    for m in months:
        batch = silver.where(F.col("m") == m)
        table = spark.createDataFrame(LS.merge_feature_batch(table, batch).collect(), table.schema)
        replay = LS.merge_feature_batch(table, batch)
        assert sorted(map(tuple, replay.collect())) == sorted(map(tuple, table.collect()))
    one_pass = LS.merged_by_batches(silver, "m")
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, one_pass.collect()))


def test_replayed_batches_change_nothing(spark, tmp_path):
    silver = build_silver(state.raw_listings(spark, scale_dir("0.001")), keep=("scraped_at",)).withColumn(
        "m", F.date_format("scraped_at", "yyyy-MM"))
    lake = open_lake(spark, "replays", str(tmp_path / "lake"))
    early, late = silver.where("m < '2026-01'"), silver.where("m >= '2026-01'")
    for part in (early, late, early):
        merged = state.merge_feature_batches(lake, part, "m", "features")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, LS.merged_by_batches(silver, "m").collect()))
    raw = state.raw_listings(spark, scale_dir("0.001"))
    for part in (raw.where("scraped_at >= '2026-01-01'"), raw.where("scraped_at < '2026-02-01'")):  # late rows last
        current = state.latest_listing_state(lake, part)
    assert sorted(map(str, current.collect())) == sorted(map(str, LS.latest_per_listing(raw).collect()))


def test_conflicts_of_a_batch_are_reported_once_per_batch(spark, tmp_path):
    row = {c: "x" for c in L.SILVER_COLUMNS} | {"YOM": 1, "Mileage": 2}
    rows = [("a", "1", 5), ("a", "2", 6), ("a", "2", 7), ("b", "1", 5), ("b", "2", 6), ("c", "1", 1), ("c", "1", 2)]
    silver = spark.createDataFrame([{**row, "uid": k, "m": m, "Price": p} for k, m, p in rows])
    reads = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    lake = open_lake(spark, "batch_conflicts", str(tmp_path / "lake"))
    merged = state.merge_feature_batches(lake, silver.mapInArrow(seen, silver.schema), "m", "features")
    assert reads.value == len(rows)
    assert sorted((r.uid, r.Price) for r in merged.collect()) == [("a", 5), ("b", 6)]
    assert sorted(map(tuple, lake.read(state.BATCH_CONFLICTS_TABLE).collect())) == [("1", "c", 2), ("2", "a", 2)]


def test_approximate_aggregates_within_bounds(spark, duck):
    root = scale_dir("0.1")
    duck_views(duck, root)
    exact = dict(duck.sql("SELECT Make, count(DISTINCT listing_id) FROM car_listings GROUP BY Make").fetchall())
    got = {r.Make: r.listings for r in state.approx_distinct_listings_by_make(spark, root).collect()}
    assert set(got) == set(exact)
    errs = sorted(abs(got[k] - exact[k]) / exact[k] for k in exact)
    assert errs[-1] <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)

    from lotwise.plans.listings import SILVER_LISTINGS_SQL
    prices = {}
    for make, price in duck.sql(f"SELECT Make, Price FROM ({SILVER_LISTINGS_SQL}) s").fetchall():
        prices.setdefault(make, []).append(price)
    for r in state.approx_price_quantiles_by_make(spark, root).collect():
        values = sorted(prices[r.Make])
        assert r.rows == len(values)
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "returned price must be present in the group"
            slack = max(1, 0.01 * len(values))
            assert min(abs(k - target) for k in ranks) <= slack
