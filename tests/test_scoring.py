import pytest

from table_helpers import assert_same_rows, duck_views, scale_dir
from lotwise.plans import features, scoring

CASES = [
    (features.build_listing_feature_table, features.LISTING_FEATURE_TABLE_SQL),
    (scoring.score_listings_by_version, scoring.SCORED_FEATURE_TABLE_SQL),
    (scoring.price_error_metrics_by_version, scoring.PRICE_ERROR_BY_VERSION_SQL),
    (scoring.price_error_by_make, scoring.PRICE_ERROR_BY_MAKE_SQL),
    (scoring.check_version_predicts, scoring.VERSION_PREDICTS_SQL),
    (scoring.score_raw_listings, scoring.RAW_LISTING_SCORES_SQL),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_scoring_jobs_match_sql(spark, duck, sf, job, sql):
    root = scale_dir(sf)
    duck_views(duck, root)
    assert_same_rows(job(spark, root), duck, sql)


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (scoring.linear_price_attributions, scoring.LINEAR_ATTRIBUTIONS_SQL),
    (scoring.rank_feature_importance, scoring.FEATURE_IMPORTANCE_SQL),
], ids=["attributions", "importance"])
def test_attribution_jobs_match_sql(spark, duck, sf, job, sql):
    root = scale_dir(sf)
    duck_views(duck, root)
    assert_same_rows(job(spark, root), duck, sql, digits=5)


def test_attributions_add_up_to_prediction_gap(spark):
    from pyspark.sql import functions as F

    root = scale_dir("0.01")
    attrs = scoring.linear_price_attributions(spark, root)
    scored = scoring.score_listings_by_version(spark, root)
    bg_mean = scoring.linear.score_version(
        scoring.silver_listings(spark, root), scoring._weights(spark, root),
        "listing_price_baseline", scored.first()["version"],
    ).agg(F.avg("predictions")).first()[0]
    sums = attrs.groupBy("uid").agg(F.sum("phi").alias("s"))
    gap = scored.join(sums, "uid").select((F.col("predictions") - F.lit(bg_mean) - F.col("s")).alias("d"),
                                          F.col("predictions"))
    worst = gap.agg(F.max(F.abs("d") / F.greatest(F.abs("predictions"), F.lit(1.0)))).first()[0]
    assert worst < 1e-6


def test_inline_broadcast_and_shuffled_levels_score_alike(spark, monkeypatch):
    from table_helpers import rows_of

    root = scale_dir("odd")
    plans = [scoring.score_listings_by_version(spark, root)]
    monkeypatch.setattr(scoring.linear, "INLINE_LEVELS", 0)
    plans.append(scoring.score_listings_by_version(spark, root))
    monkeypatch.setattr(scoring.linear, "BROADCAST_LEVEL_ROWS", 0)
    plans.append(scoring.score_listings_by_version(spark, root))
    results = [rows_of(p.select("uid", "predictions").collect(), digits=9) for p in plans]
    assert results[0] and results[0] == results[1] == results[2]


def test_only_versions_that_might_overflow_are_scored(spark, monkeypatch):
    rows = spark.createDataFrame([(10, 2015, "Toyota", 5)], "Mileage int, YOM int, Make string, Price long").selectExpr(
        "*", "'x' Used", "'x' City", "'x' Color", "'x' Transmission", "'x' Model", "'x' Area")
    weights = [("m", 1, "Mileage", None, -3.0, 7.0), ("m", 1, "Make", "Toyota", 9.0, None), ("m", 2, "Make", "Toyota", float("inf"), None),
               ("m", 3, "Make", "Other", float("inf"), None), ("m", 4, "Mileage", None, 1e308, None), ("m", 5, "Make", "Toyota", None, None)]
    weights = spark.createDataFrame(weights, "model_name string, version int, term string, level string, weight double, fill_value double")
    scored = []
    sums = scoring.linear.version_error_sums

    def watched(rows, weights, **kwargs):
        scored.extend(sorted(r.version for r in weights.select("version").distinct().collect()))
        return sums(rows, weights, **kwargs)

    monkeypatch.setattr(scoring.linear, "version_error_sums", watched)
    found = {r.version: r.finite for r in scoring.linear.finite_versions(rows, weights).collect()}
    assert found == {1: True, 2: False, 3: True, 4: False, 5: False}
    assert scored == [2, 3, 4, 5]
