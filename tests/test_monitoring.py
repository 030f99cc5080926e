import pytest

from table_helpers import assert_same_rows, duck_views, rows_of, scale_dir
from lotwise.plans import monitoring

WEIGHTS_SCHEMA = "model_name STRING, version INT, term STRING, level STRING, weight DOUBLE, fill_value DOUBLE"
ROWS_SCHEMA = (
    "seller_id BIGINT, Model STRING, Make STRING, YOM INT, Color STRING, Used STRING, "
    "Transmission STRING, Mileage INT, Price BIGINT, Area STRING, City STRING"
)


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (monitoring.version_drift_by_make, monitoring.VERSION_DRIFT_BY_MAKE_SQL),
    (monitoring.seller_price_outliers, monitoring.SELLER_PRICE_OUTLIERS_SQL),
], ids=["drift", "outliers"])
def test_monitoring_jobs_match_sql(spark, duck, sf, job, sql):
    root = scale_dir(sf)
    duck_views(duck, root)
    assert_same_rows(job(spark, root), duck, sql)


def _weights(spark):
    # Two versions of one model: an intercept, a mileage slope with its fill value, two make levels.
    return spark.createDataFrame([
        ("m", 1, "intercept", None, 100.0, None),
        ("m", 1, "Mileage", None, 1.0, 50.0),
        ("m", 1, "Make", "A", 10.0, None),
        ("m", 1, "Make", "B", 20.0, None),
        ("m", 2, "intercept", None, 200.0, None),
        ("m", 2, "Mileage", None, 2.0, 10.0),
        ("m", 2, "Make", "A", -50.0, None),
        ("m", 2, "Make", "A", -50.0, None),
    ], WEIGHTS_SCHEMA)


def _rows(spark):
    def row(seller, make, mileage, price):
        return (seller, "x", make, 2015, "White", "Used", "Manual", mileage, price, "Area", "City")

    return spark.createDataFrame([
        row(1, "A", 10, 1000),
        row(1, "A", 10, 1000),   # repeated row
        row(1, "A", None, 100),  # missing mileage takes the fill value
        row(2, "B", 5, 50),
        row(2, "Z", 0, 400),     # make without a weight; price exactly twice the prediction
        row(3, "A", -300, 10),   # negative prediction under version 2
    ], ROWS_SCHEMA)


def test_outliers_on_built_rows(spark):
    got = monitoring.price_outliers_by_seller(_rows(spark), _weights(spark), "m", 2)
    # Version 2 predicts 170, 170, 170, 210, 200 and -450.
    assert rows_of(got.collect()) == rows_of([
        (1, "m", 2, 3, 2, 2, 0, 0, 2 / 3),
        (2, "m", 2, 2, 1, 0, 1, 0, 0.5),
    ])


def test_drift_on_built_rows(spark):
    got = monitoring.version_drift(_rows(spark), _weights(spark), "m", 1, 2)
    # Version 1 predicts 120, 120, 160, 125, 100 and -190.
    assert rows_of(got.collect()) == rows_of([
        ("m", 1, 2, "A", 4, 527.5, 52.5, 15.0, -37.5, 92.5),
        ("m", 1, 2, "B", 1, 50.0, 125.0, 210.0, 85.0, 85.0),
        ("m", 1, 2, "Z", 1, 400.0, 100.0, 200.0, 100.0, 100.0),
    ])


def test_outliers_cover_every_silver_listing_of_flagged_sellers(spark):
    from pyspark.sql import functions as F

    root = scale_dir("0.01")
    got = monitoring.seller_price_outliers(spark, root)
    silver = monitoring.cleaning.build_silver(monitoring.raw_listings(spark, root), keep=("seller_id",))
    per_seller = silver.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n"))
    mismatched = got.join(per_seller, "seller_id").where(F.col("n") != F.col("listings")).count()
    assert got.count() > 0 and mismatched == 0
