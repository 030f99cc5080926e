import pytest

from table_helpers import assert_same_rows, duck_views, scale_dir
from lotwise.plans import listings


@pytest.mark.parametrize("sf", ["0.001", "0.01"])
def test_silver_matches_sql(spark, duck, sf):
    root = scale_dir(sf)
    duck_views(duck, root)
    assert_same_rows(listings.silver_listings(spark, root), duck, listings.SILVER_LISTINGS_SQL)


def test_jobs_that_do_not_read_the_key_never_hash_it(spark):
    prices = listings.silver_listings(spark, scale_dir("0.001")).select("Price")
    assert "sha2(" not in prices._jdf.queryExecution().optimizedPlan().toString()
