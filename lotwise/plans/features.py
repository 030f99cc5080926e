"""Jobs that publish the listing feature table and keep it current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import feature_table as FT
from lotwise.plans.lake import Lake, open_lake
from lotwise.plans.listings import SILVER_LISTINGS_SQL, silver_listings

FEATURE_TABLE = "listing_features"
CONFLICTS_TABLE = "listing_feature_conflicts"

# DuckDB statement over the raw listings that states the feature table's rows.
LISTING_FEATURE_TABLE_SQL = f"""
SELECT uid, any_value(Model) AS Model, any_value(Make) AS Make, any_value(YOM) AS YOM,
       any_value(Color) AS Color, any_value(Used) AS Used, any_value(Transmission) AS Transmission,
       any_value(Mileage) AS Mileage, any_value(Price) AS Price, any_value(Area) AS Area,
       any_value(City) AS City
FROM ({SILVER_LISTINGS_SQL}) AS silver
GROUP BY uid
HAVING count(DISTINCT (Model, Make, YOM, Color, Used, Transmission, Mileage, Price, Area, City)) = 1
"""


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """The feature table's rows as a lazy plan: silver reduced to one row per agreeing uid."""
    return FT.keyed_rows(silver_listings(spark, root))


def publish_feature_table(lake: Lake, silver: DataFrame) -> DataFrame:
    """Write the feature table keyed by uid, and the conflicting keys beside it, in one pass over silver.

    The key is checked (never null, never repeated) before the table is bound;
    the description and key are stored as table properties.
    """
    columns = FT.table_columns()
    groups = FT.key_agreement(silver).select("rows", "conflict", *[f"row.{c}" for c in columns])
    table, conflicts = lake.overwrite_split(
        groups, "conflict", FEATURE_TABLE, columns,
        comment=FT.FEATURE_TABLE_DESCRIPTION,
        properties={"primary_key": "uid"},
    )
    lake.overwrite(conflicts.select("uid", "rows"), CONFLICTS_TABLE)
    FT.check_key(table)
    return table


def build_listing_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return publish_feature_table(open_lake(spark), silver_listings(spark, root))
