"""Jobs that keep current-state tables of listings and features, and profile the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions import listing as L
from lotwise.operators import listing_state as LS
from lotwise.operators import profiling as P
from lotwise.operators.cleaning import build_silver
from lotwise.operators.feature_table import last_per_key, table_columns
from lotwise.plans.features import FEATURE_TABLE
from lotwise.plans.lake import Lake, open_lake, table_of_source
from lotwise.plans.listings import raw_listings, silver_listings, silver_listings_sql

LATEST_LISTINGS_TABLE = "listings_current"
BATCHES_TABLE = "listing_feature_batches"
BATCH_CONFLICTS_TABLE = "listing_feature_batch_conflicts"

# DuckDB statements over the raw tables that state what these jobs return.
LATEST_LISTINGS_SQL = """
SELECT listing_id, seller_id, Model, Make, YOM, Color, Used, Transmission, Mileage, Price, Location,
       posted_at, scraped_at, source_file
FROM car_listings
QUALIFY row_number() OVER (
  PARTITION BY listing_id
  ORDER BY scraped_at DESC, posted_at DESC NULLS LAST, seller_id DESC NULLS LAST,
           Model COLLATE "C" DESC NULLS LAST, Make COLLATE "C" DESC NULLS LAST, YOM DESC NULLS LAST,
           Color COLLATE "C" DESC NULLS LAST, Used COLLATE "C" DESC NULLS LAST,
           Transmission COLLATE "C" DESC NULLS LAST, Mileage COLLATE "C" DESC NULLS LAST,
           Price DESC NULLS LAST, Location COLLATE "C" DESC NULLS LAST,
           source_file COLLATE "C" DESC NULLS LAST) = 1
"""

MONTHLY_FEATURE_MERGE_SQL = f"""
WITH s AS ({silver_listings_sql("date_trunc('month', scraped_at)", "batch_month")}),
g AS (
  SELECT uid, batch_month, any_value(Model) AS Model, any_value(Make) AS Make, any_value(YOM) AS YOM,
         any_value(Color) AS Color, any_value(Used) AS Used, any_value(Transmission) AS Transmission,
         any_value(Mileage) AS Mileage, any_value(Price) AS Price, any_value(Area) AS Area,
         any_value(City) AS City
  FROM s GROUP BY uid, batch_month
  HAVING count(DISTINCT (Model, Make, YOM, Color, Used, Transmission, Mileage, Price, Area, City)) = 1
)
SELECT uid, Model, Make, YOM, Color, Used, Transmission, Mileage, Price, Area, City
FROM g QUALIFY row_number() OVER (PARTITION BY uid ORDER BY batch_month DESC) = 1
"""


def _profile_sql() -> str:
    cols = [
        ("listing_id", "n"), ("seller_id", "n"), ("Model", "s"), ("Make", "s"), ("YOM", "n"),
        ("Color", "s"), ("Used", "s"), ("Transmission", "s"), ("Mileage", "s"), ("Price", "n"),
        ("Location", "s"), ("posted_at", "t"), ("scraped_at", "t"), ("source_file", "s"),
    ]

    def text(expr, kind):
        if kind == "t":
            return f"strftime({expr}, '%Y-%m-%d %H:%M:%S.%f')"
        return f"CAST({expr} AS VARCHAR)"

    parts = []
    for name, kind in cols:
        lo = f'min("{name}")' if kind != "s" else f'min("{name}" COLLATE "C")'
        hi = f'max("{name}")' if kind != "s" else f'max("{name}" COLLATE "C")'
        parts.append(
            f"SELECT '{name}' AS column_name, count(\"{name}\") AS non_null, "
            f"count(*) - count(\"{name}\") AS nulls, count(DISTINCT \"{name}\") AS distinct_values, "
            f"{text(lo, kind)} AS min_value, {text(hi, kind)} AS max_value FROM car_listings"
        )
    return "\nUNION ALL\n".join(parts)


LISTING_PROFILE_SQL = _profile_sql()


def latest_listing_state(lake: Lake, batch: DataFrame, table: str = LATEST_LISTINGS_TABLE) -> DataFrame:
    """Upsert a batch of scraped rows into the current-state table, by listing_id.

    The merged rows are a new version of the table: a failure leaves the old one in place.
    """
    if lake.spark.catalog.tableExists(lake.name(table)):
        return lake.overwrite(LS.upsert_latest(lake.read(table), batch), table)
    return lake.overwrite(LS.latest_per_listing(batch), table)


def merge_latest_listings(spark: SparkSession, root: str) -> DataFrame:
    """The current state of every listing, after merging the raw table of this source into it."""
    return latest_listing_state(open_lake(spark), raw_listings(spark, root), table_of_source(LATEST_LISTINGS_TABLE, root))


def merge_feature_batches(lake: Lake, silver: DataFrame, batch_col: str, table: str) -> DataFrame:
    """Upsert batches of silver rows into a stored feature table, by uid; returns it without ``batch_col``.

    The keys whose rows differ within a batch are reported, and left as they are.
    """
    agreed, conflicts = lake.overwrite_split(
        LS.agreement_by_batch(silver, batch_col), "conflict", BATCHES_TABLE, [*table_columns(), batch_col])
    lake.overwrite(conflicts.select(batch_col, L.KEY, "rows"), BATCH_CONFLICTS_TABLE)
    batches = last_per_key(agreed, batch_col)
    if lake.spark.catalog.tableExists(lake.name(table)):
        batches = LS.upsert_agreed(lake.read(table), batches, batch_col)
    return lake.overwrite(batches, table).drop(batch_col)


def upsert_listing_features(spark: SparkSession, root: str) -> DataFrame:
    """Merge the listings scraped in each month, in month order, into this source's feature table."""
    silver = build_silver(raw_listings(spark, root), keep=("scraped_at",)).withColumn(
        "batch_month", F.date_format("scraped_at", "yyyy-MM")
    )
    return merge_feature_batches(open_lake(spark), silver, "batch_month", table_of_source(f"{FEATURE_TABLE}_monthly", root))


def profile_listings(spark: SparkSession, root: str) -> DataFrame:
    return P.profile_columns(raw_listings(spark, root))


def approx_distinct_listings_by_make(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_distinct_by(raw_listings(spark, root), "Make", "listing_id")


def approx_price_quantiles_by_make(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_quartiles_by(silver_listings(spark, root), "Make", "Price")
