"""Jobs that refine raw car listings into bronze, silver, gold and quarantine tables.

Each job takes the folder holding the raw tables. ``silver_listings`` is the
lazy silver plan the other jobs build on; the publishing jobs write their
tables and return them read back through the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.functions import listing as L
from lotwise.operators import cleaning
from lotwise.plans.lake import Lake, open_lake
from lotwise.sources.tables import CAR_LISTINGS, read_table

def silver_listings_sql(extra: str = "", alias: str = "") -> str:
    """DuckDB statement for silver over ``car_listings``; ``extra AS alias`` is added at the end."""
    tail = f", {extra} AS {alias}" if extra else ""
    out = f", {alias}" if extra else ""
    return rf"""
WITH parsed AS (
  SELECT Model, Make, YOM, Color, Used, Transmission,
         TRY_CAST(regexp_extract(regexp_replace(Mileage, 'Unavailable', '0', 'g'),
                                 '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS Mileage,
         Price,
         CASE WHEN strpos(Location, ',') > 0 THEN string_split(Location, ',')[2] END AS Area,
         string_split(Location, ',')[1] AS City{tail}
  FROM car_listings
), keyed AS (
  SELECT *, sha256(Model || Make || CAST(YOM AS VARCHAR) || Color || Used || Transmission
                   || CAST(Mileage AS VARCHAR) || CAST(Price AS VARCHAR) || Area || City) AS uid
  FROM parsed
)
SELECT Model, Make, YOM,
       CASE WHEN Color IN ('White', 'Black', 'Silver', 'Pearl', 'Red', 'Blue', 'Gray', 'Burgandy',
                           'Gold', 'Purple', 'Brown', 'Green', 'Orange', 'Yellow', 'Beige', 'Pink')
            THEN Color ELSE 'Other' END AS Color,
       Used, Transmission, Mileage, Price, Area, City, uid{out}
FROM keyed WHERE uid IS NOT NULL
"""


# DuckDB statements over the raw tables that state what the cleaning jobs return.
SILVER_LISTINGS_SQL = silver_listings_sql()

GOLD_LISTINGS_SQL = f"""
SELECT Model, Make, YOM, Color, Used, Transmission, Mileage, Price, Area, City
FROM ({SILVER_LISTINGS_SQL}) AS silver
"""

BRONZE_LISTINGS_SQL = """
SELECT Model, Make, YOM, Color, Used, Transmission, Mileage, Price, Location FROM car_listings
"""

QUARANTINED_LISTINGS_SQL = r"""
WITH parsed AS (
  SELECT *,
         TRY_CAST(regexp_extract(regexp_replace(Mileage, 'Unavailable', '0', 'g'),
                                 '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS m,
         CASE WHEN strpos(Location, ',') > 0 THEN string_split(Location, ',')[2] END AS a,
         string_split(Location, ',')[1] AS c
  FROM car_listings
)
SELECT listing_id, Model, Make, YOM, Color, Used, Transmission, Mileage, Price, Location,
       CASE WHEN Model IS NULL THEN 'Model' WHEN Make IS NULL THEN 'Make'
            WHEN YOM IS NULL THEN 'YOM' WHEN Color IS NULL THEN 'Color'
            WHEN Used IS NULL THEN 'Used' WHEN Transmission IS NULL THEN 'Transmission'
            WHEN m IS NULL THEN 'Mileage' WHEN Price IS NULL THEN 'Price'
            WHEN a IS NULL THEN 'Area' WHEN c IS NULL THEN 'City' END AS reason
FROM parsed
WHERE Model IS NULL OR Make IS NULL OR YOM IS NULL OR Color IS NULL OR Used IS NULL
   OR Transmission IS NULL OR m IS NULL OR Price IS NULL OR a IS NULL OR c IS NULL
"""

UID_COLLISIONS_SQL = f"""
SELECT uid, count(*) AS rows,
       count(DISTINCT (Model, Make, YOM, Color, Used, Transmission, Mileage, Price, Area, City)) AS variants
FROM ({SILVER_LISTINGS_SQL}) AS silver
GROUP BY uid
HAVING count(DISTINCT (Model, Make, YOM, Color, Used, Transmission, Mileage, Price, Area, City)) > 1
"""


def raw_listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CAR_LISTINGS)


def silver_listings(spark: SparkSession, root: str) -> DataFrame:
    """The lazy silver plan over ``<root>/car_listings``."""
    return cleaning.build_silver(raw_listings(spark, root))


def load_bronze(lake: Lake, raw: DataFrame) -> DataFrame:
    """Replace the bronze table with the nine raw listing columns, values unchanged."""
    return lake.overwrite(raw.select(*L.RAW_COLUMNS), "bronze")


def publish_silver(lake: Lake, raw: DataFrame) -> DataFrame:
    """Write bronze first, then replace silver and, beside it, the quarantine."""
    bronze = load_bronze(lake, raw.select(*L.RAW_COLUMNS))
    silver = lake.overwrite(cleaning.build_silver(bronze), "silver")
    return silver


def load_bronze_listings(spark: SparkSession, root: str) -> DataFrame:
    return load_bronze(open_lake(spark), raw_listings(spark, root))


def build_silver_listings(spark: SparkSession, root: str) -> DataFrame:
    return publish_silver(open_lake(spark), raw_listings(spark, root))


def build_gold_listings(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark)
    return lake.overwrite(cleaning.build_gold(silver_listings(spark, root)), "gold")


def quarantine_rejected_listings(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark)
    return lake.overwrite(cleaning.quarantine_rejects(raw_listings(spark, root)), "quarantine")


def listing_uid_collisions(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.uid_collisions(silver_listings(spark, root))
