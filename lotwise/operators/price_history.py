"""Every listing's prices as dated periods that late rows can split, join or correct.

A stored period keeps the times at which its price was seen. So a row that arrives late finds
what it needs to correct the periods around it, and any order of arrival gives the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD_COLUMNS = ["listing_id", "Price", "valid_from", "valid_to", "previous_price"]


def price_periods(seen: DataFrame) -> DataFrame:
    """Periods of ``listing_id``, ``scraped_at``, ``posted_at`` and ``Price``, with the times ``seen``.

    Of rows with equal listing and time, that posted last counts, then the dearest. Rows
    without a price are left out.
    """
    counted = seen.where("Price is not null").groupBy("listing_id", "scraped_at").agg(F.max(F.struct("posted_at", "Price")).alias("r"))
    order = Window.partitionBy("listing_id").orderBy("scraped_at")
    price = F.col("r.Price")
    opens = F.coalesce(price != F.lag(price).over(order), F.lit(True)).cast("int")
    numbered = counted.withColumn("opens", opens).withColumn("period", F.sum("opens").over(order))
    periods = numbered.groupBy("listing_id", "period").agg(
        F.min("r.Price").alias("Price"), F.min("scraped_at").alias("valid_from"), F.collect_list(F.struct("scraped_at", "r.posted_at")).alias("seen"))
    in_turn = Window.partitionBy("listing_id").orderBy("valid_from")
    return periods.select(
        "listing_id", "Price", "valid_from", F.lead("valid_from").over(in_turn).alias("valid_to"), F.lag("Price").over(in_turn).alias("previous_price"), "seen")


def merge_prices(periods: DataFrame, rows: DataFrame) -> DataFrame:
    """Stored periods after new rows, which may be older than any of them. Periods of other listings stay as they are."""
    columns = ["listing_id", "scraped_at", "posted_at", "Price"]
    touched = rows.where("Price is not null").select("listing_id").distinct()
    again = periods.join(touched, "listing_id", "left_semi").select("listing_id", "Price", F.inline("seen")).select(*columns)
    return periods.join(touched, "listing_id", "left_anti").select(*periods.columns).unionByName(
        price_periods(again.unionByName(rows.select(*columns))))
