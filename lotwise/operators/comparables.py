"""What like cars are offered for: ranks and medians over all other listings of a sliding range.

Listings of one make, model and price are counted first. Each count then joins the ranges
around its own year, the year before and the year after, where running totals give every price
its rank. A listing's own count and rank follow from one join, and the middle price without it
can only be one of two, so a popular model is never gathered and no pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators.ranking import running_totals

YEARS_APART = 1


def comparable_prices(rows: DataFrame, years: int = YEARS_APART) -> DataFrame:
    """Add ``comparables``, ``cheaper`` and ``median_price`` over other rows of equal Make and Model, up to ``years`` apart in YOM."""
    around = F.explode(F.sequence(F.col("YOM").cast("bigint") - years, F.col("YOM").cast("bigint") + years)).alias("around")
    counts = rows.groupBy("Make", "Model", "YOM", "Price").agg(F.count(F.lit(1)).alias("n"))
    spread = counts.select("Make", "Model", around, "Price", "n").groupBy("Make", "Model", "around", "Price").agg(F.sum("n").alias("n"))
    cell = ["Make", "Model", "around"]
    ranked = running_totals(spread, cell, ["Price"], "n", name="cheaper")

    totals = ranked.groupBy(*cell).agg((F.sum("n") - 1).alias("comparables"))
    middle = F.ceil(F.col("comparables") / 2)
    last = F.col("cheaper") + F.col("n")
    # With the listing itself taken out, the middle is at its old rank or one further.
    holds = lambda rank: F.max(F.when((F.col("cheaper") < rank) & (rank <= last), F.col("Price")))
    middles = ranked.join(totals, cell).groupBy(*cell, "comparables").agg(holds(middle).alias("_middle"), holds(middle + 1).alias("_next"))

    known = ranked.join(middles, cell).withColumnRenamed("around", "YOM")
    median = (
        F.when(F.col("comparables") == 0, None).when(middle <= F.col("cheaper"), F.col("_middle"))
        .when(middle < last, F.col("Price")).otherwise(F.col("_next")))
    measures = known.select("Make", "Model", F.col("YOM").cast(rows.schema["YOM"].dataType).alias("YOM"), "Price", "comparables", "cheaper", median.alias("median_price"))
    return rows.join(measures, ["Make", "Model", "YOM", "Price"]).select(*rows.columns, "comparables", "cheaper", "median_price")
