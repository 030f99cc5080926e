"""Bronze to silver to gold: cleaning car listings without leaving the JVM.

Silver is one projection and one filter over the raw rows: no shuffle, no
driver round trip, and the null filter is a plain predicate Catalyst can see.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import listing as L


def derive_listing_columns(raw: DataFrame) -> DataFrame:
    """Add the silver derivations next to the raw columns.

    Adds ``City``, ``Area``, ``mileage_value`` (parsed INT), ``uid`` (hash over the
    raw colour) and ``colour_bucket``. Raw columns stay untouched so callers can
    keep either form.
    """
    loc = F.col("Location")
    with_parts = raw.withColumns({
        "City": L.city_of(loc),
        "Area": L.area_of(loc),
        "mileage_value": L.parse_mileage(F.col("Mileage")),
    })
    hashed = [F.col("mileage_value") if c == "Mileage" else F.col(c) for c in L.UID_FIELDS]
    return with_parts.withColumns({
        "uid": L.row_uid(hashed),
        "colour_bucket": L.bucket_colour(F.col("Color")),
    })


def build_silver(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean raw listings into silver rows (11 columns, plus any ``keep`` columns).

    A row survives when every field of its key is non-null. These hold the raw
    colour, so a null colour drops the row even though its bucket would be
    ``Other``. Repeated rows stay. The fields are tested instead of the key, so
    jobs that don't read the key never hash it.
    """
    derived = derive_listing_columns(raw)
    fields = [F.col("mileage_value" if c == "Mileage" else c).isNotNull() for c in L.UID_FIELDS]
    return (
        derived.where(reduce(and_, fields))
        .select(
            "Model", "Make", "YOM",
            F.col("colour_bucket").alias("Color"),
            "Used", "Transmission",
            F.col("mileage_value").alias("Mileage"),
            "Price", "Area", "City", "uid",
            *keep,
        )
    )


def build_gold(silver: DataFrame) -> DataFrame:
    """Gold is silver without its hash key; no aggregation."""
    return silver.select(*L.GOLD_COLUMNS)


def quarantine_rejects(raw: DataFrame, keep: Sequence[str] = ("listing_id",)) -> DataFrame:
    """Raw rows that silver drops, with the first silver input that is null.

    Checks run in key order: Model, Make, YOM, raw Color, Used, Transmission,
    parsed Mileage, Price, Area, City. Silver plus quarantine is the input.
    """
    derived = derive_listing_columns(raw)
    checks = [("Mileage", "mileage_value") if c == "Mileage" else (c, c) for c in L.UID_FIELDS]
    reason = F.coalesce(*[F.when(F.col(src).isNull(), F.lit(name)) for name, src in checks])
    return (
        derived.where(F.col("uid").isNull())
        .select(*keep, *L.RAW_COLUMNS, reason.alias("reason"))
    )


def uid_collisions(silver: DataFrame) -> DataFrame:
    """Keys held by silver rows that differ in some column.

    One aggregation by ``uid``: the row count and the exact number of distinct
    whole rows, so exact repeats of one row never count as a collision.
    """
    whole_row = F.struct(*[F.col(c) for c in L.SILVER_COLUMNS])
    return (
        silver.groupBy("uid")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(whole_row).alias("variants"),
        )
        .where(F.col("variants") > 1)
    )
