"""Current-state tables over a stream of scraped listing rows, and monthly feature merges.

Both reduce rows per key with ordinary aggregates (``max`` of a struct led by
the ordering columns), which combine map-side; replaying rows already merged
gives the same state, and an older row can never win over a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import listing as L
from lotwise.operators.feature_table import key_agreement, last_per_key, table_columns

LISTING_KEY = "listing_id"
LISTING_COLUMNS = [
    "listing_id", "seller_id", "Model", "Make", "YOM", "Color", "Used", "Transmission", "Mileage",
    "Price", "Location", "posted_at", "scraped_at", "source_file",
]


def latest_per_listing(rows: DataFrame, key: str = LISTING_KEY,
                       order: Sequence[str] = ("scraped_at", "posted_at"),
                       columns: Sequence[str] = LISTING_COLUMNS) -> DataFrame:
    """One row per key: the greatest ``order`` (nulls lowest), remaining ties broken by the other columns."""
    rest = [c for c in columns if c not in (key, *order)]
    best = F.max(F.struct(*[F.col(c) for c in (*order, *rest)]))
    return rows.groupBy(key).agg(best.alias("r")).select(
        *[F.col(key) if c == key else F.col(f"r.{c}").alias(c) for c in columns]
    )


def upsert_latest(state: DataFrame, batch: DataFrame, key: str = LISTING_KEY) -> DataFrame:
    """Merge a batch into the current state: per key, the newest row of the two wins."""
    return latest_per_listing(state.unionByName(batch.select(*state.columns)), key)


def merge_feature_batch(table: DataFrame, batch_silver: DataFrame, key: str = L.KEY,
                        columns: Sequence[str] = L.SILVER_COLUMNS) -> DataFrame:
    """Insert new keys and replace existing ones with the batch's agreeing rows.

    Keys whose rows conflict inside the batch are left as they are. Merging the
    same batch twice gives the same table.
    """
    agreed = key_agreement(batch_silver, key, columns).where(~F.col("conflict"))
    ordered = [key, *[c for c in columns if c != key]]
    incoming = agreed.select(*[F.col(f"row.{c}").alias(c) for c in ordered])
    kept = table.join(incoming.select(key), key, "left_anti")
    return kept.unionByName(incoming)


def agreement_by_batch(silver: DataFrame, batch_col: str, key: str = L.KEY,
                       columns: Sequence[str] = L.SILVER_COLUMNS) -> DataFrame:
    """One row per batch and key: the row, how many rows it has (``rows``), and whether they differ (``conflict``)."""
    groups = key_agreement(silver, key, columns, within=[batch_col])
    return groups.select(*[F.col(f"row.{c}").alias(c) for c in table_columns(key, columns)], batch_col, "rows", "conflict")


def latest_agreed(silver: DataFrame, batch_col: str, key: str = L.KEY,
                  columns: Sequence[str] = L.SILVER_COLUMNS) -> DataFrame:
    """Each key's row of the last batch in which its rows agreed, with that batch in ``batch_col``.

    This is what merging batch after batch, in order, leaves of each key.
    """
    agreed = agreement_by_batch(silver, batch_col, key, columns).where(~F.col("conflict")).drop("rows", "conflict")
    return last_per_key(agreed, batch_col, key)


def upsert_agreed(table: DataFrame, batches: DataFrame, batch_col: str, key: str = L.KEY) -> DataFrame:
    """Insert the keys of ``latest_agreed`` rows, and replace rows that are from the same or an earlier batch.

    A replayed batch changes nothing, whichever batches were merged since.
    """
    rest = [c for c in table.columns if c not in (key, batch_col)]
    newest = F.max(F.struct(batch_col, F.col("_new"), *rest))
    both = table.withColumn("_new", F.lit(0)).unionByName(batches.withColumn("_new", F.lit(1)))
    return both.groupBy(key).agg(newest.alias("r")).select(*[F.col(key) if c == key else F.col(f"r.{c}").alias(c) for c in table.columns])


def merged_by_batches(silver: DataFrame, batch_col: str, key: str = L.KEY,
                      columns: Sequence[str] = L.SILVER_COLUMNS) -> DataFrame:
    """The table after merging every batch in ``batch_col`` order, in one pass."""
    return latest_agreed(silver, batch_col, key, columns).drop(batch_col)
