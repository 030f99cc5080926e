"""Keyed feature tables: one row per key, conflicting keys set aside.

Whether all rows of a key agree is decided by comparing the smallest and the
largest whole row of the key, two ordinary aggregates that combine map-side,
so a key's rows never have to meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lotwise.functions import listing as L

FEATURE_TABLE_DESCRIPTION = (
    "One row per distinct used-car offer, with the inputs and the target of the price models; "
    "uid identifies the offer."
)


def _short_key(rows: DataFrame, key: str) -> tuple[Column, Column]:
    """The key as bytes where it is a hash in hexadecimal digits, which halves it, and as it is elsewhere; the other one is null."""
    if rows.schema[key].dataType != StringType():
        return F.lit(None).cast("binary").alias("_bytes"), F.col(key).alias("_plain")
    packed = F.when(F.lower(F.hex(F.unhex(key))) == F.col(key), F.unhex(key))
    return packed.alias("_bytes"), F.when(packed.isNull(), F.col(key)).alias("_plain")


def _whole_key(rows: DataFrame, key: str) -> Column:
    """The key as it was before ``_short_key``."""
    textual = rows.schema[key].dataType == StringType()
    return F.coalesce(F.lower(F.hex("_bytes")), "_plain") if textual else F.col("_plain")


def key_agreement(rows: DataFrame, key: str = L.KEY, columns: Sequence[str] = L.SILVER_COLUMNS, within: Sequence[str] = ()) -> DataFrame:
    """Per key, and per value of ``within``: the row (when all rows agree), row count and whether the rows conflict."""
    rest = F.struct(*[F.col(c) for c in columns if c != key])
    return rows.groupBy(*_short_key(rows, key), *within).agg(
        F.min(rest).alias("_lo"), F.max(rest).alias("_hi"), F.count(F.lit(1)).alias("rows")
    ).withColumn(key, _whole_key(rows, key)).select(
        key, *within, "rows",
        (F.col("_lo") != F.col("_hi")).alias("conflict"),
        F.struct(*[F.col(key) if c == key else F.col(f"_lo.{c}").alias(c) for c in columns]).alias("row"),
    )


def last_per_key(rows: DataFrame, order: str, key: str = L.KEY) -> DataFrame:
    """Each key's row of the greatest ``order``, of which a key has no value twice."""
    best = F.max(F.struct(order, *[c for c in rows.columns if c not in (key, order)])).alias("_best")
    found = rows.groupBy(*_short_key(rows, key)).agg(best)
    return found.select(*[_whole_key(rows, key).alias(c) if c == key else F.col(f"_best.{c}").alias(c) for c in rows.columns])


def table_columns(key: str = L.KEY, columns: Sequence[str] = L.SILVER_COLUMNS) -> list[str]:
    return [key, *[c for c in columns if c != key]]


def keyed_rows(rows: DataFrame, key: str = L.KEY, columns: Sequence[str] = L.SILVER_COLUMNS) -> DataFrame:
    """One row per key whose rows are identical, with the columns in ``columns`` order."""
    agreed = key_agreement(rows, key, columns).where(~F.col("conflict"))
    return agreed.select(*[F.col(f"row.{c}").alias(c) for c in table_columns(key, columns)])


def conflicting_keys(rows: DataFrame, key: str = L.KEY, columns: Sequence[str] = L.SILVER_COLUMNS) -> DataFrame:
    return key_agreement(rows, key, columns).where(F.col("conflict")).select(key, "rows")


def check_key(table: DataFrame, key: str = L.KEY) -> None:
    """Fail unless ``key`` is never null and never repeated."""
    stats = table.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col(key)).alias("non_null"),
        F.count_distinct(F.when(F.col(key).isNotNull(), F.struct(*_short_key(table, key)))).alias("distinct"),
    ).first()
    if stats["non_null"] != stats["rows"] or stats["distinct"] != stats["rows"]:
        raise ValueError(f"key {key} is null or repeated: {stats.asDict()}")
