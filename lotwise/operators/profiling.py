"""Column profiles and approximate per-group statistics for dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from lotwise.operators.encoding import long_values

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _as_text(col: Column, dtype) -> Column:
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.date_format(col, TIMESTAMP_TEXT)
    if isinstance(dtype, DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: values, nulls, exact distinct values, smallest and largest value as text.

    Extremes use the column's own order (numbers numerically, times by time,
    text by code point). Counts and extremes come from one aggregate; distinct
    values from one grouped count over (column, value) pairs.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"n{i}"),
                 _as_text(F.min(c), f.dataType).alias(f"lo{i}"),
                 _as_text(F.max(c), f.dataType).alias(f"hi{i}")]
    stats = df.agg(*aggs).select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("non_null"),
                 (F.col("_rows") - F.col(f"n{i}")).alias("nulls"),
                 F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
        for i, f in enumerate(fields)
    ])).alias("s")).select("s.*")
    texts = df.select(*[_as_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in fields])
    distinct = (
        long_values(texts, [f.name for f in fields]).where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    return stats.join(F.broadcast(distinct), "column_name", "left").select(
        "column_name", "non_null", "nulls",
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_value", "max_value",
    )


def approx_distinct_by(df: DataFrame, group: str, counted: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``counted`` per group (HyperLogLog++), with the exact row count."""
    return df.groupBy(group).agg(
        F.approx_count_distinct(F.col(counted), rsd).alias("listings"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_quartiles_by(df: DataFrame, group: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate 25th, 50th and 75th percentiles (values present in the group)."""
    q = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy)
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        group, "rows",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )
