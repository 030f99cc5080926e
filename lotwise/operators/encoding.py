"""Vocabularies, one-hot slots, imputation and scaling, fitted as Spark aggregates.

Fitted state is a small table: one row per (column, value) or per slot. It is
joined back to the rows it encodes; those joins are broadcast once the table's
row count is checked against a limit, and run as shuffled joins beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import listing as L
from lotwise.operators.ranking import number_within

# Text columns of silver listings that get a frequency index.
INDEXED_COLUMNS = ["Model", "Make", "Color", "Used", "Transmission", "Area", "City"]
# Vocabulary tables up to this many rows are broadcast to the tasks that encode rows.
BROADCAST_VOCAB_ROWS = 2_000_000


def long_values(df: DataFrame, columns: Sequence[str], key: str | None = None) -> DataFrame:
    """(key?, column_name, value) for every row and column, values as text."""
    ids = [key] if key else []
    return df.select(
        *ids,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
        ])).alias("_cv"),
    ).select(*ids, "_cv.column_name", "_cv.value")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column, non-null value); hot values are combined map-side."""
    return (
        long_values(df, columns).where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    )


def frequency_index(df: DataFrame, columns: Sequence[str] = INDEXED_COLUMNS) -> DataFrame:
    """idx 0 for a column's most frequent value, then by falling count, ties by code point."""
    counts = value_counts(df, columns)
    ranked = number_within(counts, ["column_name"], [F.col("rows").desc(), F.col("value").asc()], name="_n")
    return ranked.select("column_name", "value", "rows", (F.col("_n") - 1).alias("idx"))


def drop_last_slots(index: DataFrame) -> DataFrame:
    """One-hot of frequency indices into k-1 slots; the last index is all zeros."""
    widths = index.groupBy("column_name").agg((F.count(F.lit(1)) - 1).cast("int").alias("width"))
    joined = index.join(F.broadcast(widths), "column_name")
    return joined.select(
        "column_name", "value",
        F.when(F.col("idx") < F.col("width"), F.col("idx")).cast("int").alias("slot"),
        "width",
    )


def alphabetical_slots(df: DataFrame, columns: Sequence[str] = L.CATEGORICAL_FEATURES) -> DataFrame:
    """Per column, its distinct values in code-point order take slots 0..k-1; width k."""
    counts = value_counts(df, columns)
    ranked = number_within(counts, ["column_name"], [F.col("value").asc()], name="_n")
    widths = counts.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("width"))
    return ranked.join(F.broadcast(widths), "column_name").select(
        "column_name", "value", (F.col("_n") - 1).cast("int").alias("slot"), "width"
    )


def numeric_fill_values(df: DataFrame, columns: Sequence[str] = L.NUMERIC_FEATURES) -> DataFrame:
    """Mean of the non-null values (as a double) and the null count, per numeric column."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
                 F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    stats = df.agg(*aggs)
    return stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__mean").alias("fill_value"),
                 F.col(f"{c}__nulls").alias("nulls"))
        for c in columns
    ])).alias("s")).select("s.*")


def vector_layout(slots: DataFrame, numeric: Sequence[str] = L.NUMERIC_FEATURES,
                  categorical: Sequence[str] = L.CATEGORICAL_FEATURES) -> DataFrame:
    """Global slot numbers: numerics first, then each column's one-hot block in ``categorical`` order.

    Only the per-column widths (one number per column) reach the driver.
    """
    widths = {r["column_name"]: r["width"] for r in slots.select("column_name", "width").distinct().collect()}
    offsets = {}
    at = len(numeric)
    for c in categorical:
        offsets[c] = at
        at += int(widths.get(c, 0))
    offset = F.create_map(*[x for c in categorical for x in (F.lit(c), F.lit(offsets[c]))])
    cats = slots.select(
        (offset[F.col("column_name")] + F.col("slot")).cast("int").alias("slot"),
        F.col("column_name").alias("feature"),
        F.col("value").alias("level"),
    )
    spark = slots.sparkSession
    nums = spark.createDataFrame([(i, c, None) for i, c in enumerate(numeric)], "slot INT, feature STRING, level STRING")
    return nums.unionByName(cats)


def _bounded(df: DataFrame, limit: int = BROADCAST_VOCAB_ROWS) -> DataFrame:
    return F.broadcast(df) if df.count() <= limit else df


def assemble_long(rows: DataFrame, layout: DataFrame, key: str = L.KEY,
                  numeric: Sequence[str] = L.NUMERIC_FEATURES,
                  categorical: Sequence[str] = L.CATEGORICAL_FEATURES,
                  fills: dict[str, float] | None = None) -> DataFrame:
    """(key, slot, value) for every non-zero entry of each row's unscaled vector.

    Numerics take slots 0.. in order (null filled from ``fills`` when given);
    each categorical value puts 1.0 in its slot; values outside the layout add nothing.
    """
    fills = fills or {}
    num_rows = rows.select(
        key,
        F.explode(F.array(*[
            F.struct(
                F.lit(i).alias("slot"),
                (F.coalesce(F.col(c).cast("double"), F.lit(fills[c])) if c in fills
                 else F.col(c).cast("double")).alias("value"),
            )
            for i, c in enumerate(numeric)
        ])).alias("e"),
    ).select(key, "e.slot", "e.value").where(F.col("value").isNotNull() & (F.col("value") != 0))
    levels = _bounded(layout.where(F.col("level").isNotNull()))
    cat_rows = long_values(rows, categorical, key).join(
        levels,
        (F.col("column_name") == levels["feature"]) & (F.col("value") == levels["level"]),
        "inner",
    ).select(key, "slot", F.lit(1.0).alias("value"))
    return num_rows.unionByName(cat_rows)


def slot_statistics(rows: DataFrame, layout: DataFrame, key: str = L.KEY,
                    numeric: Sequence[str] = L.NUMERIC_FEATURES,
                    categorical: Sequence[str] = L.CATEGORICAL_FEATURES) -> DataFrame:
    """Mean and population standard deviation of every slot over ``rows``.

    Numerics use Spark's stable moment aggregates; a one-hot slot with share p
    has mean p and deviation sqrt(p (1 - p)).
    """
    spark = rows.sparkSession
    n_rows = rows.count()
    aggs = []
    for c in numeric:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__m"), F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__s")]
    stats = rows.agg(*aggs).first()
    nums = spark.createDataFrame(
        [(i, c, None, stats[f"{c}__m"], stats[f"{c}__s"]) for i, c in enumerate(numeric)],
        "slot INT, feature STRING, level STRING, mean DOUBLE, std DOUBLE",
    )
    counts = value_counts(rows, categorical)
    share = F.col("rows") / F.lit(float(n_rows))
    cats = layout.where(F.col("level").isNotNull()).join(
        counts, (layout["feature"] == counts["column_name"]) & (layout["level"] == counts["value"]), "left"
    ).select(
        "slot", "feature", "level",
        F.coalesce(share, F.lit(0.0)).alias("mean"),
        F.sqrt(F.coalesce(share * (1 - share), F.lit(0.0))).alias("std"),
    )
    return nums.unionByName(cats)


def scale_long(entries: DataFrame, stats: DataFrame, key: str = L.KEY) -> DataFrame:
    """Scale non-zero entries: (x - mean) / std, and 0 where std is 0."""
    s = _bounded(stats.select("slot", "mean", "std"))
    joined = entries.join(s, "slot")
    scaled = F.when(F.col("std") > 0, (F.col("value") - F.col("mean")) / F.col("std")).otherwise(F.lit(0.0))
    return joined.select(key, "slot", scaled.alias("value"))
