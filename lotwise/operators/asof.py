"""As-of lookups: for each row, the first event of the same key strictly after it.

Spark has no as-of join. ``first_after`` cuts the position axis into ranges at
approximate quantiles of the event positions. Inside a (key, range) cell a
window finds the next event; a cell with none takes the first event of the
key's later ranges from a small per-(key, range) summary. No cell holds more
than about one range's share of a hot key, and no pair of rows is emitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.session import shuffle_partitions


def _range_of(pos: Column, bounds: list[int]) -> Column:
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b).cast("bigint") for b in bounds])
    return F.size(F.filter(arr, lambda b: b <= pos))


def first_after(left: DataFrame, right: DataFrame, keys: Sequence[str], left_pos: str,
                right_pos: str, payload: Sequence[str] = (), out: str = "next",
                ranges: int | None = None) -> DataFrame:
    """Add ``out``: a struct (pos, *payload) of the first ``right`` row with equal keys
    and ``right_pos`` > ``left_pos``; null when there is none.

    Positions are BIGINT. ``ranges`` bounds how many slices a key's axis is cut into.
    """
    spark = left.sparkSession
    k = ranges or max(2, shuffle_partitions(spark))
    probs = [i / k for i in range(1, k)]
    quantiles = right.agg(F.percentile_approx(F.col(right_pos), probs, 10_000).alias("q")).first()
    bounds = sorted(set(int(b) for b in (quantiles["q"] or []) if b is not None))

    fields = ["_p", *payload]
    lrows = left.withColumn("_p", F.col(left_pos).cast("bigint")).withColumn("_kind", F.lit(0))
    rrows = right.select(
        *keys,
        F.col(right_pos).cast("bigint").alias("_p"),
        *[F.col(c) for c in payload],
    ).withColumn("_kind", F.lit(1))

    lcols = [c for c in lrows.columns]
    both = lrows.unionByName(rrows, allowMissingColumns=True).withColumn(
        "_range", _range_of(F.col("_p"), bounds)
    )
    cell = [*keys, "_range"]
    # Latest first, so that each frame only adds rows to the one before.
    later_in_cell = Window.partitionBy(*cell).orderBy(F.desc("_p")).rangeBetween(Window.unboundedPreceding, -1)
    event = F.when(F.col("_kind") == 1, F.struct(*[F.col(c) for c in fields]))
    with_next = both.withColumn("_in_cell", F.min(event).over(later_in_cell))
    left_side = with_next.where(F.col("_kind") == 0)

    first_in_cell = rrows.withColumn("_range", _range_of(F.col("_p"), bounds)).groupBy(*cell).agg(
        F.min(F.struct(*[F.col(c) for c in fields])).alias("_first")
    )
    left_cells = left_side.select(*cell).distinct().withColumn(
        "_first", F.lit(None).cast(first_in_cell.schema["_first"].dataType)
    )
    summary = first_in_cell.unionByName(left_cells).groupBy(*cell).agg(F.min("_first").alias("_first"))
    later_ranges = Window.partitionBy(*keys).orderBy(F.desc("_range")).rangeBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("_later", F.min("_first").over(later_ranges)).select(*cell, "_later")
    joined = left_side.join(carried, on=cell, how="left")
    result = joined.withColumn(out, F.coalesce(F.col("_in_cell"), F.col("_later")))
    keep = [c for c in lcols if c not in ("_p", "_kind")]
    renamed = result.select(*keep, out)
    return renamed.withColumn(
        out,
        F.when(F.col(out).isNotNull(),
               F.struct(F.col(f"{out}._p").alias("pos"), *[F.col(f"{out}.{c}").alias(c) for c in payload])),
    )
