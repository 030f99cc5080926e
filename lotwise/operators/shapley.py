"""Shapley attributions for any model that scores the raw listing features.

Exact attributions need every coalition of features for every background row,
examples x 2^M x background model calls. This estimator (permutation sampling,
Strumbelj and Kononenko 2014) draws, for each example, ``samples`` pairs of a
feature order and a background row, both from seeded hashes. Walking the order,
features switch one at a time from the background row's values to the
example's; each switch's change in prediction is that feature's marginal
contribution, and phi is their mean. Per pair the changes add up exactly to
f(example) - f(background row), so an example's phis add up to its prediction
minus the mean prediction over its drawn background rows.

Each example meets only its own drawn background rows, through an equi-join
on a drawn row number: (samples x (M + 1)) rows per example, no pairing of
all examples with all background rows. Model calls are ordinary
``transform`` calls over those rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.operators.ranking import number_within

BROADCAST_BACKGROUND_ROWS = 1_000_000


def sampled_shapley(examples: DataFrame, background: DataFrame, predict: Callable[[DataFrame], DataFrame],
                    features: Sequence[str], example_col: str = "example", samples: int = 64,
                    seed: int = 11, prediction: str = "prediction") -> DataFrame:
    """(example, feature, phi) estimated from ``samples`` permutations per example.

    ``predict`` maps a frame with the feature columns to the same frame plus ``prediction``.
    """
    features = list(features)
    m = len(features)
    # Rows are numbered in hash order. Copies of one row tie on the hash and on every value, so a
    # seeded random column splits them over the range slices; which copy gets which number
    # cannot change a result.
    bg = background.select(*features).withColumns({"_all": F.lit(0), "_tie": F.rand(seed)})
    order = [F.xxhash64(F.lit(seed), *[F.col(f) for f in features]), *[F.col(f) for f in features], F.col("_tie")]
    bg = number_within(bg, ["_all"], order, name="_bidx")
    # The numbers are fixed once in the checkpoint, so the count and every lookup below see the
    # same numbering even when a lost task is recomputed.
    bg = bg.select((F.col("_bidx") - 1).alias("_bidx"), *[F.col(f).alias(f"_b_{f}") for f in features])
    bg = bg.checkpoint(eager=True)
    size = bg.count()
    if size == 0:
        raise ValueError("empty background sample")
    side = F.broadcast(bg) if size <= BROADCAST_BACKGROUND_ROWS else bg

    draws = examples.select(example_col, *features).withColumn(
        "_k", F.explode(F.sequence(F.lit(0), F.lit(samples - 1)))
    ).withColumn("_bidx", F.pmod(F.xxhash64(F.lit(seed), F.col(example_col), F.col("_k")), F.lit(size)))
    paired = draws.join(side, "_bidx")

    keyed = F.array_sort(F.array(*[
        F.struct(F.xxhash64(F.lit(seed + 1), F.col(example_col), F.col("_k"), F.lit(f)).alias("h"),
                 F.lit(f).alias("name"))
        for f in features
    ]))
    ordered = paired.withColumn("_order", F.transform(keyed, lambda s: s["name"]))
    positioned = ordered.withColumns({
        f"_pos_{f}": F.array_position(F.col("_order"), F.lit(f)) - 1 for f in features
    })
    points = positioned.withColumn("_t", F.explode(F.sequence(F.lit(0), F.lit(m))))
    hybrid = points.select(
        example_col, "_k", "_t", "_order",
        *[F.when(F.col(f"_pos_{f}") < F.col("_t"), F.col(f)).otherwise(F.col(f"_b_{f}")).alias(f)
          for f in features],
    )
    scored = predict(hybrid).select(example_col, "_k", "_t", "_order", F.col(prediction).alias("_p"))
    step = Window.partitionBy(example_col, "_k").orderBy("_t")
    changes = scored.withColumn("_prev", F.lag("_p").over(step)).where(F.col("_t") > 0).select(
        example_col,
        F.element_at(F.col("_order"), F.col("_t")).alias("feature"),
        (F.col("_p") - F.col("_prev")).alias("_delta"),
    )
    return changes.groupBy(example_col, "feature").agg(F.avg("_delta").alias("phi"))
