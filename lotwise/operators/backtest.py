"""Price every month's listings with a model that knows only the months before.

All models come from one pass over the rows: each month adds its own normal equations, and a
month's model is fitted on the sum of those before it. So the rows are never read once per
month, however many months there are.

The models add up terms for the logarithm of the price. A few absurd prices would still pull
on them, so a price counts as at most ``REACH`` times what the first month's model expects, or
as little as that part of it. All that is fixed beforehand (that model, the limits of
numbers) comes from the first month, which every later month's model may know.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import listing as L
from lotwise.operators.additive import add_up, fit_terms, normal_equations, slot
from lotwise.operators.encoding import long_values
from lotwise.operators.linear import INTERCEPT, score_own_version

#: How far a price may lie from the expected one, as a factor: at first from the usual price, then from the first model's.
START_REACH, REACH = 30.0, 5.0
#: Squared weights count as much as this many squared errors; terms of rare levels stay small.
PENALTY = 1.0
#: Numbers are cut off at these quantiles of the first month.
NUMBER_SPAN = (0.01, 0.99)
_ACCURACY = 10_000


def _within(value: Column, low: Column, high: Column) -> Column:
    return F.least(F.greatest(value, low), high)


def backtest(rows: DataFrame, numbers: Sequence[str] = L.NUMERIC_FEATURES, levels: Sequence[str] = L.CATEGORICAL_FEATURES) -> DataFrame:
    """Rows outside the first ``month``, with ``predictions`` and ``first_predictions`` of their ``Price``.

    The former come from the model of all earlier months, the latter from that of the first month alone.
    """
    rows = rows.select("month", "uid", L.LABEL, *numbers, *levels)
    months = [r[0] for r in rows.select("month").distinct().orderBy("month").collect()]
    if len(months) < 2:
        return rows.withColumns({c: F.lit(None).cast("double") for c in ("predictions", "first_predictions")}).limit(0)
    log_price = F.log(F.greatest(F.col(L.LABEL), F.lit(1)).cast("double"))
    start = rows.where(F.col("month") == F.lit(months[0]))
    spans = start.agg(*(F.percentile_approx(F.col(c).cast("double"), list(NUMBER_SPAN), _ACCURACY).alias(c) for c in numbers),
                      F.percentile_approx(log_price, 0.5, _ACCURACY).alias("usual")).first()
    scaled = {c: (_within(F.col(c).cast("double"), F.lit(spans[c][0]), F.lit(spans[c][1])) - spans[c][0]) / ((spans[c][1] - spans[c][0]) or 1.0)
              for c in numbers}
    rows = rows.withColumns({**scaled, "_log": log_price - spans["usual"], INTERCEPT: F.lit(1.0)}).checkpoint()

    vocabulary = long_values(rows, levels).distinct().unionByName(
        rows.sparkSession.createDataFrame([(c, None) for c in (*numbers, INTERCEPT)], "column_name string, value string"))
    vocabulary = vocabulary.select(F.col("column_name").alias("term"), F.col("value").alias("level"), slot(F.col("column_name"), F.col("value")).alias("slot")).checkpoint()

    def fitted(equations: DataFrame) -> DataFrame:
        """Weights of one model for each ``version``, the month that it is for."""
        terms = fit_terms(equations, ["version"], PENALTY).join(vocabulary, "slot")
        return terms.select("version", "term", "level", "weight", F.lit(None).cast("double").alias("fill_value")).checkpoint()

    def equations(known: DataFrame, expected: Column, reach: float) -> DataFrame:
        width = F.log(F.lit(reach))
        return normal_equations(known, _within(F.col("_log"), expected - width, expected + width), levels, [*numbers, INTERCEPT], ["month"])

    def scored(priced: DataFrame, weights: DataFrame, version: Column, out: str) -> DataFrame:
        return score_own_version(priced.withColumn("version", version), weights, out).drop("version")

    second = F.lit(months[1])
    of_second = lambda sums: sums.withColumn("version", second).drop("month")
    start = rows.where(F.col("month") == F.lit(months[0]))
    rough = fitted(of_second(equations(start, F.lit(0.0), START_REACH)))
    expected = scored(rows, rough, second, "_expected")
    by_month = equations(expected, F.col("_expected"), REACH).checkpoint()
    later = F.filter(F.array(*(F.lit(m) for m in months)), lambda m: m > F.col("month"))
    weights = fitted(add_up(by_month.select(F.explode(later).alias("version"), "a", "b", "value"), ["version"]))

    priced = scored(rows.where(F.col("month") > F.lit(months[0])), weights, F.col("month"), "_own")
    priced = scored(priced, weights.where(F.col("version") == second), second, "_first")
    price = lambda c: F.exp(F.col(c) + spans["usual"])
    return priced.select("month", "uid", "Make", "Model", L.LABEL, price("_own").alias("predictions"), price("_first").alias("first_predictions"))
