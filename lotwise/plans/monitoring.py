"""Monitoring jobs for a staged price model: drift against the version it would replace, and
sellers whose asking prices sit far from what the staged model predicts.

Both jobs score every silver listing inside one projection (the weights of a
version become map lookups, see ``operators.linear``) and reduce with
partial aggregation, so a make or a seller holding a large share of the rows
is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions import listing as L
from lotwise.operators import cleaning, linear
from lotwise.operators import registry as R
from lotwise.plans.listings import SILVER_LISTINGS_SQL, raw_listings, silver_listings, silver_listings_sql
from lotwise.plans.registry import CURRENT_STAGES_SQL, current_model_stages
from lotwise.plans.scoring import BASELINE_MODEL, _scored_sql
from lotwise.sources.tables import MODEL_WEIGHTS, read_table

# A listing is flagged when its asking price is more than this factor above or below the prediction.
PRICE_FACTOR = 2.0

DRIFT_COLUMNS = (
    "model_name STRING, reference_version INT, staged_version INT, Make STRING, listings BIGINT, "
    "avg_price DOUBLE, reference_avg_prediction DOUBLE, staged_avg_prediction DOUBLE, "
    "avg_shift DOUBLE, mean_abs_shift DOUBLE"
)

OUTLIER_COLUMNS = (
    "seller_id BIGINT, model_name STRING, version INT, listings BIGINT, flagged BIGINT, "
    "overpriced BIGINT, underpriced BIGINT, unscored BIGINT, flagged_share DOUBLE"
)


def _version_pair_sql(model_name: str) -> str:
    """DuckDB statement: the staged version of a model and the version it is compared against."""
    return f"""
WITH s AS ({CURRENT_STAGES_SQL}),
has AS (SELECT DISTINCT model_name, version FROM model_weights WHERE model_name = '{model_name}'),
staged AS (SELECT max(s.version) AS v FROM s JOIN has ON has.model_name = s.model_name AND has.version = s.version
           WHERE s.stage = 'Staging'),
prod AS (SELECT max(s.version) AS v FROM s JOIN has ON has.model_name = s.model_name AND has.version = s.version
         WHERE s.stage = 'Production'),
prev AS (SELECT max(has.version) AS v FROM has, staged WHERE has.version < staged.v)
SELECT '{model_name}' AS model_name, staged.v AS staged_version, coalesce(prod.v, prev.v) AS reference_version
FROM staged, prod, prev
WHERE staged.v IS NOT NULL AND coalesce(prod.v, prev.v) IS NOT NULL
"""


def _staged_version_sql(model_name: str) -> str:
    return f"""
SELECT model_name, staged_version AS version FROM (
  WITH s AS ({CURRENT_STAGES_SQL})
  SELECT s.model_name, max(s.version) AS staged_version FROM s
  WHERE s.model_name = '{model_name}' AND s.stage = 'Staging'
  GROUP BY s.model_name
) AS x
WHERE EXISTS (SELECT 1 FROM model_weights w WHERE w.model_name = x.model_name AND w.version = x.staged_version)
"""


def _drift_sql(model_name: str) -> str:
    pair = _version_pair_sql(model_name)
    versions = (f"SELECT model_name, staged_version AS version FROM ({pair}) AS p "
                f"UNION ALL SELECT model_name, reference_version FROM ({pair}) AS p")
    scored = _scored_sql("SELECT * FROM numbered", versions, keep="r.row_key, r.Make, r.Price")
    return f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_key, * FROM ({SILVER_LISTINGS_SQL}) AS x),
pair AS ({pair}),
sc AS MATERIALIZED ({scored}),
paired AS (
  SELECT pair.model_name, pair.reference_version, pair.staged_version, ref.Make, ref.Price,
         ref.predictions AS ref_pred, st.predictions AS st_pred
  FROM pair
  JOIN sc AS ref ON ref.version = pair.reference_version
  JOIN sc AS st ON st.version = pair.staged_version AND st.row_key = ref.row_key
)
SELECT model_name, reference_version, staged_version, Make, count(*) AS listings,
       avg(Price) AS avg_price, avg(ref_pred) AS reference_avg_prediction,
       avg(st_pred) AS staged_avg_prediction, avg(st_pred - ref_pred) AS avg_shift,
       avg(abs(st_pred - ref_pred)) AS mean_abs_shift
FROM paired GROUP BY ALL
"""


def _outliers_sql(model_name: str, factor: float = PRICE_FACTOR) -> str:
    scored = _scored_sql(silver_listings_sql("seller_id", "seller_id"), _staged_version_sql(model_name),
                         keep="r.seller_id, r.Price")
    return f"""
WITH sc AS ({scored}),
f AS (
  SELECT seller_id, model_name, version,
         isfinite(predictions) AND predictions > 0 AS scored,
         isfinite(predictions) AND predictions > 0 AND Price > {factor} * predictions AS over,
         isfinite(predictions) AND predictions > 0 AND Price * {factor} < predictions AS under
  FROM sc
)
SELECT seller_id, model_name, version, count(*) AS listings,
       count(*) FILTER (WHERE over OR under) AS flagged,
       count(*) FILTER (WHERE over) AS overpriced,
       count(*) FILTER (WHERE under) AS underpriced,
       count(*) FILTER (WHERE NOT scored) AS unscored,
       count(*) FILTER (WHERE over OR under) / count(*) AS flagged_share
FROM f GROUP BY ALL
HAVING count(*) FILTER (WHERE over OR under) > 0
"""


# DuckDB statements over the raw tables that state what the monitoring jobs return.
VERSION_DRIFT_BY_MAKE_SQL = _drift_sql(BASELINE_MODEL)
SELLER_PRICE_OUTLIERS_SQL = _outliers_sql(BASELINE_MODEL)


def version_pair(spark: SparkSession, root: str, model_name: str = BASELINE_MODEL) -> tuple[int, int] | None:
    """(reference, staged) versions of a model, both with exported weights, or None.

    The staged version is the highest version in Staging. It is compared with
    the highest version in Production; without one, with the highest earlier
    version, the one a promotion would most recently have replaced.
    """
    stages = current_model_stages(spark, root).where(F.col("model_name") == model_name)
    scorable = linear.versions_with_weights(read_table(spark, root, MODEL_WEIGHTS)) \
        .where(F.col("model_name") == model_name)
    picked = stages.join(scorable, ["model_name", "version"], "left_semi").agg(
        F.max(F.when(F.col("stage") == R.STAGING, F.col("version"))).alias("staged"),
        F.max(F.when(F.col("stage") == R.PRODUCTION, F.col("version"))).alias("production"),
    ).first()
    staged = picked["staged"]
    if staged is None:
        return None
    reference = picked["production"]
    if reference is None:
        reference = scorable.where(F.col("version") < staged).agg(F.max("version")).first()[0]
    return None if reference is None else (int(reference), int(staged))


def version_drift(rows: DataFrame, weights: DataFrame, model_name: str, reference: int,
                  staged: int) -> DataFrame:
    """Per make: mean price, each version's mean prediction, and how far the staged one moves.

    ``avg_shift`` is the mean signed change per listing; ``mean_abs_shift`` the
    mean size of the change, which stays visible when ups and downs cancel.
    """
    scored = linear.with_prediction(rows, weights, model_name, reference, "_reference")
    scored = linear.with_prediction(scored, weights, model_name, staged, "_staged")
    shift = F.col("_staged") - F.col("_reference")
    return scored.groupBy("Make").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(F.col(L.LABEL).cast("double")).alias("avg_price"),
        F.avg("_reference").alias("reference_avg_prediction"),
        F.avg("_staged").alias("staged_avg_prediction"),
        F.avg(shift).alias("avg_shift"),
        F.avg(F.abs(shift)).alias("mean_abs_shift"),
    ).select(
        F.lit(model_name).alias("model_name"), F.lit(reference).cast("int").alias("reference_version"),
        F.lit(staged).cast("int").alias("staged_version"), "Make", "listings", "avg_price",
        "reference_avg_prediction", "staged_avg_prediction", "avg_shift", "mean_abs_shift",
    )


def version_drift_by_make(spark: SparkSession, root: str, model_name: str = BASELINE_MODEL) -> DataFrame:
    """How the staged version's predictions move, make by make, against the version it would replace."""
    pair = version_pair(spark, root, model_name)
    if pair is None:
        return spark.createDataFrame([], DRIFT_COLUMNS)
    weights = read_table(spark, root, MODEL_WEIGHTS)
    return version_drift(silver_listings(spark, root), weights, model_name, *pair)


def price_outliers_by_seller(rows: DataFrame, weights: DataFrame, model_name: str, version: int,
                             factor: float = PRICE_FACTOR) -> DataFrame:
    """Sellers with at least one listing priced more than ``factor`` times above or below the prediction.

    Listings whose prediction is not a positive finite number cannot be
    compared and are counted as ``unscored``.
    """
    scored = linear.with_prediction(rows, weights, model_name, version, "_predicted")
    pred = F.col("_predicted")
    price = F.col(L.LABEL).cast("double")
    comparable = ~F.isnan(pred) & (F.abs(pred) != float("inf")) & (pred > 0)
    over = comparable & (price > F.lit(factor) * pred)
    under = comparable & (price * F.lit(factor) < pred)
    counts = scored.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(over | under).alias("flagged"),
        F.count_if(over).alias("overpriced"),
        F.count_if(under).alias("underpriced"),
        F.count_if(~comparable).alias("unscored"),
    )
    return counts.where(F.col("flagged") > 0).select(
        "seller_id", F.lit(model_name).alias("model_name"), F.lit(version).cast("int").alias("version"),
        "listings", "flagged", "overpriced", "underpriced", "unscored",
        (F.col("flagged") / F.col("listings")).alias("flagged_share"),
    )


def seller_price_outliers(spark: SparkSession, root: str, model_name: str = BASELINE_MODEL,
                          factor: float = PRICE_FACTOR) -> DataFrame:
    """Sellers to review: their listings' prices against the staged version's predictions."""
    from lotwise.plans.validation import staged_version

    version = staged_version(spark, root, model_name)
    if version is None:
        return spark.createDataFrame([], OUTLIER_COLUMNS)
    rows = cleaning.build_silver(raw_listings(spark, root), keep=("seller_id",))
    return price_outliers_by_seller(rows, read_table(spark, root, MODEL_WEIGHTS), model_name, version, factor)
