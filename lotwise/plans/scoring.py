"""Jobs that score listings with exported linear model versions and measure them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions import listing as L
from lotwise.operators import linear
from lotwise.operators.ranking import number_within
from lotwise.operators.cleaning import derive_listing_columns
from lotwise.plans.features import LISTING_FEATURE_TABLE_SQL, feature_rows
from lotwise.plans.listings import SILVER_LISTINGS_SQL, raw_listings, silver_listings
from lotwise.sources.tables import MODEL_VERSIONS, MODEL_WEIGHTS, read_table

BASELINE_MODEL = "listing_price_baseline"

_CATEGORICAL = ["Make", "Used", "City", "Color", "Transmission", "Model", "Area"]


def _scored_sql(rows_sql: str, versions_sql: str, keep: str = "r.*") -> str:
    """DuckDB statement scoring every row of ``rows_sql`` with every version of ``versions_sql``."""
    joins = "\n".join(
        f"LEFT JOIN w AS w_{c} ON w_{c}.model_name = v.model_name AND w_{c}.version = v.version "
        f"AND w_{c}.term = '{c}' AND w_{c}.level = r.{c}"
        for c in _CATEGORICAL
    )
    cats = " + ".join(f"coalesce(w_{c}.weight, 0)" for c in _CATEGORICAL)
    return f"""
WITH w AS (SELECT DISTINCT model_name, version, term, level, weight, fill_value FROM model_weights),
v AS ({versions_sql}),
num AS (
  SELECT model_name, version,
         coalesce(sum(weight) FILTER (WHERE term = 'intercept'), 0) AS b,
         max(weight) FILTER (WHERE term = 'Mileage') AS wm, max(fill_value) FILTER (WHERE term = 'Mileage') AS fm,
         max(weight) FILTER (WHERE term = 'YOM') AS wy, max(fill_value) FILTER (WHERE term = 'YOM') AS fy
  FROM w GROUP BY ALL
)
SELECT v.model_name, v.version, {keep},
       num.b + coalesce(num.wm * coalesce(r.Mileage, num.fm), 0)
             + coalesce(num.wy * coalesce(r.YOM, num.fy), 0) + {cats} AS predictions
FROM ({rows_sql}) AS r
CROSS JOIN v
JOIN num ON num.model_name = v.model_name AND num.version = v.version
{joins}
"""


_DEFAULT_VERSION_SQL = (
    f"SELECT model_name, max(version) AS version FROM model_weights "
    f"WHERE model_name = '{BASELINE_MODEL}' GROUP BY model_name"
)
_ALL_VERSIONS_SQL = "SELECT DISTINCT model_name, version FROM model_weights"

# DuckDB statements over the raw tables that state what the scoring jobs return.
SCORED_FEATURE_TABLE_SQL = _scored_sql(LISTING_FEATURE_TABLE_SQL, _DEFAULT_VERSION_SQL)

PRICE_ERROR_BY_VERSION_SQL = f"""
WITH s AS ({_scored_sql(SILVER_LISTINGS_SQL, _ALL_VERSIONS_SQL)}),
spread AS (SELECT var_pop(Price) * count(*) AS sst FROM ({SILVER_LISTINGS_SQL}) AS x)
SELECT model_name, version, count(*) AS rows,
       avg(abs(Price - predictions)) AS mae,
       avg((Price - predictions) ^ 2) AS mse,
       sqrt(avg((Price - predictions) ^ 2)) AS rmse,
       CASE WHEN any_value(spread.sst) <> 0 THEN 1 - sum((Price - predictions) ^ 2) / any_value(spread.sst) END AS r2
FROM s, spread GROUP BY model_name, version
"""

PRICE_ERROR_BY_MAKE_SQL = f"""
WITH s AS ({_scored_sql(SILVER_LISTINGS_SQL, _DEFAULT_VERSION_SQL)})
SELECT model_name, version, Make, count(*) AS rows,
       avg(abs(Price - predictions)) AS mae,
       sqrt(avg((Price - predictions) ^ 2)) AS rmse,
       avg(predictions - Price) AS bias,
       CASE WHEN var_pop(Price) * count(*) <> 0
            THEN 1 - sum((Price - predictions) ^ 2) / (var_pop(Price) * count(*)) END AS r2
FROM s GROUP BY model_name, version, Make
"""

VERSION_PREDICTS_SQL = f"""
WITH s AS ({_scored_sql(SILVER_LISTINGS_SQL, _ALL_VERSIONS_SQL, keep="1 AS one")}),
bad AS (SELECT model_name, version, count(*) FILTER (WHERE NOT isfinite(predictions)) AS n FROM s GROUP BY ALL),
has AS (SELECT DISTINCT model_name, version FROM model_weights)
SELECT DISTINCT mv.model_name, mv.version,
       CASE WHEN has.model_name IS NOT NULL AND coalesce(bad.n, 0) = 0 THEN 1 ELSE 0 END AS predicts
FROM model_versions mv
LEFT JOIN has ON has.model_name = mv.model_name AND has.version = mv.version
LEFT JOIN bad ON bad.model_name = mv.model_name AND bad.version = mv.version
"""

RAW_LISTING_SCORES_SQL = _scored_sql(
    rf"""
    SELECT listing_id, YOM,
           TRY_CAST(regexp_extract(regexp_replace(Mileage, 'Unavailable', '0', 'g'),
                                   '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS Mileage,
           Make, Used, Transmission, Model,
           CASE WHEN Color IN ('White', 'Black', 'Silver', 'Pearl', 'Red', 'Blue', 'Gray', 'Burgandy',
                               'Gold', 'Purple', 'Brown', 'Green', 'Orange', 'Yellow', 'Beige', 'Pink')
                THEN Color ELSE 'Other' END AS Color,
           CASE WHEN strpos(Location, ',') > 0 THEN string_split(Location, ',')[2] END AS Area,
           string_split(Location, ',')[1] AS City
    FROM car_listings
    """,
    _DEFAULT_VERSION_SQL,
    keep="r.listing_id",
)


def _contributions_sql(rows_sql: str, keep: str) -> str:
    """DuckDB statement: each feature's contribution under the default version, one column per feature."""
    joins = "\n".join(
        f"LEFT JOIN w AS w_{c} ON w_{c}.term = '{c}' AND w_{c}.level = r.{c}" for c in _CATEGORICAL
    )
    cats = ", ".join(f"coalesce(w_{c}.weight, 0) AS {c}" for c in _CATEGORICAL)
    return f"""
WITH v AS ({_DEFAULT_VERSION_SQL}),
w AS (SELECT DISTINCT m.model_name, m.version, term, level, weight, fill_value
      FROM model_weights m JOIN v ON v.model_name = m.model_name AND v.version = m.version),
num AS (
  SELECT max(weight) FILTER (WHERE term = 'Mileage') AS wm, max(fill_value) FILTER (WHERE term = 'Mileage') AS fm,
         max(weight) FILTER (WHERE term = 'YOM') AS wy, max(fill_value) FILTER (WHERE term = 'YOM') AS fy
  FROM w
)
SELECT {keep}, coalesce(num.wm * coalesce(r.Mileage, num.fm), 0) AS Mileage,
       coalesce(num.wy * coalesce(r.YOM, num.fy), 0) AS YOM, {cats}
FROM ({rows_sql}) AS r CROSS JOIN num
{joins}
"""


_FEATURE_ORDER = ["Mileage", "YOM", *_CATEGORICAL]

LINEAR_ATTRIBUTIONS_SQL = f"""
WITH ex AS ({_contributions_sql(LISTING_FEATURE_TABLE_SQL, "r.uid")}),
bg AS ({_contributions_sql(SILVER_LISTINGS_SQL, "1 AS one")}),
m AS (SELECT {", ".join(f"avg({c}) AS {c}" for c in _FEATURE_ORDER)} FROM bg),
v AS ({_DEFAULT_VERSION_SQL})
SELECT v.model_name, v.version, ex.uid, f.feature,
       CASE f.feature {" ".join(f"WHEN '{c}' THEN ex.{c} - m.{c}" for c in _FEATURE_ORDER)} END AS phi
FROM ex CROSS JOIN m CROSS JOIN v
CROSS JOIN (SELECT unnest({_FEATURE_ORDER!r}) AS feature) AS f
"""

FEATURE_IMPORTANCE_SQL = f"""
SELECT model_name, version, feature, avg(abs(phi)) AS mean_abs_phi,
       CAST(row_number() OVER (PARTITION BY model_name, version
                               ORDER BY avg(abs(phi)) DESC, feature) AS INTEGER) AS rank
FROM ({LINEAR_ATTRIBUTIONS_SQL}) AS a GROUP BY model_name, version, feature
"""


def _weights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MODEL_WEIGHTS)


def _resolve(weights: DataFrame, model_name: str, version: int | None) -> int:
    if version is None:
        version = linear.default_version(weights, model_name)
    if version is None:
        raise ValueError(f"no exported weights for model {model_name}")
    return version


def score_listings_by_version(spark: SparkSession, root: str, model_name: str = BASELINE_MODEL,
                              version: int | None = None) -> DataFrame:
    """Score every feature-table listing with one linear version (default: its latest)."""
    weights = _weights(spark, root)
    version = _resolve(weights, model_name, version)
    rows = feature_rows(spark, root)
    return linear.score_version(rows, weights, model_name, version)


def price_error_metrics_by_version(spark: SparkSession, root: str) -> DataFrame:
    silver = silver_listings(spark, root)
    sums = linear.version_error_sums(silver, _weights(spark, root))
    return linear.error_metrics(sums, silver)


def price_error_by_make(spark: SparkSession, root: str, model_name: str = BASELINE_MODEL,
                        version: int | None = None) -> DataFrame:
    weights = _weights(spark, root)
    version = _resolve(weights, model_name, version)
    scored = linear.score_version(silver_listings(spark, root), weights, model_name, version)
    err = F.col("predictions") - F.col(L.LABEL)
    sst = F.var_pop(F.col(L.LABEL).cast("double")) * F.count(F.lit(1))
    return scored.groupBy("model_name", "version", "Make").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
        F.when(sst != 0, 1 - F.sum(err * err) / sst).alias("r2"),
    )


def version_predicts(spark: SparkSession, root: str) -> DataFrame:
    """predicts per model version: 1 when it has weights and every silver row scores finite."""
    versions = read_table(spark, root, MODEL_VERSIONS).select("model_name", "version").distinct()
    ok = linear.finite_versions(silver_listings(spark, root), _weights(spark, root))
    return versions.join(ok, ["model_name", "version"], "left").select(
        "model_name", "version",
        F.when(F.coalesce(F.col("finite"), F.lit(False)), 1).otherwise(0).alias("predicts"),
    )


def check_version_predicts(spark: SparkSession, root: str) -> DataFrame:
    return version_predicts(spark, root)


def score_raw_listings(spark: SparkSession, root: str, model_name: str = BASELINE_MODEL,
                       version: int | None = None) -> DataFrame:
    """Score every raw listing, dropping none: unknown or missing inputs fall back to fills or zero."""
    weights = _weights(spark, root)
    version = _resolve(weights, model_name, version)
    derived = derive_listing_columns(raw_listings(spark, root)).select(
        "listing_id", "YOM",
        F.col("mileage_value").alias("Mileage"),
        "Make", "Used", "Transmission", "Model",
        F.col("colour_bucket").alias("Color"), "Area", "City",
    )
    scored = linear.score_version(derived, weights, model_name, version)
    return scored.select("model_name", "version", "listing_id", "predictions")


def attributions(rows: DataFrame, background: DataFrame, weights: DataFrame, model_name: str,
                 version: int, key: str = L.KEY) -> DataFrame:
    """Exact Shapley values of a linear version: each feature's contribution minus its background mean.

    For a model that adds one term per feature, the Shapley value of a feature
    is that closed form. The background means are nine numbers from one
    aggregate; examples are then a projection, with no pairing of rows.
    """
    one = linear.clean_weights(weights).where(
        (F.col("model_name") == model_name) & (F.col("version") == version)
    )
    feats = L.MODEL_FEATURES
    bg, _ = linear.contribution_columns(background, one)
    means = bg.agg(*[F.avg(f"c_{f}").alias(f) for f in feats]).first()
    ex, _ = linear.contribution_columns(rows.select(key, *feats), one)
    phis = ex.select(
        key, *[(F.col(f"c_{f}") - F.lit(float(means[f] or 0.0))).alias(f) for f in feats]
    )
    long = phis.unpivot(key, feats, "feature", "phi")
    return long.select(
        F.lit(model_name).alias("model_name"), F.lit(version).cast("int").alias("version"),
        key, "feature", "phi",
    )


def linear_price_attributions(spark: SparkSession, root: str, model_name: str = BASELINE_MODEL,
                              version: int | None = None) -> DataFrame:
    weights = _weights(spark, root)
    version = _resolve(weights, model_name, version)
    return attributions(feature_rows(spark, root), silver_listings(spark, root), weights, model_name, version)


def importance_ranking(attrs: DataFrame) -> DataFrame:
    """Features ranked by mean |phi| per version: 1 for the largest, ties by name."""
    means = attrs.groupBy("model_name", "version", "feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    ranked = number_within(
        means, ["model_name", "version"], [F.col("mean_abs_phi").desc(), F.col("feature").asc()], name="rank"
    )
    return ranked.select("model_name", "version", "feature", "mean_abs_phi", "rank")


def rank_feature_importance(spark: SparkSession, root: str, model_name: str = BASELINE_MODEL,
                            version: int | None = None) -> DataFrame:
    return importance_ranking(linear_price_attributions(spark, root, model_name, version))
