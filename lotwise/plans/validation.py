"""Release checks and stage-driven scoring: validation, promotion, batch inference, dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import linear
from lotwise.operators import registry as R
from lotwise.plans.features import feature_rows, publish_feature_table
from lotwise.plans.lake import Lake, open_lake
from lotwise.plans.registry import CURRENT_STAGES_SQL, STAGING_EVENTS_SQL, current_model_stages
from lotwise.plans.features import LISTING_FEATURE_TABLE_SQL
from lotwise.plans.registry import VERSION_AUDIT_SQL as VERSION_AUDIT_SQL_REF
from lotwise.plans.scoring import (
    BASELINE_MODEL, PRICE_ERROR_BY_VERSION_SQL, VERSION_PREDICTS_SQL, _scored_sql, version_predicts,
)
from lotwise.plans.listings import silver_listings
from lotwise.plans.serving import SCORED_COLUMNS, highest_version, serve_batch, stored_signature
from lotwise.sources.tables import MODEL_VERSIONS, MODEL_WEIGHTS, REGISTRY_EVENTS, read_table

VALIDATIONS_TABLE = "version_validations"

_STAGED_BASELINE_SQL = f"""
SELECT x.model_name, x.version FROM (
  SELECT s.model_name, max(s.version) AS version FROM ({CURRENT_STAGES_SQL}) AS s
  WHERE s.model_name = '{BASELINE_MODEL}' AND s.stage = 'Staging'
  GROUP BY s.model_name
) AS x
WHERE EXISTS (SELECT 1 FROM model_weights w WHERE w.model_name = x.model_name AND w.version = x.version)
"""

_CHAMPION_CHALLENGER_VERSIONS_SQL = f"""
WITH s AS ({CURRENT_STAGES_SQL}),
has AS (SELECT DISTINCT model_name, version FROM model_weights)
SELECT model_name,
       max(version) FILTER (WHERE stage = 'Production') AS champion_version,
       max(version) FILTER (WHERE stage = 'Staging') AS challenger_version
FROM s GROUP BY model_name
"""

# DuckDB statements over the raw tables that state what these jobs return.
CHAMPION_CHALLENGER_SQL = f"""
WITH pick AS ({_CHAMPION_CHALLENGER_VERSIONS_SQL}),
m AS ({PRICE_ERROR_BY_VERSION_SQL})
SELECT p.model_name, p.champion_version, p.challenger_version,
       c.rmse AS champion_rmse, h.rmse AS challenger_rmse, c.r2 AS champion_r2, h.r2 AS challenger_r2,
       CASE WHEN h.rmse < c.rmse THEN 'challenger' ELSE 'champion' END AS winner
FROM pick p
JOIN m c ON c.model_name = p.model_name AND c.version = p.champion_version
JOIN m h ON h.model_name = p.model_name AND h.version = p.challenger_version
"""

PROMOTION_GATE_SQL = f"""
WITH s AS ({CURRENT_STAGES_SQL}),
p AS ({VERSION_PREDICTS_SQL}),
a AS ({VERSION_AUDIT_SQL_REF})
SELECT s.model_name, s.version,
       coalesce(p.predicts, 0) AS predicts, coalesce(a.has_signature, 0) AS has_signature,
       coalesce(a.has_description, 0) AS has_description, coalesce(a.has_artifacts, 0) AS has_artifacts,
       coalesce(p.predicts, 0) = 1 AND coalesce(a.has_signature, 0) = 1
         AND coalesce(a.has_description, 0) = 1 AND coalesce(a.has_artifacts, 0) = 1 AS ready
FROM s
LEFT JOIN p ON p.model_name = s.model_name AND p.version = s.version
LEFT JOIN a ON a.model_name = s.model_name AND a.version = s.version
WHERE s.stage = 'Staging'
"""

VERSION_VALIDATION_SQL = f"""
WITH e AS (SELECT DISTINCT model_name, version FROM ({STAGING_EVENTS_SQL}) AS x),
mv AS (SELECT DISTINCT model_name, version FROM model_versions),
p AS ({VERSION_PREDICTS_SQL}),
a AS ({VERSION_AUDIT_SQL_REF})
SELECT e.model_name, e.version, mv.model_name IS NOT NULL AS exists,
       p.predicts, a.has_signature, a.has_description, a.has_artifacts
FROM e
LEFT JOIN mv ON mv.model_name = e.model_name AND CAST(mv.version AS VARCHAR) = e.version
LEFT JOIN p ON p.model_name = mv.model_name AND p.version = mv.version
LEFT JOIN a ON a.model_name = mv.model_name AND a.version = mv.version
"""

STAGED_BATCH_SCORES_SQL = _scored_sql(LISTING_FEATURE_TABLE_SQL, _STAGED_BASELINE_SQL)

DASHBOARD_SUMMARY_SQL = f"""
SELECT Make, City, count(*) AS listings, avg(Price) AS avg_price, avg(predictions) AS avg_predicted,
       avg(predictions) - avg(Price) AS avg_gap
FROM ({STAGED_BATCH_SCORES_SQL}) AS s GROUP BY Make, City
"""


def _weights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MODEL_WEIGHTS)


def _audits(spark: SparkSession, root: str) -> DataFrame:
    return R.audit_versions(read_table(spark, root, MODEL_VERSIONS))


def champion_challenger_report(spark: SparkSession, root: str) -> DataFrame:
    """Production (champion) against Staging (challenger) per model, on the same silver rows."""
    stages = current_model_stages(spark, root)
    weights = _weights(spark, root)
    picks = stages.groupBy("model_name").agg(
        F.max(F.when(F.col("stage") == R.PRODUCTION, F.col("version"))).alias("champion_version"),
        F.max(F.when(F.col("stage") == R.STAGING, F.col("version"))).alias("challenger_version"),
    )
    chosen = picks.select("model_name", F.col("champion_version").alias("version")).unionByName(
        picks.select("model_name", F.col("challenger_version").alias("version"))
    ).where(F.col("version").isNotNull())
    silver = silver_listings(spark, root)
    sums = linear.version_error_sums(silver, weights.join(chosen, ["model_name", "version"], "left_semi"))
    metrics = linear.error_metrics(sums, silver)
    champ = metrics.select("model_name", F.col("version").alias("champion_version"),
                           F.col("rmse").alias("champion_rmse"), F.col("r2").alias("champion_r2"))
    chall = metrics.select("model_name", F.col("version").alias("challenger_version"),
                           F.col("rmse").alias("challenger_rmse"), F.col("r2").alias("challenger_r2"))
    report = picks.join(champ, ["model_name", "champion_version"]).join(
        chall, ["model_name", "challenger_version"]
    )
    return report.select(
        "model_name", "champion_version", "challenger_version", "champion_rmse", "challenger_rmse",
        "champion_r2", "challenger_r2",
        F.when(F.col("challenger_rmse") < F.col("champion_rmse"), "challenger").otherwise("champion").alias("winner"),
    )


def promotion_gate(spark: SparkSession, root: str) -> DataFrame:
    staged = current_model_stages(spark, root).where(F.col("stage") == R.STAGING).select("model_name", "version")
    flags = version_predicts(spark, root).join(_audits(spark, root), ["model_name", "version"], "full")
    joined = staged.join(flags, ["model_name", "version"], "left")
    cols = ["predicts", "has_signature", "has_description", "has_artifacts"]
    filled = joined.select("model_name", "version", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in cols])
    ready = F.lit(True)
    for c in cols:
        ready = ready & (F.col(c) == 1)
    return filled.withColumn("ready", ready)


def validate_versions(spark: SparkSession, root: str, named: DataFrame) -> DataFrame:
    """Checks for (model_name, version text) pairs: exists, predicts and the three audit flags.

    A version exists when model_versions holds the name and a version whose
    plain decimal text equals the given text. Only the versions named are
    checked, each for every silver row.
    """
    versions = read_table(spark, root, MODEL_VERSIONS).select(
        "model_name", F.col("version").alias("version_number")
    ).distinct()
    matched = named.join(
        versions,
        (named["model_name"] == versions["model_name"]) & (versions["version_number"].cast("string") == named["version"]),
        "left",
    ).select(named["model_name"], named["version"], versions["version_number"])
    wanted = matched.where(F.col("version_number").isNotNull()).select(
        "model_name", F.col("version_number").alias("version")).distinct()
    weights = _weights(spark, root).join(wanted, ["model_name", "version"], "left_semi")
    finite = linear.finite_versions(silver_listings(spark, root), weights)
    predicts = wanted.join(finite, ["model_name", "version"], "left") \
        .select("model_name", "version", F.when(F.coalesce("finite", F.lit(False)), 1).otherwise(0).alias("predicts"))
    checks = predicts.join(_audits(spark, root), ["model_name", "version"], "left") \
        .withColumnRenamed("version", "version_number")
    out = matched.join(checks, ["model_name", "version_number"], "left")
    return out.select(
        "model_name", "version", F.col("version_number").isNotNull().alias("exists"),
        "predicts", "has_signature", "has_description", "has_artifacts",
    )


def validation_results(spark: SparkSession, root: str) -> DataFrame:
    """One row per (model, version text) named by a staging-relevant event, with its four checks."""
    events = R.filter_staging_events(R.parse_events(read_table(spark, root, REGISTRY_EVENTS)))
    return validate_versions(spark, root, events.select("model_name", "version").distinct())


def tag_versions(lake: Lake, results: DataFrame) -> DataFrame:
    """Store the checks of existing versions as the version tags table; unknown versions are reported."""
    lake.overwrite(results.where(~F.col("exists")).select("model_name", "version"), "unknown_version_events")
    return lake.overwrite(results, VALIDATIONS_TABLE)


def validate_model_version(spark: SparkSession, root: str) -> DataFrame:
    return tag_versions(open_lake(spark), validation_results(spark, root))


def _has_weights(spark: SparkSession, root: str, model_name: str, version: int) -> bool:
    return not _weights(spark, root).where((F.col("model_name") == model_name) & (F.col("version") == version)).isEmpty()


def staged_version(spark: SparkSession, root: str, model_name: str = BASELINE_MODEL) -> int | None:
    """The highest version in Staging; None if there is none, or if that one has no weights to score with."""
    version = highest_version(current_model_stages(spark, root), model_name)
    return version if version is not None and _has_weights(spark, root, model_name, version) else None


def staged_scores(spark: SparkSession, root: str, model_name: str = BASELINE_MODEL) -> DataFrame:
    """Feature-table rows scored with the staged version (empty when none is staged)."""
    version = staged_version(spark, root, model_name)
    rows = feature_rows(spark, root)
    if version is None:
        empty = rows.limit(0).select(
            F.lit(model_name).alias("model_name"), F.lit(None).cast("int").alias("version"),
            *rows.columns, F.lit(None).cast("double").alias("predictions"),
        )
        return empty.select(*SCORED_COLUMNS)
    return linear.score_version(rows, _weights(spark, root), model_name, version).select(*SCORED_COLUMNS)


def score_with_staged(lake: Lake, rows: DataFrame, root: str, model_name: str = BASELINE_MODEL, run_id: str | None = None) -> DataFrame:
    """Score feature-table rows with the linear version in Staging and append them to the lake's predictions log."""
    spark = lake.spark
    version = highest_version(current_model_stages(spark, root), model_name)
    signature, score = None, None
    if version is not None and _has_weights(spark, root, model_name, version):
        signature = stored_signature(read_table(spark, root, MODEL_VERSIONS), model_name, version)
        score = lambda df: linear.score_version(df, _weights(spark, root), model_name, version)
    return serve_batch(lake, rows, model_name, version, signature, score, run_id)


def batch_score_staged_model(spark: SparkSession, root: str, model_name: str = BASELINE_MODEL,
                             run_id: str | None = None) -> DataFrame:
    """Score the feature table with the linear version in Staging and append the rows to the predictions log."""
    lake = open_lake(spark)
    return score_with_staged(lake, publish_feature_table(lake, silver_listings(spark, root)), root, model_name, run_id)


def dashboard_price_summary(spark: SparkSession, root: str) -> DataFrame:
    scored = staged_scores(spark, root)
    return scored.groupBy("Make", "City").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("Price").alias("avg_price"),
        F.avg("predictions").alias("avg_predicted"),
    ).withColumn("avg_gap", F.col("avg_predicted") - F.col("avg_price"))
