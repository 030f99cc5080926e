"""Jobs over the automated model-search log (``automl_trials``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import trials as T
from lotwise.plans.lake import Lake, open_lake
from lotwise.plans.registration import RETRAINED_MODEL, register_runs
from lotwise.sources.tables import AUTOML_TRIALS, MODEL_VERSIONS, read_table

_ELIGIBLE = "status = 'FINISHED' AND val_r2 IS NOT NULL AND NOT isnan(val_r2)"
_IN_BUDGET = "ended_at IS NOT NULL AND ended_at <= search_started_at + INTERVAL 120 MINUTE"

# DuckDB statements over the trials table that state what the jobs return.
BEST_TRIAL_PER_SEARCH_SQL = f"""
SELECT search_id, trial_id, run_id, estimator, val_r2, db_table
FROM automl_trials WHERE {_ELIGIBLE}
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY val_r2 DESC, trial_id) = 1
"""

BEST_TRIAL_IN_BUDGET_SQL = f"""
SELECT search_id, trial_id, run_id,
       '{RETRAINED_MODEL}' AS model_name, (SELECT min(db_table) FROM automl_trials) AS db_table, val_r2
FROM automl_trials WHERE {_ELIGIBLE} AND {_IN_BUDGET}
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY val_r2 DESC, trial_id) = 1
"""

TRIAL_LEADERBOARD_SQL = f"""
SELECT search_id, trial_id, estimator, val_r2,
       CAST(row_number() OVER (PARTITION BY search_id ORDER BY val_r2 DESC, trial_id) AS INTEGER) AS rank
FROM automl_trials WHERE {_ELIGIBLE}
"""

SEARCH_BUDGET_SQL = f"""
SELECT search_id, count(*) AS trials,
       count(*) FILTER (WHERE status = 'FINISHED') AS finished,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'KILLED') AS killed,
       count(*) FILTER (WHERE started_at > search_started_at + INTERVAL 120 MINUTE) AS late_starts,
       max(val_r2) FILTER (WHERE {_ELIGIBLE} AND {_IN_BUDGET}) AS best_in_budget,
       CAST(date_diff('microsecond', max(search_started_at), max(ended_at)) AS DOUBLE) / 60000000.0
         AS elapsed_minutes
FROM automl_trials GROUP BY search_id
"""

ESTIMATOR_SUMMARY_SQL = f"""
WITH best AS ({BEST_TRIAL_PER_SEARCH_SQL}),
wins AS (SELECT estimator, count(*) AS wins FROM best GROUP BY estimator)
SELECT t.estimator, count(*) AS trials,
       count(*) FILTER (WHERE {_ELIGIBLE}) AS eligible,
       avg(val_r2) FILTER (WHERE {_ELIGIBLE}) AS mean_val_r2,
       max(val_r2) FILTER (WHERE {_ELIGIBLE}) AS max_val_r2,
       coalesce(any_value(w.wins), 0) AS wins
FROM automl_trials t LEFT JOIN wins w ON w.estimator = t.estimator
GROUP BY t.estimator
"""

VERSION_LINEAGE_SQL = """
WITH v AS (SELECT DISTINCT model_name, version, run_id FROM model_versions)
SELECT v.model_name, v.version, v.run_id, t.trial_id, t.search_id, t.estimator, t.val_r2, t.db_table
FROM v JOIN automl_trials t ON t.run_id = v.run_id
"""


def _trials(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, AUTOML_TRIALS)


def best_automl_trial(spark: SparkSession, root: str) -> DataFrame:
    return T.best_trials(_trials(spark, root))


def register_best_trial(spark: SparkSession, root: str, model_name: str = RETRAINED_MODEL,
                        source_table: str | None = None, lake: Lake | None = None) -> DataFrame:
    """Register the winner of each search as a model version and ask for its move to Staging.

    Returns the winners. Their runs are tagged with ``source_table``, by default the first
    table name in the log.
    """
    trials = _trials(spark, root)
    source_table = source_table or trials.agg(F.min("db_table")).first()[0]
    winners = T.best_in_budget(trials, model_name, source_table).withColumn("db_table", F.col("db_table").cast("string"))
    runs = winners.select(
        "run_id", F.format_string("Best trial of search %s, validation R squared %s.", "search_id", "val_r2").alias("description"),
        F.lit(None).cast("string").alias("signature"), F.lit(None).cast("array<string>").alias("artifacts"))
    register_runs(lake or open_lake(spark), runs, model_name, source_table, "Best trial of its search within the time budget.")
    return winners


def trial_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return T.leaderboard(_trials(spark, root))


def search_budget_report(spark: SparkSession, root: str) -> DataFrame:
    return T.budget_report(_trials(spark, root))


def estimator_summary(spark: SparkSession, root: str) -> DataFrame:
    return T.estimator_summary(_trials(spark, root))


def retrained_version_lineage(spark: SparkSession, root: str) -> DataFrame:
    return T.version_lineage(read_table(spark, root, MODEL_VERSIONS), _trials(spark, root))
