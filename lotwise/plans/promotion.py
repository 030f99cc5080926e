"""Take staged model versions live.

Every version in Staging is checked: it must give a finite price for every silver listing
and have a signature, a description and artifacts. Of each model, the newest version that
passes goes to Production and archives the one it replaces. Moves are appended to a log that
is replayed after the registry's own transitions, so running the job again moves nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import registry as R
from lotwise.operators.linear import SAFE_SUM
from lotwise.operators.ranking import number_within
from lotwise.operators.trees import read_leaves, tree_prediction
from lotwise.plans.lake import Lake, open_lake, table_of_source
from lotwise.plans.listings import silver_listings
from lotwise.plans.scoring import version_predicts
from lotwise.sources.catalog import append_table
from lotwise.sources.tables import MODEL_TREES, MODEL_VERSIONS, MODEL_WEIGHTS, STAGE_TRANSITIONS, read_table

MOVES_TABLE = "promotion_moves"
CHECKS_TABLE = "staged_version_checks"
CHECKS = ["predicts", "has_signature", "has_description", "has_artifacts"]
MOVE_COLUMNS = ["seq", "model_name", "version", "to_stage", "archive_existing", "transitioned_at"]
VERSION = ["model_name", "version"]


def is_finite(value: Column) -> Column:
    """False for null, NaN and infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def trees_that_predict(silver: DataFrame, trees: DataFrame, versions: DataFrame) -> DataFrame:
    """Of the tree ensembles in ``versions``, those with a finite prediction for every listing.

    A prediction adds up some of the leaves, so it is finite for every listing if the sizes of all
    leaves have a finite sum. Only the other ensembles are scored.
    """
    sums = trees.join(versions, VERSION, "left_semi").groupBy(*VERSION).agg(
        F.coalesce(F.sum(F.abs("value")) < SAFE_SUM, F.lit(True)).alias("finite"))
    doubtful = sums.where(~F.col("finite")).select(*VERSION).collect()
    good = [tuple(v) for v in doubtful if silver.where(~is_finite(tree_prediction(read_leaves(trees, *v)))).isEmpty()]
    return sums.where("finite").select(*VERSION).union(silver.sparkSession.createDataFrame(good, "model_name string, version int"))


def check_staged(spark: SparkSession, root: str, staged: DataFrame) -> DataFrame:
    """The four checks of each staged version as 0 or 1, and ``failed``: the names of those it fails."""
    registered = read_table(spark, root, MODEL_VERSIONS)
    weights = read_table(spark, root, MODEL_WEIGHTS).select(*VERSION).distinct()
    only_trees = staged.join(registered, VERSION, "left_semi").join(weights, VERSION, "left_anti")
    good_trees = trees_that_predict(silver_listings(spark, root), read_table(spark, root, MODEL_TREES), only_trees)
    linear = version_predicts(spark, root).join(only_trees, VERSION, "left_anti")
    predicts = linear.select(*VERSION, "predicts").union(good_trees.select(*VERSION, F.lit(1)))
    flags = staged.select(*VERSION).join(predicts, VERSION, "left").join(R.audit_versions(registered), VERSION, "left")
    return flags.select(*VERSION, *[F.coalesce(c, F.lit(0)).alias(c) for c in CHECKS]).withColumn(
        "failed", F.array_compact(F.array(*[F.when(F.col(c) == 0, F.lit(c)) for c in CHECKS])))


def choose_promotions(stages: DataFrame, checks: DataFrame) -> DataFrame:
    """Every version with its stage before and after, and whether it passed (null unless it was staged)."""
    judged = stages.join(checks.select(*VERSION, (F.size("failed") == 0).alias("passed")), VERSION, "left")
    newest = judged.groupBy("model_name").agg(
        F.max(F.when(F.col("passed"), F.col("version"))).alias("_best"),
        F.max(F.when(F.col("stage") == R.PRODUCTION, F.col("version"))).alias("_live"),
    ).where("_best > _live or _live is null").select("model_name", "_best")
    after = F.when(F.col("version") == F.col("_best"), R.PRODUCTION).when(
        F.col("_best").isNotNull() & (F.col("stage") == R.PRODUCTION), R.ARCHIVED).otherwise(F.col("stage"))
    return judged.join(newest, "model_name", "left").select(
        *VERSION, F.col("stage").alias("stage_before"), after.alias("stage_after"), "passed")


def promote_validated(lake: Lake, root: str) -> DataFrame:
    """Check the staged versions of a registry, append the moves of those that go live, and report every version."""
    spark, log, checks_table = lake.spark, table_of_source(MOVES_TABLE, root), table_of_source(CHECKS_TABLE, root)
    transitions = read_table(spark, root, STAGE_TRANSITIONS).select(*MOVE_COLUMNS)
    if spark.catalog.tableExists(lake.name(log)):
        transitions = transitions.union(lake.read(log).select(*MOVE_COLUMNS))
    stages = R.current_stages(transitions, read_table(spark, root, MODEL_VERSIONS)).checkpoint()
    checks = lake.overwrite(check_staged(spark, root, stages.where(F.col("stage") == R.STAGING)), checks_table)
    report = choose_promotions(stages, checks).checkpoint()

    promoted = report.where((F.col("stage_after") == R.PRODUCTION) & (F.col("stage_before") != R.PRODUCTION))
    if promoted.isEmpty():
        return report
    last = transitions.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    moves = number_within(promoted.withColumn("_log", F.lit(0)), ["_log"], [F.col("model_name")]).select(
        (F.col("row_number") + last).cast("long").alias("seq"), *VERSION, F.lit(R.PRODUCTION).alias("to_stage"),
        F.lit(True).alias("archive_existing"), F.current_timestamp().cast("timestamp_ntz").alias("transitioned_at"),
        F.lit(uuid.uuid4().hex).alias("run_id"))
    append_table(moves, lake.name(log), lake.path(log), batch_column="run_id")
    return report


def promote_validated_versions(spark: SparkSession, root: str) -> DataFrame:
    """Move each model's newest staged version that passes all checks to Production."""
    return promote_validated(open_lake(spark), root)
