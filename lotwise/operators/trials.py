"""Questions about automated model searches, over a table of trials.

Every winner is a ``max_by`` aggregate, so each search is reduced map-side and
no search, however many trials it has, lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.operators.ranking import number_within

FINISHED = "FINISHED"
FAILED = "FAILED"
KILLED = "KILLED"
SEARCH_BUDGET_MINUTES = 120


def eligible(trials: DataFrame) -> Column:
    """Finished trials with a usable validation R squared."""
    r2 = F.col("val_r2")
    return (F.col("status") == FINISHED) & r2.isNotNull() & ~F.isnan(r2)


def within_budget(budget_minutes: int = SEARCH_BUDGET_MINUTES) -> Column:
    deadline = F.col("search_started_at") + F.make_dt_interval(mins=F.lit(budget_minutes))
    return F.col("ended_at").isNotNull() & (F.col("ended_at") <= deadline)


def _winner_order() -> Column:
    # Highest val_r2 first, ties to the lowest trial_id.
    return F.struct(F.col("val_r2"), -F.col("trial_id"))


def best_trials(trials: DataFrame, extra_filter: Column | None = None,
                columns: tuple[str, ...] = ("trial_id", "run_id", "estimator", "val_r2", "db_table")
                ) -> DataFrame:
    cond = eligible(trials) if extra_filter is None else eligible(trials) & extra_filter
    best = (
        trials.where(cond)
        .groupBy("search_id")
        .agg(F.max_by(F.struct(*columns), _winner_order()).alias("w"))
    )
    return best.select("search_id", *[F.col(f"w.{c}").alias(c) for c in columns])


def best_in_budget(trials: DataFrame, model_name: str, source_table: str,
                   budget_minutes: int = SEARCH_BUDGET_MINUTES) -> DataFrame:
    best = best_trials(trials, within_budget(budget_minutes), ("trial_id", "run_id", "val_r2"))
    return best.select(
        "search_id", "trial_id", "run_id",
        F.lit(model_name).alias("model_name"),
        F.lit(source_table).alias("db_table"),
        "val_r2",
    )


def leaderboard(trials: DataFrame) -> DataFrame:
    ranked = number_within(
        trials.where(eligible(trials)).select("search_id", "trial_id", "estimator", "val_r2"),
        ["search_id"],
        [F.col("val_r2").desc(), F.col("trial_id").asc()],
        name="rank",
    )
    return ranked.select("search_id", "trial_id", "estimator", "val_r2", "rank")


def budget_report(trials: DataFrame, budget_minutes: int = SEARCH_BUDGET_MINUTES) -> DataFrame:
    deadline = F.col("search_started_at") + F.make_dt_interval(mins=F.lit(budget_minutes))
    in_budget = eligible(trials) & within_budget(budget_minutes)
    status = F.col("status")
    elapsed_minutes = F.timestamp_diff(
        "MICROSECOND", F.max("search_started_at"), F.max("ended_at")
    ) / F.lit(60_000_000.0)
    return trials.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count_if(status == FINISHED).alias("finished"),
        F.count_if(status == FAILED).alias("failed"),
        F.count_if(status == KILLED).alias("killed"),
        F.count_if(F.col("started_at") > deadline).alias("late_starts"),
        F.max(F.when(in_budget, F.col("val_r2"))).alias("best_in_budget"),
        elapsed_minutes.alias("elapsed_minutes"),
    )


def estimator_summary(trials: DataFrame) -> DataFrame:
    ok = eligible(trials)
    per_estimator = trials.groupBy("estimator").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count_if(ok).alias("eligible"),
        F.avg(F.when(ok, F.col("val_r2"))).alias("mean_val_r2"),
        F.max(F.when(ok, F.col("val_r2"))).alias("max_val_r2"),
    )
    wins = best_trials(trials, columns=("estimator",)).groupBy("estimator").agg(
        F.count(F.lit(1)).alias("wins")
    )
    return (
        per_estimator.join(wins, "estimator", "left")
        .select("estimator", "trials", "eligible", "mean_val_r2", "max_val_r2",
                F.coalesce(F.col("wins"), F.lit(0)).cast("bigint").alias("wins"))
    )


def version_lineage(versions: DataFrame, trials: DataFrame) -> DataFrame:
    """Model versions joined to the search trials whose run they came from.

    Both sides are grouped by ``run_id``; a run id is unique per trial, so the
    join stays one-to-few on either side.
    """
    v = versions.select("model_name", "version", "run_id").dropDuplicates(["model_name", "version"])
    t = trials.select("run_id", "trial_id", "search_id", "estimator", "val_r2", "db_table")
    return v.join(t, "run_id", "inner").select(
        "model_name", "version", "run_id", "trial_id", "search_id", "estimator", "val_r2", "db_table"
    )
