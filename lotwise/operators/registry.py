"""The model registry's rules, restated as queries over its logs and tables.

Webhook deliveries are decoded and filtered like the validation job does for one
event; stage moves are replayed into current stages and stage histories; model
versions are audited for the artefacts a release needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from lotwise.operators.asof import first_after

DEFAULT_MODEL_NAME = "listing_price_baseline"
DEFAULT_VERSION = "1"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
NO_STAGE = "None"
REQUEST_EVENT = "TRANSITION_REQUEST_CREATED"
TRANSITIONED_EVENT = "MODEL_VERSION_TRANSITIONED_STAGE"
DESCRIPTION_MIN_CHARS = 20
EPOCH_TEXT = "1970-01-01 00:00:00"


def filter_staging_events(parsed: DataFrame, stage: str = STAGING) -> DataFrame:
    """Deliveries that should trigger validation: no target stage, or exactly ``stage``."""
    keep = (
        F.col("used_default")
        | ~F.col("has_to_stage")
        | (F.col("to_stage").isNotNull() & (F.col("to_stage") == F.lit(stage)))
    )
    return parsed.where(keep)


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event from its first delivery (earliest receipt, then lowest attempt)."""
    first = F.min_by(
        F.struct("received_at", "event_type", "event_message", "attempt"),
        F.struct("received_at", "attempt"),
    )
    return (
        events.groupBy("event_id")
        .agg(first.alias("d"), F.count(F.lit(1)).alias("deliveries"))
        .select("event_id", "d.received_at", "d.event_type", "d.event_message", "d.attempt", "deliveries")
    )


def _flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def audit_versions(versions: DataFrame, min_description: int = DESCRIPTION_MIN_CHARS) -> DataFrame:
    """0/1 flags per model version: signature present, description long enough, artefacts logged."""
    return versions.dropDuplicates(["model_name", "version"]).select(
        "model_name", "version",
        _flag(F.col("signature").isNotNull()).alias("has_signature"),
        _flag(F.coalesce(F.char_length("description") > min_description, F.lit(False))).alias("has_description"),
        _flag(F.coalesce(F.size("artifacts") > 0, F.lit(False))).alias("has_artifacts"),
    )


def _stage_episodes(transitions: DataFrame, versions: DataFrame) -> DataFrame:
    """Each version's own moves plus its initial state, with the move that ends each.

    An episode starts at a version's own move (or, for the initial ``None``,
    before every move) and lasts until its next own move. Columns: model_name,
    version, stage, start_seq (null for the initial state), start_at, end_seq,
    end_at, and ``archived``: the first archiving move of another version into the
    episode's stage inside the episode, if any.
    """
    keys = transitions.select("model_name", "version").unionByName(
        versions.select("model_name", "version")
    ).distinct()
    floor = F.lit(-(2**63)).cast("bigint")
    initial = keys.select(
        "model_name", "version", F.lit(NO_STAGE).alias("stage"),
        floor.alias("start_pos"), F.lit(None).cast("bigint").alias("start_seq"),
        F.lit(None).cast("timestamp_ntz").alias("start_at"),
    )
    own = transitions.select(
        "model_name", "version", F.col("to_stage").alias("stage"),
        F.col("seq").alias("start_pos"), F.col("seq").alias("start_seq"),
        F.col("transitioned_at").alias("start_at"),
    )
    episodes = initial.unionByName(own)
    with_end = first_after(
        episodes, transitions.select("model_name", "version", "seq", "transitioned_at"),
        keys=["model_name", "version"], left_pos="start_pos", right_pos="seq",
        payload=["transitioned_at"], out="_end",
    )
    archiving = transitions.where(F.col("archive_existing") & (F.col("to_stage") != ARCHIVED)).select(
        "model_name", F.col("to_stage").alias("stage"), "seq", "transitioned_at"
    )
    with_archive = first_after(
        with_end, archiving, keys=["model_name", "stage"], left_pos="start_pos", right_pos="seq",
        payload=["transitioned_at"], out="_arch",
    )
    inside = F.col("_arch").isNotNull() & (F.col("_end").isNull() | (F.col("_arch.pos") < F.col("_end.pos")))
    return with_archive.select(
        "model_name", "version", "stage", "start_pos", "start_seq", "start_at",
        F.col("_end.pos").alias("end_seq"), F.col("_end.transitioned_at").alias("end_at"),
        F.when(inside, F.col("_arch.pos")).alias("archived_seq"),
        F.when(inside, F.col("_arch.transitioned_at")).alias("archived_at"),
    )


def current_stages(transitions: DataFrame, versions: DataFrame) -> DataFrame:
    """Every version's stage after replaying all moves in ``seq`` order.

    A move sets its own version's stage; with ``archive_existing`` it archives
    the model's other versions that are in the target stage just before it.
    ``last_seq`` is the move that last changed the version, null if none did.
    """
    episodes = _stage_episodes(transitions, versions)
    last = episodes.groupBy("model_name", "version").agg(
        F.max_by(F.struct("stage", "start_seq", "archived_seq"), F.col("start_pos")).alias("e")
    )
    archived = F.col("e.archived_seq").isNotNull()
    return last.select(
        "model_name", "version",
        F.when(archived, F.lit(ARCHIVED)).otherwise(F.col("e.stage")).alias("stage"),
        F.when(archived, F.col("e.archived_seq")).otherwise(F.col("e.start_seq")).alias("last_seq"),
    )


def stage_intervals(transitions: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Each stage a version entered, when, and when it left (null while current)."""
    if versions is None:
        versions = transitions.select("model_name", "version").limit(0)
    episodes = _stage_episodes(transitions, versions)
    own = episodes.where(F.col("start_seq").isNotNull()).select(
        "model_name", "version", "stage",
        F.col("start_seq").alias("entered_seq"), F.col("start_at").alias("entered_at"),
        F.coalesce(F.col("archived_at"), F.col("end_at")).alias("left_at"),
    )
    by_archive = episodes.where(F.col("archived_seq").isNotNull()).select(
        "model_name", "version", F.lit(ARCHIVED).alias("stage"),
        F.col("archived_seq").alias("entered_seq"), F.col("archived_at").alias("entered_at"),
        F.col("end_at").alias("left_at"),
    )
    return own.unionByName(by_archive)


def latest_version_per_stage(stages: DataFrame) -> DataFrame:
    return stages.groupBy("model_name", "stage").agg(
        F.count(F.lit(1)).alias("versions"), F.max("version").alias("latest_version")
    )
