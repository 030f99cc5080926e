"""Jobs over the model registry's logs: webhook deliveries, stage moves, versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import registry as R
from lotwise.sources.tables import MODEL_VERSIONS, REGISTRY_EVENTS, STAGE_TRANSITIONS, read_table

# DuckDB statements over the registry tables that state what the jobs return.
PARSED_EVENTS_SQL = """
WITH j AS (
  SELECT event_id, attempt,
         CASE WHEN json_valid(event_message) AND json_type(event_message) = 'OBJECT'
              THEN event_message END AS m
  FROM registry_events
), f AS (
  SELECT event_id, attempt, m,
         m IS NOT NULL AND json_extract_string(m, '$.model_name') IS NOT NULL
           AND json_extract_string(m, '$.version') IS NOT NULL AS ok
  FROM j
)
SELECT event_id, attempt,
       CASE WHEN ok THEN json_extract_string(m, '$.model_name') ELSE 'listing_price_baseline' END AS model_name,
       CASE WHEN ok THEN json_extract_string(m, '$.version') ELSE '1' END AS version,
       CASE WHEN ok THEN json_extract_string(m, '$.to_stage') END AS to_stage,
       CASE WHEN ok THEN list_contains(json_keys(m), 'to_stage') ELSE false END AS has_to_stage,
       NOT ok AS used_default
FROM f
"""

STAGING_EVENTS_SQL = f"""
SELECT * FROM ({PARSED_EVENTS_SQL}) AS p
WHERE used_default OR NOT has_to_stage OR to_stage = 'Staging'
"""

FIRST_DELIVERIES_SQL = """
SELECT event_id, received_at, event_type, event_message, attempt,
       count(*) OVER (PARTITION BY event_id) AS deliveries
FROM registry_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, attempt) = 1
"""

PENDING_REQUESTS_SQL = f"""
WITH d AS ({FIRST_DELIVERIES_SQL}),
j AS (
  SELECT event_id, event_type,
         CASE WHEN json_valid(event_message) AND json_type(event_message) = 'OBJECT'
              THEN event_message END AS m
  FROM d
), e AS (
  SELECT event_id, event_type,
         json_extract_string(m, '$.model_name') AS model_name,
         json_extract_string(m, '$.version') AS version,
         json_extract_string(m, '$.to_stage') AS to_stage,
         CASE WHEN regexp_full_match(json_extract_string(m, '$.event_timestamp'), '-?[0-9]+')
              THEN CAST(json_extract_string(m, '$.event_timestamp') AS BIGINT) END AS millis
  FROM j
  WHERE m IS NOT NULL AND json_extract_string(m, '$.model_name') IS NOT NULL
    AND json_extract_string(m, '$.version') IS NOT NULL
)
SELECT r.event_id, r.model_name, r.version, r.to_stage,
       CAST(make_timestamp(r.millis * 1000) AS TIMESTAMP) AS requested_at
FROM e r
WHERE r.event_type = 'TRANSITION_REQUEST_CREATED' AND r.to_stage IS NOT NULL AND r.millis IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM e t
    WHERE t.event_type = 'MODEL_VERSION_TRANSITIONED_STAGE' AND t.model_name = r.model_name
      AND t.version = r.version AND t.to_stage = r.to_stage AND t.millis >= r.millis)
"""

VERSION_AUDIT_SQL = """
SELECT DISTINCT ON (model_name, version) model_name, version,
       CASE WHEN signature IS NOT NULL THEN 1 ELSE 0 END AS has_signature,
       CASE WHEN length(description) > 20 THEN 1 ELSE 0 END AS has_description,
       CASE WHEN len(artifacts) > 0 THEN 1 ELSE 0 END AS has_artifacts
FROM model_versions
"""

_EPISODES_SQL = """
WITH keys AS (
  SELECT model_name, version FROM stage_transitions
  UNION SELECT model_name, version FROM model_versions
), own AS (
  SELECT model_name, version, to_stage AS stage, seq AS start_seq, transitioned_at AS start_at,
         lead(seq) OVER (PARTITION BY model_name, version ORDER BY seq) AS end_seq,
         lead(transitioned_at) OVER (PARTITION BY model_name, version ORDER BY seq) AS end_at
  FROM stage_transitions
), first_own AS (
  SELECT model_name, version, arg_min(seq, seq) AS end_seq, arg_min(transitioned_at, seq) AS end_at
  FROM stage_transitions GROUP BY ALL
), episodes AS (
  SELECT k.model_name, k.version, 'None' AS stage, CAST(NULL AS BIGINT) AS start_seq,
         CAST(NULL AS TIMESTAMP) AS start_at, f.end_seq, f.end_at
  FROM keys k LEFT JOIN first_own f USING (model_name, version)
  UNION ALL SELECT * FROM own
), arch AS (
  SELECT model_name, to_stage AS stage, seq, transitioned_at FROM stage_transitions
  WHERE archive_existing AND to_stage <> 'Archived'
), ep AS (
  SELECT e.*,
         (SELECT min(a.seq) FROM arch a WHERE a.model_name = e.model_name AND a.stage = e.stage
            AND a.seq > coalesce(e.start_seq, -9223372036854775807)
            AND (e.end_seq IS NULL OR a.seq < e.end_seq)) AS archived_seq
  FROM episodes e
), ep2 AS (
  SELECT ep.*, (SELECT min(a.transitioned_at) FROM arch a WHERE a.model_name = ep.model_name
                  AND a.seq = ep.archived_seq) AS archived_at
  FROM ep
)
"""

CURRENT_STAGES_SQL = _EPISODES_SQL + """
SELECT model_name, version,
       CASE WHEN archived_seq IS NOT NULL THEN 'Archived' ELSE stage END AS stage,
       coalesce(archived_seq, start_seq) AS last_seq
FROM ep2
QUALIFY row_number() OVER (PARTITION BY model_name, version ORDER BY start_seq DESC NULLS LAST) = 1
"""

STAGE_INTERVALS_SQL = _EPISODES_SQL + """
SELECT model_name, version, stage, start_seq AS entered_seq, start_at AS entered_at,
       coalesce(archived_at, end_at) AS left_at
FROM ep2 WHERE start_seq IS NOT NULL
UNION ALL
SELECT model_name, version, 'Archived', archived_seq, archived_at, end_at
FROM ep2 WHERE archived_seq IS NOT NULL
"""

LATEST_VERSION_PER_STAGE_SQL = f"""
SELECT model_name, stage, count(*) AS versions, max(version) AS latest_version
FROM ({CURRENT_STAGES_SQL}) AS s GROUP BY model_name, stage
"""


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REGISTRY_EVENTS)


def _transitions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STAGE_TRANSITIONS)


def _versions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MODEL_VERSIONS)


def dedupe_registry_events(spark: SparkSession, root: str) -> DataFrame:
    return R.dedupe_events(_events(spark, root))


def audit_model_versions(spark: SparkSession, root: str) -> DataFrame:
    return R.audit_versions(_versions(spark, root))


def current_model_stages(spark: SparkSession, root: str) -> DataFrame:
    return R.current_stages(_transitions(spark, root), _versions(spark, root))


def stage_intervals(spark: SparkSession, root: str) -> DataFrame:
    return R.stage_intervals(_transitions(spark, root))


def latest_version_per_stage(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_version_per_stage(current_model_stages(spark, root))
