"""From newly landed listing files to predicted prices in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions import listing as L
from lotwise.operators import cleaning
from lotwise.plans.features import publish_feature_table
from lotwise.plans.ingest import ingest_files, landed_files
from lotwise.plans.lake import Lake, open_lake
from lotwise.plans.listings import publish_silver
from lotwise.plans.validation import score_with_staged

FILES_LAKE = "lotwise_landed"


def publish_layers(lake: Lake, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write every table between landed files and features; returns the feature table and ``files`` for each uid.

    The tables are the archive, raw rows, bronze, silver, gold, quarantine (with the file of
    each rejected row), features, and the reports on files without rows and conflicting keys.
    ``files`` counts the files whose rows clean to a uid; a file landed twice counts twice.
    """
    raw = ingest_files(lake, files)
    silver = publish_silver(lake, raw)
    lake.overwrite(cleaning.build_gold(silver), "gold")
    lake.overwrite(cleaning.quarantine_rejects(raw, keep=("source_path",)), "quarantine")
    sources = cleaning.build_silver(raw, keep=("source_path",)).groupBy(L.KEY).agg(F.count_distinct("source_path").alias("files"))
    return publish_feature_table(lake, silver), sources


def refresh_predictions_from_files(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Price the listings in the landed files with the staged version, and append them to the predictions log.

    Another run on the same files replaces the tables by equal ones and appends one more batch.
    Without a usable version the tables are written all the same, and no rows are returned. The
    tables have a database of their own, apart from those of scraped listings.
    """
    lake = open_lake(spark, FILES_LAKE)
    features, sources = publish_layers(lake, landed_files(spark, root))
    scored = score_with_staged(lake, features, root, run_id=run_id)
    return scored.join(sources, L.KEY).select("model_name", "version", *features.columns, "files", "predictions")
