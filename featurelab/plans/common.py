"""Shared pieces of the jobs: table access and the clean-row SQL used as a cross-check.

``CLEAN_ROWS_SQL`` states the clean feature table in plain SQL (DuckDB
dialect). Each job's reference SQL starts from it, so the Spark job and its
independent SQL statement agree on what a clean row is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.sources.observations import clean_observations
from featurelab.sources.tables import Tables

# Latest version per obs_id, dropped if its vector is broken; labels normalised.
CLEAN_ROWS_SQL = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT o.*, row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC) AS rn
    FROM observations o
  ) WHERE rn = 1
),
valid AS (
  SELECT l.*, f.dim, f.class_names, len(f.class_names) AS n_classes
  FROM latest l JOIN feature_sets f USING (feature_set)
  WHERE l.features IS NOT NULL AND len(l.features) = f.dim
    AND len(list_filter(l.features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
),
clean AS (
  SELECT obs_id, feature_set, subject, observed_at, loaded_at, features,
    CAST(CASE WHEN label_code BETWEEN 0 AND n_classes - 1 THEN label_code END AS INTEGER) AS label_code,
    CASE WHEN list_contains(class_names, lower(trim(label_name, ' ' || chr(9))))
         THEN lower(trim(label_name, ' ' || chr(9))) END AS label,
    CAST(CASE WHEN target IN (-1, 1) THEN target END AS INTEGER) AS target,
    dim, class_names, n_classes
  FROM valid
)"""


def with_clean(body: str, recursive: bool = False) -> str:
    """Reference SQL: the clean-row CTEs followed by more CTEs or the final SELECT."""
    body = body.strip()
    head = "WITH RECURSIVE " if recursive else "WITH "
    if body.upper().startswith("SELECT"):
        return head + CLEAN_ROWS_SQL.strip() + "\n" + body
    return head + CLEAN_ROWS_SQL.strip() + ",\n" + body


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def clean(spark: SparkSession, data_dir: str, feature_set: str | None = None) -> DataFrame:
    t = tables(spark, data_dir)
    return clean_observations(t.observations, t.feature_sets, feature_set)
