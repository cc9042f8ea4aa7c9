"""From raw observation versions to the clean feature table.

Raw ``observations`` holds every loaded version of a reading: exact repeats,
corrections of the same ``obs_id`` loaded later, and broken vectors. The clean
table keeps, per ``obs_id``, the version with the latest ``loaded_at`` and then
drops it if its vector is broken (a broken correction removes the reading; it
does not fall back to the older version). Labels are normalised on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions.vectors import invalid_reason
from featurelab.sources.registry import guarded_broadcast

CLEAN_COLUMNS = [
    "obs_id",
    "feature_set",
    "subject",
    "observed_at",
    "loaded_at",
    "features",
    "label_code",
    "label",
    "target",
]


def normalized_label(name: Column) -> Column:
    """Label name without surrounding spaces and tabs, lower-cased."""
    return F.lower(F.trim(name, F.lit(" \t")))


def registry_columns(feature_sets: DataFrame) -> DataFrame:
    """dim, class names and class count per feature set, ready to join."""
    return feature_sets.select(
        "feature_set",
        "dim",
        "class_names",
        F.when(F.col("class_names").isNotNull(), F.size("class_names")).alias("n_classes"),
    )


def latest_versions(observations: DataFrame, feature_set: str | None = None) -> DataFrame:
    """One row per ``obs_id``: its version with the latest ``loaded_at``.

    With ``feature_set`` given, only the latest versions that belong to that
    set are returned. The latest load time is found over every feature set
    from the two narrow key columns, and only that set's full rows are read
    (the filter reaches the Parquet scan), so a query on one set never
    shuffles the vectors of the others. The answer stays exact if a
    correction moves a reading to another set.
    """
    if feature_set is None:
        w = Window.partitionBy("obs_id").orderBy(F.col("loaded_at").desc())
        return observations.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    latest = observations.select("obs_id", "loaded_at").groupBy("obs_id").agg(F.max("loaded_at").alias("_latest"))
    rows = observations.filter(F.col("feature_set") == F.lit(feature_set))
    return (
        rows.join(latest, "obs_id")
        .filter(F.col("loaded_at") == F.col("_latest"))
        .drop("_latest")
        .dropDuplicates(["obs_id"])
    )


def checked_versions(observations: DataFrame, feature_sets: DataFrame, feature_set: str | None = None) -> DataFrame:
    """Latest versions with their registry columns and ``reason`` (null when valid)."""
    reg = guarded_broadcast(registry_columns(feature_sets))
    rows = latest_versions(observations, feature_set).join(reg, "feature_set", "left")
    return rows.withColumn("reason", invalid_reason(F.col("features"), F.col("dim")))


def valid_versions(observations: DataFrame, feature_sets: DataFrame, feature_set: str | None = None) -> DataFrame:
    """Latest versions whose vector passes, raw label columns and registry columns kept."""
    return checked_versions(observations, feature_sets, feature_set).filter(F.col("reason").isNull())


def _clean_projection(rows: DataFrame) -> DataFrame:
    code_ok = F.col("label_code").between(F.lit(0), F.col("n_classes") - 1)
    label = normalized_label(F.col("label_name"))
    return rows.select(
        "obs_id",
        "feature_set",
        "subject",
        "observed_at",
        "loaded_at",
        "features",
        F.when(code_ok, F.col("label_code")).cast("int").alias("label_code"),
        F.when(F.array_contains(F.col("class_names"), label), label).alias("label"),
        F.when(F.col("target").isin(-1, 1), F.col("target")).cast("int").alias("target"),
    )


def clean_observations(
    observations: DataFrame, feature_sets: DataFrame, feature_set: str | None = None
) -> DataFrame:
    """The clean feature table: latest valid version per ``obs_id``.

    Columns: obs_id, feature_set, subject, observed_at, loaded_at, features,
    label_code (kept only inside 0..n_classes-1), label (normalised name, kept
    only if it is a class name), target (kept only if -1 or +1).
    """
    return _clean_projection(valid_versions(observations, feature_sets, feature_set))


def quarantined_observations(observations: DataFrame, feature_sets: DataFrame) -> DataFrame:
    """Latest versions whose vector is rejected, with the first failing rule."""
    checked = checked_versions(observations, feature_sets)
    return checked.filter(F.col("reason").isNotNull()).select(
        "obs_id",
        "feature_set",
        "loaded_at",
        "reason",
        F.size("features").cast("int").alias("n_values"),
    )


def with_registry(clean: DataFrame, feature_sets: DataFrame) -> DataFrame:
    """Clean rows with dim, class_names and n_classes attached."""
    return clean.join(guarded_broadcast(registry_columns(feature_sets)), "feature_set")


def labelled_by_name(clean: DataFrame) -> DataFrame:
    """Rows whose normalised label name is one of the set's class names."""
    return clean.filter(F.col("label").isNotNull())


def labelled_by_code(clean: DataFrame) -> DataFrame:
    """Rows whose class code lies inside the set's classes."""
    return clean.filter(F.col("label_code").isNotNull())
