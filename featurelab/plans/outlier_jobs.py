"""Readings that do not fit the usual pattern of their feature set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.vectors import dot, subtract
from featurelab.operators.decomposition import pca_fit_table
from featurelab.operators.ordered import running_sums
from featurelab.plans.common import clean
from featurelab.sources.registry import guarded_broadcast
from featurelab.sources.tables import new_run_path, write_versioned

LEARNED_BEFORE = "2026-05-15"
COMPONENTS = 2
USUAL_PERCENT = 99


def residual_rows(rows: DataFrame, model: DataFrame, keys: list[str], features: str = "features") -> DataFrame:
    """Rows with ``residual``: the length of what is left of ``x - mean`` without its projection on the group's components.

    Groups without a model drop out.
    """
    per_group = model.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("component", "loadings"))).alias("_c"), F.first("mean").alias("_mean"))
    joined = rows.join(guarded_broadcast(per_group), keys).withColumn("_x", subtract(features, "_mean"))
    joined = joined.withColumn("_parts", F.transform("_c", lambda c: F.struct(c["loadings"].alias("v"), dot("_x", c["loadings"]).alias("s"))))
    left = F.aggregate("_parts", F.col("_x"), lambda rest, p: F.zip_with(rest, p["v"], lambda r, v: r - p["s"] * v))
    return joined.withColumn("_left", left).withColumn("residual", F.sqrt(dot("_left", "_left"))).drop("_c", "_mean", "_x", "_parts", "_left")


def value_at_percent(rows: DataFrame, keys: list[str], value: str, percent: int, name: str) -> DataFrame:
    """Per group the smallest value that at least ``percent`` % of the group's values do not exceed.

    Exact: equal values are counted first, then running counts go over value-ordered buckets, so no group is
    sorted in one task.
    """
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    total = guarded_broadcast(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_total")))
    reached = running_sums(counts, keys, value, ["_n"]).join(total, keys).where(F.col("_n_cum") * 100 >= F.col("_total") * percent)
    return reached.groupBy(*keys).agg(F.min(value).alias(name))


def pca_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later readings that the principal components of earlier ones reproduce worse than 99 % of the earlier ones.

    Components and thresholds are written under the run folder. Readings without a time take no part, nor do feature
    sets whose vectors are no longer than the number of components.
    """
    run_root = new_run_path(spark, "pca_outliers")
    day = F.lit(LEARNED_BEFORE).cast("timestamp_ntz")
    rows = clean(spark, data_dir).where((F.size("features") > COMPONENTS) & F.col("observed_at").isNotNull())
    rows = rows.select("obs_id", "feature_set", "features", (F.col("observed_at") < day).alias("earlier"))
    rows = spark.read.parquet(write_versioned(rows, f"{run_root}/rows"))
    model = spark.read.parquet(write_versioned(pca_fit_table(rows.where("earlier"), ["feature_set"], COMPONENTS), f"{run_root}/components"))
    scored = residual_rows(rows, model, ["feature_set"]).select("obs_id", "feature_set", "earlier", "residual")
    scored = spark.read.parquet(write_versioned(scored, f"{run_root}/residuals"))
    limits = value_at_percent(scored.where("earlier"), ["feature_set"], "residual", USUAL_PERCENT, "threshold")
    limits = spark.read.parquet(write_versioned(limits, f"{run_root}/thresholds"))
    later = scored.where(~F.col("earlier")).join(guarded_broadcast(limits), "feature_set")
    return later.where("residual > threshold").select("obs_id", "feature_set", "residual", "threshold")
