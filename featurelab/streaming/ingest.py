"""Continuous loading of observation files into the clean feature table.

The stream reads Parquet files as they land in a folder, with the declared
``OBSERVATIONS`` schema. Every micro-batch is appended to a version log under
``<state>/versions/batch=<id>``: the write for a batch id always goes to the
same folder and overwrites it, so a batch replayed after a failure (Spark
replays the last uncommitted batch on restart) leaves exactly one copy.
Progress lives in the query's checkpoint folder, so a stopped job restarts
where it stopped.

The clean table is the version log merged on read: per ``obs_id`` the version
with the latest ``loaded_at`` wins and is validated (``clean_observations``),
so late rows and corrections replace older versions whatever batch they came
in, and invalid versions land in the quarantine view. Lateness never drops a
row: there is no watermark on this path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.operators.moments import vector_mean
from featurelab.sources.observations import clean_observations, quarantined_observations
from featurelab.sources.tables import OBSERVATIONS


def observation_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming DataFrame over the Parquet files landing in ``landing`` (declared schema)."""
    return spark.readStream.schema(OBSERVATIONS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def versions_path(state_root: str) -> str:
    return f"{state_root.rstrip('/')}/versions"


def _write_batch(state_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{versions_path(state_root)}/batch={batch_id:09d}")

    return write


def run_ingest(spark: SparkSession, landing: str, state_root: str, checkpoint: str, files_per_batch: int = 1, on_batch=None) -> int:
    """Process every file now in ``landing`` that earlier runs have not, then stop; returns batches run.

    ``on_batch(spark, state_root, batch_id)`` runs after each batch's versions
    are written (for derived state such as running moments).
    """
    write = _write_batch(state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        if on_batch is not None:
            on_batch(spark, state_root, batch_id)

    query = (
        observation_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return len(query.recentProgress)


def read_versions(spark: SparkSession, state_root: str, below_batch: int | None = None) -> DataFrame:
    """All versions written so far (optionally only those of batches before ``below_batch``)."""
    schema = T.StructType(OBSERVATIONS.fields + [T.StructField("batch", T.IntegerType())])
    df = spark.read.schema(schema).parquet(versions_path(state_root))
    if below_batch is not None:
        df = df.filter(F.col("batch") < below_batch)
    return df.drop("batch")


def versions_by_reading(spark: SparkSession, state_root: str) -> DataFrame:
    """All versions, those of a reading together, in more tasks than the session's number if the table is large."""
    versions = read_versions(spark, state_root)
    parts = 2 * versions.rdd.getNumPartitions()
    return versions.repartition(parts, "obs_id") if parts > int(spark.conf.get("spark.sql.shuffle.partitions")) else versions


def clean_table(spark: SparkSession, state_root: str, feature_sets: DataFrame) -> DataFrame:
    """The clean feature table as of the last committed batch."""
    return clean_observations(versions_by_reading(spark, state_root), feature_sets)


def quarantine_table(spark: SparkSession, state_root: str, feature_sets: DataFrame) -> DataFrame:
    return quarantined_observations(versions_by_reading(spark, state_root), feature_sets)


def moments_of(clean: DataFrame) -> DataFrame:
    """Per feature set: n_rows, element-wise mean and element-wise sample variance (null if one row)."""
    stats = vector_mean(clean, ["feature_set"])
    mu = F.broadcast(stats.select("feature_set", F.col("mean").alias("_mu")))
    centred = clean.join(mu, "feature_set").select("feature_set", F.posexplode(F.zip_with("features", "_mu", lambda x, m: (x - m) * (x - m))).alias("_j", "_sq"))
    sq = centred.groupBy("feature_set", "_j").agg(F.sum("_sq").alias("_s"))
    var = sq.groupBy("feature_set").agg(F.sort_array(F.collect_list(F.struct("_j", "_s"))).alias("_p"))
    out = stats.join(var, "feature_set", "left")
    variance = F.when(F.col("n_rows") > 1, F.transform("_p", lambda s: s["_s"] / (F.col("n_rows") - 1)))
    return out.select("feature_set", F.col("n_rows").cast("bigint").alias("n_rows"), "mean", variance.alias("variance"))


def moments_updater(feature_sets: DataFrame):
    """After each batch, write the moments of the clean table as of that batch under ``<state>/moments``."""

    def update(spark: SparkSession, state_root: str, batch_id: int) -> None:
        current = clean_observations(versions_by_reading(spark, state_root), feature_sets)
        moments_of(current).write.mode("overwrite").parquet(f"{state_root.rstrip('/')}/moments/batch={batch_id:09d}")

    return update


def latest_moments(spark: SparkSession, state_root: str) -> DataFrame:
    df = spark.read.parquet(f"{state_root.rstrip('/')}/moments")
    last = df.agg(F.max("batch")).collect()[0][0]
    return df.filter(F.col("batch") == last).drop("batch")
