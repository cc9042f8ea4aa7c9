"""Declared schemas of the feature-store tables and how to read and write them.

Tables are read with these schemas, never inferred, so a drifting file fails
loudly instead of silently changing types downstream.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OBSERVATIONS = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("feature_set", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("label_code", T.IntegerType()),
        T.StructField("label_name", T.StringType()),
        T.StructField("target", T.IntegerType()),
    ]
)

FEATURE_SETS = T.StructType(
    [
        T.StructField("feature_set", T.StringType()),
        T.StructField("dim", T.IntegerType()),
        T.StructField("class_names", T.ArrayType(T.StringType())),
        T.StructField("binary_target", T.BooleanType()),
        T.StructField("unit", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("req_id", T.LongType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)

MODELS = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("feature_set", T.StringType()),
        T.StructField("n_outputs", T.IntegerType()),
        T.StructField("kernel", T.StringType()),
        T.StructField("gamma", T.DoubleType()),
        T.StructField("bias", T.DoubleType()),
        T.StructField("seed", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

MODEL_VECTORS = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("role", T.StringType()),
        T.StructField("vec", T.ArrayType(T.DoubleType())),
        T.StructField("sv_label", T.IntegerType()),
        T.StructField("alpha", T.DoubleType()),
    ]
)

TREE_NODES = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("leaf_label", T.StringType()),
    ]
)

SCHEMAS = {
    "observations": OBSERVATIONS,
    "feature_sets": FEATURE_SETS,
    "score_requests": SCORE_REQUESTS,
    "models": MODELS,
    "model_vectors": MODEL_VECTORS,
    "tree_nodes": TREE_NODES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feature-store table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """The tables of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def write_versioned(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version under ``root`` and return its path.

    Each write goes to its own ``version=<millis>-<uuid>`` folder. Spark writes
    ``_SUCCESS`` only after every task has committed, and readers pick the newest
    version that has it, so a reader never sees half a table, and an overwrite
    is atomic without renaming or deleting anything.
    """
    version = f"{root.rstrip('/')}/version={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version under ``root``, or None."""
    fs, jpath = _hadoop_fs(spark, root)
    if not fs.exists(jpath):
        return None
    best = None
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker) and (best is None or name > best):
                best = name
    return None if best is None else f"{root.rstrip('/')}/{best}"


def read_current(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read the newest committed version under ``root`` (None if there is none)."""
    path = current_version(spark, root)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session's ``spark.checkpoint.dir`` (or the folder already
    set on the context). A local session without either gets a fresh folder
    of its own under the system temporary folder. On a cluster every executor
    would write to its own disk there, so a missing setting is an error.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not path and current:
        return current.rstrip("/")
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="featurelab-ckpt-")
    if current is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint folder for a job's own state."""
    return "/".join([checkpoint_root(spark), "featurelab", *parts])


def new_run_path(spark: SparkSession, job: str) -> str:
    return scratch_path(spark, job, f"run-{os.getpid()}-{uuid.uuid4().hex[:12]}")
