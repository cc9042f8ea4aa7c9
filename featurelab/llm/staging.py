"""Reading the corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.sources.tables import new_run_path, table_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, job: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    Cuts the lineage, and spares a second run of costly text work when a table
    is used twice. The files survive the loss of executors. Rows of many megabytes need a
    small ``rows_per_file``: a file's rows are held together when it is written and read. 0 sets no limit.
    Texts take much less room with Zstandard than with Parquet's usual compression.
    """
    spark = df.sparkSession
    path = new_run_path(spark, job)
    df.write.option("maxRecordsPerFile", rows_per_file).option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand rows to Python workers in batches of ``rows`` from now on: texts are long, and workers keep the room of their largest batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def fold(key: str, folds: int) -> Column:
    """A stable fold number from 0 to ``folds - 1`` for each key."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = 50_000, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(text, label)`` of at most ``rows`` labelled keys, drawn by a hash; of repeated labels the largest counts."""
    known = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("label"))
    drawn = known.orderBy(F.xxhash64(key), key).limit(rows)
    return docs.select(key, text).join(F.broadcast(drawn), key).select(F.col(text).alias("text"), "label")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table has a column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
