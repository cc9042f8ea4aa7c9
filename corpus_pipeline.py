"""From raw documents to training sequences, in stages that each keep a table of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.jobs import toxicity_model, word_tokenizer_file
from featurelab.llm.language_id import detect_language, fit_language_model
from featurelab.llm.mixing import mix_sources
from featurelab.llm.near_duplicates import near_duplicates
from featurelab.llm.packing import pack_documents
from featurelab.llm.staging import corpus_table, free_name, small_batches, stored
from featurelab.llm.toxicity import score_toxicity


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fit no learned language, those with null texts or without letters included."""
    small_batches(spark)
    name = free_name(docs, "_language")
    found = detect_language(docs, fit_language_model(docs), into=name)
    return found.where(~F.col(name)["rejected"]).select(*docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not; null texts stay."""
    small_batches(spark)
    name = free_name(docs, "_toxicity")
    model = toxicity_model(docs, corpus_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model, into=name).where(F.col(name) < 0.5).select(*docs.columns)


def numbered(docs: DataFrame, job: str) -> tuple[DataFrame, str]:
    """Add a stored number of each row, as ids may be null or repeated; returns the name of the new column too."""
    name = free_name(docs, "_row")
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), job), name


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, whatever their ids; documents without words all stay."""
    small_batches(spark)
    rows, row = numbered(docs, "near-duplicate-rows")
    kept = near_duplicates(rows, key=row).where("kept").select(row)
    return rows.join(kept, row).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights; documents of a null source are one more source."""
    rows, row = numbered(docs, "mixture-rows")
    shard = free_name(rows, "_shard")
    shards = stored(mix_sources(rows, key=row).where("copies > 0").select(row, F.explode("shards").alias(shard)), "mixture-shards")
    # every shard is shuffled for itself
    parts = (shards.agg(F.max(shard)).first()[0] or 0) + 1
    return rows.join(shards, row).repartition(parts, shard).sortWithinPartitions(shard, F.xxhash64(row, shard)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 2048; null texts are empty."""
    small_batches(spark)
    return pack_documents(docs, word_tokenizer_file())


STAGES = [("language", known_languages), ("toxicity", without_toxic), ("near_duplicates", one_of_each), ("mixture", mixed), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
