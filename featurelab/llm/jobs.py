"""Ready-made jobs over the corpus tables: each takes a session and a data folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.chat_format import conversation_digests, format_conversations
from featurelab.llm.charlm import fit_char_model
from featurelab.llm.host_rules import apply_host_rules
from featurelab.llm.html_text import extract_text
from featurelab.llm.language_id import detect_language, fit_language_model
from featurelab.llm.mixing import mix_sources
from featurelab.llm.near_duplicates import near_duplicates
from featurelab.llm.packing import pack_documents
from featurelab.llm.prefix_tokens import count_tokens
from featurelab.llm.progressive_clusters import cluster_vectors
from featurelab.llm.quality import fit_quality, score_quality
from featurelab.llm.ranked_search import index_documents, search
from featurelab.llm.staging import corpus_table, fold, labelled_sample
from featurelab.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from featurelab.llm.vector_search import nearest_vectors


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one in four documents is held out of training."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = fit_language_model(docs.where(~held_out))
    found = detect_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score", "language.rejected")


def conversation_checksums(messages: DataFrame) -> DataFrame:
    """Format the conversations of plain ``conv_id, turn, role, text`` rows and describe each as read back from the output."""
    parts = F.array(F.struct(F.lit("text").alias("type"), F.col("text")))
    found = conversation_digests(format_conversations(messages.withColumn("parts", parts)))
    return found.withColumn("conv", F.col("conv").cast("long")).withColumnRenamed("conv", "conv_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingle sets are at least 85 % alike, and which document of each stays."""
    return near_duplicates(corpus_table(spark, data_dir, "documents"), least=85)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; one in four documents is held out of training. Good ones score 0.7 or more."""
    docs, labels = corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels")
    held_out = fold("doc_id", 4) == 2
    model = fit_quality(labelled_sample(docs, labels.where(~held_out), "quality"))
    found = score_quality(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn each language's characters from all documents, and toxic words from four in five labelled ones."""
    chars = fit_char_model(docs, F.col("text"), F.coalesce("lang", F.lit("")))
    return fit_toxicity(labelled_sample(docs, labels.where(fold("doc_id", 5) != 0), "toxic"), chars)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; one in five documents is held out of training."""
    docs = corpus_table(spark, data_dir, "documents")
    model = toxicity_model(docs, corpus_table(spark, data_dir, "labels"))
    found = score_toxicity(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mixture that weighs sources 5, 2 and 1 in turn."""
    return mix_sources(corpus_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "shards")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(corpus_table(spark, data_dir, "pages"))


def word_tokenizer_file() -> str:
    """The tokenizer file of the word vocabulary, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of at most 2048."""
    return pack_documents(corpus_table(spark, data_dir, "documents"), word_tokenizer_file())


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a sequence of 2048 tokens."""
    found = count_tokens(corpus_table(spark, data_dir, "documents").select("doc_id", "text"), word_tokenizer_file())
    return found.select("doc_id", "tokens.n_bytes", "tokens.n_tokens", (F.col("tokens.n_tokens") > 2048).alias("over_limit"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in eight clusters, after ten rounds of averaging."""
    return cluster_vectors(corpus_table(spark, data_dir, "embeddings"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, rare words counting more."""
    return search(index_documents(corpus_table(spark, data_dir, "documents")), corpus_table(spark, data_dir, "benchmark"))


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text rules for every document and for its source."""
    return apply_host_rules(corpus_table(spark, data_dir, "documents"))
