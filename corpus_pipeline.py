"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus directory containing
the labels and benchmark tables. All stages except the last preserve their input columns, including
any extra ones. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from courtledger.llm.decontamination import drop_contaminated
from courtledger.llm.frames import stored
from courtledger.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from courtledger.llm.packing import pack_documents
from courtledger.llm.quality_rules import drop_low_quality
from courtledger.llm.queries import (
    DOCUMENT_OWNERSHIP,
    read_corpus_table,
    load_training_vocabulary,
)
from courtledger.llm.secret_scan import redact_secrets


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the calibrated quality rules, including null or empty text."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected secrets and recompute `n_chars` for affected rows. No rows are dropped."""
    return redact_secrets(docs, DOCUMENT_OWNERSHIP, length="n_chars")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its token ID chunks into 4096-token sequences."""
    chunks = pack_documents(docs, load_training_vocabulary()).drop("loss_mask")
    chunks = chunks.withColumnRenamed("example_tokens", "doc_tokens")
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_masking", secret_masking),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the packed chunks. Each stage's output is written to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
