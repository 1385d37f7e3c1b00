"""Queries that run the operators on the tables of a corpus folder with production settings.

The folder holds `<name>.parquet` for `documents` (doc_id, text, lang, source, n_chars),
`benchmark` (item_id, text), `labels` (doc_id, quality), `pages` (page_id, url, html) and
`conversations` (conv_id, turn, role, text). Each query reads only the tables it needs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from courtledger.llm.chunk_dedup import deduplicate_substrings
from courtledger.llm.decontamination import find_contamination
from courtledger.llm.frames import text_or_empty
from courtledger.llm.html_extraction import extract_main_text
from courtledger.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from courtledger.llm.language_model import fit_suffix_tree, score_texts
from courtledger.llm.packing import SequenceLimits, pack_conversations, pack_documents
from courtledger.llm.quality_rules import evaluate_quality
from courtledger.llm.secret_scan import BASE_KINDS, OwnershipConfig, scan_secrets
from courtledger.llm.sharding import assign_shards
from courtledger.llm.tokenizing import Vocabulary

# For non-code corpora, treat each document as its own repository, owned by its source.
DOCUMENT_OWNERSHIP = OwnershipConfig(repository="doc_id", owner="source")

_NUM_SHARDS = 16
_FOLDS, _HELD_OUT_FOLD = 7, 2
_INSTRUCTION_LIMITS = SequenceLimits(tokens=4096, segments=32, loss_tokens=3584)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_training_vocabulary() -> Vocabulary:
    """Load the tokenizer for training sequences from `TOKENIZER_DIR`."""
    return Vocabulary.load("word_bpe_49k.json", end_id=2, by_word=True)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the passages of each document that already appear in an earlier one."""
    return deduplicate_substrings(read_corpus_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_corpus_table(spark, folder, "documents"), load_training_vocabulary()
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def packed_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Pack conversations under segment and assistant-token limits and return their positions."""
    turns = read_corpus_table(spark, folder, "conversations")
    pieces = pack_conversations(turns, load_training_vocabulary(), _INSTRUCTION_LIMITS)
    return pieces.withColumn("ids_crc32", crc32("token_ids")).drop(
        "token_ids", "loss_mask"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of each document's secrets, with counts by kind and verdict.

    A span covers the full match, so for an assignment it includes the variable name.
    """

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def to_match_span(secret: Column) -> Column:
        other_fields = [
            secret[field].alias(field) for field in ("kind_order", "kind", "end")
        ]
        return struct(secret.match_start.alias("start"), *other_fields)

    def format_spans(secrets: Column) -> Column:
        matches = sort_array(transform(secrets, to_match_span))
        spans = transform(
            matches, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    def count_by(field: str, values: list[str]) -> list[Column]:
        return [
            size(filter_secrets(field, value)).cast("long").alias(f"n_{value}")
            for value in values
        ]

    return scan_secrets(
        read_corpus_table(spark, folder, "documents"), DOCUMENT_OWNERSHIP
    ).select(
        "doc_id",
        *count_by("kind", BASE_KINDS),
        sha2(format_spans(filter_secrets("kind", *BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *count_by("verdict", ["live", "shared", "example", "placeholder"]),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents linked by word-trigram Jaccard similarity of at least 90%."""
    docs = read_corpus_table(spark, folder, "documents")
    groups = find_near_duplicate_groups(docs, SimilarityConfig(words=3, percent=90))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    texts = extract_main_text(read_corpus_table(spark, folder, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(*texts.columns[:3], n_chars, *texts.columns[3:])


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on six of seven folds."""
    docs = read_corpus_table(spark, folder, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % _FOLDS).eqNullSafe(
        _HELD_OUT_FOLD
    )
    model = fit_suffix_tree(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(int(model.tree.counts[0])).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_in_context",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 shuffled shards balanced by byte size."""
    docs = read_corpus_table(spark, folder, "documents")
    return assign_shards(
        docs, _NUM_SHARDS, carry={"text_crc32": crc32(text_or_empty())}
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality counts and whether it passes its language's calibrated cutoff."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_columns = "base_failed", "kept", "worst_rule", "severity", "cutoff"
    return evaluate_quality(docs, labels).select(
        "doc_id", *count_columns, *result_columns
    )
