"""Queries that run each corpus operator with production settings on a full table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    bpe,
    html_extraction,
    language,
    mixing,
    quality,
    sharding,
    substring_dedup,
)
from salesmart.llm.expressions import words
from salesmart.llm.lsh_forest import LSHForest
from salesmart.llm.near_duplicates import near_duplicate_groups
from salesmart.llm.tables import read_documents, read_pages
from salesmart.sinks.workspace import stash

SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def plan_production_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix 1.5 times the corpus size, with round-robin source weights of 5, 2 and 1 and at most two epochs."""
    return mixing.plan_mix(
        documents,
        mixing.round_robin_weights(documents, SOURCE_WEIGHTS),
        MIX_SHARE,
        max_epochs=2,
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum, using 40 shards of nearly equal byte size."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    metadata = (
        read_documents(spark, data_dir)
        .select("*", sharding.stored_size().alias("size"), checksum)
        .drop("text")
    )
    sharded = sharding.assign_slots(
        sharding.assign_shards(stash(metadata), shards=SHARDS, size=F.col("size"))
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "cast(NULL AS int) AS grown_shard",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on 5-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), LSHForest(threshold=0.85)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        read_documents(spark, data_dir).select("doc_id", "text"), tokenizer_file()
    )
    return tokenized.selectExpr(
        "doc_id",
        "length(token_bytes) DIV 4 AS n_tokens",
        "sha2(token_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return html_extraction.extract_main_text(read_pages(spark, data_dir))


def source_mix_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the production mix, with its source's size and target."""
    return mixing.summarize_mix(plan_production_mix(read_documents(spark, data_dir)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    evaluated = quality.apply_quality_rules(
        stash(
            quality.add_quality_metrics(read_documents(spark, data_dir)).drop(
                "text", "lang", "n_chars"
            )
        )
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "any_failed",
        "host_failure_rate"
    )


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed in repeats of 20+ words, with a digest of the remaining words."""
    deduplicated = substring_dedup.remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.withColumn("kept", words("text")).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', kept), 256) AS kept_sha256",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = F.expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    documents = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    filters = language.train_language_filters(documents.filter("NOT held_out"))
    return language.identify_languages(
        documents.select("doc_id", "held_out", "text"), filters, keep_text=False
    )
