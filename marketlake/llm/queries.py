"""Queries that run the text operators on a directory of tables, each stored as `NAME.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, inline, lower, lpad, sha2

from marketlake.llm.classifier import fit_classifier
from marketlake.llm.decontamination import find_contamination
from marketlake.llm.line_dedup import dedup_lines
from marketlake.llm.packing import pack_sequences
from marketlake.llm.passages import remove_repeated_passages
from marketlake.llm.quality_rules import assess_quality
from marketlake.llm.records import TokenRecords
from marketlake.llm.simhash import near_duplicate_groups
from marketlake.llm.tables import read_table
from marketlake.storage.scratch import scratch_location


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and the SHA-256 of its remaining text."""
    deduped_df = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, reserving a 25% `held_out` split for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    classifier = fit_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return classifier.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.7).cast("int").alias("predicted"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, and report the removed spans and their source ids."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select("doc_id", "n_removed", "removed", "source_ids", "text")


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and a checksum of the token ids stored there."""
    sequences = pack_sequences(read_table(spark, data_dir, "documents"))
    checksum = (
        "crc32(substring(tokens, int(4 * offset + 1), int(4 * length))) AS ids_crc32"
    )
    return sequences.select("sequence_id", "tokens", inline("pieces")).selectExpr(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items and flag contaminated documents."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as binary records, read them back, and return each one's token offset, count and checksum."""
    records = TokenRecords(spark, scratch_location(spark, "records")).write(
        read_table(spark, data_dir, "documents")
    )
    records_df = records.read()
    return records_df.selectExpr(
        "doc_id",
        "start",
        "length(tokens) DIV 4 AS n_tokens",
        "crc32(tokens) AS ids_crc32",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and its language/source thresholds."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = assess_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )
