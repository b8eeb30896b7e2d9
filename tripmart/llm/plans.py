"""Pipelines that run each corpus operator on a data directory and report one row per document.

The directory holds ``documents`` (``doc_id``, ``text``, ``source``) and, where needed, ``benchmark``
(``item_id``, ``text``) and ``labels`` (``doc_id``, ``quality``, ``toxic``). Reports contain counts
and digests instead of full text, so they are cheap to store and to compare between runs.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from tripmart.llm import (
    decontamination,
    lattice,
    licenses,
    line_dedup,
    lm_scoring,
    mixing,
    pii,
    quality,
    secret_scan,
    sharding,
    simhash,
)
from tripmart.llm.corpus import read_documents, text_or_empty
from tripmart.llm.spans import redact
from tripmart.operators.relational import holds
from tripmart.sources.extract import read_source_with_inferred_schema
from tripmart.sources.scratch import new_scratch_path

SHARDS = 16
_VOCABULARY_FILE = "piece_bpe_32k.model"


def language_model_scores(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Score all documents with language models trained on an 80% split.

    ``model_file`` is a SentencePiece vocabulary and defaults to the one in ``TOKENIZER_DIR``.
    The 20% holdout set is selected by id hash; null ids are never held out.
    """
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], _VOCABULARY_FILE
    )
    vocabulary = lattice.Vocabulary(lattice.read_piece_scores(model_file))
    is_held_out = holds(crc32(col("doc_id").cast("string")) % 5 == 1)
    scored_df = lm_scoring.score_documents(
        read_documents(spark, data_dir), vocabulary, ~is_held_out
    )
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        *(
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "vocabulary_score",
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    benchmark_df = read_source_with_inferred_schema(spark, data_dir, "benchmark")
    report_df = decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark_df
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line deduplication results, keeping each shared line only in its latest document."""
    deduplicated_df = line_dedup.drop_repeated_lines(
        read_documents(spark, data_dir), keep="last"
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", digest)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in an interleaved order where no large source dominates."""
    docs = read_source_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return mixing.interleave(docs, mixing.tempered_weights(docs)).drop("text")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and not as toxic."""
    labels_df = read_source_with_inferred_schema(spark, data_dir, "labels")
    return labels_df.filter((col("quality") == 1) & ~holds(col("toxic") == 1)).select(
        "doc_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and classify each document by its similarity to the trusted set."""
    docs = read_documents(spark, data_dir)
    log_ratios = quality.fit_log_ratios(docs, trusted_ids(spark, data_dir))
    return quality.evaluate_quality(docs, log_ratios).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "log_ratio"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spans of credentials, and of random-looking strings that may be credentials."""
    docs = read_documents(spark, data_dir)
    log_ratios = secret_scan.fit_log_ratios(secret_scan.generate_training_samples(docs))
    findings_df = secret_scan.find_secrets(docs, log_ratios)
    return _span_report(findings_df, col("secrets"), list(secret_scan.SECRET_PATTERNS))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII spans: email and IP addresses, phone numbers and account numbers."""
    findings_df = pii.find_personal_data(read_documents(spark, data_dir))
    kinds = [
        recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.unconditional
    ]
    return _span_report(findings_df, col("personal_data"), kinds)


def redacted_documents(
    spark: SparkSession, data_dir: str, mask: str = "[REDACTED]"
) -> DataFrame:
    """Return each document's id and text, with all detected credentials and PII masked."""
    docs = read_documents(spark, data_dir)
    log_ratios = secret_scan.fit_log_ratios(secret_scan.generate_training_samples(docs))
    findings_df = pii.find_personal_data(secret_scan.find_secrets(docs, log_ratios))
    redacted_text = redact(col("text"), concat("secrets", "personal_data"), mask)
    return findings_df.select("doc_id", redacted_text.alias("text"))


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = SHARDS, map_dir: str | None = None
) -> DataFrame:
    """Return each document's shard, position in that shard (``slot``) and text checksum.

    Shards are balanced by ``bytes``. ``grown_shard`` is null because a record's assignment after
    adding a shard depends on all other records. Without ``map_dir``, the shard map is written to
    scratch storage and lasts for this run only.
    """
    checksum = crc32(text_or_empty()).alias("text_crc32")
    docs = read_source_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text", checksum
    )
    sharded_df = sharding.assign_shards(
        docs, shards, map_dir or new_scratch_path(spark, "shard-map")
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups_df = simhash.group_near_duplicates(read_documents(spark, data_dir))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's best license match (the earliest on ties) and all of its matches."""
    findings_df = licenses.find_licenses(read_documents(spark, data_dir))
    max_dice = array_max("licenses.dice")
    best_match = get(
        "licenses.license", array_position("licenses.dice", max_dice).cast("int") - 1
    )
    return findings_df.select(
        "doc_id",
        best_match.alias("license"),
        max_dice.alias("dice"),
        size("licenses").cast("bigint").alias("n_matches"),
        _format_spans(col("licenses"), "license").alias("spans"),
    )


def _span_report(
    findings_df: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Report counts and a digest for the rule-based ``base_kinds``, plus a list of all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return findings_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(filter_by_kind(*base_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(spans, "kind").alias("spans"),
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    entries = transform(
        spans, lambda s: concat_ws(":", s[label_field], s["start"], s["end"])
    )
    return array_join(entries, ",")
