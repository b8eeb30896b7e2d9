"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the output of the previous one. Outputs are materialized as Parquet in shared
storage, so losing an executor never triggers recomputation of an earlier stage. Every stage handles
nulls, duplicate rows and empty input as documented by its operator, and drops input columns that
are not in ``DOCUMENT_COLUMNS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tripmart import cli
from tripmart.llm import decontamination, mixing, plans, quality, sharding, simhash
from tripmart.llm.corpus import read_documents
from tripmart.llm.ordering import file_order_key
from tripmart.sources.extract import read_source_with_inferred_schema
from tripmart.sources.scratch import materialize, new_scratch_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to those labelled high quality."""
    log_ratios = quality.fit_log_ratios(docs, plans.trusted_ids(spark, sf_dir))
    return (
        quality.evaluate_quality(docs, log_ratios)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    benchmark_df = read_source_with_inferred_schema(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), benchmark_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the largest mixture that meets the target source weights, in interleaved order."""
    interleaved_df = mixing.interleave(docs, mixing.tempered_weights(docs))
    return interleaved_df.filter("in_mix").orderBy("position").select(*DOCUMENT_COLUMNS)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 roughly equal-sized shards.

    Positions follow ``mix_order``, the order in which the mixture was stored, so merging the shards
    by that column reconstructs the mixture.
    """
    mixed_df = docs.select(*DOCUMENT_COLUMNS, file_order_key(docs).alias("mix_order"))
    map_dir = new_scratch_path(spark, "shard-map")
    return sharding.assign_shards(
        mixed_df, plans.SHARDS, map_dir, order=col("mix_order")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, reading every input table from ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def build_shards(spark: SparkSession, data_dir: str, shard_dir: str) -> DataFrame:
    """Run the pipeline, write shards to a new directory and count documents and bytes per shard."""
    sharded_df = run(spark, data_dir)
    sharding.write_shards(sharded_df, shard_dir)
    aggregations = (count("*").alias("documents"), F.sum("size").alias("bytes"))
    return sharded_df.groupBy("shard").agg(*aggregations).orderBy("shard")


if __name__ == "__main__":
    raise SystemExit(cli.main(jobs=[build_shards]))
