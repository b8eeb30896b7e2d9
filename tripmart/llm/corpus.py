"""Helpers for reading corpus tables and joining results back to their source rows."""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    lit,
    sha2,
    spark_partition_id,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tripmart.operators.partitioning import salted_join
from tripmart.operators.relational import unique_column_name, sum_or_zero
from tripmart.sources.extract import read_source_with_inferred_schema
from tripmart.sources.scratch import materialize

BROADCAST_BYTE_LIMIT = 32 << 20
_BYTES_PER_ROW = 64
_PYTHON_BATCH_ROWS = 256


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it has fewer input splits than cores."""
    docs = read_source_with_inferred_schema(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if len(docs.inputFiles()) >= parallelism:
        return docs
    num_splits = docs.select(spark_partition_id()).distinct().count()
    return docs.repartition(parallelism) if num_splits < parallelism else docs


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Hash id and text to 128 bits of SHA-256, to distinguish rows with null or duplicate ids."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return unhex(sha2(concat(doc_id, lit(":"), text_or_empty()), 256).substr(1, 32))


def apply_text_udf(func: Callable[[bytes], object], return_type: str) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each ``text`` value using an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = (func(text.as_py()) for text in texts)
        chunks = [
            pa.array(rows, arrow_type) for rows in batched(results, _PYTHON_BATCH_ROWS)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(apply, spark_type)(text_or_empty().cast("binary"))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten ``struct`` into top-level columns, replacing existing columns of the same name.

    The struct goes through ``explode`` so that a downstream filter cannot re-evaluate it.
    """
    temp_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_col, explode(array(struct)))
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str, payload: Column | int = 0
) -> DataFrame:
    """Join ``lookup`` on a non-null ``key`` that may be skewed in ``df``.

    Use a broadcast join if the lookup's measured size allows, and a salted join otherwise.
    ``payload`` is the size in bytes of a lookup row's strings and arrays.
    """
    materialized_df, can_broadcast = _materialize_and_check_size(lookup, payload)
    if can_broadcast:
        return df.join(broadcast(materialized_df), key, how)
    return salted_join(df, materialized_df, [key], how)


def join_on_row_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``results``, which must be unique on ``row_key``, back to their source documents."""
    join_key = unique_column_name(docs, "key")
    results = results.withColumnRenamed("row_key", join_key)
    return (
        docs.drop(*results.columns)
        .withColumn(join_key, row_key())
        .join(results, join_key, how)
        .drop(join_key)
    )


def join_sparse_results(
    docs: DataFrame, results: DataFrame, how: str, payload: Column | int = 0
) -> DataFrame:
    """Join sparse results via ``join_on_row_key``, broadcasting if small to avoid shuffling text."""
    materialized_df, can_broadcast = _materialize_and_check_size(results, payload)
    return join_on_row_key(
        docs, broadcast(materialized_df) if can_broadcast else materialized_df, how
    )


def _materialize_and_check_size(
    lookup: DataFrame, payload: Column | int
) -> tuple[DataFrame, bool]:
    materialized_df = materialize(lookup)
    size_bytes = materialized_df.agg(
        sum_or_zero(lit(_BYTES_PER_ROW) + payload)
    ).first()[0]
    return materialized_df, size_bytes <= BROADCAST_BYTE_LIMIT
