"""Deterministic row numbering within groups of any size, in random or caller-specified order."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    lit,
    regexp_extract,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tripmart.operators.partitioning import broadcast_if_small
from tripmart.operators.relational import alias_columns, unique_column_name
from tripmart.sources.scratch import materialize

_BANDS_PER_PARTITION = 4
_MAX_HOT_KEYS = 10_000
_FILES_PER_PART = 1 << 10
_ROWS_PER_FILE = 1 << 31


def random_sort_key(seed: int) -> Column:
    """Return a seeded, uniform 64-bit hash of a row's id and text that is stable across retries."""
    return xxhash64(lit(seed), col("doc_id").cast("bigint"), "text")


def file_order_key(docs: DataFrame) -> Column:
    """Return a sort key that follows row order in the Spark-written Parquet files of ``docs``.

    Falls back to a random sort key if the DataFrame is not read directly from files.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return random_sort_key(seed=0)

    def extract_file_number(pattern: str) -> Column:
        digits = regexp_extract(metadata["file_name"], pattern, 1)
        return coalesce(digits.try_cast("bigint"), lit(0))

    file_index = extract_file_number(
        r"^part-(\d+)"
    ) * _FILES_PER_PART + extract_file_number(r"[.-]c(\d+)\.")
    return file_index * _ROWS_PER_FILE + metadata["row_index"]


def assign_random_keys(
    df: DataFrame, seed: int, key_col: str, **metrics: Column
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a random key in ``key_col``, and a materialized table of those keys.

    The key table has one row per input row, with the key as ``draw`` and the ``metrics`` columns.

    Rows with the same id and text get the same key, which would skew them into one task. Rows of a
    hot key (over 0.01% of all rows) are therefore salted with a row number and rehashed. There are
    fewer than 10,000 hot keys, and each yields the same salted keys on every run.
    """

    def materialize_keys(source_df: DataFrame) -> DataFrame:
        return materialize(
            source_df.select(col(key_col).alias("draw"), *alias_columns(metrics))
        )

    keyed_df = df.withColumn(key_col, random_sort_key(seed))
    keys_df = materialize_keys(keyed_df)
    hot_key_threshold = max(1, keys_df.count() // _MAX_HOT_KEYS)
    hot_keys_df = (
        keys_df.groupBy("draw").count().filter(col("count") > hot_key_threshold)
    )
    hot_keys = [row.draw for row in hot_keys_df.collect()]
    if not hot_keys:
        return keyed_df, keys_df

    is_hot_key = col(key_col).isin(hot_keys)
    uuid_col = unique_column_name(keyed_df, "tag")
    salt_col = unique_column_name(keyed_df, "number")
    # Materialize so that retried tasks see the same UUIDs.
    tagged_df = materialize(
        keyed_df.filter(is_hot_key).withColumn(uuid_col, expr("uuid()"))
    )
    ranked_df = rank_by_random_key(
        tagged_df, col(key_col), xxhash64(uuid_col), salt_col
    )
    salted_df = ranked_df.withColumn(key_col, xxhash64(key_col, salt_col)).drop(
        uuid_col, salt_col
    )
    unsalted_keys_df = keys_df.filter(~col("draw").isin(hot_keys))
    return keyed_df.filter(~is_hot_key).unionByName(salted_df), unsalted_keys_df.union(
        materialize_keys(salted_df)
    )


def rank_by_random_key(
    df: DataFrame,
    group_key: Column,
    sort_key: Column,
    output_col: str,
    keys_df: DataFrame | None = None,
    size: Column | int = 1,
) -> DataFrame:
    """Add ``output_col``: each row's zero-based position in its group, ordered by ``sort_key``.

    ``group_key`` must be non-null. Each row occupies ``size`` positions and is assigned the first.

    To avoid sorting a whole group in one task, the sort key is range-partitioned into bands. Rows
    are numbered within their band and offset by the total size of the preceding bands. Pass
    ``keys_df`` with each row's ``group``, ``draw`` (sort key) and ``size`` to save a scan of ``df``.
    """
    size = lit(size)
    group_col, sort_col, band_col, offset_col = (
        unique_column_name(df, s) for s in ("group", "draw", "band", "offset")
    )
    if keys_df is None:
        keys_df = df.select(
            group_key.alias("group"), sort_key.alias("draw"), size.alias("size")
        )
    num_bands = _BANDS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    min_key, max_key = (
        bound or 0 for bound in keys_df.agg(F.min("draw"), F.max("draw")).first()
    )
    low_bits = max(0, ((max_key - min_key) // num_bands).bit_length() - 1)

    by_band = keys_df.groupBy("group", shiftright("draw", low_bits).alias("band"))
    band_sizes_df = by_band.agg(F.sum("size").alias("size"))
    band_offset = F.sum("size").over(Window.partitionBy("group").orderBy("band")) - col(
        "size"
    )
    offsets_df = broadcast_if_small(
        band_sizes_df.select("group", "band", band_offset).toDF(
            group_col, band_col, offset_col
        )
    )
    keyed_df = df.withColumns({group_col: group_key, sort_col: sort_key})
    banded_df = keyed_df.withColumn(band_col, shiftright(sort_col, low_bits))
    band_window = Window.partitionBy(group_col, band_col).orderBy(sort_col)
    running_size = F.sum(size).over(
        band_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        banded_df.join(offsets_df, [group_col, band_col], "left")
        .withColumn(output_col, col(offset_col) + running_size - size)
        .drop(group_col, sort_col, band_col, offset_col)
    )


def assign_row_values(
    df: DataFrame,
    group_key: Column,
    sort_key: Column,
    value_col: str,
    values_df: DataFrame,
    size: Column,
) -> DataFrame:
    """Join ``value_col`` onto each row from its match in ``values_df``, shuffling ``df`` once.

    Rows that tie on their non-null ``group_key`` and ``sort_key`` are matched one-to-one in
    ``size`` order. ``assign_random_keys`` keeps these groups of ties small.
    """
    group_col, sort_col, row_number_col, ties_col = (
        unique_column_name(df, s) for s in ("group", "draw", "copy", "ties")
    )
    values_by_size = sort_array(collect_list(struct("size", value_col)))
    lookup_df = (
        values_df.groupBy("group", "draw")
        .agg(values_by_size)
        .toDF(group_col, sort_col, ties_col)
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col, sort_col).orderBy(size)
    )
    return (
        df.withColumns({group_col: group_key, sort_col: sort_key})
        .withColumn(row_number_col, row_number)
        .join(lookup_df, [group_col, sort_col], "left")
        .withColumn(value_col, element_at(ties_col, col(row_number_col))[value_col])
        .drop(group_col, sort_col, row_number_col, ties_col)
    )
