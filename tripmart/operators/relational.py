"""Generic DataFrame operations shared by the domain operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tripmart.errors import LoadRefused
from tripmart.schemas import Schema, to_ddl

ROWS_PER_COMPARISON = 250_000


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Build a small DataFrame, such as a job summary, from literals to avoid Python workers."""
    values = array(*(struct(*(lit(value) for value in row)) for row in rows))
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(inline(values.cast(f"array<struct<{to_ddl(schema)}>>")))


def union_all(dfs: Iterable[DataFrame], by_name: bool = True) -> DataFrame:
    """Union DataFrames with the same columns, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b) if by_name else a.union(b), dfs)


def union_with_labels(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending a column with the source table's name."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    )


def dedupe_by_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``.

    Spark applies this limit within each input partition before the shuffle, so a hot key shuffles
    only one row per partition.
    """
    rank_column = unique_column_name(df, "place")
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) == 1).drop(rank_column)


def find_missing_keys(
    upstream: DataFrame, downstream: DataFrame, key: str
) -> DataFrame:
    """Return the distinct keys in ``upstream`` that are missing from ``downstream``."""
    downstream_keys = downstream.select(key).distinct()
    return upstream.select(key).distinct().join(downstream_keys, key, "left_anti")


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Append the columns of a single-row DataFrame to every row, using a scalar subquery."""
    with_totals = df.withColumn("_totals", totals.select(struct("*")).scalar())
    return with_totals.select(*df.columns, "_totals.*")


def combine_totals(*totals: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), totals)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def compare_tables(
    left: DataFrame,
    right: DataFrame,
    labels: tuple[str, str],
    row_count: int | None = None,
) -> DataFrame:
    """Return the symmetric multiset difference of two tables.

    Each distinct row whose count differs appears once, with the ``side`` that has more copies and
    its ``surplus``. ``row_count`` is the combined size of both tables, if already known.

    Rows are repartitioned by value and input partition id, with the task count scaled to the row
    count, so neither a large input split nor a heavily duplicated row overloads a task. The nonzero
    partial differences are then aggregated by value alone.
    """
    row_count = left.count() + right.count() if row_count is None else row_count
    task_count = max(
        left.sparkSession.sparkContext.defaultParallelism,
        row_count // ROWS_PER_COMPARISON + 1,
    )
    signed = union_all(
        table.withColumns({"_balance": lit(sign), "_origin": spark_partition_id()})
        for table, sign in ((left, 1), (right, -1))
    )
    count_diff = col("_balance")

    def aggregate_diffs(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.sum(count_diff).alias("_balance"))
            .filter(count_diff != 0)
        )

    repartitioned = signed.repartition(task_count, "_origin", *left.columns)
    return aggregate_diffs(
        aggregate_diffs(repartitioned, "_origin", *left.columns), *left.columns
    ).select(
        when(count_diff > 0, labels[0]).otherwise(labels[1]).alias("side"),
        F.abs(count_diff).alias("surplus"),
        *left.columns,
    )


def validate_load(
    df: DataFrame, source_name: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Reject a load that is empty or missing a required column. Extra columns are allowed."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise LoadRefused(f"{source_name} lacks the columns {missing_columns}")
    if df.isEmpty():
        raise LoadRefused(f"{source_name} has no rows")
    return df
