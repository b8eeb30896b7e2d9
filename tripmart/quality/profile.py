"""Column-level profiling for tables with any schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    printf,
    regexp_replace,
    struct,
    transform,
    when,
    xxhash64,
)

from tripmart.functions.exact import percentage
from tripmart.operators.relational import (
    all_of,
    union_with_labels,
    sum_or_zero,
    union_all,
)

# 2**14 registers give a standard error of 0.8 percent in 8 KB per column.
_SKETCH_LOG2_SIZE = 14


def month_table_name() -> Column:
    """Format ``source_month`` as ``green_MM_YYYY``, the reported name for a month of raw trips."""
    return regexp_replace("source_month", r"(\d{4})-(\d\d)", "green_$2_$1")


def profile_table(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each column's exact null and distinct counts, min, max and mode per ``by`` group.

    The table is scanned once and unpivoted into one value column (slot) per data type, which
    preserves each type's ordering. Partial aggregation before the shuffle collapses the many
    low-cardinality columns and removes skew from dominant values.
    """
    columns = [(name, dtype) for name, dtype in df.dtypes if name not in by]
    slots = {
        dtype: f"slot_{i}"
        for i, dtype in enumerate(dict.fromkeys(t for _, t in columns))
    }

    def build_stack_row(index: int, name: str, dtype: str) -> str:
        values = (
            f"`{name}`" if dtype == slot_type else f"CAST(NULL AS {slot_type})"
            for slot_type in slots
        )
        return f"{index}, {', '.join(values)}"

    stack_args = ", ".join(
        build_stack_row(index, *column) for index, column in enumerate(columns)
    )
    stack_columns = ["column_no", *slots.values()]
    unpivoted = df.selectExpr(
        *by, f"stack({len(columns)}, {stack_args}) AS ({', '.join(stack_columns)})"
    )
    value_counts = unpivoted.groupBy(*by, *stack_columns).agg(count("*").alias("rows"))
    if not by:
        column_indexes = df.sparkSession.range(len(columns), numPartitions=1)
        zero_counts = column_indexes.selectExpr(
            "CAST(id AS int) AS column_no", "0L AS rows"
        )
        value_counts = value_counts.unionByName(zero_counts, allowMissingColumns=True)

    def coalesce_as_string(slot_values: Iterable[Column]) -> Column:
        return coalesce(*map(_cast_to_string, slot_values, slots))

    row_count = col("rows")
    is_null = all_of(col(slot).isNull() for slot in slots.values())
    mode = F.min(when(~is_null, struct(-row_count, *slots.values())))
    nulls = sum_or_zero(when(is_null, row_count))
    distinct = count_if(~is_null)
    total = F.sum(row_count)
    profile = value_counts.groupBy(*by, "column_no").agg(
        get(lit([name for name, _ in columns]), "column_no").alias("column_name"),
        get(lit([dtype for _, dtype in columns]), "column_no").alias("data_type"),
        total.alias("total_rows"),
        nulls.alias("null_count"),
        percentage(nulls, total).alias("null_percentage"),
        distinct.alias("distinct_count"),
        percentage(distinct, total).alias("distinct_percentage"),
        coalesce_as_string(F.min(slot) for slot in slots.values()).alias("min_value"),
        coalesce_as_string(F.max(slot) for slot in slots.values()).alias("max_value"),
        coalesce_as_string(mode[slot] for slot in slots.values()).alias(
            "most_common_value"
        ),
    )
    return profile.drop("column_no")


def _cast_to_string(value: Column, data_type: str) -> Column:
    """Cast to string, using the shortest round-trip form for doubles in scientific notation.

    Java 17 prints some doubles, such as 2e23, with more digits than necessary.
    """
    text = value.cast("string")
    if data_type != "double":
        return text
    formats = lit([f"%.{precision}E" for precision in range(1, 17)])
    candidates = transform(formats, lambda pattern: printf(pattern, value))
    shortest = get(
        F.filter(candidates, lambda candidate: candidate.cast("double") == value), 0
    )
    normalized = regexp_replace(shortest, r"E\+?(-?)0*", "E$1")
    return when(text.contains("E"), normalized).otherwise(text)


def profile_tables(
    tables: Mapping[str, DataFrame], trips: DataFrame | None = None
) -> DataFrame:
    """Profile each table and each month of raw ``trips``, labelling results by ``table_name``."""
    profiles = {name: profile_table(df) for name, df in tables.items()}
    combined = union_with_labels(profiles, "table_name")
    if trips is None:
        return combined
    monthly = profile_table(trips, ["source_month"]).withColumn(
        "table_name", month_table_name()
    )
    return combined.unionByName(monthly.drop("source_month"))


def sketch_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null counts and approximate distinct counts per column.

    Only HyperLogLog sketches are shuffled, rather than the column values.
    """

    def sketch_column(name: str) -> Column:
        non_null_count = count(name)
        estimate = hll_sketch_estimate(hll_sketch_agg(name, _SKETCH_LOG2_SIZE))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            (count("*") - non_null_count).alias("null_count"),
            least(estimate, non_null_count).alias("approx_distinct"),
        )

    def sketch_table(table_name: str, df: DataFrame) -> DataFrame:
        hashes = (when(col(c).isNotNull(), xxhash64(c)).alias(c) for c in df.columns)
        # A generator keeps the hashing in whole-stage codegen, which sketch aggregates do not use.
        hashed = df.select(inline(array(struct(*hashes))))
        stats = hashed.agg(array(*map(sketch_column, df.columns)).alias("columns"))
        return stats.select(lit(table_name).alias("table_name"), inline("columns"))

    return union_all(sketch_table(name, df) for name, df in tables.items())


def count_duplicates(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return one row with the total row count and four duplicate metrics, from a single scan.

    A key is complete if none of its columns is null. The metrics are:

    - ``surplus_whole_rows``: total rows minus distinct rows.
    - ``surplus_with_nulls``: total rows minus distinct complete keys.
    - ``surplus_without_nulls``: rows with a complete key minus distinct complete keys.
    - ``repeated_groups``: keys, complete or not, that occur in more than one row.
    """
    key_columns = [f"_key_{index}" for index in range(len(keys))]
    distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_counts = (
        distinct_rows.select(*keys, "_copies")
        .toDF(*key_columns, "copies")
        .groupBy(*key_columns)
        .agg(F.sum("copies").alias("rows"), count("*").alias("variants"))
    )
    row_count = col("rows")
    is_complete = all_of(col(name).isNotNull() for name in key_columns)
    return key_counts.agg(
        sum_or_zero(row_count).alias("total_rows"),
        sum_or_zero(row_count - col("variants")).alias("surplus_whole_rows"),
        (sum_or_zero(row_count) - count_if(is_complete)).alias("surplus_with_nulls"),
        sum_or_zero(when(is_complete, row_count - 1)).alias("surplus_without_nulls"),
        count_if(row_count > 1).alias("repeated_groups"),
    )
