"""Data mart checks: dimension key uniqueness, referential integrity and report reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    get,
    lit,
    posexplode,
    when,
)

from tripmart.operators.mart import StarSchema
from tripmart.operators.relational import combine_totals, sum_or_zero, union_all
from tripmart.quality.checks import (
    ACCURACY,
    CONSISTENCY,
    UNIQUENESS,
    Check,
    SeverityPolicy,
    evaluate_metrics,
    count_duplicate_rows,
)

DIMENSION_KEYS = {
    "dim_zone": "location_id",
    "dim_date": "date_hour_key",
    "dim_weather": "date_hour_key",
    "dim_advisory": "advisory_id",
}
FOREIGN_KEYS = (
    ("pu_location_id", "dim_zone"),
    ("do_location_id", "dim_zone"),
    ("pickup_date_hour_key", "dim_date"),
    ("pickup_date_hour_key", "dim_weather"),
)


def find_orphan_keys(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign keys that are null or missing from a given dimension, with ``trips`` counts.

    The fact table is scanned once for all keys and aggregated by key value before the join.
    """
    foreign_keys = [
        (key, dimension) for key, dimension in FOREIGN_KEYS if dimension in dimensions
    ]
    key_values = array(*(col(key).cast("bigint") for key, _ in foreign_keys))
    fact_keys = fact.select(posexplode(key_values).alias("link", "key_value"))
    key_counts = fact_keys.groupBy("link", "key_value").agg(count("*").alias("trips"))
    dimension_keys = union_all(
        dimensions[dimension].select(
            lit(fk_index).alias("link"),
            col(DIMENSION_KEYS[dimension]).cast("bigint").alias("key_value"),
        )
        for fk_index, (_, dimension) in enumerate(foreign_keys)
    )
    return key_counts.join(dimension_keys, ["link", "key_value"], "left_anti").select(
        get(lit([key for key, _ in foreign_keys]), "link").alias("key_name"),
        get(lit([dimension for _, dimension in foreign_keys]), "link").alias(
            "dimension"
        ),
        "key_value",
        "trips",
    )


def check_mart(star: StarSchema, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one check result per dimension, foreign key and report, labelled by ``dataset``."""
    tables = star._asdict()
    fact_rows = col("fact_rows")
    metrics = [star.fact_trip.agg(count("*").alias("fact_rows"))]
    rules: list[tuple[str, str, str, Column, Column]] = []

    for name, key in DIMENSION_KEYS.items():
        duplicates_col = f"{name}_repeats"
        total_col = f"{name}_rows"
        metrics.append(
            tables[name]
            .agg(count_duplicate_rows(key), count("*"))
            .toDF(duplicates_col, total_col)
        )
        rules.append((name, key, UNIQUENESS, col(duplicates_col), col(total_col)))

    orphan_counts = []
    for key, dimension in FOREIGN_KEYS:
        orphans_col = f"{key}_not_in_{dimension}"
        matches_fk = (col("key_name") == key) & (col("dimension") == dimension)
        orphan_counts.append(
            sum_or_zero(when(matches_fk, col("trips"))).alias(orphans_col)
        )
        rules.append(
            (
                "fact_trip",
                f"{key} ({dimension})",
                CONSISTENCY,
                col(orphans_col),
                fact_rows,
            )
        )
    metrics.append(find_orphan_keys(star.fact_trip, tables).agg(*orphan_counts))

    for name, report in reports.items():
        metrics.append(report.agg(sum_or_zero("total_trips").alias(name)))
        rules.append(
            (name, "total_trips", ACCURACY, F.abs(col(name) - fact_rows), fact_rows)
        )

    checks, datasets = [], []
    for number, (dataset, column, category, failures, total) in enumerate(
        rules, start=1
    ):
        checks.append(
            Check(
                f"M{number}",
                column,
                category,
                SeverityPolicy.UNDER_5_PERCENT,
                failures,
                total,
            )
        )
        datasets += [lit(f"M{number}"), lit(dataset)]
    results = evaluate_metrics(combine_totals(*metrics), checks)
    return results.select(create_map(*datasets)[col("check_id")].alias("dataset"), "*")
