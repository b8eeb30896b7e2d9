"""Summaries of check results. Inputs have one row per check, so they are always small."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    row_number,
)

from tripmart.operators.relational import union_with_labels, union_all
from tripmart.quality.checks import FAIL, PASS, WARN, severity

STATUSES = (PASS, WARN, FAIL)


def combine_results(results_by_dataset: Mapping[str, DataFrame]) -> DataFrame:
    """Union check results, labelling each row with its ``dataset`` name."""
    return union_with_labels(results_by_dataset, "dataset")


def status_totals(results_df: DataFrame) -> DataFrame:
    """Return one row of ``pass_checks``, ``warn_checks``, ``fail_checks`` and ``total_checks``."""
    status_counts = (
        count_if(F.col("status") == s).alias(f"{s.lower()}_checks") for s in STATUSES
    )
    return results_df.agg(*status_counts, count("*").alias("total_checks"))


def status_distribution(results_df: DataFrame) -> DataFrame:
    """Count checks per status, including statuses with a count of zero."""
    totals_df = status_totals(results_df).toDF(*STATUSES, "total")
    return totals_df.unpivot([], list(STATUSES), "status", "check_count")


def checks_by_dataset(results_df: DataFrame) -> DataFrame:
    counts_df = results_df.groupBy("dataset", "status").agg(
        count("*").alias("check_count")
    )
    return counts_df.orderBy("dataset", "status")


def checks_by_dimension(results_df: DataFrame) -> DataFrame:
    counts_df = results_df.groupBy("data_quality_check").agg(
        count("*").alias("check_count")
    )
    return counts_df.orderBy(desc("check_count"), "data_quality_check")


def build_dashboard(results_df: DataFrame, by_dimension: bool = False) -> DataFrame:
    """Union all panels into one table. Grouping columns that a panel does not use are null."""
    results_df = results_df.coalesce(1)
    group_cols = ["dataset", "status"]
    panels = {
        "total": results_df.agg(count("*").alias("check_count")),
        "status": status_distribution(results_df),
        "dataset_status": checks_by_dataset(results_df),
    }
    if by_dimension:
        group_cols.append("data_quality_check")
        panels["dimension"] = checks_by_dimension(results_df)
    null_string = lit(None).cast("string")
    return union_all(
        panel_df.select(
            lit(name).alias("panel"),
            *(
                col if col in panel_df.columns else null_string.alias(col)
                for col in group_cols
            ),
            "check_count",
        )
        for name, panel_df in panels.items()
    )


def get_open_issues(
    results_df: DataFrame,
    datasets: Collection[str] | None = None,
    statuses: Collection[str] | None = None,
) -> DataFrame:
    """Rank failures and warnings, most severe first, optionally filtered by dataset or status."""
    issues_df = results_df.filter(F.col("status").isin(*(statuses or (FAIL, WARN))))
    if datasets:
        issues_df = issues_df.filter(F.col("dataset").isin(*datasets))
    severity_window = Window.orderBy(
        severity(), desc_nulls_last("percentage"), "check_id"
    )
    return issues_df.select(row_number().over(severity_window).alias("issue_no"), "*")
