"""Idempotent merges of incoming (``delivered``) rows into an existing (``held``) table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from tripmart.operators.partitioning import (
    BLOOM_KEY_LIMIT,
    bloom_prefilter,
    salted_join,
)
from tripmart.operators.relational import all_of
from tripmart.sources.scratch import materialize


def find_new_rows_null_safe(
    held: DataFrame,
    delivered: DataFrame,
    keys: Sequence[str],
    delivered_count: int | None = None,
) -> DataFrame:
    """Return incoming rows with a new key, using a null-safe anti join. Duplicates are preserved.

    Existing keys are deduplicated and incoming keys are salted, which handles skew on either side.
    If ``delivered_count`` is given and that many rows fit in a Bloom filter, only existing keys
    that may match are grouped and shuffled.
    """
    candidates = _candidate_keys(held, delivered, keys, delivered_count)
    return salted_join(delivered, candidates, keys, "left_anti")


def _candidate_keys(
    held: DataFrame,
    delivered: DataFrame,
    keys: Sequence[str],
    delivered_count: int | None,
) -> DataFrame:
    """Return distinct existing keys, including at least all those that match an incoming key."""
    held = held.select(*keys)
    delivered = delivered.select(*keys)
    fits_bloom_filter = (
        delivered_count is not None and delivered_count <= BLOOM_KEY_LIMIT
    )
    # Key types must match, because equal values of different types hash differently.
    if fits_bloom_filter and held.dtypes == delivered.dtypes:
        held = bloom_prefilter(held, delivered, keys)
    return held.distinct()


def find_ignored_corrections(
    held: DataFrame, delivered: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return updates an insert-only merge would skip: rows with an existing key but new values."""
    unmatched = find_new_rows_null_safe(
        held, delivered, delivered.columns, delivered.count()
    )
    changed = materialize(unmatched)
    candidates = _candidate_keys(held, changed, keys, changed.count())
    return salted_join(changed, candidates, keys, "left_semi")


def find_new_rows_by_key(held: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """Return incoming rows with a new key. The key must be unique and non-null."""
    return delivered.join(held.select(key), key, "left_anti")


def upsert(
    held: DataFrame, delivered: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the existing table with incoming rows upserted, using null-safe key matching.

    Both sides must have one row per key. An update overwrites all but the ``keep`` columns.
    """
    old = held.select(struct(*held.columns).alias("old"))
    new = delivered.select(struct(*held.columns).alias("new"))
    join_condition = all_of(
        col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in keys
    )
    row = coalesce("new", "old")
    for name in keep:
        row = row.withField(name, coalesce("old", "new")[name])
    return (
        old.join(new, join_condition, "full").select(row.alias("row")).select("row.*")
    )


def high_water_marks(
    backlog: DataFrame, run_column: str, value_column: str
) -> DataFrame:
    """Return the ``high_water`` mark at the start of each daily run in a backlog.

    A run always loads its maximum value unless the table already has a greater one, so the mark is
    a running maximum over earlier runs' input and the runs need not be replayed sequentially. The
    unpartitioned window processes only one row per day.
    """
    previous_runs = Window.orderBy(run_column).rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_per_run = backlog.groupBy(run_column).agg(F.max(value_column).alias("_newest"))
    return max_per_run.select(
        run_column, F.max("_newest").over(previous_runs).alias("high_water")
    )
