"""Advisory keys, hashed from entry content because the source pages provide no IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, sha2

# Separator between key components, and the placeholder for a null label.
KEY_SEPARATOR = "|"
NO_LABEL = "~"


def identity_columns() -> list[Column]:
    """Return the columns that form an advisory's natural key."""
    label = coalesce("detail_label", lit(NO_LABEL))
    return [col("section_id"), col("location_name"), label, col("advisory_text")]


def closure_key() -> Column:
    """Return the business key that identifies an advisory across scrapes."""
    return _hash_key(*identity_columns())


def sighting_key() -> Column:
    """Return the surrogate key that identifies an advisory on a single scrape date."""
    return _hash_key(col("scrape_date"), *identity_columns())


def _hash_key(*cols: Column) -> Column:
    return sha2(concat_ws(KEY_SEPARATOR, *cols), 256)
