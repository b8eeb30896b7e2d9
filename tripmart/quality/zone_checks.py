"""Data quality checks for the zone lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if

from tripmart.operators.zones import has_valid_id
from tripmart.quality.checks import (
    ACCURACY,
    COMPLETENESS,
    UNIQUENESS,
    VALIDITY,
    Check,
    SeverityPolicy,
    sql_in,
    evaluate_rules,
    sql_not_in,
    sql_not_between,
    count_duplicate_rows,
)

# Accepted names and ids in the lookup table. Placeholders represent trips outside any zone.
BOROUGHS = ("Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island")
SERVICE_ZONES = ("Yellow Zone", "Boro Zone", "Airports", "EWR")
PLACEHOLDERS = ("Unknown", "N/A", "N/a")
PLACEHOLDER_IDS = (264, 265)
ZONE_ID_RANGE = (1, 265)


def check_zones(raw_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Run the 13 zone checks. Invalid ids are counted in ``raw_df``, as a cast can hide them."""
    strict = SeverityPolicy.STRICT
    lenient = SeverityPolicy.UP_TO_5_PERCENT
    invalid_id_count = raw_df.agg(count_if(~has_valid_id())).scalar()
    duplicate_name_count = count("zone") - count_distinct("zone")

    def sql_missing_name(column: str) -> str:
        return f"{column} IS NULL AND {sql_not_in('location_id', PLACEHOLDER_IDS)}"

    def sql_invalid_name(column: str, *accepted_names: str) -> str:
        return sql_not_in(column, accepted_names + PLACEHOLDERS)

    checks = [
        Check("Z1", "location_id", COMPLETENESS, strict, "location_id IS NULL"),
        Check(
            "Z2", "location_id", UNIQUENESS, strict, count_duplicate_rows("location_id")
        ),
        Check("Z3", "location_id", VALIDITY, strict, invalid_id_count),
        Check(
            "Z4",
            "location_id",
            ACCURACY,
            strict,
            sql_not_between("location_id", *ZONE_ID_RANGE),
        ),
        Check("Z5", "borough", COMPLETENESS, strict, sql_missing_name("borough")),
        Check("Z6", "borough", VALIDITY, lenient, sql_in("borough", PLACEHOLDERS)),
        Check(
            "Z7",
            "borough",
            VALIDITY,
            strict,
            sql_invalid_name("borough", *BOROUGHS, "EWR"),
        ),
        Check("Z8", "zone", COMPLETENESS, strict, sql_missing_name("zone")),
        Check("Z9", "zone", UNIQUENESS, SeverityPolicy.ALLOW_3, duplicate_name_count),
        Check("Z10", "zone", VALIDITY, lenient, sql_in("zone", PLACEHOLDERS)),
        Check(
            "Z11",
            "service_zone",
            COMPLETENESS,
            strict,
            sql_missing_name("service_zone"),
        ),
        Check(
            "Z12",
            "service_zone",
            VALIDITY,
            lenient,
            sql_in("service_zone", PLACEHOLDERS),
        ),
        Check(
            "Z13",
            "service_zone",
            VALIDITY,
            strict,
            sql_invalid_name("service_zone", *SERVICE_ZONES),
        ),
    ]
    return evaluate_rules(clean_df, checks)
