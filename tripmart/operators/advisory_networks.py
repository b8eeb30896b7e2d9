"""Group related advisories into street corridors and edit chains."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
)

from tripmart.functions.text import normalize_name, word_set
from tripmart.operators.components import EDGES_PER_TASK, connected_components
from tripmart.operators.partitioning import broadcast_if_small, salted_join
from tripmart.operators.similarity import similarity_groups
from tripmart.sources.scratch import materialize

EDIT_SIMILARITY_THRESHOLD = Fraction(4, 5)


def closure_corridors(
    entries: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each street segment with its corridor's minimum entry id and size, per scrape date.

    Intersections are nodes and segments are edges, which avoids a pairwise join of segments that
    share an intersection. Duplicate segments collapse into one edge.
    """
    street_cols = ["street_name", "from_street", "to_street"]
    normalized = entries.dropna(subset=street_cols).withColumns(
        {name: normalize_name(name) for name in street_cols}
    )
    segments = normalized.select(
        "entry_id",
        col("scrape_date").cast("date").alias("scope"),
        _intersection_key("from_street").alias("src"),
        _intersection_key("to_street").alias("dst"),
    )
    edges = materialize(
        segments.groupBy("scope", "src", "dst").agg(
            F.min("entry_id").alias("entry_id"), count("*").alias("entries")
        )
    )
    components = connected_components(edges, edges_per_task).withColumnRenamed(
        "node", "src"
    )
    labelled = materialize(
        edges.groupBy("scope", "src")
        .agg(F.min("entry_id").alias("entry_id"), F.sum("entries").alias("entries"))
        .join(components, ["scope", "src"], "left")
        .withColumn("component", coalesce("component", "src"))
    )
    corridors = labelled.groupBy("scope", "component").agg(
        F.min("entry_id").alias("corridor_id"),
        F.sum("entries").alias("corridor_entries"),
    )
    corridor_lookup = salted_join(labelled, corridors, ["scope", "component"]).drop(
        "entry_id"
    )
    return salted_join(segments, corridor_lookup, ["scope", "src"]).select(
        "entry_id", col("scope").alias("scrape_date"), "corridor_id", "corridor_entries"
    )


def _intersection_key(cross_street: str) -> Column:
    """Build an intersection key that is independent of the order of the two streets."""
    names = [col("street_name"), col(cross_street)]
    first = least(*names)
    second = greatest(*names)
    return concat_ws("|", octet_length(first).cast("string"), first, second)


def advisory_edit_chains(
    history: DataFrame,
    calendar: DataFrame,
    threshold: Fraction = EDIT_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Group the text revisions of an advisory, each of which has its own key in the history.

    One advisory is a revision of another if they share a section, location and label, it first
    appears in the scrape right after the other was last seen, and their word similarity meets
    ``threshold``. ``calendar`` is the log's ``scrape_calendar``.
    """
    scope_key = to_json(struct("section_id", "location_name", "detail_label"))
    advisories = materialize(
        history.select(
            col("closure_bk").alias("id"),
            unhex(sha2(scope_key, 256)).alias("scope"),
            "advisory_text",
            "first_seen_scrape",
            "last_seen_scrape",
        )
    )
    next_scrapes = calendar.select(
        col("seen_on").alias("last_seen_scrape"), "next_scrape"
    )
    blocking_keys = array(
        struct(col("next_scrape").alias("block"), lit(True).alias("is_left")),
        struct(col("first_seen_scrape").alias("block"), lit(False).alias("is_left")),
    )
    candidates = (
        advisories.join(broadcast_if_small(next_scrapes), "last_seen_scrape")
        .select("scope", "id", "advisory_text", inline(blocking_keys))
        .filter(col("block").isNotNull())
    )
    groups = similarity_groups(candidates, word_set("advisory_text"), threshold)
    labelled = materialize(
        advisories.drop("advisory_text")
        .join(groups, ["scope", "id"], "left")
        .withColumn("component", coalesce("component", "id"))
    )
    chains = labelled.groupBy("component").agg(
        F.min("id").alias("chain_id"),
        count("*").alias("chain_size"),
        F.min("first_seen_scrape").alias("chain_first_seen"),
        F.max("last_seen_scrape").alias("chain_last_seen"),
    )
    members = labelled.select(col("id").alias("closure_bk"), "component")
    return salted_join(members, chains, ["component"]).drop("component")
