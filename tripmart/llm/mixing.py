"""Interleave sources in proportion to target weights using Pfair scheduling.

Block j (zero-based) of a source with share w has release time floor(j / w) and deadline
ceil((j + 1) / w). Each slot is assigned the released block with the earliest deadline. After t
slots, every source's block count differs from w * t by less than one; see Baruah et al.,
"Proportionate Progress" (1996).

With integer weights, the schedule repeats with a period equal to their sum. One period is computed
from the weights alone, in parallel chunks, and each row looks up its slot in it. The lookup runs on
a narrow summary of the rows, so the document text is shuffled only once, at the end.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    struct,
    try_divide,
    when,
)

from tripmart.llm.corpus import join_lookup, expand_struct
from tripmart.llm.ordering import (
    assign_random_keys,
    assign_row_values,
    rank_by_random_key,
)
from tripmart.operators.relational import holds, alias_columns, unique_column_name
from tripmart.sources.scratch import materialize

EXPONENT = 0.5
MAX_PERIOD = 100_000
_MIN_CHUNK_SLOTS = 50_000
_SLOTS_PER_BATCH = 10_000
_NULL_SOURCE_KEY = ""


class Cohort(NamedTuple):
    """Sources with equal weight. Their blocks share deadlines and are scheduled round-robin."""

    weight: int
    members: int


def tempered_weights(docs: DataFrame, exponent: float = EXPONENT) -> DataFrame:
    """Compute a ``weight`` per ``source``, downweighting large ones and capping at the row count.

    Sources up to the mean size are weighted by row count. A source r times the mean size gets
    r ** ``exponent`` times the mean, rounded up. Null is treated as a regular source.
    """
    sizes = materialize(docs.groupBy("source").count())
    mean = sizes.agg(avg("count")).first()[0] or 1.0
    weight = least("count", ceil(mean * F.pow(col("count") / mean, exponent)))
    return sizes.select("source", weight.alias("weight"))


def interleave(
    docs: DataFrame,
    weights: Mapping[str | None, int] | DataFrame,
    block_size: int = 1,
    seed: int = 0,
    size: Column | int = 1,
) -> DataFrame:
    """Randomly order each ``source``, split it into blocks of ``block_size``, and schedule them.

    Blocks and weights are measured in rows, or in the unit given by ``size``, such as tokens. A
    size that is null or below 1 counts as 1. Rows are never split and belong to the block where
    they start, so a source can exceed its blocks' total size by part of one row.

    ``weights`` are integers, given as a mapping or a DataFrame with one ``weight`` per ``source``.
    A DataFrame may list any number of sources, and the cost grows with the sum of its weights. The
    weight for None is shared by the null source and all unlisted sources. All rows are preserved,
    with these columns added:

    - ``target_share``, ``block``, ``release``, ``deadline`` and ``slot``: see the module docstring.
    - ``position``: the row's position in read order. A partial last block leaves gaps.
    - ``in_mix``: whether the row precedes the first slot whose source is exhausted. These rows form
      the longest mixture that satisfies the weights without repeating a row.

    Rows without a positive weight get nulls and are excluded from the mix. A listed source with no
    rows is ignored and its weight is redistributed. Duplicate rows get distinct positions.
    Deadline ties are broken by source name; for DataFrame weights, by descending weight, then name.
    Empty ``docs`` returns an empty DataFrame, and existing columns with these names are overwritten.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    spark = docs.sparkSession
    is_table = isinstance(weights, DataFrame)
    targets = (
        _targets_from_table(weights)
        if is_table
        else _targets_from_mapping(spark, weights)
    )
    stream_col, key_col, schedule_col = (
        unique_column_name(docs, s) for s in ("stream", "lot", "place")
    )
    rank_col = "rank"
    cohort_col = "seat"
    entry_col = "entry"
    offset_col = "in_period"
    tagged = _with_stream(docs, targets, stream_col)
    size = greatest(lit(size).cast("bigint"), lit(1))
    keyed, key_summary = assign_random_keys(
        tagged, seed, key_col, group=col(stream_col), size=size
    )
    stream_sizes = key_summary.groupBy(col("group").alias("stream")).agg(
        F.sum("size").alias("supply")
    )
    cohorts, cohort_lookup = _assign_cohort_positions(
        targets.filter("weight > 0").join(stream_sizes, "stream")
    )
    period = _period(cohorts)
    cohort_lookup = cohort_lookup.toDF("group", cohort_col)
    slots = materialize(period_slots(spark, cohorts)).toDF(entry_col, offset_col)
    # Broadcast only for a mapping, whose period is bounded. A table's period grows with the corpus.
    slots = slots if is_table else broadcast(slots)
    weight, members, first_entry = (
        col(cohort_col)[name] for name in ("part", "members", "entry")
    )

    def join_slots(df: DataFrame, block: Column) -> tuple[DataFrame, Column]:
        # Spread unweighted rows across non-matching join keys to avoid skew.
        join_key = coalesce(first_entry + block % weight * members, -1 - col(rank_col))
        joined = df.withColumn(entry_col, join_key).join(slots, entry_col, "left")
        return joined, _div(block, weight) * period + col(offset_col)

    stream_ends = cohort_lookup.withColumn(
        rank_col, col(cohort_col)["supply"] + block_size - 1
    )
    block = when(weight.isNotNull(), _div(col(rank_col), lit(block_size)))
    missing_blocks, first_missing_slot = join_slots(stream_ends, block)
    cutoff_slot = missing_blocks.agg(F.min(first_missing_slot)).first()[0] or 0

    ranked = rank_by_random_key(
        key_summary, col("group"), col("draw"), rank_col, key_summary, col("size")
    )
    with_cohorts = join_lookup(
        ranked, cohort_lookup, "group", "left", octet_length("group")
    )
    with_slots, slot = join_slots(with_cohorts, block)
    # Use decimal because block * period overflows 64 bits at a few billion rows.
    scaled_block = block.cast("decimal(19, 0)") * period
    schedule = {
        "target_share": try_divide(weight, lit(period)),
        "block": block,
        "release": _div(scaled_block, weight),
        "deadline": _div(scaled_block + period + weight - 1, weight),
        "slot": slot,
        "position": slot * block_size + col(rank_col) % block_size,
        "in_mix": holds(slot < cutoff_slot),
    }
    assignments = with_slots.withColumn(schedule_col, struct(*alias_columns(schedule)))
    scheduled = assign_row_values(
        keyed, col(stream_col), col(key_col), schedule_col, assignments, size
    )
    return expand_struct(scheduled, col(schedule_col)).drop(
        stream_col, key_col, schedule_col
    )


def pfair_period(weights: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one period, breaking deadline ties by source order."""
    slots = [[] for _ in weights]
    cohorts = [Cohort(weight, 1) for weight in weights]
    for slot, source, _ in _schedule_slots(
        cohorts, [0] * len(weights), 0, sum(weights)
    ):
        slots[source].append(slot)
    return slots


def period_slots(
    spark: SparkSession, cohorts: Sequence[Cohort], min_stretch: int = _MIN_CHUNK_SLOTS
) -> DataFrame:
    """Compute the ``slot`` of each ``entry`` in one period. Entries index turns in cohort order.

    The period is split into chunks. Each is first scheduled independently, assuming no backlog
    from earlier chunks. A sequential pass over these estimates, one row per chunk, then determines
    each chunk's actual start state. The result is identical to sequential scheduling, and each
    task's state is limited to one count per cohort.
    """
    period = _period(cohorts)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunk_size = max(min_stretch, _ceil_div(period, n_partitions))
    n_chunks = max(1, _ceil_div(period, chunk_size))
    offsets = _cohort_offsets(cohorts)

    def make_state_batch(start: int, turns: Sequence[int]) -> pa.RecordBatch:
        return pa.record_batch({"start": [start], "turns": [turns]})

    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start, *rest in zip(*batch.columns):
                start = start.as_py()
                yield start, min(start + chunk_size, period), *(
                    value.as_py() for value in rest
                )

    def estimate_end_states(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for start, stop in iter_chunks(batches):
            yield make_state_batch(start, _estimate_turn_counts(cohorts, start, stop))

    def resolve_start_states(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = [0] * len(cohorts)
        for start, stop, estimated_counts in iter_chunks(batches):
            yield make_state_batch(start, counts)
            counts = _advance_turn_counts(cohorts, counts, estimated_counts, stop)

    def schedule_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, stop, counts in iter_chunks(batches):
            for batch in batched(
                _schedule_slots(cohorts, counts, start, stop), _SLOTS_PER_BATCH
            ):
                entries = [offsets[i] + turn for _, i, turn in batch]
                yield pa.record_batch(
                    {"entry": entries, "slot": [slot for slot, _, _ in batch]}
                )

    state_schema = "start bigint, turns array<bigint>"
    estimates = spark.range(0, period, chunk_size, n_chunks).mapInArrow(
        estimate_end_states, state_schema
    )
    start_states = (
        estimates.repartition(1)
        .sortWithinPartitions("start")
        .mapInArrow(resolve_start_states, state_schema)
    )
    return start_states.repartition(n_chunks).mapInArrow(
        schedule_chunks, "entry bigint, slot bigint"
    )


def _schedule_slots(
    cohorts: Sequence[Cohort], counts: Sequence[int], start: int, stop: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (slot, cohort index, turn) per assigned slot, given the turn ``counts`` at ``start``."""
    period, counts = _period(cohorts), list(counts)

    def release_key(i: int) -> tuple[int, int]:
        return counts[i] // cohorts[i].members * period // cohorts[i].weight, i

    waiting = sorted(
        release_key(i) for i, cohort in enumerate(cohorts) if cohort.weight
    )
    ready = []
    for slot in range(start, stop):
        while waiting and waiting[0][0] <= slot:
            _, i = heapq.heappop(waiting)
            heapq.heappush(ready, (_deadline(cohorts[i], counts[i], period), i))
        if ready:
            _, i = heapq.heappop(ready)
            yield slot, i, counts[i]
            counts[i] += 1
            heapq.heappush(waiting, release_key(i))


def _estimate_turn_counts(
    cohorts: Sequence[Cohort], start: int, stop: int
) -> list[int]:
    """Estimate each cohort's turn count at ``stop``, assuming no backlog at ``start``."""
    period = _period(cohorts)
    counts = [
        _ceil_div(weight * start, period) * members for weight, members in cohorts
    ]
    for _, i, turn in _schedule_slots(cohorts, tuple(counts), start, stop):
        counts[i] = turn + 1
    return counts


def _advance_turn_counts(
    cohorts: Sequence[Cohort],
    start_counts: Sequence[int],
    estimated_counts: Sequence[int],
    stop: int,
) -> list[int]:
    """Return each cohort's actual turn count at a chunk's ``stop``, given its ``start_counts``.

    A backlogged turn can use any slot in the chunk. Among the backlog and the turns included in
    ``estimated_counts``, those with the latest deadlines are therefore the ones deferred.
    """
    period = _period(cohorts)
    counts = list(estimated_counts)
    excess = sum(estimated_counts) - stop

    def deferral_key(i: int) -> tuple[int, int]:
        return -_deadline(cohorts[i], counts[i] - 1, period), -i

    deferral_heap = sorted(
        deferral_key(i) for i in range(len(cohorts)) if counts[i] > start_counts[i]
    )
    while excess:
        i = -heapq.heappop(deferral_heap)[1]
        deferred = min(
            excess,
            counts[i] - start_counts[i],
            (counts[i] - 1) % cohorts[i].members + 1,
        )
        counts[i] -= deferred
        excess -= deferred
        if counts[i] > start_counts[i]:
            heapq.heappush(deferral_heap, deferral_key(i))
    return counts


def _targets_from_mapping(
    spark: SparkSession, weights: Mapping[str | None, int]
) -> DataFrame:
    """Return each ``stream`` and its ``weight``, with one ``cohort`` per stream in name order."""
    if min(weights.values(), default=0) < 0 or not any(weights.values()):
        raise ValueError("some weight must be positive, and no weight negative")
    divisor = math.gcd(*weights.values())
    if sum(weights.values()) > MAX_PERIOD * divisor:
        raise ValueError(f"give weights of more than {MAX_PERIOD} parts as a table")
    names = sorted(weights, key=lambda name: (name is None, name))
    columns = {
        "source": pa.array(names, pa.string()),
        "weight": [weights[name] // divisor for name in names],
        "cohort": range(len(names)),
    }
    return spark.createDataFrame(pa.table(columns)).select(
        _stream_key(), "weight", "cohort"
    )


def _targets_from_table(weights: DataFrame) -> DataFrame:
    """Return each ``stream`` and its ``weight``, with one ``cohort`` per weight, highest first."""
    weight = col("weight").cast("bigint")
    is_valid = holds((weight >= 0) & (weight == col("weight"))).alias("usable")
    targets = materialize(
        weights.select(_stream_key(), weight.alias("weight"), is_valid)
    )
    n_valid_streams = count_distinct(when(col("usable"), col("stream")))
    if targets.agg(n_valid_streams < count("*")).first()[0]:
        raise ValueError(
            "each source needs one weight, a whole number that is not negative"
        )
    return targets.select("stream", "weight", (-col("weight")).alias("cohort"))


def _assign_cohort_positions(streams: DataFrame) -> tuple[list[Cohort], DataFrame]:
    """Return the sorted cohorts and a lookup from ``stream`` to its cohort metadata (``seat``).

    Only cohorts are collected to the driver. Weights that sum to n have fewer than sqrt(2 n)
    distinct values.
    """
    member_idx = row_number().over(Window.partitionBy("cohort").orderBy("stream")) - 1
    streams = materialize(streams.withColumn("member", member_idx))
    cohort_rows = sorted(streams.groupBy("cohort", "weight").count().collect())
    cohorts = [Cohort(weight, members) for _, weight, members in cohort_rows]
    columns = {
        "cohort": [row.cohort for row in cohort_rows],
        "part": [cohort.weight for cohort in cohorts],
        "members": [cohort.members for cohort in cohorts],
        "first": _cohort_offsets(cohorts),
    }
    table = pa.table(columns, pa.schema(dict.fromkeys(columns, pa.int64())))
    joined = streams.join(
        broadcast(streams.sparkSession.createDataFrame(table)), "cohort"
    )
    metadata = struct(
        "part", "members", "supply", (col("first") + col("member")).alias("entry")
    )
    return cohorts, joined.select("stream", metadata.alias("seat"))


def _with_stream(docs: DataFrame, targets: DataFrame, stream_col: str) -> DataFrame:
    """Add each row's stream key. Sources missing from ``targets`` fall back to the null source."""
    key_col = unique_column_name(docs, "name")
    lookup = targets.select(
        col("stream").alias(key_col), col("stream").alias(stream_col)
    )
    keyed = docs.withColumn(key_col, _stream_key())
    joined = join_lookup(
        keyed, lookup, key_col, "left", 2 * octet_length(key_col)
    ).drop(key_col)
    return joined.withColumn(stream_col, coalesce(stream_col, lit(_NULL_SOURCE_KEY)))


def _stream_key() -> Column:
    """Encode ``source`` as a non-null join key that distinguishes null from the empty string."""
    prefixed = concat(lit(":"), col("source").cast("string"))
    return coalesce(prefixed, lit(_NULL_SOURCE_KEY)).alias("stream")


def _period(cohorts: Sequence[Cohort]) -> int:
    return sum(weight * members for weight, members in cohorts)


def _cohort_offsets(cohorts: Sequence[Cohort]) -> list[int]:
    return list(
        accumulate((weight * members for weight, members in cohorts), initial=0)
    )[:-1]


def _deadline(cohort: Cohort, turn: int, period: int) -> int:
    return _ceil_div((turn // cohort.members + 1) * period, cohort.weight)


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
