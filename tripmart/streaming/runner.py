"""Shared checkpointing and startup logic for streaming queries.

These streams do not use watermarks: rows can arrive days late or with an incorrect year, and none
may be dropped. State is therefore limited to bounded time and location keys, and anything that
grows with the row count is stored in tables. Spark replays interrupted micro-batches, so every
sink either merges by key or uses the batch ID as an idempotency token.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmart.sources.table import Table
from tripmart.sources.warehouse import Warehouse


class LiveTable(NamedTuple):
    """A streaming query and its target table."""

    query: StreamingQuery
    table: Table

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the target table."""
        self.query.awaitTermination()
        return self.table.read_or_empty()


def start_table_stream(
    warehouse: Warehouse,
    table: Table,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str,
    interval: str | None,
) -> LiveTable:
    """Start or resume the streaming query that writes to ``table``.

    With an ``interval`` such as ``"1 minute"``, the query runs indefinitely. Otherwise it stops
    after processing all available files. Table versions written and then superseded by this
    query are deleted one batch later, giving in-flight readers time to finish.
    """

    def clean_up_and_write(batch: DataFrame, batch_id: int) -> None:
        table.discard_own_superseded()
        write_batch(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(clean_up_and_write)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{table.name}")
        .trigger(**trigger)
        .start()
    )
    return LiveTable(query, table)
