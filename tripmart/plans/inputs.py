"""Where a plan finds each layer: in the warehouse if it is stored there, else from the sources."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import history, mart, trips, weather, zones
from tripmart.periods import Period
from tripmart.sources.extract import read_source
from tripmart.sources.table import Table
from tripmart.sources.warehouse import TRIP_SOURCE, Warehouse


def _layer(derive: Callable[[Inputs], DataFrame]) -> cached_property[DataFrame]:
    """The warehouse table that is named like ``derive``. Until it is stored, a lazy view of it."""

    def read(inputs: Inputs) -> DataFrame:
        table = getattr(inputs.warehouse, derive.__name__)
        return table.read() if inputs.holds(table) else derive(inputs)

    return cached_property(read)


@dataclass
class Inputs:
    spark: SparkSession
    data_dir: str
    warehouse_dir: str | None = None
    now: datetime | None = None
    stand_ins: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.warehouse_dir, self.now)

    def holds(self, table: Table) -> bool:
        return bool(self.warehouse_dir) and table.exists()

    def source(self, name: str) -> DataFrame:
        """A source table, or the one that ``stand_ins`` names in its place."""
        return read_source(self.spark, self.data_dir, self.stand_ins.get(name, name))

    @cached_property
    def window(self) -> Period:
        """The period that the loaded months span."""
        return trips.get_loaded_period(self.raw_trips)

    @property
    def fact_period(self) -> Period | None:
        """A period known to cover all facts. Of stored ones nothing is known without reading."""
        tables = (self.warehouse.fact_trip, self.warehouse.clean_trips)
        return None if any(map(self.holds, tables)) else self.window

    @_layer
    def raw_trips(self) -> DataFrame:
        return self.warehouse.stamp(self.source("green_trips"), TRIP_SOURCE)

    @_layer
    def raw_weather(self) -> DataFrame:
        return self.source("weather_hours")

    @_layer
    def raw_city_weather(self) -> DataFrame:
        return self.source("city_weather")

    @_layer
    def raw_zones(self) -> DataFrame:
        return self.source("taxi_zones")

    @_layer
    def advisory_entries(self) -> DataFrame:
        parsed = self.warehouse.advisory_log
        return parsed.read() if self.holds(parsed) else self.source("advisory_entries")

    @_layer
    def clean_trips(self) -> DataFrame:
        return trips.clean_trips(self.raw_trips, self.window)

    @_layer
    def clean_weather(self) -> DataFrame:
        return weather.clean_weather(self.raw_weather)

    @_layer
    def clean_city_weather(self) -> DataFrame:
        return weather.clean_weather(self.raw_city_weather)

    @_layer
    def clean_zones(self) -> DataFrame:
        return zones.clean_zones(self.raw_zones)

    @_layer
    def advisory_history(self) -> DataFrame:
        return history.build_history(
            self.advisory_entries, history.get_row_id_column(self.advisory_entries)
        )

    @_layer
    def fact_trip(self) -> DataFrame:
        return mart.fact_trip(self.clean_trips)

    @_layer
    def dim_zone(self) -> DataFrame:
        return mart.dim_zone(self.clean_zones)

    @_layer
    def dim_date(self) -> DataFrame:
        return mart.dim_date(self.clean_trips)

    @_layer
    def dim_weather(self) -> DataFrame:
        return mart.dim_weather(self.clean_city_weather)

    @_layer
    def dim_advisory(self) -> DataFrame:
        return mart.dim_advisory(self.advisory_history)
