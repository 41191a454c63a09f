"""A common interface to the tables that reports read, backed by a warehouse or a directory of exported tables."""

from abc import ABC, abstractmethod
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from forgelake import defaults
from forgelake.model import cleansing, dimensions, facts, tables
from forgelake.sources.raw_schema import get_raw_table
from forgelake.storage.files import Folder
from forgelake.storage.schema import TableSpec
from forgelake.storage.warehouse import LAYERS, Warehouse


class Lake(ABC):
    """Access to raw records, typed events and repository versions. Tables that are not stored are derived from them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @property
    @abstractmethod
    def deliveries(self) -> DataFrame:
        """One row per raw ingested record, valid or not."""

    @property
    @abstractmethod
    def events(self) -> DataFrame:
        """One typed row per valid event."""

    @property
    @abstractmethod
    def repo_versions(self) -> DataFrame:
        """The version history of every repository."""

    @property
    def text_deliveries(self) -> DataFrame:
        """Raw records with nested fields stored as JSON strings."""
        return self.deliveries

    @property
    def watched_feed(self) -> DataFrame:
        """Event dates and hours for the feed that is monitored for missing files."""
        return self.events

    @property
    def calendar(self) -> DataFrame:
        """The date dimension."""
        return dimensions.calendar(self.spark, *defaults.CALENDAR)

    @property
    def actors(self) -> DataFrame:
        """The actor dimension."""
        return dimensions.actors(self.events)

    @property
    def event_types(self) -> DataFrame:
        """The event-type dimension."""
        return dimensions.event_types(self.events)

    @property
    def event_facts(self) -> DataFrame:
        """The narrow event fact table."""
        return facts.event_facts(self.events)

    @property
    def daily_metrics(self) -> DataFrame:
        """The daily metrics fact table."""
        return facts.daily_metrics(self.events)

    @property
    def daily_counts(self) -> DataFrame:
        """The daily fact table for consumers that need only its additive measures."""
        return facts.daily_counts(self.events)

    @property
    def measures(self) -> DataFrame:
        """Additive measures at repository and date grain or finer, for consumers that aggregate them anyway."""
        return facts.with_event_measures(self.events)

    @property
    def language_trends(self) -> DataFrame:
        """The language trends fact table."""
        return facts.language_trends(self.daily_counts, self.repo_versions)

    def rejected(self, run_time: datetime) -> DataFrame:
        """Return the raw records that violate a data quality rule, with their ``dq_reason`` and ``_ingest_file``."""
        return cleansing.split_valid_and_rejected(
            cleansing.tag_dq_violations(cleansing.flatten(self.deliveries), run_time)
        )[1]


class ExportedLake(Lake):
    """A lake with one Parquet file or directory per table. Only the tables that a query uses need to exist."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark)
        self._folder = data_dir

    @cached_property
    def deliveries(self) -> DataFrame:
        return self._read("bronze_events")

    @cached_property
    def text_deliveries(self) -> DataFrame:
        return self._read("bronze_text_events")

    @cached_property
    def events(self) -> DataFrame:
        return self._read("silver_events", tables.EVENTS)

    @cached_property
    def repo_versions(self) -> DataFrame:
        return self._read("repo_versions", tables.DIM_REPO)

    @cached_property
    def watched_feed(self) -> DataFrame:
        has_dedicated_feed = Folder(self.spark, self._folder).holds(
            "patchy_events.parquet"
        )
        return self._read("patchy_events") if has_dedicated_feed else self.events

    def _read(self, name: str, spec: TableSpec | None = None) -> DataFrame:
        reader = self.spark.read if spec is None else self.spark.read.schema(spec.ddl)
        return reader.parquet(f"{self._folder}/{name}.parquet")


class WarehouseLake(Lake):
    """A lake backed by a warehouse. The star schema and quarantine tables are read as last written, not recomputed."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark)
        self._warehouse = warehouse

    @cached_property
    def deliveries(self) -> DataFrame:
        return get_raw_table(self._warehouse).read()

    @cached_property
    def events(self) -> DataFrame:
        return self._warehouse.read(tables.EVENTS)

    @cached_property
    def repo_versions(self) -> DataFrame:
        return self._warehouse.read(tables.DIM_REPO)

    @property
    def calendar(self) -> DataFrame:
        return self._warehouse.read(tables.DIM_DATE)

    @property
    def actors(self) -> DataFrame:
        return self._warehouse.read(tables.DIM_ACTOR)

    @property
    def event_types(self) -> DataFrame:
        return self._warehouse.read(tables.DIM_EVENT_TYPE)

    @property
    def event_facts(self) -> DataFrame:
        return self._warehouse.read(tables.FACT_EVENTS)

    @property
    def daily_metrics(self) -> DataFrame:
        return self._warehouse.read(tables.FACT_REPO_DAILY_METRICS)

    @property
    def daily_counts(self) -> DataFrame:
        return self.daily_metrics

    @property
    def measures(self) -> DataFrame:
        return self.daily_metrics

    @property
    def language_trends(self) -> DataFrame:
        return self._warehouse.read(tables.FACT_LANGUAGE_TRENDS)

    def rejected(self, run_time: datetime) -> DataFrame:
        return self._warehouse.read(tables.QUARANTINE)


def open_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Open the lake in ``data_dir``, which is either a warehouse root or a directory of exported tables."""
    if Folder(spark, data_dir).names("{" + ",".join(LAYERS) + "}"):
        return WarehouseLake(Warehouse.at(spark, data_dir))
    return ExportedLake(spark, data_dir)
