"""A namespace of tables: one folder on shared storage, and one catalog database per layer."""

import re
import threading
import uuid
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from forgelake.storage.files import Folder
from forgelake.storage.schema import TableSpec
from forgelake.storage.scratch import create_scratch_folder
from forgelake.storage.table import Table, sql_string_literal

# In order: raw deliveries, typed events, the star schema, and tables maintained by streaming jobs.
LAYERS = ("bronze", "silver", "gold", "live")


class Warehouse:
    """The tables of one namespace, together with the checkpoints of the streams that write to them.

    Table ``events`` in layer ``silver`` of namespace ``prod`` is ``prod_silver.events`` in SQL, and is stored
    in ``<root>/prod/silver/events``. ``root`` defaults to ``spark.sql.warehouse.dir``.
    """

    def __init__(self, spark: SparkSession, namespace: str, root: str | None = None):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", namespace):
            raise ValueError(
                f"A namespace has lower-case letters, digits and underscores, unlike {namespace!r}"
            )
        self.spark = spark
        self.namespace = namespace
        self.folder = (
            Folder(spark, root or spark.conf.get("spark.sql.warehouse.dir")) / namespace
        )
        self._databases: set[str] = set()
        self._tables: dict[str, Table] = {}
        self._registering = threading.Lock()

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        """Open the warehouse at ``path``, using the last path segment as the namespace."""
        root, _, namespace = Folder(spark, path).path.rpartition("/")
        return cls(spark, namespace, f"{root}/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared checkpoint folder, for trial runs."""
        return cls(
            spark,
            f"scratch_{uuid.uuid4().hex[:12]}",
            create_scratch_folder(spark, "warehouse").path,
        )

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, creating it if it is missing and completing any interrupted rewrite."""
        table = self._registered(spec)
        table.recover()
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table. The result is empty if the table has not been written yet."""
        return self._registered(spec).read()

    def create_view(self, spec: TableSpec, query: str) -> None:
        """Create or replace a catalog view of ``query``, named after ``spec``."""
        with self._registering:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self._database(spec.layer)}.{spec.name} AS {query}"
            )

    def holds(self, spec: TableSpec) -> bool:
        """Return whether the table exists in storage."""
        return self.folder.holds(f"{spec.layer}/{spec.name}")

    def table_names(self) -> list[str]:
        """List all stored tables as ``layer.name``."""
        return [
            f"{layer}.{name}"
            for layer in LAYERS
            for name in (self.folder / layer).names()
        ]

    def progress(self, stream_name: str) -> Folder:
        """Return the stream's checkpoint folder. Always keep or drop it together with the stream's tables."""
        restart_count = self._restarts(stream_name)
        return self.folder / (
            f"_progress/{stream_name}-{restart_count}"
            if restart_count
            else f"_progress/{stream_name}"
        )

    def restart(self, stream_name: str, *table_specs: TableSpec) -> None:
        """Truncate a previously run stream's tables and switch to a new checkpoint, so it reprocesses all input."""
        if self.progress(stream_name).exists():
            for spec in filter(self.holds, table_specs):
                self.table(spec).clear()
            (self.folder / "_progress").mark(
                f"{stream_name}.restart-{self._restarts(stream_name) + 1}"
            )

    def _restarts(self, stream_name: str) -> int:
        return len((self.folder / "_progress").names(f"{stream_name}.restart-*"))

    def _registered(self, spec: TableSpec) -> Table:
        with self._registering:
            name = f"{self._database(spec.layer)}.{spec.name}"
            if name in self._tables:
                self._tables[name].catch_up()
            else:
                table = Table(spec, name, self.folder / f"{spec.layer}/{spec.name}")
                table.register()
                self._tables[name] = table
            return self._tables[name]

    def _database(self, layer: str) -> str:
        name = f"{self.namespace}_{layer}"
        if name not in self._databases:
            location = (self.folder / layer).path
            if not self.spark.catalog.databaseExists(name):
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_string_literal(location)}"
                )
            elif (
                existing_location := unquote(
                    self.spark.catalog.getDatabase(name).locationUri
                )
            ) != location:
                raise ValueError(
                    f"The catalog already has {name} at {existing_location}, so it cannot be at {location}"
                )
            self._databases.add(name)
        return name
