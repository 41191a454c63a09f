"""A Parquet table registered in the Spark catalog. Assumes a single writer per table at a time."""

import logging
import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, str_to_map, timestamp_millis, url_decode

from forgelake.session import temporary_settings
from forgelake.storage.files import Folder
from forgelake.storage.schema import (
    NullViolation,
    OutOfRange,
    TableSpec,
    validate_schema,
    enforce_constraint,
    refusing_broken_rows,
)
from forgelake.storage.staging import StagingArea

log = logging.getLogger(__name__)

# By default, file streams ignore files that are much older than the newest one they have seen.
MAX_FILE_AGE = "36500d"

# Maximum Parquet input per micro-batch for order-independent jobs, to keep retries short when processing a backlog.
MAX_BYTES_PER_BATCH = 256 * 2**30

_GENERATION_PREFIX = "_generation-"
_BUCKETS_PREFIX = "_buckets-"
_LAST_WRITE_MARKER = ".last-write"
_WRITE_SETTINGS = {
    # Make output visible on job commit rather than on task commit.
    "mapreduce.fileoutputcommitter.algorithm.version": "1",
    # Unlike Spark's default encoding, this one has the statistics that let a time filter skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every table partition needs a file regardless of its row count, so keep small writes fully parallel too.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
# Overwrite only the partitions present in the input. Set as a table option so that other writes are unaffected.
_TABLE_OPTIONS = "('partitionOverwriteMode' = 'dynamic')"


def sql_string_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Table:
    """Reads and validated writes for one table. Get an instance from ``Warehouse.table``.

    A partitioned table stores its partitions in its folder. An unpartitioned table alternates between two subfolders:
    ``replace`` writes to the inactive one and then updates the catalog location, so the change is atomic for readers.
    """

    def __init__(self, spec: TableSpec, name: str, folder: Folder):
        self.spec = spec
        self.name = name
        self.folder = folder
        self.spark = folder.spark
        self.buckets: int | None = None
        self._last_write: int | None = None

    def register(self) -> None:
        """Create the table if it is missing and register any existing files, so no metastore is needed."""
        self._last_write = self.folder.marked_at(_LAST_WRITE_MARKER)
        folder_existed = self.folder.exists()
        location = (
            self.folder
            if self.spec.partition_by
            else self._generation_folder(self._generation())
        )
        location.create()
        self.buckets = (
            self._bucket_count(is_new=not location.names("[^._]*"))
            if self.spec.bucket_by
            else None
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.spec.partition_by)})"
            if self.spec.partition_by
            else ""
        )
        bucket_clause = (
            f"CLUSTERED BY ({self.spec.bucket_by}) INTO {self.buckets} BUCKETS"
            if self.buckets
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.spec.ddl}) USING parquet OPTIONS {_TABLE_OPTIONS} "
            f"{partition_clause} {bucket_clause} LOCATION {sql_string_literal(location.path)}"
        )
        if folder_existed and self.spec.partition_by:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET SERDEPROPERTIES {_TABLE_OPTIONS}"
            )
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        elif folder_existed:
            self._point_at(location)

    def catch_up(self) -> None:
        """Sync the catalog with writes from other processes, which it cannot see without a metastore."""
        if self.folder.marked_at(_LAST_WRITE_MARKER) != self._last_write:
            self.register()

    @property
    def last_write(self) -> int:
        """The last write time in epoch milliseconds, according to the storage system; 0 if never written."""
        return self.folder.marked_at(_LAST_WRITE_MARKER) or 0

    def read(self) -> DataFrame:
        """Refresh and read the table, with the declared columns first and in declaration order."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        declared_columns = [name for name in self.spec.columns if name in df.columns]
        return df.select(
            *declared_columns,
            *(name for name in df.columns if name not in declared_columns),
        )

    def read_dates(self, start: date, end: date) -> DataFrame:
        """Read an inclusive range of date partitions. All other partitions are pruned."""
        return self.read().filter(self._date_range(start, end))

    def read_written_since(self, epoch_millis: int) -> DataFrame:
        """Read the files modified at or after ``epoch_millis``. Older files are not opened."""
        return self.read().filter(
            col("_metadata.file_modification_time")
            >= timestamp_millis(lit(epoch_millis))
        )

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of appended rows. By default, all new rows form a single micro-batch.

        ``max_bytes_per_batch`` splits the backlog by file modification time, which does not reflect delivery order.
        Set it only for jobs whose result does not depend on batch order.
        """
        limit_options = (
            {"maxBytesPerTrigger": max_bytes_per_batch} if max_bytes_per_batch else {}
        )
        return self.spark.readStream.options(
            maxFileAge=MAX_FILE_AGE, **limit_options
        ).table(self.name)

    def add_columns(self, columns: dict[str, str]) -> None:
        """Add any of ``columns`` that are missing from the schema. They are null for existing rows."""
        existing_columns = self.read().columns
        if new_columns := [
            f"`{name}` {dtype}"
            for name, dtype in columns.items()
            if name not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(new_columns)})"
            )

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append rows. ``rebalance=False`` skips the rebalance shuffle, so each task writes its own files."""
        self._insert(df, overwrite=False, rebalance=rebalance)

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite an unpartitioned table. ``df`` may be derived from the table itself."""
        if self.spec.partition_by:
            raise ValueError(
                f"{self.name} is partitioned; replace a range of its partitions"
            )
        generation = self._generation() + 1
        inactive_folder = self._generation_folder(generation)
        with self._writing(df):
            self._conformed(df).write.parquet(inactive_folder.path, mode="overwrite")
            inactive_folder.mark(f"{_GENERATION_PREFIX}{generation}")
            self._point_at(inactive_folder)

    def replace_partitions(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not self.spec.partition_by:
            raise ValueError(f"{self.name} has no partitions; replace it whole")
        self._insert(df, overwrite=True, rebalance=rebalance)

    def replace_where(
        self, df: DataFrame, predicate: Column, rebalance: bool = True
    ) -> None:
        """Overwrite all partitions matching ``predicate`` with ``df``.

        Any row outside those partitions fails the whole write. Matching partitions with no new rows are dropped.
        """
        stale_partitions = self._partitions(predicate)
        if stale_partitions:
            stale_partitions -= set(
                map(tuple, df.select(*self.spec.partition_by).distinct().collect())
            )
        self.replace_partitions(
            enforce_constraint(df, self.spec.partition_by[0], predicate, OutOfRange),
            rebalance,
        )
        self._clear_partitions(stale_partitions)

    def rewrite_where(self, df: DataFrame, predicate: Column) -> None:
        """Like ``replace_where``, but stage ``df`` first so it can be derived from the partitions being overwritten."""
        self.replace_where(self.staging.stage(df), predicate)
        self.staging.release()

    def clear(self, predicate: Column | None = None) -> None:
        """Delete all rows, or only the partitions matching ``predicate``, in ascending partition order."""
        if self.spec.partition_by:
            self._note_write()
            self._clear_partitions(
                self._partitions(lit(True) if predicate is None else predicate)
            )
        else:
            self._insert(
                self.spark.createDataFrame([], self.spec.ddl).limit(0),
                overwrite=True,
                rebalance=False,
            )

    def replace_dates(self, df: DataFrame, start: date, end: date) -> None:
        """Overwrite an inclusive range of date partitions using ``replace_where``."""
        self.replace_where(df, self._date_range(start, end))

    @cached_property
    def staging(self) -> StagingArea:
        """The staging area for jobs that read and overwrite the same partitions."""
        return StagingArea(self.folder / "_staging")

    def recover(self) -> None:
        """Complete an interrupted partition rewrite from its staged rows."""
        if (
            self.folder.holds("_staging")
            and (staged_df := self.staging.pending(self.read().schema)) is not None
        ):
            log.warning("%s: finishing an interrupted rewrite", self.name)
            self.replace_partitions(staged_df)
            self.staging.release()

    def _date_range(self, start: date, end: date) -> Column:
        return col(self.spec.partition_by[0]).between(start, end)

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Validate the schema, add not-null checks and match the catalog's column order, as inserts are positional."""
        # A micro-batch has its own session, which may have cached a stale table schema.
        df.sparkSession.catalog.refreshTable(self.name)
        table_dtypes = dict(df.sparkSession.table(self.name).dtypes)
        validate_schema(df, table_dtypes, self.name)
        for column in self.spec.required:
            df = enforce_constraint(df, column, col(column).isNotNull(), NullViolation)
        return df.select(*table_dtypes)

    def _insert(self, df: DataFrame, overwrite: bool, rebalance: bool) -> None:
        df = self._conformed(df)
        if self.buckets:
            df = df.repartition(self.buckets, self.spec.bucket_by)
        elif rebalance:
            # Write one file per small partition, and split large partitions across tasks.
            df = df.hint("rebalance", *self.spec.partition_by)
        if self.spec.cluster_by:
            df = df.sortWithinPartitions(*self.spec.partition_by, self.spec.cluster_by)
        with self._writing(df):
            df.write.insertInto(self.name, overwrite=overwrite)

    @contextmanager
    def _writing(self, df: DataFrame) -> Iterator[None]:
        """Apply the write settings and update the last-write marker that other processes check.

        The marker is updated before the write as well as after it, in case this process is killed.
        """
        # With the default attempt ID, the commit would include leftover task output from a killed job.
        attempt_settings = {
            "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**30) + 1)
        }
        self._note_write()
        try:
            with temporary_settings(
                df.sparkSession, _WRITE_SETTINGS | attempt_settings
            ), refusing_broken_rows(self.name):
                yield
        except BaseException:
            # The catalog may now be out of sync with the files, so force re-registration on next use.
            self._last_write = None
            raise
        self._note_write()

    def _note_write(self) -> None:
        self.folder.mark(_LAST_WRITE_MARKER)
        self._last_write = self.folder.marked_at(_LAST_WRITE_MARKER)

    def _partitions(self, predicate: Column) -> set[tuple]:
        """Return the values of the partitions matching ``predicate``, using the catalog rather than the files."""
        raw_values = str_to_map("partition", lit("/"), lit("="))
        values = (
            url_decode(raw_values[name]).try_cast(self.spec.columns[name])
            for name in self.spec.partition_by
        )
        partitions_df = (
            self.spark.sql(f"SHOW PARTITIONS {self.name}")
            .select(*values)
            .toDF(*self.spec.partition_by)
        )
        return set(map(tuple, partitions_df.filter(predicate).collect()))

    def _clear_partitions(self, partitions: set[tuple]) -> None:
        for values in sorted(partitions):
            col_values = zip(self.spec.partition_by, values, strict=True)
            partition_spec = ", ".join(
                f"{column} = {sql_string_literal(str(value))}"
                for column, value in col_values
            )
            nulls = ", ".join(
                "NULL"
                for name in self.read().columns
                if name not in self.spec.partition_by
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({partition_spec}) SELECT {nulls} LIMIT 0"
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({partition_spec})"
            )

    def _bucket_count(self, is_new: bool) -> int | None:
        """It is fixed when the table is made: ``spark.forgelake.buckets``, or else one bucket per core."""
        if markers := self.folder.names(f"{_BUCKETS_PREFIX}*"):
            return int(markers[0].removeprefix(_BUCKETS_PREFIX))
        if not is_new:
            return None
        count = int(
            self.spark.conf.get("spark.forgelake.buckets", None)
            or self.spark.sparkContext.defaultParallelism
        )
        self.folder.mark(f"{_BUCKETS_PREFIX}{count}")
        return count

    def _generation(self) -> int:
        """Return how many times the table has been replaced, based on the markers left by completed writes."""
        markers = (
            name
            for parity in (0, 1)
            for name in self._generation_folder(parity).names(f"{_GENERATION_PREFIX}*")
        )
        return max(
            (int(name.removeprefix(_GENERATION_PREFIX)) for name in markers), default=0
        )

    def _generation_folder(self, generation: int) -> Folder:
        return self.folder / ("odd" if generation % 2 else "even")

    def _point_at(self, location: Folder) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {sql_string_literal(location.path)}"
        )
