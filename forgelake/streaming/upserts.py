"""A merge-on-read keyed table whose streaming upsert cost scales with batch size rather than table size.

Each batch writes only its changed rows, and earlier changes are periodically compacted into the base table. Readers
query a view that merges the base and change tables, so they never see superseded rows.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forgelake.operators.merging import MergeSpec
from forgelake.storage.schema import TableSpec
from forgelake.storage.warehouse import Warehouse
from forgelake.streaming.runner import store_batch

# Compaction interval in batches, and the minimum ratio of change to base directory size that triggers compaction.
FOLD_EVERY, _FOLD_AT = 8, 0.1


@dataclass(frozen=True)
class UpsertTable:
    """A base table and its pending changes.

    Attributes:
        table: The name and schema exposed to readers.
        merge: Reduces rows to one per key. It must be insensitive to duplicate rows so that compaction is idempotent.
    """

    table: TableSpec
    merge: MergeSpec

    @property
    def stored(self) -> tuple[TableSpec, TableSpec]:
        """The base and change table specs."""
        return self.folded, self.changes

    @property
    def folded(self) -> TableSpec:
        """The base table as of the last compaction. It is unpartitioned so that it can be replaced atomically."""
        return replace(self.table, name=f"{self.table.name}_folded")

    @property
    def changes(self) -> TableSpec:
        """The change table, holding the rows of each batch since the last compaction."""
        columns = {**self.table.columns, "batch_id": "bigint"}
        return replace(
            self.table,
            name=f"{self.table.name}_changes",
            columns=columns,
            partition_by=("batch_id",),
        )

    def create_view(self, warehouse: Warehouse) -> None:
        """Create a SQL view of the current rows under the table's name."""
        selects = (
            f"SELECT {', '.join(self.table.columns)} FROM {warehouse.table(spec).name}"
            for spec in self.stored
        )
        warehouse.create_view(self.table, self.merge.sql(" UNION ALL ".join(selects)))

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current rows, merged by key."""
        return self.merge(self.unmerged(warehouse))

    def unmerged(self, warehouse: Warehouse, before: int | None = None) -> DataFrame:
        """Return all stored rows, or those preceding batch ``before``, for callers that merge only some keys."""
        changes_df = warehouse.read(self.changes)
        filtered_df = (
            changes_df
            if before is None
            else changes_df.filter(col("batch_id") < before)
        )
        return warehouse.read(self.folded).unionByName(filtered_df.drop("batch_id"))

    def store(self, warehouse: Warehouse, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's changes, overwriting any previous attempt, and compact if due."""
        changes_table = warehouse.table(self.changes)
        store_batch(changes_table, rows, batch_id)
        is_compaction_due = batch_id > 0 and batch_id % FOLD_EVERY == 0
        if (
            is_compaction_due
            and changes_table.folder.size()
            >= _FOLD_AT * warehouse.table(self.folded).folder.size()
        ):
            self.fold(warehouse, before=batch_id)

    def fold(self, warehouse: Warehouse, before: int | None = None) -> None:
        """Compact changes into the base table. They must not include a batch that the stream could still replay."""
        merged_df = self.merge(self.unmerged(warehouse, before))
        sorted_df = (
            merged_df.sortWithinPartitions(self.table.cluster_by)
            if self.table.cluster_by
            else merged_df
        )
        warehouse.table(self.folded).replace(sorted_df)
        warehouse.table(self.changes).clear(
            None if before is None else col("batch_id") < before
        )
