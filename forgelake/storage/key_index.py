"""A bucketed index of a large table's keys, so that a load can look up existing keys without shuffling them."""

from forgelake.storage.schema import TableSpec
from forgelake.storage.table import Table
from forgelake.storage.warehouse import Warehouse

_COVERAGE_MARKER_PREFIX = "_covered-"


class KeyIndex:
    """A key index built incrementally from the table's files. It may contain duplicate keys.

    A crash between the table write and the index write cannot leave the two out of sync.
    """

    def __init__(self, warehouse: Warehouse, table_spec: TableSpec, key: str):
        self._warehouse = warehouse
        self._indexed = table_spec
        self._key = key
        self._spec = TableSpec(
            table_spec.layer, f"{key}s", {key: table_spec.columns[key]}, bucket_by=key
        )

    def current(self) -> Table:
        """Refresh the index with the keys from files written since the last refresh, and return it."""
        table = self._warehouse.table(self._indexed)
        index = self._warehouse.table(self._spec)
        version, watermark = self._last_mark(index)
        new_watermark = table.last_write
        index.append(table.read_written_since(watermark).select(self._key))
        index.folder.mark(f"{_COVERAGE_MARKER_PREFIX}{version + 1}-{new_watermark}")
        return index

    def reset(self) -> None:
        """Clear the index after rows have been deleted from the table. It is rebuilt on next use."""
        if self._warehouse.holds(self._spec):
            index = self._warehouse.table(self._spec)
            index.folder.mark(
                f"{_COVERAGE_MARKER_PREFIX}{self._last_mark(index)[0] + 1}-0"
            )
            index.clear()

    @staticmethod
    def _last_mark(index: Table) -> tuple[int, ...]:
        """Return the latest marker's version and watermark, the write time up to which files are indexed."""
        markers = (
            name.removeprefix(_COVERAGE_MARKER_PREFIX).split("-")
            for name in index.folder.names(f"{_COVERAGE_MARKER_PREFIX}*")
        )
        return max((tuple(map(int, marker)) for marker in markers), default=(0, 0))
