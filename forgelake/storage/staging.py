"""Staging for writes that overwrite their own input.

Spark replaces partitions one at a time, so a crash mid-commit leaves some old, some new and one missing.
A job that stages its rows first can always complete the overwrite on restart.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from forgelake.storage.files import Folder, ManagedFolder

_SUCCESS_MARKER = "_SUCCESS"
_RELEASED_MARKER = "_RELEASED"


class StagingArea:
    """Storage for at most one complete copy of rows that have not yet been committed to their table."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._own: ManagedFolder | None = None

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the staging area and return the staged copy."""
        self._own = ManagedFolder(
            self._folder.spark, f"{self._folder.path}/{uuid.uuid4().hex}"
        )
        write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        df.write.options(**write_options).parquet(self._own.path, mode="append")
        return df.sparkSession.read.schema(df.schema).parquet(self._own.path)

    def pending(self, schema: StructType) -> DataFrame | None:
        """Return the rows that were fully staged but never released, or None if there is no such copy."""
        staged_dir = self._pending_folder()
        return (
            None
            if staged_dir is None
            else staged_dir.spark.read.schema(schema).parquet(staged_dir.path)
        )

    def release(self) -> None:
        """Delete the staged copy once its rows are committed. A copy from another run is only marked as released."""
        if self._own is not None:
            self._own.remove()
            self._own = None
        elif (staged_dir := self._pending_folder()) is not None:
            staged_dir.mark(_RELEASED_MARKER)

    def _pending_folder(self) -> Folder | None:
        staged_dirs = (self._folder / name for name in self._folder.names())
        return next(
            (
                d
                for d in staged_dirs
                if d.holds(_SUCCESS_MARKER) and not d.holds(_RELEASED_MARKER)
            ),
            None,
        )
