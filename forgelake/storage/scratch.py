"""Store intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

import itertools
import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from forgelake.storage.files import ManagedFolder


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session without one gets a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forgelake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create a new, empty directory under the shared checkpoint directory."""
    return ManagedFolder(
        spark, f"{get_checkpoint_root(spark)}/forgelake/{prefix}-{uuid.uuid4().hex}"
    )


class ScratchSpace:
    """Temporary tables that a job writes to truncate lineage or to reuse an expensive result.

    When used as a context manager, the tables are deleted on exit.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._folder = create_scratch_folder(spark, prefix)
        self._numbers = itertools.count()

    def save(
        self, rows: DataFrame, reader: SparkSession | None = None, **options: str
    ) -> DataFrame:
        """Write ``rows`` and read them back, truncating lineage and giving join planning accurate size statistics.

        The result belongs to the ``reader`` session if given, otherwise to the session of ``rows``.
        """
        path = f"{self._folder.path}/{next(self._numbers)}"
        rows.write.options(**options).parquet(path)
        return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._folder.remove()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back. Files are kept so the result stays readable."""
    return ScratchSpace(rows.sparkSession, prefix).save(rows)
