"""Helpers for running Python over Arrow batches in Spark tasks and materialising intermediate tables."""

import io
import itertools
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgelake.session import temporary_settings
from forgelake.storage.scratch import ScratchSpace, create_scratch_folder

_PACKAGE = "forgelake"
_ARCHIVE = "forgelake-tasks.zip"
_BATCH_ROWS = 256


class ScratchTables(ScratchSpace):
    """Scratch tables that clean up shuffle files after each write, limiting shuffle disk usage to a single step."""

    def save(self, rows: DataFrame, **options: str) -> DataFrame:
        with temporary_settings(
            rows.sparkSession,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            return super().save(rows, compression="zstd", **options)


def checkpoint_result(rows: DataFrame, name: str) -> DataFrame:
    """Materialise rows that a returned DataFrame depends on. The files remain in the checkpoint directory."""
    return ScratchTables(rows.sparkSession, name).save(rows)


def repartition_for_compute(rows: DataFrame) -> DataFrame:
    """Repartition a small but compute-heavy input that adaptive query execution would coalesce into a few tasks."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def map_batches(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` without requiring this library to be installed on the executors."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(transform, schema)


def map_partitions(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_rows: int = _BATCH_ROWS,
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples. Lower ``batch_rows`` if the output rows are large."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in itertools.batched(transform(iter_tuples(batches)), batch_rows):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(zip(*results), arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return map_batches(rows, transform_batches, spark_schema)


def map_rows(
    rows: DataFrame, transform: Callable[..., tuple], schema: str
) -> DataFrame:
    """Map each input row to one output row, passing its column values to ``transform`` as positional arguments."""
    return map_partitions(
        rows, lambda partition: itertools.starmap(transform, partition), schema
    )


def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield Arrow rows as tuples, converting in small slices. Numeric arrays become NumPy views (empty if null)."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            yield from zip(
                *map(_convert_arrow_column, batch.slice(start, _BATCH_ROWS).columns)
            )


def _convert_arrow_column(column: pa.Array) -> list:
    if not (
        pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type)
    ):
        return column.to_pylist()
    values = column.flatten().to_numpy(zero_copy_only=False)
    offsets = itertools.accumulate(
        column.value_lengths().fill_null(0).to_numpy().tolist(), initial=0
    )
    return [values[start:end] for start, end in itertools.pairwise(offsets)]


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors as a zip archive in shared storage, once per session."""
    sc = spark.sparkContext
    if any(path.endswith(f"/{_ARCHIVE}") for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    folder = create_scratch_folder(spark, "library")
    folder.write(_ARCHIVE, buffer.getvalue())
    sc.addPyFile(f"{folder.uri}/{_ARCHIVE}")


def _iter_source_files(package: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
