"""Builders for small test inputs. All accounts, repositories and text in the tests are synthetic."""

import gzip
import itertools
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from forgelake.functions.time import as_utc
from forgelake.model.tables import DIM_REPO, EVENTS

_ACCOUNT_STRUCT = pa.struct({"id": pa.int64(), "login": pa.string()})
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DELIVERY_COLUMNS = {
    **dict.fromkeys(
        ("id", "type", "actor", "repo", "payload", "created_at", "_ingest_file"),
        pa.string(),
    ),
    "_ingest_ts": _ARROW_TYPES["timestamp"],
    "_ingest_date": pa.date32(),
}
_STRUCTS = {
    "actor": _ACCOUNT_STRUCT,
    "org": _ACCOUNT_STRUCT,
    "repo": pa.struct({"id": pa.int64(), "name": pa.string()}),
}
_SCHEMAS = {
    "bronze_events": pa.schema(_DELIVERY_COLUMNS | _STRUCTS),
    "bronze_text_events": pa.schema(_DELIVERY_COLUMNS),
    "silver_events": pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in EVENTS.columns.items()}
    ),
    "repo_versions": pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in DIM_REPO.columns.items()}
    ),
    "patchy_events": pa.schema({"event_date": pa.date32(), "event_hour": pa.int32()}),
}
_event_id_counter = itertools.count(1_000_000)


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    return as_utc(datetime.fromisoformat(text))


def make_event(
    time: str | datetime = "2026-06-01 12:00",
    event_type: str | None = "PushEvent",
    **columns,
) -> dict:
    """Build a typed event with a unique ID. ``payload`` may be passed as a dictionary."""
    created_at = at(time) if isinstance(time, str) else time
    if isinstance(payload := columns.get("payload"), dict):
        columns = {
            "action": payload.get("action"),
            **columns,
            "payload": json.dumps(payload),
        }
    return {
        "event_id": str(next(_event_id_counter)),
        "event_type": event_type,
        "created_at": created_at,
        "event_date": created_at.date(),
        "event_hour": created_at.hour,
        "actor_id": 1,
        "actor_login": "wren",
        "is_bot": False,
        "repo_id": 1,
        "repo_name": "wren/kiln",
        "_ingest_file": "first.json.gz",
        "_ingest_ts": created_at,
        **columns,
    }


def make_language_payload(language: str | None, **repo_fields) -> dict:
    """Build a pull request payload that includes the repository's language."""
    return {
        "action": "opened",
        "pull_request": {"base": {"repo": {"language": language, **repo_fields}}},
    }


def make_delivery(event_id: str | None, **columns) -> dict:
    """Build a raw delivery with valid defaults, which ``columns`` can override."""
    row = {
        "id": event_id,
        "type": "PushEvent",
        "actor": {"id": 1, "login": "wren"},
        "repo": {"id": 1, "name": "wren/kiln"},
        "created_at": "2026-07-01T12:00:00Z",
        "_ingest_file": "first.json.gz",
        "_ingest_ts": at("2026-07-02 06:00"),
        **columns,
    }
    return {**row, "_ingest_date": row["_ingest_ts"].date()}


def serialize_structs(row: dict) -> dict:
    """Return the delivery with its actor and repository serialized as JSON strings."""
    return row | {
        name: json.dumps(row[name])
        for name in ("actor", "repo")
        if isinstance(row[name], dict)
    }


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of an exported table. Missing columns are null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), _SCHEMAS[table_name]))


def events(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, "silver_events", rows)


def deliveries(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, "bronze_events", rows)


def write_export(output_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all exported tables, empty where no rows are given, and return their directory."""
    tables.setdefault("patchy_events", tables.get("silver_events", ()))
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, ())), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_archive_record(
    event_id: str | int | None, created_at: str = "2026-07-01T12:00:00Z", **fields
) -> dict:
    """Build one record of an hourly archive file."""
    actor_and_repo = {
        "actor": {"id": 1, "login": "wren"},
        "repo": {"id": 1, "name": "wren/kiln"},
    }
    return {
        "id": event_id,
        "type": "WatchEvent",
        "created_at": created_at,
        **actor_and_repo,
        **fields,
    }


def write_gzip_lines(path: Path, *lines: str | dict) -> Path:
    """Write a gzip file with one line per item, serializing dictionaries as JSON."""
    path.parent.mkdir(parents=True, exist_ok=True)
    serialized_lines = (
        line if isinstance(line, str) else json.dumps(line) for line in lines
    )
    path.write_bytes(
        gzip.compress("".join(f"{text}\n" for text in serialized_lines).encode())
    )
    return path


def write_landing_file(landing: Path, filename: str, *lines: str | dict) -> Path:
    """Write an hourly archive file to its date directory in the landing zone."""
    return write_gzip_lines(landing / filename[:10] / filename, *lines)
