"""Schema evolution for the raw table: every top-level field ever seen in the feed becomes a string column."""

import hashlib
import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date

import pyarrow as pa

from forgelake.model.tables import RAW_EVENTS, RAW_FIELDS
from forgelake.storage.table import Table
from forgelake.storage.warehouse import Warehouse


@dataclass(frozen=True)
class RawField:
    """A source field's original name, its column name, and the date of the earliest file that contains it."""

    field_name: str
    column_name: str
    first_date: date | None


def column_name(field_name: str) -> str:
    """Return the field name if it is a plain lowercase identifier, otherwise a sanitized name with a hash suffix.

    This avoids collisions between fields that differ only in case, and with the lineage columns.
    """
    if re.fullmatch(r"[a-z][a-z0-9_]*", field_name):
        return field_name
    sanitized = re.sub(r"[^a-z0-9]+", "_", field_name.lower()).strip("_")
    return f"field_{sanitized}_{hashlib.sha256(field_name.encode()).hexdigest()[:8]}"


def load_known_fields(warehouse: Warehouse) -> dict[str, RawField]:
    """Return the fields registered by previous loads, keyed by name."""
    return {
        row.field_name: RawField(*row) for row in warehouse.read(RAW_FIELDS).collect()
    }


def get_raw_table(warehouse: Warehouse) -> Table:
    """Return the raw table with a column for every known field, even if it is not yet in the session's catalog."""
    table = warehouse.table(RAW_EVENTS)
    if warehouse.holds(RAW_FIELDS):
        _add_field_columns(table, load_known_fields(warehouse))
    return table


def evolve_schema(
    warehouse: Warehouse, first_dates: Mapping[str, date | None]
) -> dict[str, RawField]:
    """Register a batch's fields and their earliest file dates, add missing raw columns, and return all fields."""
    known_fields = load_known_fields(warehouse)
    fields = dict(known_fields)
    for name, first_seen in sorted(first_dates.items()):
        field = fields.get(name, RawField(name, column_name(name), first_seen))
        fields[name] = replace(
            field,
            first_date=min(filter(None, (field.first_date, first_seen)), default=None),
        )
    if fields != known_fields:
        _store(warehouse, fields)
    _add_field_columns(warehouse.table(RAW_EVENTS), fields)
    return fields


def _store(warehouse: Warehouse, fields: Mapping[str, RawField]) -> None:
    arrow_table = pa.Table.from_pylist(list(map(asdict, fields.values())))
    warehouse.table(RAW_FIELDS).replace(
        warehouse.spark.createDataFrame(arrow_table, RAW_FIELDS.ddl).coalesce(1)
    )


def _add_field_columns(table: Table, fields: Mapping[str, RawField]) -> None:
    table.add_columns({field.column_name: "string" for field in fields.values()})
