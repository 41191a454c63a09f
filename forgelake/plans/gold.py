"""Build the gold star schema from the typed event table. Every step is idempotent."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forgelake.model import dimensions, facts, tables
from forgelake.model.dimensions import REPO_SCD_SPEC
from forgelake.session import run_concurrently
from forgelake.storage.compaction import TARGET_FILE_BYTES, compact
from forgelake.storage.scratch import ScratchSpace
from forgelake.storage.warehouse import Warehouse

type DateRange = tuple[date, date]

# A range whose start is after its end is empty. This one stays empty when expanded to full years.
_EMPTY_DATE_RANGE = (date(1971, 1, 1), date(1970, 12, 31))


def build_gold(
    warehouse: Warehouse,
    start: date,
    end: date,
    calendar: DateRange | None = None,
    events: DataFrame | None = None,
) -> None:
    """Rebuild the dimensions from all events, and the facts for the dates from ``start`` through ``end``.

    Late-arriving events appear in the facts when their date is rebuilt. ``calendar`` is the range of the date dimension
    and defaults to the full years covered by the events. ``events`` defaults to the warehouse's typed event table.
    """
    if events is None:
        events = warehouse.read(tables.EVENTS)

    def build_repo_and_language_tables() -> None:
        run_concurrently(
            warehouse.spark,
            partial(
                merge_repo_versions,
                warehouse,
                dimensions.get_latest_repo_states(events),
            ),
            partial(rebuild_daily_metrics, warehouse, events, start, end),
        )
        daily_metrics = warehouse.read(tables.FACT_REPO_DAILY_METRICS)
        rebuild_language_trends(
            warehouse, daily_metrics, warehouse.read(tables.DIM_REPO), start, end
        )

    def build_event_types_and_calendar() -> None:
        if calendar:
            rebuild_event_types(warehouse, events)
            rebuild_calendar(warehouse, *calendar)
            return
        with ScratchSpace(warehouse.spark, "types-by-date") as scratch:
            event_types_by_date = scratch.save(
                events.select("event_date", "event_type").distinct()
            )
            rebuild_event_types(warehouse, event_types_by_date)
            rebuild_calendar(
                warehouse, *expand_to_full_years(*get_date_range(event_types_by_date))
            )

    run_concurrently(
        warehouse.spark,
        build_repo_and_language_tables,
        partial(rebuild_event_facts, warehouse, events, start, end),
        partial(rebuild_actors, warehouse, events),
        build_event_types_and_calendar,
    )


def get_date_range(events: DataFrame) -> DateRange:
    """Return the first and last date of ``events`` for a full rebuild, or an empty range if there are no events."""
    min_date, max_date = events.agg(F.min("event_date"), F.max("event_date")).first()
    return _EMPTY_DATE_RANGE if min_date is None else (min_date, max_date)


def expand_to_full_years(start: date, end: date) -> DateRange:
    """Expand a date range to full calendar years."""
    return date(start.year, 1, 1), date(end.year, 12, 31)


def rebuild_calendar(warehouse: Warehouse, start: date, end: date) -> None:
    """Overwrite the date dimension with the dates from ``start`` through ``end``."""
    warehouse.table(tables.DIM_DATE).replace(
        dimensions.calendar(warehouse.spark, start, end)
    )


def rebuild_actors(warehouse: Warehouse, events: DataFrame) -> None:
    """Overwrite the actor dimension with the actors in ``events``."""
    warehouse.table(tables.DIM_ACTOR).replace(dimensions.actors(events))


def rebuild_event_types(warehouse: Warehouse, events: DataFrame) -> None:
    """Overwrite the event-type dimension with the types in ``events``."""
    warehouse.table(tables.DIM_EVENT_TYPE).replace(dimensions.event_types(events))


def merge_repo_versions(warehouse: Warehouse, states: DataFrame) -> None:
    """Merge repository states from ``dimensions.get_latest_repo_states`` into the stored SCD history.

    The history is replaced atomically, so a rename's closed and new versions are committed together.
    """
    table = warehouse.table(tables.DIM_REPO)
    history = table.read()
    with ScratchSpace(warehouse.spark, "repo-changes") as scratch:
        changes = scratch.save(REPO_SCD_SPEC.changes(history, states))
        if not changes.isEmpty():
            table.replace(REPO_SCD_SPEC.apply(history, changes))


def rebuild_event_facts(
    warehouse: Warehouse, events: DataFrame, start: date, end: date
) -> None:
    """Overwrite a date range of the event fact table."""
    rows = facts.event_facts(_filter_date_range(events, start, end))
    warehouse.table(tables.FACT_EVENTS).replace_dates(rows, start, end)


def rebuild_daily_metrics(
    warehouse: Warehouse, events: DataFrame, start: date, end: date
) -> None:
    """Overwrite a date range of the daily metrics fact table."""
    rows = facts.daily_metrics(_filter_date_range(events, start, end))
    warehouse.table(tables.FACT_REPO_DAILY_METRICS).replace_dates(rows, start, end)


def rebuild_language_trends(
    warehouse: Warehouse,
    daily_metrics: DataFrame,
    repo_versions: DataFrame,
    start: date,
    end: date,
) -> None:
    """Overwrite a date range of the language trends fact table, using daily metrics to avoid scanning events."""
    rows = facts.language_trends(
        _filter_date_range(daily_metrics, start, end), repo_versions
    )
    warehouse.table(tables.FACT_LANGUAGE_TRENDS).replace_dates(rows, start, end)


def compact_facts(
    warehouse: Warehouse,
    start: date | None = None,
    end: date | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> dict[str, list[date]]:
    """Compact the event and daily fact tables, clustering by repository. Return the rewritten dates per table."""
    specs = (tables.FACT_EVENTS, tables.FACT_REPO_DAILY_METRICS)
    steps = (
        partial(compact, warehouse.table(spec), start, end, target_bytes)
        for spec in specs
    )
    return {
        spec.name: dates
        for spec, dates in zip(
            specs, run_concurrently(warehouse.spark, *steps), strict=True
        )
    }


def _filter_date_range(rows: DataFrame, start: date, end: date) -> DataFrame:
    return rows.filter(col("event_date").between(start, end))
