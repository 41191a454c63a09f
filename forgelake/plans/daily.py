"""Daily pipeline: load landing files into bronze (raw), silver (typed events) and gold (star schema)."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from forgelake.plans.gold import DateRange, build_gold
from forgelake.plans.incremental import update_gold
from forgelake.storage.warehouse import Warehouse
from forgelake.streaming.bronze import load_bronze
from forgelake.streaming.silver import load_silver

log = logging.getLogger(__name__)

MAX_RETRIES = 2


def refresh(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime,
    dates: DateRange | None = None,
    calendar: DateRange | None = None,
    max_retries: int = MAX_RETRIES,
) -> None:
    """Ingest new landing files and rebuild the star schema, with facts for the inclusive range ``dates``.

    Without a range, the star schema, including the date dimension, is updated incrementally from the new events.

    The three stages share data only through tables, and each starts after the previous one succeeds. A failed stage
    is retried from its saved progress.
    """
    _run_stage("bronze", partial(load_bronze, warehouse, landing), max_retries)
    _run_stage("silver", partial(load_silver, warehouse, run_time), max_retries)
    gold_stage = (
        partial(build_gold, warehouse, *dates, calendar)
        if dates
        else partial(update_gold, warehouse)
    )
    _run_stage("gold", gold_stage, max_retries)


def _run_stage(name: str, stage: Callable[[], None], max_retries: int) -> None:
    for retries_left in range(max_retries, -1, -1):
        try:
            stage()
        except Exception:
            if not retries_left:
                raise
            log.warning("Stage %s failed and is tried again", name, exc_info=True)
        else:
            log.info("Stage %s is done", name)
            return
