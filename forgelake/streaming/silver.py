"""Load the raw table into the typed event table, deduplicating valid events and quarantining invalid deliveries."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forgelake.model import cleansing
from forgelake.model.tables import EVENTS, QUARANTINE
from forgelake.operators.dedupe import deduplicate_new_rows
from forgelake.sources.raw_schema import get_raw_table
from forgelake.storage.key_index import KeyIndex
from forgelake.storage.scratch import ScratchSpace
from forgelake.storage.warehouse import Warehouse
from forgelake.streaming.runner import process_available_batches, store_batch


class SilverLoader:
    """Streaming cleansing job that writes to the event and quarantine tables.

    The two writes do not share a transaction, so each is idempotent: a batch may fail before, between or after
    them, and replaying it neither loses nor duplicates rows.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._events = warehouse.table(EVENTS)
        self._ids = KeyIndex(warehouse, EVENTS, "event_id")
        self._quarantine = warehouse.table(QUARANTINE)

    def run(self, run_time: datetime) -> None:
        """Process the raw rows added since the last run. Timestamps up to a day after ``run_time`` are valid.

        All new rows form a single batch regardless of volume, so duplicates among them are resolved by arrival order.
        """
        raw_df = get_raw_table(self._warehouse).stream()
        tagged_df = cleansing.tag_dq_violations(cleansing.flatten(raw_df), run_time)
        process_available_batches(
            tagged_df, self._warehouse.progress("silver"), self._store
        )

    def insert_events(self, valid_df: DataFrame) -> None:
        """Insert the first valid delivery of each ID not yet in any date partition. Existing events never change."""
        id_index = self._ids.current()
        self._events.append(
            deduplicate_new_rows(
                valid_df,
                id_index.read(),
                "event_id",
                cleansing.ARRIVAL_ORDER,
                id_index.buckets,
            )
        )

    def quarantine(self, rejected_df: DataFrame, batch_id: int) -> None:
        """Quarantine every rejected delivery, including duplicates, even if a valid copy of it exists."""
        store_batch(self._quarantine, cleansing.to_quarantine(rejected_df), batch_id)

    def _store(self, tagged_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = cleansing.split_valid_and_rejected(tagged_df)
        self.insert_events(valid_df)
        self.quarantine(rejected_df, batch_id)


def load_silver(warehouse: Warehouse, run_time: datetime) -> None:
    """Incrementally load the typed event and quarantine tables from the raw table, creating them if needed."""
    SilverLoader(warehouse).run(run_time)


def reprocess_quarantine(warehouse: Warehouse, run_time: datetime) -> None:
    """Revalidate quarantined rows as of ``run_time`` and insert the events that are now valid.

    Events rejected as future-dated because a load's run time was too early would otherwise be lost permanently, as
    the stream never rereads them. The quarantine table is left unchanged as an audit trail of past rejections.
    """
    bad_timestamp_df = (
        warehouse.read(QUARANTINE)
        .filter(col("dq_reason") == cleansing.BAD_TIMESTAMP)
        .select("raw")
    )
    parsed_df = cleansing.from_quarantine(bad_timestamp_df, *EVENTS.columns).drop("raw")
    valid_df, _ = cleansing.split_valid_and_rejected(
        cleansing.tag_dq_violations(parsed_df, run_time)
    )
    with ScratchSpace(warehouse.spark, "readmitted") as scratch:
        SilverLoader(warehouse).insert_events(scratch.save(valid_df))
