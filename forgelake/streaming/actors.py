"""Incrementally maintain the actor dimension from new events."""

from pyspark.sql import DataFrame

from forgelake.model.dimensions import MERGE_ACTORS, extract_actor_observations
from forgelake.model.tables import DIM_ACTOR
from forgelake.storage.schema import TableSpec
from forgelake.storage.warehouse import Warehouse
from forgelake.streaming.runner import process_available_batches
from forgelake.streaming.upserts import UpsertTable

INPUT_COLUMNS = (
    "event_id",
    "created_at",
    "event_date",
    "actor_id",
    "actor_login",
    "is_bot",
)

# as_of is the ordering key of the event that supplied the login, so a late-arriving older event cannot overwrite it.
ACTORS = TableSpec(
    "live",
    "dim_actor",
    {**DIM_ACTOR.columns, "as_of": "struct<created_at:timestamp,event_id:string>"},
    required=("actor_id",),
)
ACTOR_UPSERTS = UpsertTable(ACTORS, MERGE_ACTORS)


def follow_actors(warehouse: Warehouse, events: DataFrame) -> None:
    """Upsert a stream of typed events into the live actor dimension, without rereading earlier events.

    Each batch writes one row per actor it contains. The merge uses only min and max aggregates, so it is idempotent
    and independent of batch order.
    """

    def upsert_batch(observations_df: DataFrame, batch_id: int) -> None:
        ACTOR_UPSERTS.store(warehouse, MERGE_ACTORS(observations_df), batch_id)

    ACTOR_UPSERTS.create_view(warehouse)
    process_available_batches(
        extract_actor_observations(events),
        warehouse.progress(ACTORS.name),
        upsert_batch,
    )
