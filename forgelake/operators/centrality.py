"""PageRank on a bipartite graph: rank items by a damped random walk from items to members and back."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from forgelake.functions.numbers import total
from forgelake.operators.skew import ROWS_PER_SALT, SALT, Salting, skew_safe_join
from forgelake.session import create_isolated_session, task_count
from forgelake.storage.scratch import ScratchSpace

# Iterations between score checkpoints, which keep query plans short and limit recomputation after executor loss.
_CHECKPOINT_INTERVAL = 5

# Hubs (high-degree nodes) are split into salt buckets, sized so that a task holds about this many.
_SALTS_PER_TASK = 4

# All iterations have the same known size and plan shape, so they reuse the same partitioning and generated code.
_STATIC_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}

type Flow = Callable[[DataFrame], DataFrame]


def bipartite_rank(
    links: DataFrame,
    iterations: int,
    damping: float,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return each ``item`` in distinct ``links`` (``item``, ``member``) with its degree (``members``) and ``score``.

    Scores start uniform and always sum to 1. In each iteration, items distribute their score among their members,
    members distribute it back among their items, and a ``1 - damping`` fraction of the total is redistributed
    uniformly. Scores propagate directly along the links, which avoids generating item pairs for each member.
    """
    spark = links.sparkSession
    isolated_spark = create_isolated_session(links.sparkSession, _STATIC_PLAN_SETTINGS)
    with ScratchSpace(spark, "rank") as scratch:
        links = scratch.save(
            _with_degree(_with_degree(links, links, "item"), links, "member"),
            reader=isolated_spark,
        )
        items = links.select("item", col("item_degree").alias("members")).distinct()
        item_count, link_count = items.agg(count("*"), total("members")).first()
        uniform_score = 1 / max(item_count, 1)
        num_partitions = task_count(spark, link_count, fewest_rows=rows_per_salt)
        hub_degree = max(
            rows_per_salt, link_count // (num_partitions * _SALTS_PER_TASK)
        )
        isolated_spark.conf.set("spark.sql.shuffle.partitions", num_partitions)

        with (
            _score_propagator(
                links, "item", "member", hub_degree, scratch
            ) as to_members,
            _score_propagator(links, "member", "item", hub_degree, scratch) as to_items,
        ):
            scores = items.select("item", lit(uniform_score).alias("score"))
            damped_score = (1 - damping) * uniform_score + damping * col("score")
            for iteration in range(1, iterations + 1):
                scores = to_items(to_members(scores)).withColumn("score", damped_score)
                if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                    scores = scratch.save(scores)
        return ScratchSpace(spark, "rank").save(
            items.join(scores, "item"), reader=spark
        )


def _with_degree(df: DataFrame, links: DataFrame, node_col: str) -> DataFrame:
    return skew_safe_join(
        df,
        links.groupBy(node_col).agg(count("*").alias(f"{node_col}_degree")),
        node_col,
    )


@contextmanager
def _score_propagator(
    links: DataFrame, sender: str, receiver: str, hub_degree: int, scratch: ScratchSpace
) -> Iterator[Flow]:
    """Yield a function that splits each sender's score equally across its links and sums the result per receiver.

    The links are partitioned by sender and cached, so each iteration shuffles only scores. Links from hubs are salted
    across partitions; graphs without hubs skip salting and the extra shuffle it requires.
    """
    degree = col(f"{sender}_degree")
    weighted_links = links.select(sender, receiver, (1 / degree).alias("share"))
    hub_links = links.filter(degree > hub_degree)
    salting, join_keys = None, [sender]
    if not hub_links.isEmpty():
        salting = Salting(
            sender, scratch.save(Salting.of(hub_links, sender, hub_degree).hot_keys)
        )
        weighted_links, join_keys = salting.deal(weighted_links, receiver), [
            sender,
            SALT,
        ]
    weighted_links = weighted_links.repartition(*join_keys).persist()
    incoming_score = F.sum(col("score") * col("share")).alias("score")

    def propagate(scores: DataFrame) -> DataFrame:
        scores = salting.copy(scores) if salting else scores
        # Links per task are bounded and senders never outnumber links, so the hash table of scores fits in memory.
        return (
            weighted_links.join(scores.hint("shuffle_hash"), join_keys)
            .groupBy(receiver)
            .agg(incoming_score)
        )

    try:
        yield propagate
    finally:
        weighted_links.unpersist()
