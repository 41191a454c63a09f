"""Find benchmark items in a corpus, also where their numbers, names or units were changed. All of it is SQL functions.

Documents and items become templates, whose windows are joined by hash. The matches that lie at one offset between a
document and an item form an alignment. It is a re-parameterised question only if its slots correspond one to one: where
the item has one name twice, the document must have one name twice. A window that is mostly placeholders is widened
until it holds enough ordinary words to tell its item from a table of numbers.

Many items may share a passage, such as an instruction, and many documents may quote it. Documents that hold just the
same windows are therefore judged once, so that the join does not pair each of them with each of those items.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from forgelake.llm.inputs import exclude_docs, select_texts
from forgelake.llm.tasks import ScratchTables, checkpoint_result
from forgelake.llm.templates import (
    is_placeholder,
    find_seeded_windows,
    build_template_windows,
    build_templates,
    widen_literal_windows,
    compute_window_seeds,
)
from forgelake.operators.skew import skew_safe_join

# A larger index of item windows is shuffled with the documents' windows instead of being broadcast.
MOST_BROADCAST_BYTES = 256 << 20
_BYTES_PER_WORD = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 8,
    enough_words: int = 13,
    enough_share: float = 0.7,
    min_consistency: float = 0.8,
    shortest_item: int = 5,
) -> DataFrame:
    """One row per input row, saying whether it holds an item of ``benchmark`` (``item_id``, ``text``).

    The columns are ``doc_id``, ``contaminated``, ``n_items``, and of the best-covered item, ties to the lower id:
    ``item_id``, ``coverage``, and ``match``, which is ``verbatim`` or ``reparameterised``. A clean document has null, 0
    and null there. Case, spacing and punctuation do not matter. Null and empty texts are clean, and so is all of a
    corpus if the benchmark is empty. Rows that share an id are judged together, rows without one are left out, and
    other columns are ignored. An item counts once however often it is repeated, and also if its id is null.

    Args:
        width: The words per window. A shorter item must match whole.
        enough_words: A document holds an item if it matches this many of its words,
        enough_share: or this share of them.
        min_consistency: The least share of an alignment's distinct slot pairings that must be one to one.
        shortest_item: Items with fewer words are ignored, as they occur in clean text by chance.
    """
    texts = select_texts(docs)
    with ScratchTables(docs.sparkSession, "contamination") as steps:
        item_windows = steps.save(_build_item_windows(benchmark, width, shortest_item))
        hits = steps.save(_find_candidate_windows(texts, item_windows, width))
        evidence = steps.save(_hash_evidence(hits))
        cases = evidence.groupBy("evidence").agg(F.min("doc_id").alias("doc_id"))
        covered = _covered_words(
            _join_item_windows(hits.join(cases, "doc_id").distinct(), item_windows),
            min_consistency,
        )
        held = covered.filter(
            col("covered") >= least(lit(enough_words), enough_share * col("n_words"))
        )
        verdicts = checkpoint_result(
            skew_safe_join(evidence, _select_best_items(held), "evidence").drop(
                "evidence"
            ),
            "contamination",
        )
    judged = (
        texts.select("doc_id")
        .join(verdicts, "doc_id", "left")
        .fillna({"n_items": 0, "coverage": 0.0})
    )
    return judged.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), *verdicts.columns[1:]
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    return exclude_docs(
        docs,
        checkpoint_result(
            find_contamination(docs, benchmark).filter("contaminated"), "contamination"
        ),
    )


def _build_item_windows(
    benchmark: DataFrame, width: int, shortest_item: int
) -> DataFrame:
    """The windows of each item, with and without name slots: a copy in one case throughout shows no names."""
    item = struct("item_id", xxhash64("text").alias("version"))
    items = (
        benchmark.select(item.alias("item"), "text")
        .filter(col("text").isNotNull())
        .distinct()
    )
    templates = build_templates(items, "item").union(
        build_templates(items, "item", with_names=False)
    )
    sized = templates.withColumn(
        "item", col("item").withField("n_words", size("template"))
    )
    widths = list(range(min(shortest_item, width), width + 1))
    windows = build_template_windows(sized, widths).filter(
        size("words") == least(lit(width), "item.n_words")
    )
    return windows.unionByName(widen_literal_windows(sized, widths)).distinct()


def _find_candidate_windows(
    texts: DataFrame, item_windows: DataFrame, width: int
) -> DataFrame:
    """The windows of the texts whose fingerprint some item has."""
    weight = _BYTES_PER_WORD * size("words")
    n_bytes, found = item_windows.agg(F.sum(weight), collect_set(size("words"))).first()
    widths = sorted(found) or [width]
    known = item_windows.select("fingerprint")
    seeds = compute_window_seeds(item_windows, widths)
    # A window has no more seeds than words, so the one bound holds for both.
    if (n_bytes or 0) <= MOST_BROADCAST_BYTES:
        known = broadcast(known)
        seeds = broadcast(seeds)
    return find_seeded_windows(texts, "doc_id", widths, seeds).join(
        known, "fingerprint", "left_semi"
    )


def _hash_evidence(hits: DataFrame) -> DataFrame:
    """Per document, a hash of all that its verdict depends on: its known windows and the distances between them."""
    window = struct("start", xxhash64("words", "template").alias("content"))
    held = hits.groupBy("doc_id").agg(
        F.min("start").alias("first"), sort_array(collect_set(window)).alias("held")
    )
    spacing = transform("held.start", lambda start: start - col("first"))
    return held.select("doc_id", xxhash64(spacing, "held.content").alias("evidence"))


def _join_item_windows(hits: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Each window of a text with each window of an item that has its fingerprint."""
    own = (col("start").alias("item_start"), col("words").alias("item_words"))
    return skew_safe_join(
        hits,
        item_windows.select("item.*", "fingerprint", *own).distinct(),
        "fingerprint",
    )


def _covered_words(matches: DataFrame, min_consistency: float) -> DataFrame:
    """Per evidence and item, how many of the item's words are matched as they are or in a consistent alignment."""
    pair = ("evidence", "item_id", "version", "n_words")
    words = matches.select(
        *pair,
        "item_start",
        (col("start") - col("item_start")).alias("offset"),
        (col("words") == col("item_words")).alias("unchanged"),
        posexplode(arrays_zip("item_words", "words", "template")).alias(
            "shift", "word"
        ),
    )
    place = col("item_start") + col("shift")
    alignments = words.groupBy(*pair, "offset").agg(
        collect_set(place).alias("places"),
        collect_set(when(col("unchanged"), place)).alias("unchanged"),
        collect_set(when(is_placeholder(col("word.template")), col("word"))).alias(
            "slots"
        ),
    )
    one_to_one = least(
        *(size(array_distinct(f"slots.{side}")) for side in ("item_words", "words"))
    )
    counted = when(
        one_to_one >= min_consistency * size("slots"), col("places")
    ).otherwise(col("unchanged"))
    places = alignments.select(*pair, "unchanged", explode(counted).alias("place"))
    distinct = places.groupBy(*pair, "place").agg(
        F.max(array_contains("unchanged", col("place"))).alias("same")
    )
    return distinct.groupBy(*pair).agg(
        count("*").alias("covered"), F.min("same").alias("verbatim")
    )


def _select_best_items(held: DataFrame) -> DataFrame:
    order = struct(
        (-col("covered") / col("n_words")).alias("shortfall"), "item_id", "verbatim"
    )
    best = held.groupBy("evidence").agg(
        count("*").alias("n_items"), F.min(order).alias("best")
    )
    coverage = (-col("best.shortfall")).alias("coverage")
    return best.select(
        "evidence",
        "n_items",
        "best.item_id",
        coverage,
        _match_type(col("best.verbatim")).alias("match"),
    )


def _match_type(verbatim: Column) -> Column:
    return when(verbatim, "verbatim").otherwise("reparameterised")
