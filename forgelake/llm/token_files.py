"""Write a corpus as compact binary files of token ids, in document order, and read them back.

Each id is replaced by its frequency rank in the corpus, so the most frequent ids take one byte. The folder layout is:

    ranks.u32            the token id of each rank, as little-endian 32-bit integers
    shards/<start>.svb   blocks of whole documents; the name is the shard's token offset in the corpus
    manifest/            Parquet, one row per shard, written last; unlisted shards are ignored

A block is a header (``FTK1``, start, documents, ids, data bytes), the documents' ids and lengths as 64-bit integers,
the control bytes and the data bytes (see ``vbyte``). ``read_shard`` needs only numpy, so a training loop can use it.
"""

import functools
import itertools
import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import BinaryIO

import numpy as np
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline

from forgelake.llm import vbyte
from forgelake.llm.inputs import select_text_bytes
from forgelake.llm.tasks import ScratchTables, map_partitions
from forgelake.llm.tokenizing import Encoder
from forgelake.storage.files import Folder, ManagedFolder

_MAGIC = b"FTK1"
_HEADER = struct.Struct("<4sQQQQ")
_MANIFEST_SCHEMA = (
    "shard string, start long, n_documents long, n_tokens long, n_bytes long"
)
_BLOCK_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, ids binary, "
    "tokens array<long>, counts array<long>"
)
_BYTES_PER_CALL = 6 << 20
_BLOCK_TOKENS = 1 << 17
_DOCUMENT_OVERHEAD = 32
# Blocks are large rows. Small row groups keep the Parquet writer and reader from buffering thousands of them at once.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "4",
}


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> None:
    """Encode every text, append ``end_id``, and write the ids to the new ``folder`` in ascending ``doc_id`` order.

    A null or empty text is encoded as just ``end_id``. Rows with duplicate ids are all written, ordered by text. Rows
    with a null id are dropped, other columns are ignored, and an empty input produces a folder with no shards.

    Texts are shuffled once and encoded once. Shards are built from a materialized table and committed by rename,
    so task retries are idempotent.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    target = ManagedFolder(spark, folder)
    shards = target / "shards"
    shards.create()
    sorted_docs = (
        select_text_bytes(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    with ScratchTables(spark, "tokens") as scratch:
        encode = functools.partial(_encode_blocks, definition, end_id)
        blocks = scratch.save(
            map_partitions(sorted_docs, encode, _BLOCK_SCHEMA, batch_rows=4),
            **_SMALL_ROW_GROUP_OPTIONS,
        )
        by_rank = _ids_by_frequency(blocks)
        target.write("ranks.u32", by_rank.tobytes())
        write = functools.partial(
            _write_shards, shards.uri, by_rank, _partition_offsets(blocks)
        )
        map_partitions(
            blocks.drop("tokens", "counts"), write, _MANIFEST_SCHEMA
        ).write.parquet((target / "manifest").path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
    source = Folder(spark, folder)
    manifest = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet((source / "manifest").path)
        .select("shard")
    )
    uri = source.uri

    def read_partition(shards: Iterator[tuple]) -> Iterator[tuple]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        with filesystem.open_input_stream(f"{root}/ranks.u32") as ranks_file:
            by_rank = np.frombuffer(ranks_file.read(), "<u4")
        for (name,) in shards:
            with filesystem.open_input_stream(f"{root}/shards/{name}") as shard:
                yield from (
                    (doc_id, start, len(ids), ids.tobytes())
                    for doc_id, start, ids in read_shard(shard, by_rank)
                )

    repartitioned = manifest.repartition(max(1, manifest.count()))
    return map_partitions(
        repartitioned,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_shard(
    shard: BinaryIO, by_rank: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the id, corpus-wide token offset and token ids of each document in an open shard."""
    while header := shard.read(_HEADER.size):
        magic, start, n_documents, n_tokens, data_size = _HEADER.unpack(header)
        if magic != _MAGIC:
            raise ValueError(f"Not a block of token ids: it starts with {magic!r}")
        doc_ids, lengths = (
            np.frombuffer(shard.read(16 * n_documents), "<i8")
            .reshape(2, n_documents)
            .tolist()
        )
        ids = by_rank.take(
            vbyte.decode(
                shard.read(vbyte.control_size(n_tokens)),
                shard.read(data_size),
                n_tokens,
            )
        )
        for doc_id, (doc_start, doc_end) in zip(
            doc_ids, itertools.pairwise(itertools.accumulate(lengths, initial=0))
        ):
            yield doc_id, start + doc_start, ids[doc_start:doc_end]


@functools.lru_cache(1)
def _get_cached_encoder(definition: str) -> Encoder:
    """Reuse a Python worker's encoder and word cache across tasks. Parallelism defaults to off, as it has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _encode_blocks(
    definition: str, end_id: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    partition_id = TaskContext.get().partitionId()
    offset = 0
    end_token = np.array([end_id], np.min_scalar_type(end_id))
    for doc_ids, documents in _batch_by_size(_encode(definition, rows), _BLOCK_TOKENS):
        ids = np.concatenate(
            [chunk for document in documents for chunk in (document, end_token)]
        )
        lengths = [len(document) + 1 for document in documents]
        counts = np.bincount(ids)
        tokens = np.flatnonzero(counts)
        yield partition_id, offset, len(
            ids
        ), doc_ids, lengths, ids.tobytes(), tokens, counts[tokens]
        offset += len(ids)


def _encode(definition: str, rows: Iterator[tuple]) -> Iterator[tuple[int, np.ndarray]]:
    for doc_ids, texts in _batch_by_size(rows, _BYTES_PER_CALL):
        yield from zip(
            doc_ids, _get_cached_encoder(definition).encode(texts), strict=True
        )


def _batch_by_size(
    documents: Iterator[tuple], target_size: int
) -> Iterator[tuple[list, list]]:
    """Yield the ids and contents of consecutive documents in batches with a total length of about ``target_size``."""
    doc_ids, contents, batch_size = [], [], 0
    for doc_id, content in documents:
        doc_ids.append(doc_id)
        contents.append(content)
        batch_size += len(content) + _DOCUMENT_OVERHEAD
        if batch_size >= target_size:
            yield doc_ids, contents
            doc_ids, contents, batch_size = [], [], 0
    if doc_ids:
        yield doc_ids, contents


def _ids_by_frequency(blocks: DataFrame) -> np.ndarray:
    """Return the ids in use by descending frequency, then by id. The collect is bounded by the vocabulary size."""
    counts = (
        blocks.select(inline(arrays_zip("tokens", "counts")))
        .groupBy("tokens")
        .sum("counts")
        .collect()
    )
    return np.array(
        [token for token, _ in sorted(counts, key=lambda row: (-row[1], row[0]))], "<u4"
    )


def _partition_offsets(blocks: DataFrame) -> dict[int, int]:
    """Return the starting token offset of each range partition."""
    sizes = dict(sorted(blocks.groupBy("part").sum("n_tokens").collect()))
    return dict(zip(sizes, itertools.accumulate(sizes.values(), initial=0)))


def _write_shards(
    uri: str, by_rank: np.ndarray, part_starts: dict[int, int], rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Write one shard per contiguous run of blocks in the task's input, and yield its manifest row."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    rank_by_id = np.zeros(int(by_rank.max(initial=0)) + 1, "<u4")
    rank_by_id[by_rank] = np.arange(len(by_rank))
    blocks_with_offsets = (
        (part_starts[partition_id] + offset, *block)
        for partition_id, offset, *block in rows
    )
    for shard_start, blocks in itertools.groupby(
        _with_sequence_start(blocks_with_offsets), key=lambda block: block[0]
    ):
        name = f"{shard_start:020}.svb"
        temp_path = f"{root}/.{uuid.uuid4().hex}.tmp"
        n_documents = n_tokens = 0
        with filesystem.open_output_stream(temp_path) as shard:
            for _, start, count, doc_ids, lengths, ids in blocks:
                control, data = vbyte.encode(
                    rank_by_id.take(np.frombuffer(ids, f"u{len(ids) // count}"))
                )
                index = np.array([doc_ids, lengths], "<i8").tobytes()
                shard.write(
                    _HEADER.pack(_MAGIC, start, len(doc_ids), count, len(data))
                    + index
                    + control
                    + data
                )
                n_documents, n_tokens = n_documents + len(doc_ids), n_tokens + count
            n_bytes = shard.tell()
        filesystem.move(temp_path, f"{root}/{name}")
        yield name, shard_start, n_documents, n_tokens, n_bytes


def _with_sequence_start(blocks: Iterable[tuple]) -> Iterator[tuple]:
    sequence_start = expected_start = None
    for start, count, *content in blocks:
        sequence_start = sequence_start if start == expected_start else start
        expected_start = start + count
        yield sequence_start, start, count, *content
