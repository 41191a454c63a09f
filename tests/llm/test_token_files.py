"""Round-trip tests that token files exactly match the reference tokenizer's output."""

import itertools
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forgelake.llm import vbyte
from forgelake.llm.queries import token_ids
from forgelake.llm.token_files import read_shard, read_token_files, write_token_files
from forgelake.llm.tokenizing import Encoder
from forgelake.session import temporary_settings
from tests.comparing import collect_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    stored,
    get_tokenizer_path,
)


def load_reference_encoder(name: str = "byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def build_expected_token_rows(rows: list[tuple], end_id: int) -> list[tuple]:
    reference_encode = load_reference_encoder()
    sorted_rows = sorted((doc_id, text or "") for doc_id, text in rows)
    token_arrays = [
        np.array([*reference_encode(text), end_id], "<u4") for _, text in sorted_rows
    ]
    offsets = itertools.accumulate(map(len, token_arrays), initial=0)
    return [
        (doc_id, offset, len(ids), ids.tobytes())
        for (doc_id, _), offset, ids in zip(sorted_rows, offsets, token_arrays)
    ]


def test_control_bytes_pack_four_lengths_lsb_first():
    control, data = vbyte.encode(np.array([0xFF, 0x100, 0x10000, 0x1000000, 7]))
    assert (control, data.hex(" ")) == (
        bytes([0b11_10_01_00, 0]),
        "ff 00 01 00 00 01 00 00 00 01 07",
    )


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_vbyte_round_trips_uint32_values(values):
    assert vbyte.decode(*vbyte.encode(np.array(values)), len(values)).tolist() == values


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_reference_tokenizer(name):
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    reference_encode = load_reference_encoder(name)
    fragments = st.sampled_from(
        [
            *" \n\t\r\x0b\x1c\x85\xa0 　a1é.'😀\0",
            "  ",
            "'s",
            "'ll",
            "the",
            "<|endoftext|>",
        ]
    )

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(st.lists(fragments).map("".join) | st.text(), min_size=1, max_size=4)
    )
    def assert_matches_reference(texts):
        assert [
            ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
        ] == list(map(reference_encode, texts))

    assert_matches_reference()


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path):
    rows = [(doc_id * 7 % 41, generate_text(doc_id, 30)) for doc_id in range(41)]
    rows += [
        (-5, None),
        (50, ""),
        (51, generate_text(1, 90_000)),
        (52, "b"),
        (52, "a"),
        (52, "a"),
        (2**40, "😀"),
    ]
    output_dir = tmp_path / "token files"
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            make_documents_df(spark, [*rows, (None, "no id")]),
            str(output_dir),
            get_tokenizer_path(),
            end_id=70_000,
        )
    expected = build_expected_token_rows(rows, 70_000)
    assert collect_rows(read_token_files(spark, str(output_dir))) == expected

    token_counts = Counter(
        np.frombuffer(b"".join(row[-1] for row in expected), "<u4").tolist()
    )
    tokens_by_rank = np.fromfile(output_dir / "ranks.u32", "<u4")
    shards = sorted(output_dir.glob("shards/*.svb"))
    assert tokens_by_rank.tolist() == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert (
        len(shards) > 1
        and sum(shard.stat().st_size for shard in shards) < 1.8 * token_counts.total()
    )
    shard_rows = []
    for shard in shards:
        with shard.open("rb") as file:
            shard_rows += [
                (doc_id, offset, len(ids), ids.tobytes())
                for doc_id, offset, ids in read_shard(file, tokens_by_rank)
            ]
    assert shard_rows == expected


def test_empty_input_round_trips_and_existing_output_dir_raises(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        make_documents_df(spark, []), output_dir, get_tokenizer_path(), end_id=2
    )
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []), output_dir, get_tokenizer_path(), end_id=2
        )


def test_sample_export_matches_reference_tokenizer(spark, sample_export):
    texts = stored(sample_export, "documents", "doc_id", "text")
    expected = [
        (*row, zlib.crc32(token_bytes))
        for *row, token_bytes in build_expected_token_rows(texts, end_id=2)
    ]
    assert collect_rows(token_ids(spark, sample_export)) == expected
