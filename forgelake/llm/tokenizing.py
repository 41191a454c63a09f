"""Encode texts as token ids with the ``tokenizers`` library, caching frequent words so they are tokenized only once."""

import json
import string
from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

_MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 256

_SPACE, _MARK, _LETTER = 1, 2, 3
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(string.punctuation.encode())] = _MARK
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER


class Encoder:
    """Produces the same ids as the library, without adding special tokens. Special tokens in the input are plain text.

    A byte-level tokenizer never merges a word with the whitespace or punctuation after it, so ids can be cached per
    word and concatenated. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._token_sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._id_type = np.min_scalar_type(len(self._token_sizes) - 1)
        self._by_word = _preserves_word_boundaries(json.loads(definition))
        self._ends_space = _whitespace_suffix_table()
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the ids of each UTF-8 text. Pass a few megabytes at a time, as each call scans the whole cache."""
        if not self._by_word:
            return [self._ask(text.decode()) for text in texts]
        if self._words.nbytes + self._word_ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            self._words, self._word_ids = (
                array[: len(array) // 2] for array in (self._words, self._word_ids)
            )
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        word_offsets = self._word_edges(np.frombuffer(data, np.uint8), text_offsets)
        dict_encoded = pa.concat_arrays(
            [self._words, _pieces(data, word_offsets)]
        ).dictionary_encode()
        n_cached = len(self._words)
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._ask_by_word(dict_encoded.dictionary[n_cached:])]
        )
        self._words = dict_encoded.dictionary
        packed_ids = self._word_ids.take(dict_encoded.indices[n_cached:])
        id_offsets = (
            _arrow_offsets(packed_ids)[np.searchsorted(word_offsets, text_offsets)]
            // self._id_type.itemsize
        )
        return np.split(
            np.frombuffer(packed_ids.buffers()[2], self._id_type, id_offsets[-1]),
            id_offsets[1:-1],
        )

    def _word_edges(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets of text boundaries, whitespace after non-whitespace, and punctuation after a letter."""
        byte_classes = _BYTE_CLASSES[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (byte_classes[1:] == _MARK) & (byte_classes[:-1] == _LETTER)
        before_space = np.flatnonzero(byte_classes[2:] == _SPACE)
        is_boundary[2:][before_space] = ~self._ends_space[
            data[before_space], data[1:][before_space]
        ]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ask_by_word(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, recovering word boundaries from cumulative token lengths."""
        batches = batched(
            words.cast(pa.string()).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        ids = np.concatenate(
            [
                np.empty(0, self._id_type),
                *(self._ask(batch, is_pretokenized=True) for batch in batches),
            ]
        )
        word_offsets = _arrow_offsets(words)
        id_offsets = np.searchsorted(
            np.cumsum(self._token_sizes[ids]),
            word_offsets - word_offsets[0],
            side="right",
        )
        return _pieces(ids.tobytes(), id_offsets * ids.itemsize)

    def _ask(self, text: str | Sequence[str], **options: bool) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False, **options
        )
        return np.array(encoding.ids, self._id_type)


def _pieces(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _arrow_offsets(array: pa.Array) -> np.ndarray:
    return np.frombuffer(array.buffers()[1], np.int32, len(array) + 1, 4 * array.offset)


def _whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of byte pairs that may end a whitespace character, the highest of which is U+3000."""
    table = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(0x3001))):
        *leading_bytes, last_byte = space.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


def _preserves_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and all(token["special"] for token in definition["added_tokens"])
        and "merges" in model
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
