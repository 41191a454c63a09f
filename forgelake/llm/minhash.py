"""Word shingling and two compact summaries of a shingle set: circulant MinHash LSH bands and a parity sketch."""

import functools
import math

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

BAND_WIDTH = 6

_UNIVERSE_BITS = 22
_SHINGLES_PER_BATCH = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles, ASCII-lowercased. Shorter texts yield one, or none if blank."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's ``shingles``."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    if not words:
        return word_hashes
    sorted_hashes = np.sort(
        _combine_hashes(sliding_window_view(word_hashes, min(width, len(words))))
    )
    return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]


def compute_num_bands(similarity: float, miss_probability: float) -> int:
    """Return the minimum band count that keeps the false negative rate at ``similarity`` within ``miss_probability``."""
    collision_prob = similarity**BAND_WIDTH
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_probability) / math.log1p(-collision_prob))
    )


def compute_signature(hashes: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Compute the circulant MinHash signature of a non-empty set (Li and Li, "C-MinHash", 2022).

    An initial permutation maps the elements to positions in the universe. Coordinate ``k`` is the minimum, over those
    positions, of a second permutation circularly shifted by ``k``. All coordinates of one element are therefore a
    contiguous slice of a single lookup table.
    """
    initial_perm, shifted_perms = _build_permutations(length, seed)
    positions = initial_perm[hashes >> np.uint64(64 - _UNIVERSE_BITS)]
    batch_minima = (
        shifted_perms[positions[start : start + _SHINGLES_PER_BATCH]].min(axis=0)
        for start in range(0, len(positions), _SHINGLES_PER_BATCH)
    )
    return functools.reduce(np.minimum, batch_minima)


def compute_band_keys(hashes: np.ndarray, num_bands: int, seed: int) -> np.ndarray:
    """Compute one LSH bucket key per signature band. Two sets share a key when they match on that entire band."""
    bands = (
        compute_signature(hashes, num_bands * BAND_WIDTH, seed)
        .astype(np.uint64)
        .reshape(num_bands, BAND_WIDTH)
    )
    bands[:, 0] |= np.arange(num_bands, dtype=np.uint64) << np.uint64(_UNIVERSE_BITS)
    return _combine_hashes(bands).view(np.int64)


def sketch_words(size: int) -> int:
    """Return the sketch length in 64-bit words for ``size`` elements: a power of two, at 2 to 4 bits per element."""
    return max(8, 1 << (int(size) // 32).bit_length())


def build_parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each element flips one bit.

    Common elements cancel out, so the Hamming distance between two sketches is a lower bound on the size of the sets'
    symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    num_bits = 64 * sketch_words(len(hashes))
    return np.packbits(
        np.bincount(hashes.view(np.int64) & (num_bits - 1), minlength=num_bits) % 2 == 1
    ).view(np.int64)


def fold_sketch(sketch: np.ndarray, num_words: int) -> np.ndarray:
    """XOR-fold a sketch to ``num_words`` words, which is equivalent to sketching the same set at that length."""
    return (
        sketch
        if len(sketch) == num_words
        else np.bitwise_xor.reduce(sketch.reshape(-1, num_words))
    )


@functools.lru_cache(1)
def _build_permutations(length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    initial_perm, circulant_perm = (
        rng.permutation(np.arange(1 << _UNIVERSE_BITS, dtype=np.int32))
        for _ in range(2)
    )
    return initial_perm, sliding_window_view(
        np.concatenate([circulant_perm, circulant_perm[: length - 1]]), length
    )


def _combine_hashes(rows: np.ndarray) -> np.ndarray:
    """Combine each row's values into a single order-sensitive hash."""
    state = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        state = (state ^ column) * _HASH_MULTIPLIER
        state ^= state >> np.uint64(29)
    return state
