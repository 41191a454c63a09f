"""Split bytes into phrases by content-defined chunking, so repeated strings become repeated phrase sequences.

A cut point is placed wherever the minimum n-gram hash in the next ``context`` bytes changes. This depends only on those
bytes, so every copy of a string is split identically (Kempa and Kociumaka, "String synchronizing sets", 2019). A phrase
extends from one cut point to the end of the next one's context, so equal phrase sequences imply equal bytes.

A window is a substring of the target match length, assigned to the first cut point at or after its start. Its core is
the sequence of phrases it fully contains. Equal windows have equal cores.
"""

from dataclasses import dataclass

import numpy as np
import xxhash

_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_NGRAM_SIZE = 16
_BYTES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class PhraseParser:
    """Phrase parser for windows of ``window`` bytes. Every window has a core, except in periodic text."""

    window: int

    def __post_init__(self) -> None:
        if self.context < _NGRAM_SIZE + 2:
            raise ValueError(
                f"Windows must have at least {3 * (_NGRAM_SIZE + 2)} bytes, not {self.window}"
            )

    @property
    def context(self) -> int:
        """The number of bytes that determine a cut point."""
        return self.window // 3

    def cuts(self, text: bytes) -> np.ndarray:
        """Return the cut points, with a sentinel just outside each end of the valid range. Requires a full window."""
        last = len(text) - self.context
        chunks = (
            (pos, text[pos : pos + _BYTES_PER_CHUNK + self.context - 1])
            for pos in range(0, last + 1, _BYTES_PER_CHUNK)
        )
        return np.concatenate(
            [[-1], *(pos + self._changes(chunk) for pos, chunk in chunks), [last + 1]],
            dtype=np.int32,
        )

    def symbols(self, text: bytes, cuts: np.ndarray) -> list[int]:
        """Return a 63-bit hash of each phrase."""
        bounds = zip(
            np.maximum(cuts[:-1], 0).tolist(),
            (cuts[1:] + self.context).tolist(),
            strict=True,
        )
        return [xxhash.xxh3_64_intdigest(text[start:end]) >> 1 for start, end in bounds]

    def ending_by(self, cuts: np.ndarray, index: np.ndarray) -> np.ndarray:
        """For each cut index, return the start of the first window that extends past the preceding phrases."""
        return cuts[np.minimum(index, len(cuts) - 1)] + self.context - self.window + 1

    def cored_by(self, cuts: np.ndarray, index: np.ndarray) -> np.ndarray:
        """Return the start of the first window containing each indexed phrase's end. Earlier cores end before it."""
        return self.ending_by(cuts, index + 1) - 1

    def windows(self, cuts: np.ndarray) -> int:
        """Return the number of windows in the text."""
        return int(cuts[-1]) + self.context - self.window

    def _changes(self, chunk: bytes) -> np.ndarray:
        words = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=1)
        mixed = words[:-8] * _HASH_MULTIPLIERS[0]
        min_hashes = (
            ((mixed ^ (mixed >> np.uint64(32)) ^ words[8:]) * _HASH_MULTIPLIERS[1])
            >> np.uint64(32)
        ).astype(np.uint32)
        num_ngrams = 1
        while step := min(num_ngrams, self.context - _NGRAM_SIZE - num_ngrams):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            num_ngrams += step
        return np.flatnonzero(min_hashes[:-1] != min_hashes[1:])
