"""Byte-aligned variable-length encoding of 32-bit integers, with lengths stored separately from the data.

A value takes one to four little-endian data bytes. Each control byte stores ``length - 1`` for four values, lowest
two bits first (Lemire, Kurz and Rupp, "Stream VByte: faster byte-oriented integer compression", 2018).
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# For each control byte, a mask of which of the sixteen bytes of its four values are stored.
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` values."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode ``values`` as control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for max_value in (0xFF, 0xFFFF, 0xFFFFFF):
        codes[: len(values)] += values > max_value
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return (
        control.tobytes(),
        values.view(np.uint8).take(_data_byte_indices(control, len(values))).tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` values from the output of ``encode``."""
    padded_bytes = np.zeros(4 * count, np.uint8)
    padded_bytes[_data_byte_indices(np.frombuffer(control, np.uint8), count)] = (
        np.frombuffer(data, np.uint8)
    )
    return padded_bytes.view("<u4")


def _data_byte_indices(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count])
