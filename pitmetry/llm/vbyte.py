"""Stream VByte (Lemire et al., 2018): encode integers in one to four bytes each, with lengths stored separately.

A control byte stores the lengths of four integers, two bits each, starting from the lowest bits. A lookup table maps
its 256 values to a mask of which of the four little-endian integers' 16 bytes are stored, so decoding needs no loop.
"""

from __future__ import annotations

import numpy as np

_UINT32_DTYPE = np.dtype("<u4")
_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control bytes and data bytes. The last group of four is zero-padded."""
    padded = np.concatenate(
        (values.astype(_UINT32_DTYPE), np.zeros(-len(values) % 4, _UINT32_DTYPE))
    )
    extra_bytes = sum((padded >= 256**size).view(np.uint8) for size in (1, 2, 3))
    control = sum(extra_bytes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    return control, padded.view(np.uint8)[_get_stored_byte_indices(control)]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values from the control bytes and data bytes."""
    padded = np.zeros(16 * len(control), np.uint8)
    padded[_get_stored_byte_indices(control)] = data
    return padded.view(_UINT32_DTYPE)[:count]


def _get_stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(control, axis=0))
