"""Varint (unsigned LEB128) encoding for lists of non-negative integers, so small values use fewer bytes.

Each byte holds seven bits, least significant group first. The high bit is the continuation bit.
"""

import numpy as np
import pyarrow as pa


def pack(lists: pa.ListArray) -> pa.BinaryArray:
    """Encode each list as varint bytes. Neither the lists nor their elements may be null."""
    values = lists.values.to_numpy()
    shifts = np.arange(
        0, int(values.max(initial=1)).bit_length(), 7, dtype=values.dtype
    )
    shifted = values[:, None] >> shifts
    shifted = shifted[(shifted > 0) | (shifts == 0)]
    encoded = np.where(shifted > 0x7F, shifted | 0x80, shifted).astype(np.uint8)
    offsets = _varint_offsets(encoded)[lists.offsets.to_numpy()].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(encoded)]
    )


def unpack(packed: pa.BinaryArray) -> pa.ListArray:
    """Decode the output of ``pack`` into lists of integers."""
    rows = packed.to_pylist()
    encoded = np.frombuffer(b"".join(rows), np.uint8)
    offsets = _varint_offsets(encoded)
    shifts = 7 * (np.arange(len(encoded)) - np.repeat(offsets[:-1], np.diff(offsets)))
    values = np.add.reduceat((encoded & 0x7F) << shifts, offsets[:-1])
    return pa.ListArray.from_arrays(
        np.searchsorted(offsets, np.cumsum([0, *map(len, rows)])), values
    )


def _varint_offsets(encoded: np.ndarray) -> np.ndarray:
    """Return the start offset of each varint, followed by the end offset of the last one."""
    return np.append(0, np.flatnonzero(encoded < 0x80) + 1)
