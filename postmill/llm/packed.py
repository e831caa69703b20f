"""Pack integer arrays into binary values to avoid the cost of shuffling one row per integer.

Each function is vectorized over a whole column, so short values add no per-row overhead.
"""

import numpy as np
import pyarrow as pa

from postmill.llm.words import binary_column, sizes_to_bounds, column_buffers


def pack_fixed(values: np.ndarray, bounds: np.ndarray, width: int) -> pa.Array:
    """Encode each range of ``values`` as binary, keeping the low ``width`` bytes per integer."""
    low_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return binary_column(low_bytes.ravel(), bounds * width)


def unpack_fixed(
    column: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_fixed`` into values and bounds."""
    data, bounds = column_buffers(column)
    values = np.ndarray(
        len(data) // width, "<u8", np.pad(data, (0, 8)), strides=(width,)
    )
    return values & (256**width - 1), bounds // width


def pack_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each range of non-negative ``values`` as LEB128 varints, compact for small values."""
    sizes = np.ones(len(values), np.int64)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = sizes_to_bounds(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        values = values[has_more] >> 7
    return binary_column(data, offsets[bounds])


def unpack_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of ``pack_varints`` into a flat array of values."""
    data, _ = column_buffers(column)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(positions):
        # At position 0 the index wraps to the last byte, which never has the continuation bit set.
        has_more = data[positions - 1] > 127
        positions = positions[has_more] - 1
        pending = pending[has_more]
        values[pending] = values[pending] << 7 | data[positions] & 127
    return values
