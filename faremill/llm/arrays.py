"""NumPy utilities for Spark tasks: ragged arrays, 64-bit hashes and a hash table.

A ragged array is a flat array with `offsets`: row i contains `values[offsets[i]:offsets[i + 1]]`.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array."""
    return array.flatten().to_numpy(), lengths_to_offsets(
        array.value_lengths().to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack a ragged array into an Arrow binary array, which Spark transfers without per-element processing."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(array: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (zero-copy) and offsets of a binary or string array. The array must not contain nulls."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def window_hashes(
    hashes: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every sliding window of `window_size` elements that fits within one row."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    rolling_hashes = hashes[:n_windows].copy()
    for step in range(1, window_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += hashes[step : step + n_windows]
    starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )
    return mix64(rolling_hashes[starts]), starts


class HashTable:
    """Map up to `capacity` 64-bit hashes to their insertion indices, using vectorized linear probing."""

    def __init__(self, capacity: int):
        self.capacity, self.size = capacity, 0
        self._keys = np.zeros(capacity + 1, np.uint64)
        self._slots = np.full(2 << capacity.bit_length(), -1, np.int32)
        self._mask = len(self._slots) - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> "HashTable":
        """Build a table from distinct keys, with no spare capacity."""
        table = cls(len(keys))
        table.add(keys)
        return table

    def add(self, keys: np.ndarray) -> None:
        """Insert keys, which must be distinct and not already in the table."""
        indices = np.arange(self.size, self.size + len(keys))
        self._keys[indices] = keys
        self.size += len(keys)
        slots = keys.view(np.int64) & self._mask
        while len(indices):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = indices[is_free]
            pending = self._slots[slots] != indices
            indices = indices[pending]
            slots = (slots[pending] + 1) & self._mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the insertion index of each key, or -1 if it is not found."""
        slots = keys.view(np.int64) & self._mask
        indices = self._slots[slots].astype(np.int64)
        pending = np.flatnonzero((indices >= 0) & (self._keys[indices] != keys))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) & self._mask
            indices[pending] = candidates = self._slots[slots]
            is_collision = (candidates >= 0) & (self._keys[candidates] != keys[pending])
            pending = pending[is_collision]
            slots = slots[is_collision]
        return indices
