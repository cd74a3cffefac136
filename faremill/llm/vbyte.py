"""Stream VByte (Lemire, Kurz and Rupp, 2018): byte-aligned variable-length encoding of unsigned 32-bit integers.

Each value takes one to four little-endian data bytes. Lengths are stored in a separate control stream, where each
byte packs `length - 1` for four values into two-bit fields, starting at the low bits. Every document starts on a
new control byte, so it can be decoded independently.
"""

import numpy as np

from faremill.llm.arrays import lengths_to_offsets, concat_ranges

# Lookup tables from a control byte to the byte lengths of its four values, and from a byte length to its bit mask.
_LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1).astype(np.uint8)
_MASKS = np.array([256**length - 1 for length in range(5)], np.uint32)

Ragged = tuple[np.ndarray, np.ndarray]


def control_size(counts: np.ndarray) -> np.ndarray:
    """Return the number of control bytes for each document, given its value count."""
    return (counts + 3) // 4


def pack(values: np.ndarray, offsets: np.ndarray) -> tuple[Ragged, Ragged]:
    """Encode `values` and return the control bytes and data bytes, each with per-document offsets."""
    counts = np.diff(offsets)
    extra_bytes = (
        (values >= 2**8).astype(np.uint8) + (values >= 2**16) + (values >= 2**24)
    )
    used_mask = _used_field_mask(counts)
    fields = np.zeros(len(used_mask), np.uint8)
    fields[used_mask] = extra_bytes
    control = fields[0::4] | fields[1::4] << 2 | fields[2::4] << 4 | fields[3::4] << 6

    starts = lengths_to_offsets(extra_bytes + 1)
    data = np.empty(starts[-1], np.uint8)
    data[starts[:-1]] = values.astype(np.uint8)
    for byte_index in range(1, int(extra_bytes.max(initial=0)) + 1):
        value_indices = np.flatnonzero(extra_bytes >= byte_index)
        data[starts[value_indices] + byte_index] = (
            values[value_indices] >> 8 * byte_index
        ).astype(np.uint8)
    return (control, lengths_to_offsets(control_size(counts))), (data, starts[offsets])


def unpack(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode consecutive documents into a flat array, given each document's value count in `counts`."""
    used_mask = _used_field_mask(counts)
    if len(used_mask) != 4 * len(control):
        raise ValueError("The control bytes do not fit the documents' lengths.")
    lengths = _LENGTHS.take(control, axis=0).ravel()[used_mask]
    starts = lengths_to_offsets(lengths)
    if starts[-1] != len(data):
        raise ValueError("The data bytes do not fit the control bytes.")
    uint32_view = np.ndarray(
        len(data), "<u4", np.append(data, np.zeros(4, np.uint8)), strides=1
    )
    return uint32_view[starts[:-1]] & _MASKS.take(lengths)


def _used_field_mask(counts: np.ndarray) -> np.ndarray:
    """Return a mask of the two-bit control fields in use, excluding the padding in each document's last byte."""
    field_offsets = 4 * lengths_to_offsets(control_size(counts))
    padding = -counts % 4
    used_mask = np.ones(field_offsets[-1], bool)
    used_mask[concat_ranges(field_offsets[1:] - padding, padding)] = False
    return used_mask
