"""Split batches of texts into words, terms or pre-tokens using vectorized operations on their UTF-8 bytes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from faremill.llm.arrays import GOLDEN_GAMMA, from_binary_array, mix64

# Spans longer than this are hashed individually.
_SHORT_BYTES = 48
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)
_LETTER, _DIGIT = 1, 2

_WHITE_SPACE = string.whitespace.encode()
# Possible leading bytes of a Unicode whitespace character in UTF-8.
_WHITE_SPACE_LEADS = _WHITE_SPACE + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
_TERM_LETTERS = string.ascii_letters.encode() + b"$%" + bytes(range(128, 256))


@dataclass(frozen=True)
class TextSpans:
    """Sorted byte ranges of `data`. Spans `offsets[i]` to `offsets[i + 1]` (exclusive) belong to text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def strings(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the spans at `indices` (all by default) as strings. The indices must be ascending."""
        boundaries = np.append(
            np.column_stack([self.starts[indices], self.ends[indices]]), len(self.data)
        )
        spans_and_gaps = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        return spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span, processing eight bytes at a time."""
        byte_windows = self._eight_bytes_at()
        lengths = self.ends - self.starts
        hashes = mix64(
            (byte_windows[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)])
            + GOLDEN_GAMMA
        )
        hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
        pending = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _SHORT_BYTES, 8):
            remaining_bytes = lengths[pending] - byte_offset
            chunk = (
                byte_windows[self.starts[pending] + byte_offset]
                & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for span_idx in pending:
            hashes[span_idx] = xxhash.xxh64_intdigest(
                self.data[self.starts[span_idx] : self.ends[span_idx]]
            )
        return hashes

    def heads(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of spans of at least `length` bytes (max 8), and their `length`-byte prefixes as integers."""
        indices = np.flatnonzero(self.ends - self.starts >= length)
        return (
            indices,
            self._eight_bytes_at()[self.starts[indices]] & _LOW_BYTES[length],
        )

    def _eight_bytes_at(self) -> np.ndarray:
        return np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=1,
        )


def whole(texts: pa.Array) -> TextSpans:
    """Return a single span covering each text. Texts must not be empty."""
    data, byte_offsets = from_binary_array(texts)
    return TextSpans(
        data, byte_offsets[:-1], byte_offsets[1:], np.arange(len(byte_offsets))
    )


def word_spans(texts: pa.Array) -> TextSpans:
    """Split texts into words on ASCII whitespace."""
    data, byte_offsets = from_binary_array(texts)
    return _find_byte_runs(
        data, byte_offsets, ~_byte_membership_mask(data, _WHITE_SPACE)
    )


def terms(texts: pa.Array) -> TextSpans:
    """Split texts into letter runs and numbers such as 1,250.5. Currency and percent signs count as letters."""
    data, byte_offsets = from_binary_array(texts)
    is_digit = _byte_membership_mask(data, string.digits.encode())
    byte_classes = _byte_membership_mask(data, _TERM_LETTERS) * np.uint8(
        _LETTER
    ) + is_digit * np.uint8(_DIGIT)

    between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    within_text = ~np.isin(between_digits, byte_offsets) & ~np.isin(
        between_digits + 1, byte_offsets
    )
    byte_classes[
        between_digits[_byte_membership_mask(data[between_digits], b".,") & within_text]
    ] = _DIGIT

    # Treat U+0080 to U+00BF (except currency signs) and U+2000 to U+207F as whitespace and punctuation.
    latin1_starts = np.flatnonzero(data == 0xC2)
    byte_classes[
        latin1_starts[
            ~_byte_membership_mask(data[latin1_starts + 1], b"\xa2\xa3\xa5"), None
        ]
        + np.arange(2)
    ] = 0
    symbol_starts = np.flatnonzero(data == 0xE2)
    byte_classes[
        symbol_starts[data[symbol_starts + 1] <= 0x81, None] + np.arange(3)
    ] = 0
    return _find_byte_runs(data, byte_offsets, byte_classes)


def pretoken_spans(texts: pa.Array) -> TextSpans:
    """Split texts losslessly, only where a word-splitting or byte-level tokenizer is guaranteed to split too.

    Splits occur before the final space or line feed of a whitespace run, after such a line feed, and between a letter
    and clause-ending punctuation. A tokenizer may split a span further, but never needs the adjacent spans.
    """
    data, byte_offsets = from_binary_array(texts)
    is_non_space = np.append(~_byte_membership_mask(data, _WHITE_SPACE_LEADS), False)
    # Prevent the lookahead from crossing into the next text.
    is_non_space[byte_offsets] = False
    next_is_non_space = is_non_space[1:-1]
    is_line_end = (data[:-1] == ord("\n")) & next_is_non_space
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_line_end | (data[:-1] == ord(" ")) & next_is_non_space
    is_boundary[1:-1] |= is_line_end | _byte_membership_mask(
        data[:-1], string.ascii_letters.encode()
    ) & _byte_membership_mask(data[1:], b".,;:!?")
    is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return TextSpans(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, byte_offsets)
    )


def _byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in members for byte in range(256))), bool
    )


def _find_byte_runs(
    data: np.ndarray, byte_offsets: np.ndarray, byte_classes: np.ndarray
) -> TextSpans:
    """Return runs of consecutive bytes of the same class within each text, excluding class 0."""
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[byte_offsets] = True
    in_span = byte_classes.astype(bool, copy=False)
    starts = np.flatnonzero(is_boundary[:-1] & in_span)
    ends = np.flatnonzero(is_boundary[1:] & in_span) + 1
    return TextSpans(data, starts, ends, np.searchsorted(starts, byte_offsets))
