"""Vectorized byte, word and shingle operations on batches of texts, using flat numpy arrays.

Tasks process their Arrow batches in slices of about a megabyte, so the arrays stay in the CPU cache
and memory usage scales with the longest text rather than the batch size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

LETTER, DIGIT = 1, 2
_NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_BYTE_CLASS_TABLE = bytes(
    LETTER if byte > 127 or chr(byte).isalpha() else DIGIT * chr(byte).isdigit()
    for byte in range(256)
)
# Lowercase mapping for two-byte UTF-8 code points, where the result is also two bytes long.
_LOWERCASE_TABLE = np.array(
    [
        (
            ord(lower)
            if len((lower := chr(code_point).lower()).encode()) == 2
            else code_point
        )
        for code_point in range(0x800)
    ],
    np.uint16,
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class RaggedArray(NamedTuple):
    """One list per text in a flat array: text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    def lists(self) -> list[np.ndarray]:
        """Split the values into one array per text."""
        return [
            self.values[start:end] for start, end in zip(self.bounds, self.bounds[1:])
        ]


def pieces(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `PIECE_BYTES` of ``column`` each. Texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.unique(
            (np.cumsum(sizes) - sizes) // PIECE_BYTES, return_index=True
        )[1]
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in a flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def encode_texts(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Encode each text as UTF-8 plus a newline, treating null as empty. Newlines pad both ends."""
    parts = [part or b"" for part in texts.cast(pa.large_binary()).to_pylist()]
    data = np.frombuffer(b"\n".join([b"", *parts, b"\n" * 8]), np.uint8)
    return RaggedArray(
        data, 1 + sizes_to_offsets(np.array([len(part) + 1 for part in parts]))
    )


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case Latin, Greek, Cyrillic and Armenian letters, preserving byte offsets."""
    folded = np.frombuffer(bytearray(data).lower(), np.uint8)
    lead_offsets = np.flatnonzero(data & 0xE0 == 0xC0)
    code_points = _LOWERCASE_TABLE[
        (data[lead_offsets].astype(np.uint16) & 0x1F) << 6
        | data[lead_offsets + 1] & 0x3F
    ]
    folded[lead_offsets], folded[lead_offsets + 1] = (
        0xC0 | code_points >> 6,
        data[lead_offsets + 1] & 0xC0 | code_points & 0x3F,
    )
    return folded


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Classify each byte as `LETTER`, `DIGIT` or zero (whitespace, punctuation, currency signs)."""
    classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASS_TABLE), np.uint8)
    # These lead bytes start the Latin-1 symbols and the symbol blocks U+2000 to U+2FFF.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        classes[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = 0
    return classes


def runs(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of the same non-zero class."""
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    nonzero_runs = np.flatnonzero(classes[boundaries[:-1]])
    return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty span of `encode_texts` output, read in 8-byte blocks."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)])
    long_spans = np.flatnonzero(ends - starts > 8)
    tail_counts = (ends[long_spans] - starts[long_spans] - 1) // 8
    block_indices = concat_ranges(1, tail_counts)
    offsets = np.repeat(starts[long_spans], tail_counts) + 8 * block_indices
    tail_blocks = (
        uint64_view[offsets]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], tail_counts) - offsets, 8)
        ]
    )
    tail_blocks = mix64(mix64(tail_blocks) + block_indices.astype(np.uint64) * _GOLDEN)
    hashes[long_spans] += np.add.reduceat(
        tail_blocks, sizes_to_offsets(tail_counts)[:-1]
    )
    return hashes + (ends - starts).astype(np.uint64) * _GOLDEN


def hash_tuples(*arrays: np.ndarray) -> np.ndarray:
    """Combine equal-length hash arrays element-wise into order-sensitive 64-bit hashes."""
    hashes = np.full(len(arrays[0]), len(arrays), np.uint64)
    for array in arrays:
        hashes *= _GOLDEN
        hashes += array
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each full sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    return hash_tuples(*(hashes[shift : shift + num_windows] for shift in range(width)))


def hash_words(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Split each text on ASCII whitespace and hash the lower-cased words."""
    data, bounds = encode_texts(texts)
    starts, ends = runs(
        np.frombuffer(data.tobytes().translate(_NON_SPACE_TABLE), np.uint8)
    )
    return RaggedArray(
        hash_spans(fold_case(data), starts, ends), np.searchsorted(starts, bounds)
    )


def hash_shingles(texts: pa.Array | pa.ChunkedArray, width: int) -> RaggedArray:
    """Hash each text's ``width``-word shingles. A shorter, non-empty text yields one shingle."""
    words = hash_words(texts)
    starts = sizes_to_offsets(np.maximum(words.sizes, width))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.sizes)] = words.values
    counts = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    return RaggedArray(
        hash_windows(padded, width)[concat_ranges(starts[:-1], counts)],
        sizes_to_offsets(counts),
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to an Arrow array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
