"""NumPy views of Arrow batches. List and string columns are represented as a flat array plus row offsets."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Byte class lookup tables for find_words. All non-ASCII bytes count as letters.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text`` each, to bound a task's memory use."""
    return slice_by_weight(
        batches, lambda batch: pc.binary_length(batch["text"]), target_bytes
    )


def slice_by_weight(
    batches: Iterable[pa.RecordBatch],
    weight_fn: Callable[[pa.RecordBatch], pa.Array],
    target_weight: int,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose row weights sum to about ``target_weight``."""
    for batch in batches:
        cumulative_weights = np.cumsum(weight_fn(batch).fill_null(0).to_numpy() + 256)
        starts = np.flatnonzero(
            np.diff(cumulative_weights // target_weight, prepend=-1)
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and row offsets of a string array, treating nulls as empty strings."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    data = np.frombuffer(filled.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = ends - starts
    hashes = mix64(
        mix64(u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64)
        + GOLDEN_RATIO_64
    )

    long_indices = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_indices] - 1) // 8
    span_indices = np.repeat(long_indices, block_counts)
    offsets = 8 * ranges(1, block_counts)
    blocks = (
        u64_view[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    np.add.at(
        hashes,
        span_indices,
        mix64(mix64(blocks) + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
    )
    return hashes


class WordSpans(NamedTuple):
    """Word spans for a batch of texts, indexing into one shared buffer in which each text is newline-terminated."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_string(), len(bounds) - 1, buffers
        )
        return words_and_separators.take(
            np.arange(0, len(words_and_separators), 2)
        ).cast(pa.string())


def find_words(texts: pa.Array, byte_class: bytes) -> WordSpans:
    """Split texts into words, defined as maximal runs of bytes in ``byte_class``."""
    data, offsets = to_utf8_buffer(texts)
    data = np.insert(data, offsets[1:], ord("\n"))
    offsets = offsets + np.arange(len(offsets))
    in_word = np.frombuffer(b"\0" + data.tobytes().translate(byte_class), bool)
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
    return WordSpans(data, offsets, starts, ends, np.searchsorted(starts, offsets))
