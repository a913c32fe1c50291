"""Vectorized shingling and SetSketch (Ertl, 2021) computation for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.llm.arrays import (
    GOLDEN_RATIO_64,
    NOT_SPACE,
    find_words,
    mix64,
    counts_to_offsets,
    offsets_to_row_indices,
    ranges,
)

# With a base this close to 1, registers collide about as often as MinHash values and still fit in 16 bits.
BASE = 1.001
RATE = 20.0


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with the per-text offsets."""
    words = find_words(pc.ascii_lower(texts), NOT_SPACE)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that one with fewer words than a shingle still yields a single shingle.
    padded_offsets = counts_to_offsets(word_counts + shingle_words)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[ranges(padded_offsets[:-1], word_counts)] = words.hashes()

    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_starts = ranges(padded_offsets[:-1], shingle_counts)
    offsets = counts_to_offsets(shingle_counts)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for word_index in range(shingle_words):
        shingles = (
            shingles * GOLDEN_RATIO_64 + padded_hashes[shingle_starts + word_index]
        )
    for start, end in zip(offsets[:-1], offsets[1:]):
        shingles[start:end].sort()

    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        counts_to_offsets(is_first_occurrence)[offsets],
    )


def compute_set_digests(elements: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return a 128-bit digest for each set. Equal sets have equal digests."""
    prefix_sums = np.zeros((len(elements) + 1, 2), np.uint64)
    np.cumsum(mix64(elements), out=prefix_sums[1:, 0])
    np.cumsum(mix64(elements + GOLDEN_RATIO_64), out=prefix_sums[1:, 1])
    return [digest.tobytes() for digest in np.diff(prefix_sums[offsets], axis=0)]


def compute_sketches(
    elements: np.ndarray, offsets: np.ndarray, num_registers: int
) -> np.ndarray:
    """Return one row of 16-bit registers per set. An empty set's registers are all zero.

    Each element seeds a sequence of exponentially spaced points, which are assigned to random registers. A register
    stores the truncated logarithm of its smallest point. Sampling stops for an element once its points exceed all of
    its set's minima.
    """
    minima = np.full((len(offsets) - 1, num_registers), np.inf)
    set_indices = offsets_to_row_indices(offsets)
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        steps = np.arange(
            num_drawn, num_drawn + max(1, num_drawn // 3), dtype=np.uint64
        )
        hash_halves = mix64(elements + steps[:, None] * GOLDEN_RATIO_64).view(np.uint32)
        points = last_points - np.cumsum(
            np.log((hash_halves[:, ::2] + 0.5) / 2**32), axis=0
        )
        register_indices = set_indices * num_registers + (
            hash_halves[:, 1::2].astype(np.int64) * num_registers >> 32
        )
        np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())
        is_active = points[-1] < minima.max(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        last_points = points[-1][is_active]
        num_drawn = num_drawn + len(steps)
    return np.clip(
        np.floor(1 - np.log(minima / (num_registers * RATE)) / np.log(BASE)), 0, 65535
    ).astype(np.uint16)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def compute_band_keys(sketches: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each band of consecutive registers in each sketch to an LSH bucket key."""
    num_bands = sketches.shape[1] // band_width
    weighted = sketches[:, : num_bands * band_width] * mix64(
        np.arange(1, num_bands * band_width + 1, dtype=np.uint64)
    )
    return mix64(
        weighted.reshape(len(sketches), num_bands, band_width).sum(axis=2)
    ).view(np.int64)


def estimate_jaccard(
    sketch: np.ndarray,
    size: int,
    other_sketches: np.ndarray,
    other_sizes: np.ndarray,
    threshold: float,
):
    """Return maximum-likelihood Jaccard estimates between one set and several others, with log-likelihood ratios.

    The likelihood is based on the counts of greater, smaller and equal registers, given both set sizes. The ratio
    measures the evidence against a match: it is the drop in log-likelihood from the estimate to ``threshold``, or 0 if
    the estimate meets the threshold.
    """
    num_registers = len(sketch)
    num_greater = np.count_nonzero(sketch > other_sketches, axis=1)
    num_smaller = np.count_nonzero(sketch < other_sketches, axis=1)
    u = size / (size + other_sizes)
    v = other_sizes / (size + other_sizes)

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        exclusive_fractions = np.maximum(
            [u - v * similarity, v - u * similarity], 1e-12
        )
        p_greater, p_smaller = -np.log1p(
            -exclusive_fractions * (BASE - 1) / BASE
        ) / np.log(BASE)
        p_equal = np.maximum(1 - p_greater - p_smaller, 1e-12)
        return (
            num_greater * np.log(p_greater)
            + num_smaller * np.log(p_smaller)
            + (num_registers - num_greater - num_smaller) * np.log(p_equal)
        )

    u_term = u * u * (num_registers - num_greater)
    v_term = v * v * (num_registers - num_smaller)
    sqrt_discriminant = np.sqrt(
        (u_term - v_term) ** 2 + 4 * num_greater * num_smaller * (u * v) ** 2
    )
    estimate = (u_term + v_term - sqrt_discriminant) / (2 * num_registers * u * v)
    return estimate, log_likelihood(estimate) - log_likelihood(
        np.maximum(estimate, threshold)
    )
