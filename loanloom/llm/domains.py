"""A softmax classifier, trained on a labelled table, that predicts each text's posterior over domains."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from loanloom.llm.arrays import (
    list_array_to_matrix,
    matrix_to_list_array,
    offsets_to_row_indices,
    slice_by_text_bytes,
    to_utf8_buffer,
)
from loanloom.llm.staging import bounded_sample, map_batches

PROFILE_BITS = 10
_FIBONACCI_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class DomainClassifier:
    """Linear model over hashed byte-trigram profiles, with one weight column and one bias per domain."""

    domains: tuple[str, ...]
    weights: np.ndarray
    biases: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return posterior probabilities, with one row per text and one column per domain."""
        return _softmax(compute_trigram_profiles(texts) @ self.weights + self.biases)


def train_domain_classifier(
    labelled_df: DataFrame,
    max_examples: int = 8_000,
    l2: float = 1e-5,
    steps: int = 300,
) -> DomainClassifier:
    """Train a classifier on the ``text`` and ``domain`` of a sample of up to roughly ``max_examples`` rows.

    The sampled profiles must fit in a single task. Rows with a null domain are skipped, and a null text is treated as
    empty. If there are no training examples, the classifier has no domains.
    """
    valid_df = labelled_df.filter(col("domain").isNotNull()).select(
        "text", col("domain").cast("string")
    )
    sample = bounded_sample(
        valid_df.withColumn("draw", xxhash64("text", "domain")),
        max_examples,
        col("draw"),
    )
    profiles = map_batches(
        sample, _profile_batches, "draw long, domain string, profile array<float>"
    )
    # Duplicate rows share a hash and are sampled together, so deduplicate to keep the sample within its size limit.
    examples = profiles.distinct().groupBy()
    model_df = examples.applyInArrow(
        lambda table: _fit(table, l2, steps),
        "domain string, weights array<double>, bias double",
    )
    model_rows = sorted(model_df.collect())
    weights = np.reshape(
        [row.weights for row in model_rows], (len(model_rows), 1 << PROFILE_BITS)
    ).T
    return DomainClassifier(
        tuple(row.domain for row in model_rows),
        weights,
        np.array([row.bias for row in model_rows]),
    )


def _fit(examples: pa.Table, l2: float, steps: int) -> pa.Table:
    """Minimize the L2-regularized log loss with Nesterov accelerated gradient descent."""
    examples = examples.sort_by("draw")
    domains, labels = np.unique(examples["domain"].to_numpy(), return_inverse=True)
    x = list_array_to_matrix(examples["profile"])
    mean = x.mean(axis=0)
    x = np.hstack([x - mean, np.full((len(x), 1), 0.5, np.float32)])
    # Centred unit-norm profiles and a bias feature of 1/2 keep the loss curvature below 1/2, so step size 2 is safe.
    weights = lookahead = np.zeros((x.shape[1], len(domains)), np.float32)
    for step in range(steps):
        errors = _softmax(x @ lookahead)
        errors[np.arange(len(x)), labels] -= 1
        new_weights = lookahead - 2 * ((errors.T @ x).T / len(x) + l2 * lookahead)
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    coefs = weights[:-1].astype(float)
    return pa.table(
        {
            "domain": domains,
            "weights": matrix_to_list_array(coefs.T),
            "bias": weights[-1] / 2 - mean @ coefs,
        }
    )


def compute_trigram_profiles(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed byte trigrams, computed over each full text."""
    data, offsets = to_utf8_buffer(texts)
    data = data.astype(np.uint32)
    row_idx = offsets_to_row_indices(offsets)
    buckets = (
        data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    ) * _FIBONACCI_32 >> 32 - PROFILE_BITS
    flat_idx = (row_idx[2:] << PROFILE_BITS | buckets)[row_idx[2:] == row_idx[:-2]]
    counts = np.bincount(flat_idx, minlength=len(texts) << PROFILE_BITS).reshape(
        len(texts), -1
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        profiles = matrix_to_list_array(
            compute_trigram_profiles(batch["text"]).astype(np.float32)
        )
        yield pa.record_batch(
            {"draw": batch["draw"], "domain": batch["domain"], "profile": profiles}
        )
