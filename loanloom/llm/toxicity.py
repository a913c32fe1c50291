"""Toxicity scoring with logistic regression, trained by FTRL-Proximal (McMahan et al., 2013) on hashed features."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from loanloom.llm.arrays import (
    ALPHANUMERIC,
    GOLDEN_RATIO_64,
    find_words,
    hash_spans,
    mix64,
    offsets_to_row_indices,
    slice_by_text_bytes,
)
from loanloom.llm.staging import (
    bounded_sample,
    join_lookup,
    measured,
    deduplicate_by_id,
)
from loanloom.runtime import distribute_library

BIAS_FEATURE = 0
STEM_BYTES = (4, 6)
# Word pairs at distance 1 are bigrams, and those at distance 2 are skip-grams.
PAIR_DISTANCES = (1, 2)
# Word pairs are numerous and mostly rare, so they are down-weighted. A feature's lowest bit is set for pairs.
FEATURE_VALUES = np.array([1.0, 0.3])


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL hyperparameters and training limits.

    Labelled rows are sampled down to about ``max_examples`` and partitioned into shards of ``shard_bytes`` of text.
    Each shard is trained in one task, and the shards' weights are averaged. Weights are never pruned to fit: the model
    is broadcast, so exceeding ``max_model_bytes`` raises an error.
    """

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    epochs: int = 8
    max_examples: int = 40_000
    shard_bytes: int = 24 << 20
    max_model_bytes: int = 256 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model holding the non-zero weights, keyed by 32-bit feature hash."""

    features: np.ndarray
    weights: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, features = extract_hashed_features(texts)
        indices = self._index.get_indexer(features)
        rows, indices = _deduplicate_features(rows[indices >= 0], indices[indices >= 0])
        terms = self.weights[indices] * FEATURE_VALUES[self.features[indices] & 1]
        return _sigmoid(np.bincount(rows, terms, len(texts)))


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents that have a ``toxic`` value in ``labels``, where 0 means non-toxic.

    Null labels are skipped, null text is treated as empty, and documents are deduplicated by ID. The model does not
    depend on how the input is partitioned. With no training examples, it classifies everything as non-toxic.
    """
    valid_labels = labels.where(col("toxic").isNotNull()).select(
        "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
    )
    sampled_labels = bounded_sample(
        valid_labels.distinct(), config.max_examples, xxhash64("doc_id")
    )
    examples = join_lookup(
        deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text"),
        measured(sampled_labels),
        "doc_id",
    )
    total_bytes = examples.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + 1)
    ).first()[0]
    if not total_bytes:
        return ToxicityModel(np.array([BIAS_FEATURE]), np.array([-10.0]))

    distribute_library(documents.sparkSession)
    num_shards = math.ceil(total_bytes / config.shard_bytes)
    row_hash = xxhash64("text", "doc_id", "toxic")
    avg_weights = measured(
        examples.select(
            pmod(row_hash, num_shards).alias("shard"),
            row_hash.alias("draw"),
            "text",
            "toxic",
        )
        .repartition(4 * num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _train_shard(config, shard), "feature long, weight double"
        )
        .groupBy("feature")
        .agg((F.sum("weight") / num_shards).alias("weight"))
    )
    if avg_weights.size > config.max_model_bytes:
        raise ValueError(
            f"A model of {avg_weights.rows} weights is too large to broadcast; raise l1 or max_model_bytes."
        )
    weights = avg_weights.frame.toArrow().sort_by("feature")
    return ToxicityModel(weights["feature"].to_numpy(), weights["weight"].to_numpy())


def toxicity_score(documents: DataFrame, model: ToxicityModel) -> Column:
    """Return a column with the probability that each document's ``text`` is toxic. Long texts are not truncated.

    Null or empty text is scored by the bias alone. The score is deterministic and depends only on ``text``.
    """
    distribute_library(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_by_text_bytes([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        broadcast_model.value.probabilities(batch["text"])
                        for batch in batches
                    ),
                ]
            )
        )

    return score("text")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows scoring below ``threshold``, unchanged. Rows are scored independently; the input may be empty."""
    return documents.where(toxicity_score(documents, model) < threshold)


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word, stem, bigram and skip-gram occurrence, and of each row's bias."""
    words = find_words(pc.utf8_lower(texts), ALPHANUMERIC)
    hashes = words.hashes()
    rows = offsets_to_row_indices(words.offsets)
    feature_groups = [(rows, hashes, 0)]
    for stem_size in STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > stem_size)
        feature_groups.append(
            (
                rows[long_words],
                ~hash_spans(
                    words.data,
                    words.starts[long_words],
                    words.starts[long_words] + stem_size,
                ),
                0,
            )
        )
    for distance in PAIR_DISTANCES:
        is_same_row = rows[distance:] == rows[:-distance]
        pair_hashes = mix64(
            hashes[:-distance] * GOLDEN_RATIO_64
            + hashes[distance:]
            + np.uint64(distance)
        )
        feature_groups.append(
            (rows[distance:][is_same_row], pair_hashes[is_same_row], 1)
        )
    return (
        np.concatenate(
            [np.arange(len(texts)), *(rows for rows, _, _ in feature_groups)]
        ),
        np.concatenate(
            [
                np.full(len(texts), BIAS_FEATURE),
                *(
                    (h >> 33).view(np.int64) * 2 + pair_bit
                    for _, h, pair_bit in feature_groups
                ),
            ]
        ),
    )


def _deduplicate_features(
    rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(rows << 32 | features)
    packed = packed[np.diff(packed, prepend=-1) != 0]
    return packed >> 32, packed.astype(np.uint32)


def _sigmoid(margins):
    return 1 / (1 + np.exp(-np.clip(margins, -500, 500)))


def _train_shard(config: TrainingConfig, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("draw")
    examples = []
    for batch in slice_by_text_bytes(shard.to_batches()):
        rows, features = _deduplicate_features(*extract_hashed_features(batch["text"]))
        examples += np.split(features, np.searchsorted(rows, np.arange(1, len(batch))))
    # Drop features that occur in only one example: they can only overfit, and they are the vast majority.
    occurrences = np.sort(
        np.concatenate([np.array([BIAS_FEATURE], np.uint32), *examples])
    )
    vocabulary = pd.Index(
        pd.unique(occurrences[1:][occurrences[1:] == occurrences[:-1]])
    )
    examples = [
        indices[indices >= 0].astype(np.int32)
        for indices in map(vocabulary.get_indexer, examples)
    ]

    features = vocabulary.to_numpy(np.int64)
    labels = shard["toxic"].to_numpy()
    scales = np.where(
        features == BIAS_FEATURE,
        1,
        _compute_feature_relevance(examples, labels, len(features)),
    )
    examples = [indices[scales[indices] > 0] for indices in examples]
    weights = scales * _fit_ftrl(config, examples, labels, features, scales)
    return pa.table(
        {"feature": features[weights != 0], "weight": weights[weights != 0]}
    )


def _compute_feature_relevance(
    examples: list[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's absolute log odds ratio between the classes minus its standard error, floored at zero.

    Features are scaled by this during training (following Wang and Manning, 2012), so that a single discriminative
    word in a long text is learned before the thousands of uninformative words around it.
    """
    present = np.zeros((2, num_features))
    for indices, label in zip(examples, labels):
        present[int(label), indices] += 1
    absent = np.bincount(labels, minlength=2)[:, None] - present + 0.5
    present += 0.5
    non_toxic_log_odds, toxic_log_odds = np.log(present / absent)
    return np.maximum(
        np.abs(toxic_log_odds - non_toxic_log_odds)
        - np.sqrt((1 / present + 1 / absent).sum(axis=0)),
        0,
    )


def _fit_ftrl(
    config: TrainingConfig,
    examples: list[np.ndarray],
    labels: np.ndarray,
    features: np.ndarray,
    scales: np.ndarray,
) -> np.ndarray:
    """Fit weights by FTRL-Proximal, in closed form from the adjusted gradient sum ``z`` and sum of squares ``n``."""
    z, n = np.zeros((2, len(features)))
    values = scales * FEATURE_VALUES[features & 1]
    l1 = np.where(features == BIAS_FEATURE, 0, config.l1)

    def compute_weights(indices) -> np.ndarray:
        thresholded = np.clip(z[indices], -l1[indices], l1[indices]) - z[indices]
        return thresholded / (
            (config.beta + np.sqrt(n[indices])) / config.alpha + config.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for row in rng.permutation(len(examples)):
            indices = examples[row].astype(np.intp)
            weights = compute_weights(indices)
            x = values[indices]
            prev_n = n[indices]
            gradient = (_sigmoid(weights @ x) - labels[row]) * x
            z[indices] += (
                gradient
                - (np.sqrt(prev_n + gradient**2) - np.sqrt(prev_n))
                / config.alpha
                * weights
            )
            n[indices] = prev_n + gradient**2
    return compute_weights(slice(None))
