"""A skip-chain conditional random field (Sutton and McCallum, 2004) over the words in a batch of texts.

Every word is labelled, regardless of case or script. Chain edges connect adjacent words, and skip edges connect each
word to the next word in the same text with a matching prefix, at any distance.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from loanloom.llm.arrays import (
    ALPHANUMERIC,
    GOLDEN_RATIO_64,
    WordSpans,
    find_words,
    hash_spans,
    mix64,
    offsets_to_row_indices,
)

SWEEPS = 6
# Prefix length for matching words of at least three bytes. The comparison ignores ASCII case.
ALIKE_BYTES = 8
# Features use LOOK_BACK preceding words and one following word, and are computed in blocks of WORDS_PER_BLOCK words.
LOOK_BACK = 3
WORDS_PER_BLOCK = 1 << 16

_UPPER, _LOWER, _DIGIT = 1, 2, 4
_LENGTH_CLASSES = np.array([1, 2, 3, 4, 5, 8, 12, 16, 20, 32])
# Character class lookup table for all code points that UTF-8 encodes in one or two bytes.
_CLASSES = np.array(
    [
        _UPPER * c.isupper() + _LOWER * c.islower() + _DIGIT * c.isdigit()
        for c in map(chr, range(0x800))
    ]
)
_ASCII_CLASSES = bytes(_CLASSES[:128].tolist() + [0] * 128)


class Span(NamedTuple):
    """An entity span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


class SkipChainGraph(NamedTuple):
    """The words in a batch of texts, with their chain edges and skip edges."""

    words: WordSpans
    edges: tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

    def places(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each given word's row index, and its start and end code point offsets within that row's text."""
        data, text_starts, starts, ends, offsets = self.words
        rows = np.searchsorted(offsets, nodes, "right") - 1
        continuation_bytes = np.flatnonzero(data >> 6 == 0b10)
        byte_offsets = text_starts[rows], starts[nodes], ends[nodes]
        text_start, start, end = (
            pos - np.searchsorted(continuation_bytes, pos) for pos in byte_offsets
        )
        return rows, start - text_start, end - text_start

    def features(self) -> Iterator[np.ndarray]:
        """Yield blocks of feature hashes, with one row per template and one column per word."""
        data, text_starts, starts, ends, offsets = self.words
        for block_start in range(0, max(len(starts), 1), WORDS_PER_BLOCK):
            low, high = max(block_start - LOOK_BACK, 0), min(
                block_start + WORDS_PER_BLOCK + 1, len(starts)
            )
            begin, end = starts[low] if low else 0, (
                ends[high - 1] if high < len(starts) else len(data)
            )
            positions = (
                pos.clip(begin, end) - begin
                for pos in (text_starts, starts[low:high], ends[low:high])
            )
            with_context = _extract_features(
                WordSpans(data[begin:end], *positions, offsets.clip(low, high) - low)
            )
            yield with_context[:, block_start - low :][:, :WORDS_PER_BLOCK]


def build_graph(texts: pa.Array) -> SkipChainGraph:
    """Build the skip-chain graph over the full length of each text."""
    data, _, starts, ends, offsets = words = find_words(texts, ALPHANUMERIC)
    adjacent = np.flatnonzero(
        (starts[1:] - ends[:-1] == 1) & (data[ends[:-1]] != ord("\n"))
    ).astype(np.int32)
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    prefix_hashes = hash_spans(
        lowercased, starts, np.minimum(ends, starts + ALIKE_BYTES)
    )
    order = np.flatnonzero(ends - starts >= 3).astype(np.int32)
    order = order[np.argsort(prefix_hashes[order], kind="stable")]
    # A skip edge between adjacent words would form a two-edge cycle, in which a belief only reinforces itself.
    is_same_text = np.diff(offsets_to_row_indices(offsets)[order]) == 0
    matches = np.flatnonzero(
        (np.diff(prefix_hashes[order]) == 0) & is_same_text & (np.diff(order) > 1)
    )
    return SkipChainGraph(
        words, ((adjacent, adjacent + 1), (order[matches], order[matches + 1]))
    )


def _extract_features(words: WordSpans) -> np.ndarray:
    data, text_starts, starts, ends, offsets = words
    classes = np.frombuffer(bytearray(data).translate(_ASCII_CLASSES), np.uint8)
    lead_bytes = np.flatnonzero(data >> 5 == 0b110)
    classes[lead_bytes] = _CLASSES[
        (data[lead_bytes].astype(int) & 0x1F) << 6 | data[lead_bytes + 1] & 0x3F
    ]
    class_masks = np.bitwise_or.reduceat(classes, starts)
    rows = offsets_to_row_indices(offsets)
    nodes = np.arange(len(starts))
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    hashes = hash_spans(lowercased, starts, ends)
    shapes = (1 + class_masks + 8 * classes[starts]).astype(np.uint64)

    def get_neighbour(shift: int) -> tuple[np.ndarray, ...]:
        """Return the start, end, hash and shape of the word at ``shift``, padding text boundaries with empty words."""
        index = np.clip(nodes + shift, offsets[rows], offsets[rows + 1] - 1)
        exists = index == nodes + shift
        boundary = text_starts[rows + (shift > 0)]
        start = np.where(exists, starts[index], boundary)
        end = np.where(exists, ends[index], boundary)
        return start, end, exists * hashes[index], exists * shapes[index]

    _, _, prev3_word, _ = get_neighbour(-3)
    _, _, prev2_word, _ = get_neighbour(-2)
    _, prev_end, prev_word, prev_shape = get_neighbour(-1)
    start, end, word, shape = get_neighbour(0)
    next_start, next_end, _, next_shape = get_neighbour(1)
    sep_before = hash_spans(data, prev_end, start)
    sep_after = hash_spans(data, end, next_start)
    length_bucket, next_length_bucket = (
        np.searchsorted(_LENGTH_CLASSES, n, "right").astype(np.uint64)
        for n in (end - start, next_end - next_start)
    )
    templates = [
        (shape,),
        (word,),
        (shape, length_bucket),
        (prev_word, sep_before),
        (shape, prev_word),
        (prev2_word, prev_word),
        (shape, prev2_word, prev_word),
        (shape, prev2_word, prev_shape),
        (shape, prev3_word, prev2_word, prev_shape),
        (shape, sep_before, prev_shape),
        (shape, length_bucket, sep_before, sep_after),
        (shape, length_bucket, sep_after, next_shape, next_length_bucket),
    ]
    features = [
        reduce(
            lambda acc, part: mix64(acc * GOLDEN_RATIO_64 + part),
            parts,
            mix64(shape * 0 + template_id),
        )
        for template_id, parts in enumerate(templates, 1)
    ]
    return np.array(features).view(np.int64)


def propagate_beliefs(
    scores: np.ndarray, edges: Sequence, potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run loopy belief propagation and return per-word label marginals and expected label pair counts per edge type.

    ``scores`` and the marginals have one row per label.
    """
    beliefs = _exp_scores(scores)
    factors = np.exp(potentials)
    pair_counts = []
    messages = _pass_messages(beliefs, edges, factors)
    for edge_type, ((src, dst), factor) in enumerate(zip(edges, factors)):
        left = beliefs.take(src, axis=1) / messages[2 * edge_type + 1]
        right = beliefs.take(dst, axis=1) / messages[2 * edge_type]
        pair_counts.append(
            factor * (left / (left * (factor @ right)).sum(axis=0) @ right.T)
        )
    return beliefs, np.array(pair_counts)


def _exp_scores(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=0, initial=-np.inf))


def _pass_messages(
    beliefs: np.ndarray, edges: Sequence, factors: np.ndarray
) -> list[np.ndarray]:
    """Update ``beliefs`` in place from unary potentials to marginals, and return the final messages.

    Each word has at most one edge per type and direction, so each such group of messages can be sent at once.
    """
    channels = [
        direction
        for (src, dst), f in zip(edges, factors)
        for direction in ((src, dst, f.T), (dst, src, f))
    ]
    messages = [
        np.ones((len(beliefs), len(senders)), beliefs.dtype)
        for senders, _, _ in channels
    ]
    for _ in range(SWEEPS):
        for channel, (senders, receivers, factor) in enumerate(channels):
            outgoing = beliefs.take(senders, axis=1)
            outgoing /= messages[channel ^ 1]
            outgoing = factor.astype(beliefs.dtype) @ outgoing
            outgoing /= outgoing.sum(axis=0)
            for label, belief in enumerate(beliefs):
                belief[receivers] *= outgoing[label] / messages[channel][label]
            messages[channel] = outgoing
    beliefs /= beliefs.sum(axis=0)
    return messages


@dataclass(frozen=True)
class Tagger:
    """A skip-chain CRF entity tagger. Label 0 means no entity, and label ``n`` is ``kinds[n - 1]``. The last column of
    ``weights`` is all zeros, for unknown features. ``potentials`` holds the label pair scores of chain and skip edges.
    """

    kinds: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def _slots(self, features: np.ndarray) -> np.ndarray:
        return self._index.get_indexer(features.ravel()).reshape(features.shape)

    def _scores(self, feature_indices: np.ndarray) -> np.ndarray:
        return sum(
            self.weights.take(template_indices, axis=1)
            for template_indices in feature_indices
        )

    def _labelled(
        self, graph: SkipChainGraph, confidence: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's most likely label, and whether it is a confident entity with and without skip edges."""
        local_beliefs = np.hstack(
            [
                _exp_scores(self._scores(self._slots(block))).astype(np.float32)
                for block in graph.features()
            ]
        )
        beliefs = local_beliefs.copy()
        factors = np.exp(self.potentials)
        _pass_messages(beliefs, graph.edges, factors)
        labels = beliefs.argmax(axis=0)
        is_confident = (labels > 0) & (beliefs.max(axis=0) >= confidence)
        # Messages propagate one edge per sweep, so words more than SWEEPS edges away cannot affect a confident word.
        nearby_nodes = (
            np.flatnonzero(is_confident)[:, None] + np.arange(-SWEEPS, SWEEPS)
        ).ravel()
        src = graph.edges[0][0][np.isin(graph.edges[0][0], nearby_nodes)]
        _pass_messages(local_beliefs, [(src, src + 1)], factors[:1])
        return labels, is_confident & (
            local_beliefs[labels, np.arange(len(labels))] >= confidence
        )

    def tag(self, texts: pa.Array, confidence: float) -> list[list[Span]]:
        """Return the entity spans of each text: runs of adjacent words with the same predicted entity label.

        A span is kept if same-label edges connect it to a word that meets ``confidence`` both with and without skip
        edges. An entity is therefore reported wherever it recurs, but repetition alone does not create an entity.
        """
        graph = build_graph(texts)
        labels, is_confident = self._labelled(graph, confidence)
        same_label_edges = [
            np.array([a, b])[:, (labels[a] == labels[b]) & (labels[a] > 0)]
            for a, b in graph.edges
        ]
        is_entity = _is_reachable(is_confident, np.hstack(same_label_edges))
        continues_span = np.zeros(len(labels) + 1, bool)
        continues_span[same_label_edges[0][1]] = True
        first_words, last_words = (
            np.flatnonzero(is_entity & ~is_linked)
            for is_linked in (continues_span[:-1], continues_span[1:])
        )
        (rows, starts, _), (_, _, ends), spans = (
            graph.places(first_words),
            graph.places(last_words),
            [[] for _ in texts],
        )
        for row, label, start, end in zip(
            rows, labels[first_words], starts.tolist(), ends.tolist()
        ):
            spans[row].append(Span(self.kinds[label - 1], start, end))
        return spans

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        spans: Sequence[Sequence[Span]],
        steps: int = 80,
        learning_rate: float = 0.5,
        l2: float = 0.1,
    ) -> "Tagger":
        """Train on annotated texts by maximum likelihood, using Adam with expectations from belief propagation."""
        kinds = tuple(
            sorted({span.kind for annotations in spans for span in annotations})
        )
        graph = build_graph(pa.array(texts, pa.string()))
        num_labels = len(kinds) + 1
        rows, starts, _ = graph.places(np.arange(len(graph.words.starts)))
        labels = np.zeros(len(rows), int)
        positions = rows << 32 | starts
        hashes = np.hstack(list(graph.features()))
        for row, annotations in enumerate(spans):
            for kind, start, end in annotations:
                labels[
                    slice(
                        *np.searchsorted(
                            positions, [row << 32 | start, row << 32 | end]
                        )
                    )
                ] = (kinds.index(kind) + 1)

        # Drop features that occur in only one or two texts, as they would overfit to those texts' entities.
        occurrences = pd.DataFrame(
            {"feature": hashes.ravel(), "row": np.tile(rows, len(hashes))}
        )
        doc_frequency = occurrences.drop_duplicates()["feature"].value_counts()
        features = np.sort(doc_frequency.index[doc_frequency > 2].to_numpy())
        tagger = cls(
            kinds,
            features,
            np.zeros((num_labels, len(features) + 1)),
            np.zeros((2, num_labels, num_labels)),
        )

        feature_indices = tagger._slots(hashes)
        targets = np.eye(num_labels)[:, labels]
        observed_pairs = np.array(
            [targets[:, src] @ targets[:, dst].T for src, dst in graph.edges]
        )
        parameters = tagger.weights[:, :-1], tagger.potentials
        moments = [np.zeros((2, *values.shape)) for values in parameters]
        for step_size in np.linspace(learning_rate, 0, steps):
            marginals, expected_pairs = propagate_beliefs(
                tagger._scores(feature_indices), graph.edges, tagger.potentials
            )
            errors = np.tile(targets - marginals, len(feature_indices))
            weight_grad = np.array(
                [
                    np.bincount(feature_indices.ravel() + 1, row, len(features) + 1)[1:]
                    for row in errors
                ]
            )
            for values, (mean, mean_square), likelihood_grad in zip(
                parameters, moments, (weight_grad, observed_pairs - expected_pairs)
            ):
                gradient = likelihood_grad - l2 * values
                mean += 0.3 * (gradient - mean)
                mean_square += 0.1 * (gradient**2 - mean_square)
                values += step_size * mean / np.sqrt(mean_square + 0.1)
        return tagger


def _is_reachable(is_seed: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return whether each node is in the same connected component as a seed, using union-find with path compression."""
    roots = np.arange(len(is_seed))
    while np.diff(edge_roots := roots[edges], axis=0).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return np.isin(roots, roots[is_seed])
