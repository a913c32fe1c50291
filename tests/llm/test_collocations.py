import re
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from loanloom.llm import collocations as mining_module
from loanloom.llm.collocations import (
    CollocationConfig,
    find_collocations,
    extend_occurrences,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)


def reference_collocations(texts, langs, config: CollocationConfig) -> list[tuple]:
    """Compute the expected collocations by counting every n-gram."""
    counts = defaultdict(Counter)
    for text, lang in zip(texts, langs):
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            tokens = tuple(re.findall(rb"[^ \t]+", segment))
            for size in range(1, config.max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(tokens[offset:] for offset in range(size)))
                )
    rows = []
    for lang, freq in counts.items():
        candidates = [
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= config.min_count
        ]
        subphrases = (
            (p[i:j], p)
            for p in candidates
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
        )
        subsumed = {
            sub
            for sub, p in subphrases
            if sub != p and 100 * freq[p] >= config.subsumed_percent * freq[sub]
        }
        scored = []
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        for p in set(candidates) - subsumed:
            split_scores = (
                (10**6 * freq[p] ** 2 // (freq[p[:k]] * freq[p[k:]]), k)
                for k in range(1, len(p))
            )
            score, k = min(split_scores)
            scored.append((-score, -freq[p], b" ".join(p), freq[p[:k]], freq[p[k:]]))
        for rank, (score, neg_count, phrase, prefix_count, suffix_count) in enumerate(
            sorted(scored)[: config.top], 1
        ):
            rows.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    prefix_count,
                    suffix_count,
                    total_words,
                    -score,
                )
            )
    return sorted(rows)


def run_collocations(
    spark, texts, langs, config: CollocationConfig, ids=None
) -> list[tuple]:
    return sorted(
        map(
            tuple,
            find_collocations(
                with_conflicting_columns(documents(spark, texts, ids, lang=langs)),
                config,
            ).collect(),
        )
    )


@pytest.fixture(scope="module")
def corpus():
    rng = Random(1)
    phrases = [" ".join(words(rng, size)) for size in (2, 2, 3, 3, 4, 5)]
    fragments = [
        *phrases,
        *words(rng, 25),
        *["the"] * 9,
        "The",
        "É",
        "é",
        "a\xa0b",
        "😀",
        "￮",
        *".,;:!?\n\r\x0b\t",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[0],
        "ha " * 12,
        " ".join(rng.choices(fragments[:40], k=30_000)),
    ]
    return texts, rng.choices(["en", "en", "de", "und", "", None], k=len(texts))


def test_matches_reference_with_edge_case_long_and_duplicate_rows(spark, corpus):
    ids = [None, None, 2, 2, *range(4, len(corpus[0]))]
    config = CollocationConfig(min_count=4, top=150)
    assert run_collocations(spark, *corpus, config, ids) == reference_collocations(
        *corpus, config
    )


@pytest.mark.parametrize("max_words", [2, 4])
def test_matches_reference_with_small_blocks_and_no_broadcast(
    spark, corpus, monkeypatch, nothing_is_small, max_words
):
    monkeypatch.setattr(mining_module, "BLOCK_BYTES", 3000)
    config = CollocationConfig(min_count=5, max_words=max_words, subsumed_percent=70)
    assert run_collocations(spark, *corpus, config) == reference_collocations(
        *corpus, config
    )


def test_counts_overlapping_ngrams_and_breaks_ties_by_count_then_byte_order(spark):
    texts = ["😀 x. ￮ y. b c, d e. d e", "😀 x! ￮ y; B C? d e", "ha ha ha ha"]
    actual = [
        row[1:6]
        for row in run_collocations(
            spark, texts, ["en"] * 3, CollocationConfig(min_count=2)
        )
    ]
    assert actual == [
        (1, "d e", 3, 3, 3),
        (2, "b c", 2, 2, 2),
        (3, "￮ y", 2, 2, 2),
        (4, "😀 x", 2, 2, 2),
        (5, "ha ha ha", 2, 4, 3),
    ]


def test_min_split_score_is_exact_beyond_int64_and_picks_first_split_on_tie(spark):
    count = 10**12 + 1
    prefix_count = 3 * 10**12 + 3
    suffix_count = 7 * 10**13
    schema = "count long, firsts array<long>, rests array<long>"
    df = spark.createDataFrame(
        [(count, [prefix_count, suffix_count], [suffix_count, prefix_count])], schema
    )
    assert df.select(mining_module._min_split_score()).first()[0] == (
        10**6 * count * count // (prefix_count * suffix_count),
        0,
        prefix_count,
        suffix_count,
    )


def test_extend_occurrences_requires_adjacent_positions_in_same_segment():
    occurrences = pa.table(
        {
            "piece": [0, 0, 0, 1, 1, 1],
            "position": [0, 1, 3, 4, 5, 6],
            "item": [7, 8, 9, 7, 7, 8],
        }
    )
    assert [
        tuple(row.values()) for row in extend_occurrences(occurrences).to_pylist()
    ] == [(0, 0, 7, 8), (1, 4, 7, 7), (1, 5, 7, 8)]


def test_texts_without_words_or_frequent_phrases_return_no_rows(spark):
    assert (
        run_collocations(
            spark, [None, "?!", "once only"], ["en"] * 3, CollocationConfig()
        )
        == []
    )


def test_empty_input_returns_no_rows(spark):
    assert run_collocations(spark, [], [], CollocationConfig()) == []
