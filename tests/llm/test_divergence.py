import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from loanloom.llm import divergence
from loanloom.llm.divergence import (
    DivergenceConfig,
    build_term_stripes,
    probabilities,
    compute_source_divergence,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)


def reference_divergence(
    texts, langs, sources, config: DivergenceConfig
) -> list[tuple]:
    """Compute the expected divergence rows in pure Python with exact integer arithmetic."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freq = defaultdict(Counter)
    for text, lang, source in zip(texts, langs, sources):
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        term_counts[lang or ""][source or ""].update(terms)
        doc_freq[lang or ""].update(set(terms))

    def compute_distribution(counter: Counter, vocabulary: list) -> dict:
        total = sum(counter[term] + config.smoothing for term in vocabulary)
        return {
            term: 1 + 10**9 * (counter[term] + config.smoothing) // total
            for term in vocabulary
        }

    rows = []
    for lang, by_source in term_counts.items():
        vocabulary = [
            term
            for term, doc_count in doc_freq[lang].items()
            if doc_count >= config.min_documents
        ]
        lang_probs = compute_distribution(
            sum(by_source.values(), Counter()), vocabulary
        )
        source_probs = {
            source: compute_distribution(counter, vocabulary)
            for source, counter in by_source.items()
        }
        for source, p in source_probs.items():
            pairs = [
                (sum(abs(p[t] - q[t]) for t in vocabulary), name.encode())
                for name, q in source_probs.items()
                if name != source
            ]
            terms = [
                (p[t] - lang_probs[t], t)
                for t in vocabulary
                if by_source[source][t] and p[t] > lang_probs[t]
            ]
            for part, items, limit in (
                ("pair", pairs, None),
                ("term", terms, config.top_terms),
            ):
                ranked = enumerate(
                    sorted(items, key=lambda item: (-item[0], item[1]))[:limit], 1
                )
                rows += [
                    (lang, source, part, item.decode(), value, rank)
                    for rank, (value, item) in ranked
                ]
    return sorted(rows)


def run_source_divergence(
    spark, texts, langs, sources, config: DivergenceConfig, ids=None
) -> list[tuple]:
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids, lang=langs, source=sources)
    )
    return sorted(map(tuple, compute_source_divergence(docs_df, config).collect()))


def make_corpus(source_count: int):
    rng = Random(source_count)
    vocabulary = [*words(rng, 80), "Über", "ÜBER", "日本", "￮", "😀", "A1b_c"]
    texts = [
        " ".join(rng.choices(vocabulary[: rng.randint(5, 86)], k=rng.randint(0, 40)))
        for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0], " ".join(rng.choices(vocabulary, k=200_000))]
    langs = rng.choices(["en", "en", "de", "", None], k=len(texts))
    return (
        texts,
        langs,
        rng.choices(
            [None, *["hot"] * source_count, *words(rng, source_count)], k=len(texts)
        ),
    )


def test_matches_reference_with_edge_case_long_and_duplicate_rows(spark):
    texts, langs, sources = make_corpus(4)
    config = DivergenceConfig(min_documents=6, top_terms=7)
    ids = [None, 1, 1, *range(3, len(texts))]
    assert run_source_divergence(
        spark, texts, langs, sources, config, ids
    ) == reference_divergence(texts, langs, sources, config)


def test_matches_reference_with_spilling_tiling_and_sharding(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(divergence, "SPILL_BYTES", 4000)
    monkeypatch.setattr(divergence, "SOURCES_PER_TILE", 7)
    monkeypatch.setattr(divergence, "ENTRIES_PER_CELL", 150)
    texts, langs, sources = make_corpus(30)
    config = DivergenceConfig(min_documents=3, smoothing=1, top_terms=4)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        assert run_source_divergence(
            spark, texts, langs, sources, config
        ) == reference_divergence(texts, langs, sources, config)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_breaks_ties_by_byte_order_and_keeps_pairs_for_groups_without_terms(spark):
    texts = ["😀 ￮ b", "x", "12", None, "?"]
    langs = ["a", "a", "a", "b", "b"]
    sources = list("pqrst")
    actual = run_source_divergence(
        spark, texts, langs, sources, DivergenceConfig(min_documents=1)
    )
    assert actual == reference_divergence(
        texts, langs, sources, DivergenceConfig(min_documents=1)
    )
    assert {row[3]: row[5] for row in actual if row[1:3] == ("p", "term")} == {
        "b": 1,
        "￮": 2,
        "😀": 3,
    }
    assert [row for row in actual if row[0] == "b"] == [
        ("b", "s", "pair", "t", 0, 1),
        ("b", "t", "pair", "s", 0, 1),
    ]


def test_term_stripes_hold_document_frequency_and_counts_by_source(spark):
    docs_df = documents(
        spark, ["to TO to", "to be", "be"], lang=["en"] * 3, source=["a", "b", "b"]
    )
    actual = {
        row.term: (row.frequency, dict(zip(row.sources, row.counts)))
        for row in build_term_stripes(docs_df, 2).collect()
    }
    assert actual == {"to": (2, {"a": 3, "b": 1}), "be": (2, {"b": 2})}


def test_probabilities_are_exact_when_product_exceeds_int64():
    counts = [0, 10**10 + 7, 3 * 10**14 + 1]
    total_tokens = 9 * 10**14 + 11
    expected = [
        1 + 10**9 * (count + 5) // (total_tokens + 5 * 10**8) for count in counts
    ]
    assert probabilities(np.array(counts), total_tokens, 10**8, 5).tolist() == expected


def test_empty_input_returns_no_rows(spark):
    assert run_source_divergence(spark, [], [], [], DivergenceConfig()) == []


def test_config_rejects_zero_smoothing():
    with pytest.raises(ValueError):
        DivergenceConfig(smoothing=0)
