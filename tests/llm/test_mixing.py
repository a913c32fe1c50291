from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm import queries
from loanloom.llm.domains import DomainClassifier, train_domain_classifier
from loanloom.llm.mixing import (
    MixtureConfig,
    resample_documents,
    compute_mixing_rates,
    tempered_source_shares,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)


def make_mixed_text(rng: Random, word_count: int, number_count: int) -> str:
    return " ".join(
        [
            *words(rng, word_count),
            *(str(rng.randrange(10**6)) for _ in range(number_count)),
        ]
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rng = Random(1)
    texts = [
        *(make_mixed_text(rng, 60, 0) for _ in range(40)),
        *(make_mixed_text(rng, 0, 60) for _ in range(40)),
        None,
        "x",
    ]
    return train_domain_classifier(
        documents(
            spark, texts, domain=["prose"] * 40 + ["figures"] * 40 + ["prose", None]
        )
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(2)
    compositions = (
        [(rng.randint(20, 200), 0) for _ in range(300)]
        + [(0, 60)] * 60
        + [(45, 15)] * 40
        + [(3000, 0)]
    )
    texts = [
        *(make_mixed_text(rng, *counts) for counts in compositions),
        *EDGE_CASE_TEXTS,
    ]
    return documents(
        spark, texts, source=rng.choices(["hot", "rare", None], [6, 3, 1], k=len(texts))
    )


def expected_tokens(rows: list, memberships) -> np.ndarray:
    return (
        np.array([row.n_tokens * row.rate for row in rows])
        @ np.array(memberships)
        / sum(row.n_tokens for row in rows)
    )


def test_mixed_domain_texts_get_soft_posteriors(classifier):
    rng = Random(3)
    figures_probs = classifier.posteriors(
        pa.array(
            [make_mixed_text(rng, *counts) for counts in ((60, 0), (35, 25), (0, 60))]
        )
    )[:, 0]
    assert classifier.domains == ("figures", "prose")
    assert figures_probs[0] < 0.02 < figures_probs[1] < 0.98 < figures_probs[2]


def test_expected_tokens_meet_domain_and_source_targets(classifier, corpus):
    config = MixtureConfig(
        {"prose": 0.7, "figures": 0.3}, {"hot": 0.4, "rare": 0.5}, size=0.8
    )
    rows = compute_mixing_rates(corpus, classifier, config).collect()
    achieved = expected_tokens(
        rows,
        [[*row.posteriors, row.source == "hot", row.source == "rare"] for row in rows],
    )
    assert achieved / 0.8 == pytest.approx([0.3, 0.7, 0.4, 0.5], abs=1e-3)
    assert (
        all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
        and len(rows) == corpus.count()
    )


def test_infeasible_targets_yield_least_squares_optimum(classifier, corpus):
    config = MixtureConfig(
        {"prose": 0.1, "figures": 0.8, "unknown": 0.1}, size=0.9, max_rate=1.0
    )
    rows = compute_mixing_rates(corpus, classifier, config).collect()
    posteriors = np.array([row.posteriors for row in rows])
    rates = np.array([row.rate for row in rows])
    residual = expected_tokens(rows, posteriors) - 0.9 * np.array([0.8, 0.1])
    gradient = (
        posteriors
        @ residual
        * [row.n_tokens for row in rows]
        / sum(row.n_tokens for row in rows)
    )
    # The loss is convex, so no feasible rates can reduce it by more than this duality gap.
    assert gradient @ (rates - (gradient < 0)) < 1e-3 * (residual @ residual)


@pytest.mark.filterwarnings("ignore:The shares still miss")
def test_achieved_shares_and_residual_match_dense_solver(classifier, corpus):
    config = MixtureConfig({"prose": 0.3, "figures": 0.7}, size=0.9, max_rate=1.2)
    rows = compute_mixing_rates(corpus, classifier, config).collect()
    token_counts = np.array([row.n_tokens for row in rows])
    posteriors = np.array([row.posteriors for row in rows])
    columns = posteriors * token_counts[:, None] / token_counts.sum()
    targets = 0.9 * np.array([0.7, 0.3])
    rates, residual = np.zeros(len(rows)), -targets
    for _ in range(200):
        for i, column in enumerate(columns):
            best_rate = min(
                max(rates[i] - column @ residual / (column @ column), 0), 1.2
            )
            rates[i], residual = best_rate, residual + (best_rate - rates[i]) * column
    assert expected_tokens(rows, posteriors) == pytest.approx(
        targets + residual, abs=2e-3
    )
    assert [row.miss for row in rows] == pytest.approx(
        [np.abs(residual).max() / 0.9] * len(rows), abs=3e-3
    )


def test_warns_when_not_converged_within_max_steps(classifier, corpus):
    with pytest.warns(UserWarning, match="max_steps"):
        rates_df = compute_mixing_rates(
            corpus,
            classifier,
            MixtureConfig({"prose": 0.1, "figures": 0.9}, max_steps=0),
        )
    assert rates_df.first().miss > 0.1


def test_counts_all_tokens_of_long_text_and_breaks_ties_by_domain_order(
    spark, classifier
):
    uniform_classifier = DomainClassifier(
        classifier.domains, 0 * classifier.weights, np.zeros(2)
    )
    [row] = compute_mixing_rates(
        documents(spark, [" the" * 500_000], source=["s"]),
        uniform_classifier,
        MixtureConfig({}),
    ).collect()
    assert (row.n_tokens, row.domain, row.posteriors) == (
        500_001,
        "figures",
        [0.5, 0.5],
    )


def test_resampling_replicates_rows_and_preserves_columns(
    spark, classifier, nothing_is_small
):
    df = with_conflicting_columns(
        documents(
            spark, ["a", "a", None, "b"], [1, 1, 2, None], source=["s", "s", None, "s"]
        )
    )
    resampled_df = resample_documents(df, classifier, MixtureConfig({}, size=2.0))
    assert Counter(resampled_df.collect()) == Counter(df.collect() * 2)


def test_handles_empty_input_and_untrained_classifier(spark):
    empty_df = documents(spark, [], domain=[], source=[])
    untrained = train_domain_classifier(empty_df)
    config = MixtureConfig({"prose": 1.0}, {"s": 1.0})
    assert (
        compute_mixing_rates(empty_df, untrained, config).collect()
        == []
        == tempered_source_shares(empty_df).collect()
    )
    [row] = compute_mixing_rates(
        documents(spark, [None], source=["s"]), untrained, config
    ).collect()
    assert (row.n_tokens, row.domain, row.rate, row.copies) == (1, None, 1.0, 1)


def test_tempering_downweights_dominant_source(spark):
    df = documents(spark, ["x" * 81, "x" * 9, "x" * 10], source=["hot", "rare", None])
    assert dict(tempered_source_shares(df).collect()) == pytest.approx(
        {"hot": 0.9 * 9 / 12, "rare": 0.9 * 3 / 12}
    )


def test_long_tail_sources_reach_their_tempered_shares(spark, classifier):
    rng = Random(4)
    sources = ["hot"] * 600 + [f"tail {i}" for i in range(1500)]
    texts = [make_mixed_text(rng, 30, 0) for _ in sources]
    df = documents(spark, texts, source=sources)
    config = MixtureConfig({"prose": 1.0}, tempered_source_shares(df))
    rows = compute_mixing_rates(df, classifier, config).collect()
    source_sizes = Counter()
    achieved_tokens = Counter()
    for row in rows:
        source_sizes[row.source] += len(texts[row.doc_id])
        achieved_tokens[row.source] += row.n_tokens * row.rate
    scale = sum(row.n_tokens for row in rows) / sum(
        size**0.5 for size in source_sizes.values()
    )
    assert dict(achieved_tokens) == pytest.approx(
        {source: scale * size**0.5 for source, size in source_sizes.items()}, rel=0.01
    )


def test_source_targets_are_met_without_broadcast(spark, classifier, nothing_is_small):
    df = documents(spark, ["a"] * 10, source=["hot"] * 6 + ["rare"] + [None] * 3)
    rows = sorted(
        compute_mixing_rates(
            df, classifier, MixtureConfig({}, {"hot": 0.3, "rare": 0.2, "absent": 0.1})
        ).collect()
    )
    assert [row.rate for row in rows] == pytest.approx([0.5] * 6 + [2] + [1] * 3)


def test_rejects_shares_summing_above_one():
    with pytest.raises(ValueError):
        MixtureConfig({"prose": 0.7, "figures": 0.7})


def test_sample_corpus_meets_default_domain_shares(spark, corpus_dir):
    labelled_df = queries.read(spark, corpus_dir, "labels").join(
        queries.read(spark, corpus_dir, "documents"), "doc_id"
    )
    languages = dict(
        labelled_df.filter(queries.is_held_out())
        .filter("quality = 1")
        .select("doc_id", "lang")
        .collect()
    )
    rows = queries.mixture_rates(spark, corpus_dir).collect()
    targets = [share for _, share in sorted(queries.DOMAIN_SHARES.items())]
    assert expected_tokens(rows, [row.posteriors for row in rows]) == pytest.approx(
        targets, abs=1e-3
    )
    assert (
        np.mean(
            [
                row.domain == languages[row.doc_id]
                for row in rows
                if row.doc_id in languages
            ]
        )
        > 0.9
    )
