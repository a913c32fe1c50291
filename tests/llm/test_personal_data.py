"""Tests for PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

import re
import tracemalloc
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last, inline

from loanloom.llm import queries, skip_chain
from loanloom.llm.mentions import inject_mentions
from loanloom.llm.personal_data import (
    find_personal_data,
    find_pattern_spans,
    generate_synthetic_examples,
    redact,
    train_tagger,
)
from loanloom.llm.skip_chain import Span, Tagger, propagate_beliefs
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "_",
    "1",
    "255",
    "256",
    "007",
    "b.c",
    "1.2.3",
    "4111",
    "4111111111111111",
]


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            int(c)
            for pos, digit in enumerate(digits[::-1])
            for c in str(int(digit) * (1 + pos % 2))
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda match, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match, digits: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match, digits: 8 <= len(digits) <= 15),
}


@pytest.fixture(scope="module")
def tagger(spark, corpus_dir):
    return train_tagger(
        generate_synthetic_examples(
            queries.read(spark, corpus_dir, "documents").filter("doc_id % 2 = 0")
        )
    )


@pytest.fixture(scope="module")
def unseen_texts(spark, corpus_dir):
    return [
        row.text
        for row in queries.read(spark, corpus_dir, "documents")
        .filter("doc_id % 2 = 1")
        .collect()
    ]


def get_tagged_spans(tagger: Tagger, text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in tagger.tag(pa.array([text]), 0.8)[0]
    ]


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_linear_time_matcher_agrees_with_reference_regexes(text):
    assert find_pattern_spans(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.mark.parametrize(
    ("skips", "tolerance"),
    [([(0, 3)], 1e-9), ([(0, 3), (2, 4)], 0.02)],
    ids=["tree", "loop"],
)
def test_belief_propagation_matches_enumeration(skips, tolerance):
    rng = np.random.default_rng(1)
    edges_by_kind = [[(0, 1), (1, 2), (3, 4)], skips]
    scores = rng.normal(size=(3, 5))
    potentials = rng.normal(size=(2, 3, 3)) / 2
    node_marginals = np.zeros((3, 5))
    edge_marginals = np.zeros((2, 3, 3))
    for labels in product(range(3), repeat=5):
        potential_indices = [
            (kind, labels[src], labels[dst])
            for kind, edges in enumerate(edges_by_kind)
            for src, dst in edges
        ]
        weight = np.exp(
            scores[labels, range(5)].sum()
            + sum(potentials[index] for index in potential_indices)
        )
        node_marginals[labels, range(5)] += weight
        for index in potential_indices:
            edge_marginals[index] += weight
    actual = propagate_beliefs(
        scores, [np.array(edges).T for edges in edges_by_kind], potentials
    )
    for estimate, exact in zip(actual, (node_marginals, edge_marginals)):
        assert estimate == pytest.approx(
            exact / node_marginals[:, 0].sum(), abs=tolerance
        )


def test_distant_mention_without_cue_is_detected_only_via_skip_edge(tagger):
    filler = "of the thing and " * 500
    text = f"to Mrs. Ödile Quarn of {filler}and Quarn of the Velmor and"
    assert get_tagged_spans(tagger, text) == [
        ("name", "Ödile Quarn"),
        ("name", "Quarn"),
    ]
    assert (
        get_tagged_spans(
            tagger, f"to Ödile Quarn of {filler}and Quarn of the Velmor and"
        )
        == []
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("and my name is john of the", [("name", "john")]),
        ("the password: swordfish and the", [("secret", "swordfish")]),
        (
            "to Mrs. Quarn of the thing and quarn of the",
            [("name", "Quarn"), ("name", "quarn")],
        ),
        pytest.param(
            "and my name is שרה of the",
            [("name", "שרה")],
            marks=pytest.mark.xfail(
                reason="A tagger trained on planted mentions alone misses this caseless name."
            ),
        ),
    ],
)
def test_detects_entities_without_uppercase_or_digits(tagger, text, expected):
    assert get_tagged_spans(tagger, text) == expected


def test_learns_names_in_caseless_script_from_annotations():
    names = ["דוד", "רחל", "משה", "לאה", "יעל", "רות"]
    trained_tagger = Tagger.fit(
        [f"שלום שמי {name} ואני כאן" for name in names],
        [[Span("name", 9, 12)]] * len(names),
    )
    assert get_tagged_spans(trained_tagger, "שלום שמי שרה ואני כאן") == [
        ("name", "שרה")
    ]


def test_recall_and_precision_are_high_on_unseen_texts(tagger, unseen_texts):
    rng = Random(1)
    texts, expected_spans = zip(
        *(inject_mentions(text.split(" "), rng) for text in unseen_texts)
    )
    predicted_spans = tagger.tag(pa.array(texts), 0.8)
    true_positives = sum(
        len(set(predicted) & set(expected))
        for predicted, expected in zip(predicted_spans, expected_spans)
    )
    assert true_positives > 0.85 * sum(
        map(len, expected_spans)
    ) and true_positives > 0.9 * sum(map(len, predicted_spans))


def test_false_positives_are_rare_on_clean_unseen_texts(tagger, unseen_texts):
    clean_texts = [text for text in unseen_texts if not re.search("[0-9]", text)]
    assert (
        len(clean_texts) > 300
        and sum(map(bool, tagger.tag(pa.array(clean_texts), 0.8))) <= 1
    )


def test_detects_all_secrets_in_full_documents_with_high_precision(
    spark, tagger, data_root
):
    corpus_df = queries.read(spark, str(data_root / "sf0.1"), "documents")
    secret_pattern = re.compile('token = "([0-9a-f]+)"', re.IGNORECASE)
    secrets = {
        (row.doc_id, *match.span(1))
        for row in corpus_df.collect()
        for match in secret_pattern.finditer(row.text or "")
    }
    actual = (
        find_personal_data(corpus_df, tagger)
        .select("doc_id", inline("spans"))
        .filter("NOT by_pattern")
        .collect()
    )
    assert (
        secrets <= {(row.doc_id, row.start, row.end) for row in actual}
        and len(secrets) >= 0.9 * len(actual) > 100
    )


def test_repeated_word_is_tagged_only_when_one_mention_has_a_cue(tagger):
    repeated_text = "and Quarn of the thing " * 200
    assert get_tagged_spans(tagger, repeated_text) == []
    assert (
        get_tagged_spans(tagger, f"to Mrs. Quarn of the {repeated_text[:115]}")
        == [("name", "Quarn")] * 6
    )


def test_features_are_independent_of_block_size(monkeypatch):
    graph = skip_chain.build_graph(
        pa.array(
            [
                *EDGE_CASE_TEXTS,
                "  one, Two. 3 four five six!! ",
                None,
                "- é seven",
                "...",
            ]
        )
    )
    [expected] = graph.features()
    for block_size in (1, 2, 5):
        monkeypatch.setattr(skip_chain, "WORDS_PER_BLOCK", block_size)
        assert np.array_equal(np.hstack(list(graph.features())), expected)


def test_tags_entire_ten_megabyte_text_in_bounded_memory(tagger, unseen_texts):
    filler = " ".join(
        text for text in unseen_texts if text.isascii() and not re.search("[0-9]", text)
    )
    text = (filler * (10**7 // len(filler) + 1))[: 10**7] + " to Mrs. Quarn of the"
    text_array = pa.array([text])
    tracemalloc.start()
    [spans] = tagger.tag(text_array, 0.8)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert text[spans[-1].start : spans[-1].end] == "Quarn" and peak_bytes < 300 << 20


def test_spans_are_correct_for_edge_case_and_very_long_texts(spark, tagger):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 500_000 + "@",
        "1" * 500_000 + ".1.1.1",
        '😀 é a@b.co, Dr. Wexley of the token = "9f8e7d6c5b4a3f2e1d0c" of',
    ]
    df = with_conflicting_columns(
        documents(spark, [*texts, texts[-1]], [*range(len(texts)), None])
    )
    *clean_rows, pii_row, null_id_row = (
        find_personal_data(df, tagger).orderBy(asc_nulls_last("doc_id")).collect()
    )
    assert [row.spans for row in clean_rows] == [[]] * len(
        clean_rows
    ) and pii_row.spans == null_id_row.spans
    assert tuple(pii_row.spans[0]) == ("email", 4, 10, True)
    assert (
        redact(texts[-1], pii_row.spans)
        == '😀 é [email], Dr. [name] of the token = "[secret]" of'
    )


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [None, "+1 555 010 9999, x@y.org 10.0.0.1 10.0.0.256 and 4111-1111-1111-1111"],
    ],
)
def test_query_returns_counts_and_digest_of_pattern_spans(spark, out, texts):
    documents(spark, texts).write.parquet(f"{out}/documents.parquet")
    digests = [
        sha256(spans).hexdigest()
        for spans in (b"", b"email:17:24,ip:25:33,card:49:68,phone:0:15")
    ]
    expected = [(0, 0, 0, 0, 0, digests[0]), (1, 1, 1, 1, 1, digests[1])][: len(texts)]
    assert (
        sorted(row[:6] for row in queries.personal_data_spans(spark, out).collect())
        == expected
    )
