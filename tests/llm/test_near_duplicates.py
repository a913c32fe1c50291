from random import Random

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm import near_duplicates, setsketch
from loanloom.llm.arrays import mix64
from loanloom.llm.components import connected_components
from loanloom.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    drop_residual_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    brute_force_components,
    with_conflicting_columns,
    words,
)


def shingles(text: str | None, width: int) -> set:
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def sketches(*sets: range) -> np.ndarray:
    elements = mix64(np.concatenate([np.array(members, np.uint64) for members in sets]))
    return setsketch.compute_sketches(elements, np.cumsum([0, *map(len, sets)]), 384)


def test_shingle_set_sizes_match_reference():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d a b c d A B C D",
        "É é",
        "abcdefghij abcdefghik x y z",
        "y" * 100_000,
    ]
    _, offsets = setsketch.build_shingle_sets(pa.array(texts), 4)
    assert np.diff(offsets).tolist() == [len(shingles(text, 4)) for text in texts]


def test_merged_sketches_equal_the_sketch_of_the_union():
    left, right, union, empty = sketches(
        range(700), range(400, 3000), range(3000), range(0)
    )
    assert (setsketch.merge(left, right) == union).all() and (
        setsketch.merge(left, empty) == left
    ).all()


def test_jaccard_estimate_is_accurate_and_prunes_only_dissimilar_sets():
    candidate_sets = [
        range(1000),
        range(100, 1100),
        range(800),
        range(500, 1500),
        range(5000, 6000),
    ]
    query_sketch, *candidate_sketches = sketches(range(1000), *candidate_sets)
    estimate, evidence = setsketch.estimate_jaccard(
        query_sketch,
        1000,
        np.array(candidate_sketches),
        np.array([*map(len, candidate_sets)]),
        0.8,
    )
    assert estimate == pytest.approx([1, 9 / 11, 0.8, 1 / 3, 0], abs=0.07)
    assert (evidence[:3] < 5).all() and (evidence[3:] > 100).all()


def test_rejects_threshold_too_low_for_register_count():
    with pytest.raises(ValueError):
        NearDuplicateConfig(percent=1, registers=16)


def test_groups_match_brute_force_with_small_cells_and_no_broadcast(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_CELL", 4000)
    monkeypatch.setattr(near_duplicates, "VISITORS_PER_TASK", 20)
    rng = Random(1)
    base_doc = words(rng, 100)
    passage = words(rng, 60)
    chain = [words(rng, 80)]
    boundary_doc = words(rng, 13)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [
        apply_random_edits(rng, base_doc, rng.randint(0, 5)) for _ in range(150)
    ]
    shared_passage_docs = [passage + words(rng, rng.randint(4, 40)) for _ in range(60)]
    long_doc = words(rng, 30_000)
    word_lists = [
        *variants,
        *chain,
        *shared_passage_docs,
        boundary_doc,
        boundary_doc[:11],
        boundary_doc[:9],
        long_doc,
        apply_random_edits(rng, long_doc, 200),
        ["a"],
        ["A"],
    ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    shingle_sets = {doc_id - 9: shingles(text, 4) for doc_id, text in enumerate(texts)}

    def is_similar(left_id: int, right_id: int) -> bool:
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        return overlap > 0 and 100 * overlap >= 80 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        )

    expected = brute_force_components(list(shingle_sets), is_similar)
    actual = find_near_duplicate_groups(
        documents(spark, texts, list(shingle_sets)),
        NearDuplicateConfig(shingle_words=4),
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (i, len(shingle_sets[i]), root, i == root) for i, root in expected.items()
    ]


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    text = " ".join(words(Random(2), 200))
    df = with_conflicting_columns(
        documents(
            spark, [text, text, f"{text} more", text, None, ""], [4, 4, 5, None, 6, 7]
        )
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        4,
        6,
        7,
        None,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = Random(3).sample(range(3000), 3000)
    edges_df = spark.createDataFrame(pa.table({"node": nodes[:-1], "other": nodes[1:]}))
    assert dict(connected_components(edges_df).frame.collect()) == dict.fromkeys(
        range(1, 3000), 0
    )


def test_drops_residual_duplicates_unless_first_or_not_derived_from_original(spark):
    lines = [" ".join(words(Random(seed), 12)) for seed in range(40)]
    originals_df = documents(
        spark, ["\n".join([*lines, f"ending {i}"]) for i in range(5)]
    )
    df = with_conflicting_columns(
        documents(
            spark,
            ["ending 1", "ending 2", "anew", None, "ending 2"],
            [1, 2, 3, 4, None],
        )
    )
    deduped_df = drop_residual_duplicates(df, originals_df)
    assert deduped_df.dtypes == df.dtypes and {
        row.doc_id for row in deduped_df.collect()
    } == {1, 3, 4, None}
