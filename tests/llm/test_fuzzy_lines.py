import struct
from collections import Counter
from contextlib import contextmanager
from functools import cache
from itertools import combinations, pairwise
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    least,
    levenshtein,
    lit,
    raise_error,
    when,
    xxhash64,
)

from loanloom.llm import edit_similarity, fuzzy_lines
from loanloom.llm.fuzzy_lines import (
    LineSimilarityConfig,
    dedup_lines,
    drop_repeated_lines,
)
from loanloom.llm.line_prints import SIMHASH_COLUMNS, compute_line_digests, fingerprints
from loanloom.runtime import get_shared_dir
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    brute_force_components,
    with_conflicting_columns,
    words,
)


def normal_form(line: str) -> str:
    spaced = regex.sub(r"[ \t-\r\p{Z}]+", " ", line.lower()) + " "
    return (
        spaced.replace(". ", " ").replace(", ", " ").strip(" ")
        if regex.search(r"[\p{L}\p{N}]", line)
        else ""
    )


def simhashes(form: str) -> list[int]:
    def hash_features(features: list[str]) -> set[int]:
        return {
            struct.unpack(">i", xxhash.xxh64_digest(feature.encode(), seed=42)[:4])[0]
            for feature in features
        }

    def rehash(feature_hash: int, index: int) -> int:
        return xxhash.xxh64_intdigest(
            struct.pack("<i", index),
            xxhash.xxh64_intdigest(struct.pack("<i", feature_hash), 42),
        )

    def is_anchor(pos: int) -> bool:
        is_fallback_anchor = (
            (line[pos] in "ae0" or not line[pos].isascii())
            and pos > 15
            and " " not in line[pos - 15 : pos]
        )
        return line[pos] == " " or is_fallback_anchor

    line = f"   {form}   "
    if len(form) <= 64:
        tokens, ngrams = (
            [line[pos : pos + size] for pos in range(len(line) - size + 1)]
            for size in (3, 6)
        )
    else:
        tokens = regex.findall("[^ ]{4,12}", line)
        ngrams = [
            line[pos - 4 : pos + 6] for pos in range(4, len(line) - 5) if is_anchor(pos)
        ]
    sampled_ngrams = {
        ngram
        for rank, ngram in enumerate(sorted(hash_features(ngrams)))
        if ngram % 4 == 0 or rank == 0
    }
    feature_hashes = sorted(hash_features(tokens) | sampled_ngrams)[:127]
    hash_lists = [
        [rehash(feature_hash, index) for feature_hash in feature_hashes]
        for index in range(4)
    ]
    return [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
        for hashes in hash_lists
    ]


def edit_distance(left: str, right: str) -> int:
    offsets = np.arange(len(right) + 1)
    code_points = np.array([*map(ord, right)])
    row = offsets
    for char in left:
        row = np.concatenate(
            [
                row[:1] + 1,
                np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char))),
            ]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


@cache
def bigrams(form: str) -> Counter:
    return Counter(pairwise(form))


def brute_force_deduplicate(texts: list) -> list:
    def is_similar(left: str, right: str) -> bool:
        max_edits = max(len(left), len(right)) // 5
        # An edit changes at most two bigrams, so this prefilter has no false negatives.
        if (
            max(
                (bigrams(a) - bigrams(b)).total()
                for a, b in ((left, right), (right, left))
            )
            > 2 * max_edits
        ):
            return False
        return edit_distance(left, right) <= max_edits

    normalized_lines = {
        normal_form(line) for text in texts for line in (text or "").split("\n")
    } - {""}
    groups = brute_force_components(sorted(normalized_lines), is_similar)
    seen = set()

    def is_first_occurrence(line: str) -> bool:
        group = groups.get(normal_form(line))
        is_first = group is None or group not in seen
        seen.add(group)
        return is_first

    return [
        text and "\n".join(filter(is_first_occurrence, text.split("\n")))
        for text in texts
    ]


@pytest.mark.parametrize("lines", [0, 10**6, 10**9, 10**12])
def test_any_three_bit_flips_are_excluded_by_some_mask(lines):
    for masks in (
        LineSimilarityConfig().key_masks(lines),
        LineSimilarityConfig().split_masks(),
    ):
        for bits in combinations(range(64), 3):
            flipped = sum(1 << bit for bit in bits)
            assert any(mask & flipped == 0 for mask in masks)


def test_simhashes_match_reference_on_short_and_very_long_lines(spark):
    rng = Random(1)
    lines = [
        "One, two: THREE 3!",
        "é" * 20_000,
        "x" * 32_767,
        *(" ".join(words(rng, n)) for n in (2, 4000, 20_000)),
    ]
    lines += ["a b c " * 20, " a. ,  b, . c.d\r"]
    actual = (
        fingerprints(compute_line_digests(documents(spark, lines)), 80)
        .filter("print % 2 = 0")
        .orderBy("place")
        .collect()
    )
    assert [[row[name] % 2**64 for name in SIMHASH_COLUMNS] for row in actual] == [
        *map(simhashes, map(normal_form, lines))
    ]


def test_dedup_matches_brute_force_with_large_buckets_and_no_broadcast(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(fuzzy_lines, "SMALL_BUCKET", 3)
    rng = Random(2)
    base_words = words(rng, 70)
    other_words = words(rng, 30)
    variants = [
        apply_random_edits(rng, base_words, rng.randint(0, 3)) for _ in range(120)
    ]
    # Permutations of the same words have similar SimHashes, so only the edit distance distinguishes them.
    reordered = [rng.sample(other_words, len(other_words)) for _ in range(6)]
    unique = [words(rng, rng.randint(1, 30)) for _ in range(150)]
    lines = [
        *map(" ".join, variants + reordered + unique),
        *["Page 17 of 20.", "PAGE 18 of 20", "---", ""] * 10,
    ]
    lines += ["2019 1500 37", "2020 8421 95", "2021 7733 12", "a+b", "a-b"]
    rng.shuffle(lines)
    texts = [
        *("\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)),
        *EDGE_CASE_TEXTS,
    ]

    actual = sorted(dedup_lines(documents(spark, texts)).collect())
    assert [row.text for row in actual] == brute_force_deduplicate(texts)
    exact_duplicate_count = 19 + len(variants) - len(set(map(tuple, variants)))
    assert sum(row.n_removed for row in actual) > exact_duplicate_count + 10
    assert [row.n_lines for row in actual] == [
        0 if text is None else text.count("\n") + 1 for text in texts
    ]


def test_recall_is_high_against_exact_edit_similarity(spark):
    rng, pairs = Random(4), []
    # The lines and their typos are synthetic.
    for size in [4, 8, 10, 12, 20, 50, 143] * 15:
        original = words(rng, size)
        insert_pos = rng.randrange(size)
        line = " ".join(original)
        typo_positions = set(rng.sample(range(len(line)), max(1, len(line) // 20)))
        variants = {
            "replaced": " ".join(apply_random_edits(rng, original, max(1, size // 5))),
            "added": " ".join(
                [
                    *original[:insert_pos],
                    *words(rng, max(1, size // 6)),
                    *original[insert_pos:],
                ]
            ),
            "mistyped": "".join(
                "é" if pos in typo_positions else char for pos, char in enumerate(line)
            ),
        }
        kind = list(variants)[len(pairs) % 3]
        if 5 * edit_distance(line, variants[kind]) <= max(
            len(line), len(variants[kind])
        ):
            pairs.append((line, variants[kind]))
    for size in [40, 100, 400]:
        cjk_line = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(size))
        pairs.append(
            (cjk_line, "".join(char for char in cjk_line if rng.random() > 0.04))
        )

    actual = sorted(
        dedup_lines(documents(spark, list(map("\n".join, pairs)))).collect()
    )
    assert [row.text.split("\n")[0] for row in actual] == [line for line, _ in pairs]
    assert len(pairs) > 80 and sum(row.n_removed for row in actual) >= 0.98 * len(pairs)


def test_drop_repeated_lines_preserves_schema_and_removes_only_emptied_documents(spark):
    long_line = " ".join(words(Random(3), 40_000))
    texts = [
        f"{long_line}\nb",
        f"{long_line}\nb",
        f"{long_line[:1000]}q{long_line[1000:]}\nc\n" + "c\n\n" * 50_000,
        "B\n\nC",
        "b",
        None,
        "",
    ]
    df = with_conflicting_columns(documents(spark, texts, [1, 1, 2, 3, None, 4, 5]))
    deduped_df = drop_repeated_lines(df)
    assert deduped_df.dtypes == df.dtypes
    expected = [
        (1, texts[0]),
        (2, "c\n" + "\n" * 50_000),
        (4, None),
        (5, ""),
        (None, "b"),
    ]
    assert (
        sorted(((row.doc_id, row.text) for row in deduped_df.collect()), key=str)
        == expected
    )


def test_finds_near_duplicates_in_bucket_of_dissimilar_lines(spark, monkeypatch):
    rng = Random(5)
    vocabulary = words(rng, 40)
    lines = [" ".join(rng.sample(vocabulary, 40)) for _ in range(30)]
    texts = [*lines, *(f"{line}s" for line in lines[:10])]

    def fake_fingerprints(*args):
        constant_simhashes = {name: lit(7).cast("long") for name in SIMHASH_COLUMNS}
        return fingerprints(*args).withColumns(
            {**constant_simhashes, "grams": lit([1, 2])}
        )

    # Force all lines into the same buckets, where no pivot is similar to more than one other line.
    monkeypatch.setattr(fuzzy_lines, "fingerprints", fake_fingerprints)
    assert [
        row.text for row in sorted(dedup_lines(documents(spark, texts)).collect())
    ] == [*lines, *[""] * 10]


def make_lines_with_typos(seed: int) -> tuple[list[str], list[str]]:
    """Return dissimilar synthetic lines, and copies of the first ten with one typo each."""
    rng = Random(seed)
    lines = [" ".join(words(rng, 40)) for _ in range(30)]
    return lines, [f"{line}s" for line in lines[:10]]


def test_compares_all_lines_that_share_only_an_ngram_bucket(spark, monkeypatch):
    lines, copies = make_lines_with_typos(6)

    def fake_fingerprints(*args):
        simhash = expr(f"if(place.doc_id < {len(lines)}, 0L, 255L)")
        return fingerprints(*args).withColumns(
            {**dict.fromkeys(SIMHASH_COLUMNS, simhash), "grams": lit([1, 2])}
        )

    # Each copy shares no SimHash block with its original, and their only n-gram bucket also holds every other line.
    monkeypatch.setattr(fuzzy_lines, "fingerprints", fake_fingerprints)
    monkeypatch.setattr(fuzzy_lines, "NODES_PER_CELL", 7)
    actual = sorted(
        dedup_lines(documents(spark, [*lines, *copies], list(range(40)))).collect()
    )
    assert [row.text for row in actual] == [*lines, *[""] * 10]


def test_finds_pairs_beyond_guaranteed_hamming_radius_in_large_bucket(
    spark, monkeypatch
):
    lines, copies = make_lines_with_typos(7)

    def fake_fingerprints(*args):
        simhash = expr(f"if(place.doc_id < {len(lines)}, 0L, {0x0007_0007_0007_0007}L)")
        return fingerprints(*args).withColumns(
            {**dict.fromkeys(SIMHASH_COLUMNS, simhash), "grams": lit([1])}
        )

    # Each copy differs from its original by 12 bits per SimHash, so they collide only on the block shared by all lines.
    monkeypatch.setattr(fuzzy_lines, "fingerprints", fake_fingerprints)
    deduped_df = drop_repeated_lines(
        documents(spark, [*lines, *copies], list(range(40)))
    )
    assert [row.text for row in deduped_df.orderBy("doc_id").collect()] == lines


def make_lines_with_shared_passage(count: int) -> tuple[list[str], list[str]]:
    """Return dissimilar synthetic lines that share a passage, and copies of the first ten with one typo each."""
    rng = Random(10)
    passage = words(rng, 10)
    lines = [" ".join([*words(rng, 6), *passage, *words(rng, 6)]) for _ in range(count)]
    return lines, [f"{line}s" for line in lines[:10]]


def test_large_bucket_is_compared_once_without_materializing_a_row_per_pair(
    spark, monkeypatch
):
    lines, copies = make_lines_with_shared_passage(90)
    row_counts = []
    candidate_pairs = []
    original_scratch_tables = fuzzy_lines.scratch_tables

    def fake_fingerprints(*args):
        simhash = xxhash64("place.doc_id").bitwiseAND(0x7FFFF)
        return fingerprints(*args).withColumns(
            {**dict.fromkeys(SIMHASH_COLUMNS, simhash), "grams": lit([1, 2, 3])}
        )

    @contextmanager
    def spy_scratch_tables(session):
        def store_and_count(df):
            stored_df = store(df)
            if {"other", "others"} & set(stored_df.columns):
                row_counts.append(stored_df.count())
            if "others" in stored_df.columns:
                candidate_pairs.extend(
                    frozenset([row.node, other])
                    for row in stored_df.collect()
                    for other in row.others
                )
            return stored_df

        with original_scratch_tables(session) as store:
            yield store_and_count

    # Force all lines into the same three buckets, with SimHashes too close to prune any pair.
    monkeypatch.setattr(fuzzy_lines, "fingerprints", fake_fingerprints)
    monkeypatch.setattr(fuzzy_lines, "scratch_tables", spy_scratch_tables)
    actual = sorted(dedup_lines(documents(spark, [*lines, *copies])).collect())
    assert [row.text for row in actual] == [*lines, *[""] * 10]
    assert max(row_counts) < 10 * len(actual)
    assert len(candidate_pairs) == len(set(candidate_pairs)) > 40 * len(actual)


def test_segment_filter_prunes_unrelated_texts_without_false_negatives(spark):
    rng, pairs = Random(8), []
    # Generate synthetic pairs with edit distances on both sides of the threshold.
    for _ in range(1500):
        original = edited = "".join(
            rng.choices("abcdefghijk é😀", k=rng.randint(5, 60))
        )
        for _ in range(len(original) // 5 + rng.randint(0, 2)):
            pos = rng.choice([0, len(edited), rng.randint(0, len(edited))])
            edited = (
                edited[:pos] + rng.choice(["", "x"]) + edited[pos + rng.randint(0, 1) :]
            )
        pairs += [(original, edited), (edited, original)]
    pairs_df = spark.createDataFrame(
        [(*pair, n) for n, pair in enumerate(pairs)],
        "one string, another string, n int",
    )
    expected = [5 * edit_distance(*pair) <= max(map(len, pair)) for pair in pairs]
    assert [
        row.is_alike
        for row in sorted(edit_similarity.with_verdict(pairs_df, 80).collect())
    ] == expected

    unrelated = [
        (*pair, max(map(len, pair)) // 5)
        for pair in pairwise(make_lines_with_typos(8)[0])
    ]
    pairs_df = spark.createDataFrame(
        unrelated, "one string, another string, allowed int"
    )
    assert pairs_df.filter(
        edit_similarity._count_unmatched_segments() <= col("allowed")
    ).isEmpty()


def make_text_pairs_df(spark, pairs: list[tuple[str, str]]):
    rows = [
        (index, *pair, max(map(len, pair)) // 5) for index, pair in enumerate(pairs)
    ]
    return spark.createDataFrame(rows, "n int, one string, another string, allowed int")


def test_similarity_of_long_texts_matches_exact_edit_distance(spark):
    rng, pairs = Random(11), []
    # Generate synthetic pairs on both sides of the threshold. Some leave the middle passage unedited.
    for alphabet in ["ab", "abcdefghijk é😀", "abcdefghijklmnopqrstuvwxyz "] * 100:
        original = "".join(rng.choices(alphabet, k=rng.randint(170, 400)))
        start, end = sorted(rng.sample(range(len(original)), 2))
        parts = [original[:start], original[start:end], original[end:]]
        editable_indices = rng.choice([[0, 2], [0, 2], [0, 1, 2]])
        for index in rng.choices(
            editable_indices, k=rng.randint(len(original) // 5, len(original) // 2)
        ):
            pos = rng.randint(0, len(parts[index]))
            parts[index] = (
                parts[index][:pos]
                + rng.choice(["", "#"])
                + parts[index][pos + rng.randint(0, 1) :]
            )
        pairs.append((original, "".join(parts)))
    expected = [5 * edit_distance(*pair) <= max(map(len, pair)) for pair in pairs]
    actual = sorted(
        edit_similarity.with_verdict(make_text_pairs_df(spark, pairs), 80).collect()
    )
    assert [row.is_alike for row in actual] == expected
    assert 30 < sum(expected) < len(pairs) - 30


def test_near_duplicates_and_shared_passages_skip_full_line_levenshtein(
    spark, monkeypatch
):
    rng = Random(12)
    original_call_function = call_function

    def make_text(length: int) -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=length))

    def guarded_call_function(name, *args):
        result = original_call_function(name, *args)
        if name != "levenshtein":
            return result
        return when(
            F.length(args[0]) > 400, raise_error("A whole line was compared.")
        ).otherwise(result)

    # The lines are synthetic.
    passage = make_text(600)
    long_line = make_text(20_000)
    pairs = [
        tuple(make_text(padding) + passage + make_text(padding) for _ in range(2))
        for padding in (70, 100, 110, 120)
    ]
    pairs.append(
        (
            long_line,
            "# ".join(
                long_line[start : start + 97] for start in range(0, len(long_line), 100)
            ),
        )
    )
    monkeypatch.setattr(F, "call_function", guarded_call_function)
    actual = sorted(
        edit_similarity.with_verdict(make_text_pairs_df(spark, pairs), 80).collect()
    )
    assert [row.is_alike for row in actual] == [True, False, False, False, True]


@pytest.mark.parametrize("kind", ["passage", "shortened"])
def test_small_alphabet_lines_skip_full_line_levenshtein(spark, monkeypatch, kind):
    rng = Random(13)
    original_distance = edit_similarity._distance

    def make_text(length: int) -> str:
        return "".join(rng.choices("abcde ", k=length))

    def guarded_distance(left, right, limit):
        is_full_line = least(F.length(left), F.length(right)) > 400
        return when(is_full_line, raise_error("A whole line was compared.")).otherwise(
            original_distance(left, right, limit)
        )

    # The lines are synthetic. With such a small alphabet, most trigrams recur by chance.
    passage = make_text(450)
    long_line = make_text(3000)
    if kind == "passage":
        pair = tuple(make_text(225) + passage + make_text(225) for _ in range(2))
    else:
        pair = long_line, "".join(
            f"{long_line[start : start + 99]}#"
            for start in range(500, len(long_line), 100)
        )
    monkeypatch.setattr(edit_similarity, "_distance", guarded_distance)
    assert edit_similarity.with_verdict(
        make_text_pairs_df(spark, [pair]), 80
    ).first().is_alike == (kind == "shortened")


def test_bound_checks_match_levenshtein_in_either_order(spark):
    rng, pairs = Random(14), []
    # Generate synthetic texts, some periodic, with edits that delete, insert or replace whole substrings.
    for alphabet in [
        "ab",
        "abcde ",
        "abcdefghijk éè😀",
        "абвгдежзик ",
        "一二三四五六七八九十",
    ] * 600:
        pattern = "".join(rng.choices(alphabet, k=rng.choice([7, 40, 500, 500])))
        original = edited = (pattern * 72)[: rng.randint(60, 500)]
        run_length = rng.choice([1, 5, len(original) // 10, len(original) // 5])
        for _ in range(rng.randint(1, 1 + len(original) // (2 * run_length))):
            pos = rng.choice(
                [0, len(edited) - run_length, *rng.choices(range(len(edited)), k=2)]
            )
            inserted = "".join(rng.choices(alphabet, k=rng.randint(0, run_length)))
            edited = (
                edited[:pos] + inserted + edited[pos + rng.randint(0, run_length) :]
            )
        pairs.append((original, edited))
    text_cols = col("one"), col("another")
    similarity_cols = [
        edit_similarity.is_alike(*text_cols, 80, likely).alias(str(likely))
        for likely in (True, False)
    ]
    actual = (
        make_text_pairs_df(spark, pairs)
        .select(levenshtein(*text_cols) <= col("allowed"), *similarity_cols)
        .collect()
    )
    outcomes = Counter(map(tuple, actual))
    assert set(outcomes) == {(True,) * 3, (False,) * 3} and min(outcomes.values()) > 300


def test_dissimilar_pairs_are_verified_only_once(spark, monkeypatch):
    lines, _ = make_lines_with_shared_passage(4)
    verified_pairs = []

    def fake_fingerprints(*args):
        return fingerprints(*args).withColumns(
            dict.fromkeys(SIMHASH_COLUMNS, lit(7).cast("long"))
        )

    def spy_with_verdict(pairs_df, percent):
        verified_pairs.extend(pairs_df.select("node", "other").collect())
        return edit_similarity.with_verdict(pairs_df, percent)

    monkeypatch.setattr(fuzzy_lines, "fingerprints", fake_fingerprints)
    monkeypatch.setattr(fuzzy_lines, "with_verdict", spy_with_verdict)
    assert [
        row.text for row in sorted(dedup_lines(documents(spark, lines)).collect())
    ] == lines
    assert len(verified_pairs) == len(set(verified_pairs)) >= len(lines)


def test_finds_all_duplicates_when_keys_and_pairs_span_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(fuzzy_lines, "KEYS_PER_PRINT_AND_PASS", 11)
    monkeypatch.setattr(fuzzy_lines, "PAIRS_PER_PASS", 1)
    rng = Random(9)
    vocabulary = words(rng, 40)
    lines = [" ".join(rng.sample(vocabulary, 40)) for _ in range(4)]
    texts = [*lines, *(f"{line}s" for line in lines)]
    assert [
        row.text for row in sorted(dedup_lines(documents(spark, texts)).collect())
    ] == [*lines, *[""] * 4]


def test_empty_input_returns_no_rows_and_cleans_up_scratch_tables(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
    assert not list(Path(urlparse(get_shared_dir(spark)).path).rglob("passing-*"))
