import base64
import os
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from loanloom.llm import queries
from loanloom.llm.byte_bpe import (
    DEFAULT_PATTERN,
    DEFAULT_RANKS_FILE,
    ChunkingConfig,
    BatchMerger,
    decode,
    encode,
    load_vocabulary,
    merge_bytes,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)

# Misaligned three-digit groups never resynchronise within a single number.
DIGIT_GROUP_PATTERN = r" ?\p{L}+|\p{N}{1,3}| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FRAGMENTS = [
    "'",
    "'s",
    "'re",
    "ll",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "a",
    "Über",
    "12",
    "...",
    "日本",
    "😀",
]
# Letters and digits defined only in recent Unicode versions.
FRAGMENTS += ["\u088f", "\U00011de0"]


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def plain(ranks, pattern: str = DEFAULT_PATTERN):
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_round_trip(
    spark,
    ranks,
    texts,
    config: ChunkingConfig,
    ids=None,
    pattern: str = DEFAULT_PATTERN,
):
    vocabulary = load_vocabulary(spark, pattern=pattern)
    reference_encode = plain(ranks, pattern)
    encoded_df = encode(
        with_conflicting_columns(documents(spark, texts, ids)), vocabulary, config
    )
    actual = [
        (row.doc_id, row.token_ids, bytes(row.decoded))
        for row in decode(encoded_df, vocabulary).collect()
    ]
    expected = [
        (i, reference_encode(text or ""), (text or "").encode())
        for i, text in zip(ids or range(len(texts)), texts)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_query_matches_tiktoken_on_sample_corpus(spark, ranks, corpus_dir):
    expected, reference_encode = [], plain(ranks)
    for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist():
        token_ids = reference_encode(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), row["text"])
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert sorted(
        map(tuple, queries.byte_bpe_round_trip(spark, corpus_dir).collect())
    ) == sorted(expected)


def test_round_trip_with_arbitrary_chunk_boundaries(spark, ranks):
    rng = Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 120))) for _ in range(400)]
    assert_round_trip(spark, ranks, [*texts, *EDGE_CASE_TEXTS], ChunkingConfig(17, 15))


def test_rechunks_texts_that_do_not_resynchronise(spark, ranks, nothing_is_small):
    texts = [
        "ab " * 30 + "1234567890" * 9 + " cd" * 200,
        "x" * 400,
        " " * 90 + "y",
        "a b " * 50,
    ]
    assert_round_trip(
        spark, ranks, texts, ChunkingConfig(32, 16), pattern=DIGIT_GROUP_PATTERN
    )


def test_round_trip_with_duplicate_rows_and_null_or_duplicate_ids(spark, ranks):
    text_a, text_b = (" ".join(words(Random(seed), 60)) for seed in (1, 2))
    texts = [text_a, text_a, text_b, text_a, text_a, "a", "a", None]
    ids = [1, 1, 1, None, None, 2, 2, None]
    assert_round_trip(spark, ranks, texts, ChunkingConfig(64, 48), ids)


def test_round_trip_with_very_long_texts_and_words(spark, ranks):
    assert_round_trip(
        spark,
        ranks,
        [" ".join(words(Random(3), 300_000)), "ab" * 40_000],
        ChunkingConfig(),
    )


@settings(deadline=None)
@given(st.text("aehnrst é日", min_size=1, max_size=40))
def test_merge_bytes_matches_tiktoken(whole_piece_ids, ranks, piece):
    assert merge_bytes(piece.encode(), ranks) == whole_piece_ids(piece)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.text("aehnrst é日", max_size=40) | st.text("=0", max_size=40), max_size=8
        ),
        max_size=5,
    )
)
def test_batch_merger_matches_tiktoken(whole_piece_ids, merger, rows):
    actual = merger.encode(pa.array([["left out"], *rows], pa.list_(pa.string()))[1:])
    assert actual.to_pylist() == [
        [token for piece in row for token in whole_piece_ids(piece)] for row in rows
    ]


@pytest.fixture(scope="module")
def merger(ranks):
    return BatchMerger(ranks)


@pytest.fixture(scope="module")
def whole_piece_ids(ranks):
    return plain(ranks, "(?s).+")


def test_decode_concatenates_raw_bytes_and_rejects_unknown_ids(spark, ranks):
    vocabulary = load_vocabulary(spark)
    schema = "token_ids array<int>, decoded string"
    partial_utf8_df = spark.createDataFrame(
        [([ranks[b"\xc3"]], "old"), (None, "old")], schema
    )
    assert [
        bytes(row.decoded) for row in decode(partial_utf8_df, vocabulary).collect()
    ] == [b"\xc3", b""]
    for invalid_ids in ([len(ranks) + 5], [-1], [None]):
        with pytest.raises(PythonException):
            decode(
                spark.createDataFrame([(invalid_ids, "")], schema).coalesce(1),
                vocabulary,
            ).collect()


def test_empty_input_returns_no_rows(spark, ranks):
    assert_round_trip(spark, ranks, [], ChunkingConfig())
