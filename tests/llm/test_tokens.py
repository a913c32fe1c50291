import os
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm import queries
from loanloom.llm.packing import pack
from loanloom.llm.token_files import TokenFormat, count_tokens, write_token_files
from loanloom.llm.tokenizing import CachingEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    with_conflicting_columns,
    words,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" ".join(words(Random(count), count)) for count in (3, 50, 400, 30_000)),
]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "'s",
    "'",
    "a",
    "The",
    "é",
    "ß",
    "1",
    ".",
    "\xa0",
    "\u3000",
    "\x85",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return CachingEncoder(
        load_reference_tokenizer(request.param).to_str(), specials_as_text=False
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20).map(
            "".join
        ),
        max_size=4,
    )
)
def test_caching_encoder_matches_reference_tokenizer(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert encoder.count(pa.array(texts, pa.string())).tolist() == [*map(len, expected)]


@pytest.mark.parametrize(("width", "block_tokens"), [(2, 1), (4, 7)])
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, width, block_tokens
):
    token_format = TokenFormat(separator_id=9, width=width)
    contents = {
        "a b+c.bin": [9, 9, 1, 2, 9, *[3] * 40, 9, 4, 4],
        "closed": [5] * 6 + [9],
        "open": [2304],
        "empty": [],
    }
    for name, ids in contents.items():
        (tmp_path / name).write_bytes(
            np.array(ids, token_format.dtype).tobytes() + b"\x09" * (name == "closed")
        )
    counts = count_tokens(spark, str(tmp_path), token_format, block_tokens).collect()
    assert sorted((os.path.basename(row.file), *row[1:]) for row in counts) == [
        ("a b+c.bin", 0, 0, 0, True),
        ("a b+c.bin", 1, 1, 0, True),
        ("a b+c.bin", 2, 2, 2, True),
        ("a b+c.bin", 3, 5, 40, True),
        ("a b+c.bin", 4, 46, 2, False),
        ("closed", 0, 0, 6, True),
        ("open", 0, 0, 1, False),
    ]


def test_count_tokens_includes_hidden_files(spark, landing):
    (landing / "_old").mkdir()
    names = ["_a.bin", ".b.bin", "_old/c.bin"]
    for name in names:
        (landing / name).write_bytes(np.array([1, 2, 50256], "<u2").tobytes())
    counts = count_tokens(spark, str(landing)).collect()
    assert {row.file: row.n_tokens for row in counts} == {
        f"file:{landing}/{name}": 2 for name in names
    }
    assert [row.file for row in count_tokens(spark, f"{landing}/_a.bin").collect()] == [
        f"file:{landing}/_a.bin"
    ]


def test_token_counts_of_written_files_match_tokenizer(spark, out):
    tokenizer = load_reference_tokenizer()
    texts = [*TEXTS, "x", "no ID"]
    doc_ids = [*range(len(TEXTS)), 3, None]
    tokenizer.encode_special_tokens = True
    docs_df = with_conflicting_columns(documents(spark, texts, doc_ids))
    index_df = write_token_files(docs_df, out)
    counts = (
        count_tokens(spark, out, block_tokens=5000)
        .join(index_df, ["file", "ordinal"], "full")
        .collect()
    )
    expected = Counter(
        (i, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for i, text in zip(doc_ids, texts)
    )
    assert Counter((row.doc_id, row.n_tokens) for row in counts) == expected
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, out)


def test_empty_input_produces_no_counts_or_sequences(spark, out):
    assert write_token_files(documents(spark, []), out).collect() == []
    assert (
        count_tokens(spark, out).collect() == pack(documents(spark, [])).collect() == []
    )


def test_pack_splits_documents_losslessly_into_power_of_two_chunks(
    spark, nothing_is_small
):
    tokenizer = load_reference_tokenizer()
    chunks = sorted(
        pack(
            with_conflicting_columns(documents(spark, TEXTS)),
            max_length=64,
            batch_tokens=128,
        ).collect()
    )
    for doc_id, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        doc_chunks = sorted(
            (chunk for chunk in chunks if chunk.doc_id == doc_id),
            key=lambda chunk: chunk.start,
        )
        assert [chunk.length for chunk in doc_chunks] == [64] * (len(ids) // 64) + [
            n for n in (32, 16, 8, 4, 2, 1) if len(ids) & n
        ]
        assert [token for chunk in doc_chunks for token in chunk.token_ids] == ids
        assert all(
            c.token_ids == ids[c.start : c.start + c.length]
            and c.doc_tokens == len(ids)
            for c in doc_chunks
        )

    assert [chunk.sequence_id for chunk in chunks] == list(range(len(chunks)))
    assert [chunk.length for chunk in chunks] == sorted(
        (chunk.length for chunk in chunks), reverse=True
    )
    batches = defaultdict(list)
    for chunk in chunks:
        batches[chunk.length].append(chunk.batch_id)
    assert all(
        ids == [index * length // 128 for index in range(len(ids))]
        for length, ids in batches.items()
    )


def test_duplicate_and_null_id_rows_are_packed_with_checksums(spark, out):
    documents(spark, ["x", "x", None], [1, 1, None]).write.parquet(
        f"{out}/documents.parquet"
    )
    chunks = queries.packed_pieces(spark, out).collect()
    x_crc, empty_crc = (
        zlib.crc32(np.array(ids, "<u4"))
        for ids in ([load_reference_tokenizer().token_to_id("x"), 0], [0])
    )
    assert Counter(row[:5] for row in chunks) == {
        (1, 0, 2, x_crc, 2): 2,
        (None, 0, 1, empty_crc, 1): 1,
    }
    assert sorted((row.sequence_id, row.offset) for row in chunks) == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]


def test_max_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        pack(documents(spark, []), max_length=1000)
