"""Byte-level BPE encoding and decoding using a token ranks file.

Long texts are split into overlapping chunks, and each chunk is pre-tokenised independently, assuming that it starts
on a pre-token boundary. That assumption may be wrong, but adjacent chunks agree from their first shared boundary
onwards. The chunks are stitched at that boundary before BPE merges are applied to their pre-tokens.
"""

import base64
import heapq
import os
import sys
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache, lru_cache, partial, reduce
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_position,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    struct,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from loanloom.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    ranges,
    slice_by_text_bytes,
    to_utf8_buffer,
    slice_by_weight,
)
from loanloom.llm.staging import (
    MeasuredFrame,
    join_lookup,
    map_batches,
    measured,
    spread,
)
from loanloom.runtime import written

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenisation regex for the default ranks file.
DEFAULT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# If two adjacent chunks share no boundary, the text is retried with chunk length and overlap scaled by this factor.
CHUNK_GROWTH_FACTOR = 16
# The last pre-tokens of a chunk may be truncated, so this many are ignored when matching boundaries.
UNSTABLE_PRETOKENS = 2
# Vectorized merging is quadratic in a pre-token's byte length, so longer ones are merged individually with a heap.
MAX_VECTORIZED_BYTES = 32
TEXT_BYTES_PER_SLICE = 2 << 20
IDS_PER_SLICE = 1 << 18

_NO_TOKEN = 1 << 31
_UNASSIGNED = 0xFFFF
_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_TEXT_KEY = ["doc_id", "digest"]
_CHUNK_SCHEMA = "doc_id long, digest string, number int, copies long"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk stride (``length``) and ``overlap`` with the next chunk, in characters. Neither affects the token IDs."""

    length: int = 1 << 15
    overlap: int = 1 << 8

    def __post_init__(self) -> None:
        if not 0 < self.overlap <= self.length:
            raise ValueError("The overlap must be positive and no longer than a chunk.")


class Vocabulary(NamedTuple):
    """Ranks file contents, the pre-tokenisation regex, and the characters the regex must treat as unassigned."""

    ranks: bytes
    pattern: str
    too_new: str


def load_vocabulary(
    spark: SparkSession, path: str | None = None, pattern: str = DEFAULT_PATTERN
) -> Broadcast:
    """Load and broadcast a ``.tiktoken`` file, defaulting to the multilingual one in ``TOKENIZER_DIR``.

    The pattern must not use lookbehind, and any lookahead must not extend past the end of the next match.
    """
    ranks_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    )
    return spark.sparkContext.broadcast(
        Vocabulary(ranks_path.read_bytes(), pattern, _find_unassigned_in_tiktoken())
    )


@cache
def _find_unassigned_in_tiktoken() -> str:
    """Return the characters that are assigned in ``regex`` but unassigned in tiktoken's older Unicode version."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=r"\p{Cn}+", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return bytes(probe.encode_ordinary(regex.sub(r"\p{Cn}+", "", all_chars))).decode()


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """BPE-encode one pre-token, merging the lowest-ranked pair first and the leftmost pair on ties.

    A heap of candidate pairs keeps the running time near-linear in the pre-token's length.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    # ``ends[i]`` is the end offset of the segment starting at byte i, or -1 once it is merged into the previous one.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (ranks[pair], i, i + 1, i + 2)
        for i in range(size - 1)
        if (pair := piece[i : i + 2]) in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, -1, start
            if (
                start
                and (rank := ranks.get(piece[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := ranks.get(piece[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
    return [
        ranks[piece[start : ends[start]]] for start in range(size) if ends[start] > 0
    ]


class BatchMerger:
    """Vectorized :func:`merge_bytes` for batches of pre-tokens. ``tokens`` holds the token bytes, indexed by rank."""

    def __init__(self, ranks: dict[bytes, int]):
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.large_binary()
        )
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        # Looking up an unknown pair returns index -1, which selects the trailing _NO_TOKEN sentinel.
        self._pairs = pd.Index(list(merges), np.int64)
        self._pair_ranks = np.array([*merges.values(), _NO_TOKEN])

    def encode(self, piece_lists: pa.ListArray) -> pa.ListArray:
        """Return the token IDs for each list of pre-tokens. Each distinct pre-token is merged only once."""
        dict_array = piece_lists.flatten().cast(pa.large_binary()).dictionary_encode()
        indices, (ids, starts, counts) = dict_array.indices.to_numpy(), self._merged(
            dict_array.dictionary
        )
        row_offsets = counts_to_offsets(counts[indices])[
            counts_to_offsets(piece_lists.value_lengths().to_numpy())
        ]
        return to_list_array(ids[ranges(starts[indices], counts[indices])], row_offsets)

    def _merged(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(ids, starts, counts)``, with each pre-token's IDs stored in ``ids`` from its byte offset."""
        data, offsets = to_utf8_buffer(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        counts = np.diff(offsets)
        exact_match_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        is_token = (exact_match_ids >= 0) & (counts > 0)
        ids[starts[is_token]], counts[is_token] = exact_match_ids[is_token], 1
        long_indices = np.flatnonzero(counts > MAX_VECTORIZED_BYTES)
        self._merge_short(ids, starts, counts)
        for i in long_indices:
            merged = merge_bytes(pieces[i].as_py(), self._ranks)
            ids[starts[i] : starts[i] + len(merged)], counts[i] = merged, len(merged)
        return ids.astype(np.int32), starts, counts

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Merge short pre-tokens in place. Each pass merges the best pair in all pre-tokens of the current width."""
        for width in range(MAX_VECTORIZED_BYTES, 1, -1):
            piece_indices = np.flatnonzero(counts == width)
            columns = np.arange(width - 1)
            positions = starts[piece_indices, None] + columns
            lefts, rights = ids[positions], ids[positions + 1]
            ranks = self._pair_ranks[
                self._pairs.get_indexer((lefts << 32 | rights).ravel())
            ].reshape(positions.shape)
            best = ranks.argmin(axis=1, keepdims=True)
            can_merge = np.take_along_axis(ranks, best, axis=1).ravel() != _NO_TOKEN
            ids[positions[can_merge]] = np.where(
                columns < best, lefts, np.where(columns == best, ranks, rights)
            )[can_merge]
            counts[piece_indices[can_merge]] -= 1


class _Codec:
    """Executor-side tokenizer built from a broadcast vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocabulary.ranks.splitlines())
        }
        self.merger = BatchMerger(ranks)
        self._pattern = regex.compile(vocabulary.pattern)
        self._too_new = frozenset(vocabulary.too_new)
        self._stand_ins = dict.fromkeys(map(ord, vocabulary.too_new), _UNASSIGNED)

    def _is_familiar(self, text: str) -> bool:
        return text.isascii() or self._too_new.isdisjoint(text)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end offsets of each pre-token."""
        masked_text = (
            text if self._is_familiar(text) else text.translate(self._stand_ins)
        )
        return [match.span() for match in self._pattern.finditer(masked_text)]

    def pieces(self, text: str) -> list[str]:
        """Split a text into pre-tokens."""
        if self._is_familiar(text) and not self._pattern.groups:
            return self._pattern.findall(text, concurrent=False)
        return [text[start:end] for start, end in self.spans(text)]

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Return the token IDs of each text. Requires at least one text."""
        rows = [pa.array(self.pieces(text), pa.string()) for text in texts]
        return self.merger.encode(
            to_list_array(
                pa.concat_arrays(rows), counts_to_offsets([len(row) for row in rows])
            )
        )


_get_codec = lru_cache(maxsize=1)(_Codec)


def encode(
    documents_df: DataFrame,
    vocabulary: Broadcast,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``token_ids`` of its ``text``, matching tiktoken without special tokens.

    Null text is treated as empty and yields no token IDs. Every input row produces one output row, including duplicate
    rows and rows with a null or repeated ``doc_id``. Other columns are ignored, and empty input returns no rows. Texts
    that fit in one chunk are encoded directly. Longer texts are distributed across tasks, and only their token IDs are
    reassembled.
    """
    texts_df = documents_df.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    encoded_dfs = []
    while True:
        fits_chunk = F.length("text") <= chunking.length + chunking.overlap
        encoded_dfs.append(
            map_batches(
                spread(texts_df).where(fits_chunk),
                partial(_encode_text_batches, vocabulary),
                _ENCODED_SCHEMA,
            )
        )
        chunks = _pretokenise_chunks(texts_df.where(~fits_chunk), vocabulary, chunking)
        if not chunks.rows:
            break
        stitch_points = _find_stitch_points(chunks.frame)
        encoded_dfs.append(_encode_stitched(chunks.frame, stitch_points, vocabulary))
        retry_digests = measured(
            stitch_points.frame.where("is_torn").select("digest").distinct(),
            F.length("digest"),
        )
        if not retry_digests.rows:
            break
        texts_df = join_lookup(
            texts_df.where(~fits_chunk).withColumn("digest", sha2("text", 256)),
            retry_digests,
            "digest",
            "semi",
            ["doc_id"],
        )
        texts_df = texts_df.select("doc_id", "text")
        chunking = ChunkingConfig(
            chunking.length * CHUNK_GROWTH_FACTOR,
            chunking.overlap * CHUNK_GROWTH_FACTOR,
        )
    return reduce(DataFrame.union, encoded_dfs)


def decode(encoded_df: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Add a ``decoded`` column with the concatenated bytes of each row's ``token_ids``, which may not be valid UTF-8.

    A null list is treated as empty. A null or out-of-vocabulary token ID raises an error. An existing ``decoded``
    column is replaced, and all other columns are preserved.
    """
    input_df = encoded_df.drop("decoded")
    schema = StructType([*input_df.schema, StructField("decoded", BinaryType())])
    return map_batches(input_df, partial(_decode_batches, vocabulary), schema)


def _pretokenise_chunks(
    texts_df: DataFrame, vocabulary: Broadcast, chunking: ChunkingConfig
) -> MeasuredFrame:
    """Return each chunk's pre-tokens (``pieces``) and their start offsets in the ``head`` and ``tail`` overlaps."""
    hashed_df = texts_df.select("doc_id", sha2("text", 256).alias("digest"), "text")
    chunks_df = map_batches(
        hashed_df,
        partial(_chunk_text_batches, chunking),
        "doc_id long, digest string, number int, text string",
    )
    # This shuffle distributes a text's chunks across partitions and deduplicates the chunks of identical rows.
    deduped_df = chunks_df.groupBy(*chunks_df.columns).agg(count("*").alias("copies"))
    schema = f"{_CHUNK_SCHEMA}, pieces array<string>, head array<int>, tail array<int>, before_tail int"
    pretokenised_df = map_batches(
        deduped_df, partial(_pretokenise_batches, vocabulary, chunking), schema
    )
    return measured(
        pretokenised_df.withColumn("chunk", monotonically_increasing_id()),
        8 * F.size("pieces"),
        written,
    )


def _find_stitch_points(chunks_df: DataFrame) -> MeasuredFrame:
    """Find each chunk's pre-token range ``[first, stop)``. ``is_torn`` flags texts whose chunks cannot be aligned."""
    text_window = Window.partitionBy(*_TEXT_KEY)
    ordered_window = text_window.orderBy("number")
    boundaries_df = chunks_df.withColumn(
        "seam", array_min(array_intersect("head", lag("tail").over(ordered_window)))
    )
    stitch_points_df = boundaries_df.select(
        "chunk",
        "digest",
        coalesce(array_position("head", col("seam")) - 1, lit(0))
        .cast("int")
        .alias("first"),
        (
            col("before_tail")
            + array_position("tail", lead("seam").over(ordered_window))
            - 1
        )
        .cast("int")
        .alias("stop"),
        bool_or((col("number") > 0) & isnull("seam"))
        .over(text_window)
        .alias("is_torn"),
    )
    return measured(stitch_points_df, F.length("digest"))


def _encode_stitched(
    chunks_df: DataFrame, stitch_points: MeasuredFrame, vocabulary: Broadcast
) -> DataFrame:
    valid_points = replace(
        stitch_points,
        frame=stitch_points.frame.where("NOT is_torn").select("chunk", "first", "stop"),
    )
    trimmed_pieces = F.slice(
        "pieces", col("first") + 1, coalesce("stop", F.size("pieces")) - col("first")
    )
    trimmed_df = join_lookup(chunks_df, valid_points, "chunk").select(
        *_TEXT_KEY, "number", "copies", trimmed_pieces.alias("pieces")
    )
    encoded_chunks_df = map_batches(
        trimmed_df,
        partial(_encode_pretoken_batches, vocabulary),
        f"{_CHUNK_SCHEMA}, token_ids array<int>",
    )
    ordered_ids = array_sort(collect_list(struct("number", "token_ids")))["token_ids"]
    stitched_df = encoded_chunks_df.groupBy(*_TEXT_KEY, "copies").agg(
        flatten(ordered_ids).alias("token_ids")
    )
    return stitched_df.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "doc_id", "token_ids"
    )


def _encode_text_batches(
    vocabulary: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches, TEXT_BYTES_PER_SLICE):
        ids = _get_codec(vocabulary.value).encode(batch["text"].to_pylist())
        yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids})


def _chunk_text_batches(
    chunking: ChunkingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        for row_index, text in enumerate(batch["text"].to_pylist()):
            starts = range(0, len(text) - chunking.overlap, chunking.length)
            chunks = [
                text[start : start + chunking.length + chunking.overlap]
                for start in starts
            ]
            keys = {
                name: pa.repeat(batch[name][row_index], len(chunks))
                for name in _TEXT_KEY
            }
            yield pa.record_batch(
                {
                    **keys,
                    "number": np.arange(len(chunks), dtype=np.int32),
                    "text": chunks,
                }
            )


def _pretokenise_batches(
    vocabulary: Broadcast, chunking: ChunkingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def pretokenise_chunk(text: str) -> dict:
        spans = _get_codec(vocabulary.value).spans(text)
        starts = [start for start, _ in spans]
        tail_index = bisect_left(starts, chunking.length)
        return {
            "pieces": [text[start:end] for start, end in spans],
            "head": starts[: bisect_left(starts, chunking.overlap)],
            "tail": [
                start - chunking.length
                for start in starts[tail_index:-UNSTABLE_PRETOKENS]
            ],
            "before_tail": tail_index,
        }

    offsets_type = pa.list_(pa.int32())
    schema = pa.schema(
        {
            "pieces": pa.list_(pa.string()),
            "head": offsets_type,
            "tail": offsets_type,
            "before_tail": pa.int32(),
        }
    )
    for batch in slice_by_text_bytes(batches):
        pretokenised = pa.RecordBatch.from_pylist(
            list(map(pretokenise_chunk, batch["text"].to_pylist())), schema
        )
        keys = batch.drop_columns("text")
        yield pa.record_batch(
            [*keys.columns, *pretokenised.columns], [*keys.schema.names, *schema.names]
        )


def _encode_pretoken_batches(
    vocabulary: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_weight(
        batches, lambda b: pc.list_value_length(b["pieces"]), IDS_PER_SLICE
    ):
        ids = _get_codec(vocabulary.value).merger.encode(batch["pieces"])
        yield batch.drop_columns("pieces").append_column("token_ids", ids)


def _decode_batches(
    vocabulary: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_weight(
        batches, lambda b: pc.list_value_length(b["token_ids"]), IDS_PER_SLICE
    ):
        tokens = _get_codec(vocabulary.value).merger.tokens.take(
            batch["token_ids"].flatten()
        )
        if tokens.null_count:
            raise ValueError("A token ID is null or not in the vocabulary.")
        data, offsets = to_utf8_buffer(tokens)
        row_offsets = offsets[
            counts_to_offsets(
                pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            )
        ]
        decoded = pa.Array.from_buffers(
            pa.large_binary(),
            len(batch),
            [None, pa.py_buffer(row_offsets), pa.py_buffer(data)],
        )
        yield batch.append_column("decoded", decoded.cast(pa.binary()))
