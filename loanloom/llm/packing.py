"""Packing by power-of-two decomposition (Pouransari et al., 2024), without padding or cross-document sequences."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from loanloom.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    offsets_to_row_indices,
    ranges,
    slice_by_text_bytes,
)
from loanloom.llm.staging import join_lookup, map_batches, measured, spread
from loanloom.llm.tokenizing import ENCODING_BYTES, broadcast_tokenizer, load_encoder
from loanloom.operators.skew import running_totals
from loanloom.runtime import written

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, token_ids array<int>, run long, place long"


def pack(
    documents: DataFrame,
    max_length: int = 1024,
    separator_id: int = 0,
    batch_tokens: int = 1 << 16,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append the separator, and split the token IDs into power-of-two-length sequences.

    A document yields as many sequences of ``max_length`` as fit, then one per set bit of the remainder, longest
    first. Each row has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``token_ids``. Sequences are bucketed by
    length. ``sequence_id`` numbers them from 0 across all buckets, longest first, and ``batch_id`` groups each
    bucket into batches of ``batch_tokens`` tokens, of which only the last may be partial.

    Sequence and batch IDs follow the input order and come from a prefix sum over per-task counts, so the tokens are
    never shuffled. Every row is packed, including duplicates and rows with a null ID. A null or empty text yields
    only the separator. Each text is encoded by a single task, regardless of its length. Other columns are ignored,
    and empty input returns no rows.
    """
    if (
        max_length < 1
        or max_length.bit_count() != 1
        or batch_tokens < 1
        or batch_tokens % max_length
    ):
        raise ValueError("max_length must be a power of two that divides batch_tokens.")
    chunk_fn = partial(
        _chunk_batches,
        broadcast_tokenizer(documents.sparkSession, tokenizer_path),
        max_length,
        separator_id,
    )
    chunks = written(
        map_batches(
            spread(documents.select(col("doc_id").cast("long"), "text")),
            chunk_fn,
            _PIECE_SCHEMA,
        )
    )

    run_counts = running_totals(
        chunks.groupBy("length", "run").count(),
        ["length"],
        ["run"],
        so_far=col("count"),
    )
    bucket_sizes = run_counts.groupBy("length").sum("count").collect()
    bucket_offset = sum(
        when(col("length") < length, size).otherwise(0).cast("long")
        for length, size in bucket_sizes
    )
    run_offsets = measured(
        run_counts.select("run", (col("so_far") - col("count")).alias("before"))
    )
    return join_lookup(chunks, run_offsets, "run", spread_by=["place"]).select(
        (col("before") + col("place") + bucket_offset).alias("sequence_id"),
        expr(f"(before + place) div ({batch_tokens} div length)").alias("batch_id"),
        *("doc_id", "start", "length", "doc_tokens", "token_ids"),
    )


def _chunk_batches(
    tokenizer: Broadcast,
    max_length: int,
    separator_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize and chunk one partition.

    ``run`` identifies the partition and chunk length, and ``place`` is the chunk's index within that run.
    """
    encoder = load_encoder(tokenizer.value)
    num_buckets = max_length.bit_length()
    first_run_id = TaskContext.get().partitionId() * num_buckets
    chunk_counts = [0] * num_buckets
    for batch in slice_by_text_bytes(batches, ENCODING_BYTES):
        token_ids, offsets = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], separator_id)
        doc_lengths = np.diff(offsets) + 1
        for exponent in reversed(range(num_buckets)):
            length = 1 << exponent
            remaining = (
                doc_lengths if length == max_length else doc_lengths % (2 * length)
            )
            row_indices = offsets_to_row_indices(counts_to_offsets(remaining // length))
            starts = (doc_lengths - remaining)[row_indices] + length * ranges(
                0, remaining // length
            )
            positions = (counts_to_offsets(doc_lengths)[row_indices] + starts)[
                :, None
            ] + np.arange(length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "length": np.full(len(row_indices), length),
                    "doc_tokens": doc_lengths[row_indices],
                    "token_ids": to_list_array(
                        token_ids[positions.ravel()],
                        length * np.arange(len(row_indices) + 1),
                    ),
                    "run": np.full(len(row_indices), first_run_id + exponent),
                    "place": chunk_counts[exponent] + np.arange(len(row_indices)),
                }
            )
            chunk_counts[exponent] += len(row_indices)
