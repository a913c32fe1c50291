"""Flat token files: little-endian token IDs with a separator after each document, and no index.

Tasks open the files through PyArrow, so they can be stored on any file system that both PyArrow and Spark can access.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    struct,
)

from loanloom.llm.arrays import slice_by_text_bytes
from loanloom.llm.staging import join_lookup, map_batches, measured, spread
from loanloom.llm.tokenizing import ENCODING_BYTES, broadcast_tokenizer, load_encoder
from loanloom.runtime import get_parallelism, written
from loanloom.sources import filesystem
from loanloom.sources.landing import list_files

# In-progress files are written to a sibling of the output directory, named with this suffix.
STAGING_DIR = ".drafts"


@dataclass(frozen=True)
class TokenFormat:
    """The document separator ID and the number of bytes per token ID (2 or 4)."""

    separator_id: int = 50256
    width: int = 2

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.width}")


def count_tokens(
    spark: SparkSession,
    path: str,
    token_format: TokenFormat = TokenFormat(),
    block_tokens: int = 1 << 23,
) -> DataFrame:
    """Return ``file``, ``ordinal``, ``start``, ``n_tokens`` and ``terminated`` for each document at ``path``.

    Files are split into blocks that are scanned independently, so even a single large file is read in parallel. A
    prefix scan over one summary row per block then gives each block's preceding document count and the start offset
    of its first document.

    ``n_tokens`` excludes the separator, so adjacent separators produce a document of 0 tokens. IDs after a file's
    last separator form a document that is not ``terminated``. Trailing bytes that do not form a complete ID are
    ignored, and an empty file or directory has no documents. A document may span any number of blocks. All files are
    read, regardless of name.
    """
    blocks = (
        _list_files(spark, path)
        .selectExpr("file", f"size div {token_format.width} AS file_tokens")
        .filter(col("file_tokens") > 0)
        .withColumn(
            "first",
            explode(sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))),
        )
        .repartition(get_parallelism(spark), "file", "first")
    )
    schema = "file string, file_tokens long, first long, ends array<long>"
    scanned_df = written(
        map_batches(blocks, partial(_scan_blocks, token_format, block_tokens), schema)
    )
    scanned_df = scanned_df.withColumn("block", struct("file", "first"))

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = scanned_df.select(
        "block",
        "file",
        "first",
        size("ends").alias("count"),
        array_max("ends").alias("last"),
    )
    block_offsets = summaries.select(
        "block",
        coalesce(F.sum("count").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last").over(preceding_window), lit(-1)).alias("end_before"),
    )
    joined_df = join_lookup(
        scanned_df, measured(block_offsets, octet_length("block.file")), "block"
    ).withColumn(
        "previous", F.slice(concat(array("end_before"), "ends"), 1, size("ends"))
    )
    documents = joined_df.select(
        "*", posexplode(arrays_zip("previous", "ends")).alias("place", "bounds")
    )
    return documents.select(
        "file",
        (col("documents_before") + col("place")).alias("ordinal"),
        (col("bounds.previous") + 1).alias("start"),
        (col("bounds.ends") - col("bounds.previous") - 1).alias("n_tokens"),
        (col("bounds.ends") < col("file_tokens")).alias("terminated"),
    )


def write_token_files(
    documents: DataFrame,
    folder: str,
    token_format: TokenFormat = TokenFormat(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents into one flat file per task, and return each ``doc_id`` with its ``file`` and ``ordinal``.

    ``folder`` must be new or empty. Every row is written, including duplicates and rows with a null ID, and null text
    is treated as empty. Special token strings in a text are encoded as plain text. Each file is staged and renamed
    only once complete, so a retried task leaves no partial or duplicate output.
    """
    spark = documents.sparkSession
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    filesystem.ensure_folder(
        spark, filesystem.qualify_path(spark, folder) + STAGING_DIR
    )
    write_partition = partial(
        _write_file, filesystem.ensure_folder(spark, folder), token_format
    )
    texts = spread(documents.select(col("doc_id").cast("long"), "text"))
    schema = "doc_id long, file string, ordinal long"
    return written(
        map_batches(
            texts,
            partial(write_partition, broadcast_tokenizer(spark, tokenizer_path)),
            schema,
        )
    )


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each ``file`` at ``path`` with its ``size``. Spark's own listing would skip names starting with _ or a dot."""
    folder, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    if filesystem.is_file(spark, path):
        files_df = list_files(spark, folder).filter(col("file_name") == name)
    else:
        folder = f"{folder}/{name}"
        files_df = list_files(spark, path)
    return files_df.select(concat(lit(f"{folder}/"), "file_name").alias("file"), "size")


def _scan_blocks(
    token_format: TokenFormat, block_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the document end offsets within each block. An unterminated document ends at the end of the file."""
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = block["first"]
        num_tokens = min(block_tokens, block["file_tokens"] - block["first"])
        fs, path = filesystem.resolve_arrow_path(block["file"])
        with fs.open_input_file(path) as file:
            ids = np.frombuffer(
                file.read_at(
                    num_tokens * token_format.width, start * token_format.width
                ),
                token_format.dtype,
            )
        ends = start + np.flatnonzero(ids == token_format.separator_id)
        if (
            start + num_tokens == block["file_tokens"]
            and ids[-1] != token_format.separator_id
        ):
            ends = np.append(ends, start + num_tokens)
        yield pa.RecordBatch.from_pylist([{**block, "ends": ends}])


def _write_file(
    folder: str,
    token_format: TokenFormat,
    tokenizer: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = load_encoder(tokenizer.value, specials_as_text=True)
    task_context = TaskContext.get()
    fs, path = filesystem.resolve_arrow_path(folder)
    file_name = f"tokens-{task_context.partitionId():06d}.bin"
    staging_path = f"{path}{STAGING_DIR}/{task_context.taskAttemptId()}"
    ordinal = 0
    with fs.open_output_stream(staging_path) as file:
        for batch in slice_by_text_bytes(batches, ENCODING_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            if (
                token_format.separator_id in ids
                or ids.max(initial=0) > np.iinfo(token_format.dtype).max
            ):
                raise ValueError(
                    f"The tokenizer gives IDs that {token_format} cannot hold."
                )
            file.write(
                np.insert(
                    ids.astype(token_format.dtype),
                    offsets[1:],
                    token_format.separator_id,
                )
            )
            files, ordinals = [f"{folder}/{file_name}"] * len(
                batch
            ), ordinal + np.arange(len(batch))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "file": files, "ordinal": ordinals}
            )
            ordinal += len(batch)
    fs.move(staging_path, f"{path}/{file_name}")
