"""List and read the files in a landing folder, regardless of file name.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, and cannot be told which files are
already processed. This module builds the listing as a DataFrame, so tasks read blocks of only the required files.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from hashlib import sha256
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substring_index,
    when,
)

from loanloom.runtime import (
    materialize_with_size,
    get_parallelism,
    new_scratch_path,
    distribute_library,
)
from loanloom.sources import filesystem

BLOCK_BYTES = 16 << 20
_READ_AHEAD_BYTES = 1 << 16
_ENTRIES_PER_BATCH = 10_000
_FILE_LISTING_SCHEMA = pa.schema(
    {"file_name": pa.string(), "received_at": pa.timestamp("us"), "size": pa.int64()}
)
# Sentinel ``place`` value for the row that holds a block's digest instead of a line.
_DIGEST_POSITION = -1


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively with their relative ``file_name``, ``size`` and modification time (``received_at``, UTC).

    The traversal is breadth-first and repartitions each level's folders across tasks, so years of daily subfolders
    from a single sender are listed by the whole cluster. Entries deleted during the traversal are skipped.
    """
    distribute_library(spark)
    listing_path = new_scratch_path(spark)
    filesystem.write_listing(spark, folder, listing_path, separator="\0")
    entries = spark.read.text(listing_path, lineSep="\0").select(
        substring_index("value", "/", -1).alias("file_name")
    )
    stat_entries = partial(_stat_paths, filesystem.qualify_path(spark, folder))
    files_by_level, is_folder = [], isnull("size")
    while True:
        repartitioned = entries.repartition(get_parallelism(spark), "file_name")
        entry_metadata = repartitioned.mapInArrow(
            stat_entries, "file_name string, received_at timestamp_ntz, size long"
        )
        level_entries, folder_count = materialize_with_size(
            entry_metadata, is_folder.cast("int")
        )
        files_by_level.append(level_entries.filter(~is_folder))
        if not folder_count:
            return reduce(DataFrame.union, files_by_level)
        entries = level_entries.filter(is_folder).select("file_name")


def read_blocks(folder: str, files: DataFrame, with_lines: bool = True) -> DataFrame:
    """Read the listed files in blocks. One pass serves both :func:`extract_lines` and :func:`compute_file_digests`."""
    spark = files.sparkSession
    blocks = files.select(
        *_FILE_LISTING_SCHEMA.names,
        explode(sequence(lit(0), "size", lit(BLOCK_BYTES))).alias("block"),
    )
    return blocks.repartition(get_parallelism(spark), "file_name", "block").mapInArrow(
        partial(
            _read_blocks,
            filesystem.qualify_path(spark, folder),
            BLOCK_BYTES,
            with_lines,
        ),
        "file_name string, block long, place long, line string",
    )


def extract_lines(blocks: DataFrame) -> DataFrame:
    """Return each non-empty line with its ``file_name``, starting ``block`` and index in that block (``place``)."""
    return blocks.filter(col("place") != _DIGEST_POSITION)


def compute_file_digests(blocks: DataFrame) -> DataFrame:
    """Compute each file's content ``digest``, which is null if the file was modified or deleted after listing."""
    sorted_block_digests = sort_array(collect_list(struct("block", "line")))["line"]
    digest = when(
        count("line") == count("*"), sha2(concat_ws("", sorted_block_digests), 256)
    )
    return (
        blocks.filter(col("place") == _DIGEST_POSITION)
        .groupBy("file_name")
        .agg(digest.alias("digest"))
    )


def _build_listing_batch(root: str, files: Iterable[FileInfo]) -> pa.RecordBatch:
    rows = [
        dict(
            zip(
                _FILE_LISTING_SCHEMA.names,
                (file.path.removeprefix(f"{root}/"), file.mtime, file.size),
            )
        )
        for file in files
    ]
    return pa.RecordBatch.from_pylist(rows, _FILE_LISTING_SCHEMA)


def _stat_paths(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield metadata for each input file and for the direct children of each input folder. Folders have a null size."""
    store, root = filesystem.resolve_arrow_path(folder)

    def expand_entry(entry: FileInfo) -> list[FileInfo]:
        is_folder = entry.type == FileType.Directory
        return (
            store.get_file_info(FileSelector(entry.path, allow_not_found=True))
            if is_folder
            else [entry]
        )

    for batch in batches:
        entries = store.get_file_info(
            [f"{root}/{name}" for name in batch["file_name"].to_pylist()]
        )
        expanded_entries = (
            info
            for entry in entries
            for info in expand_entry(entry)
            if info.type in (FileType.File, FileType.Directory)
        )
        for chunk in batched(expanded_entries, _ENTRIES_PER_BATCH):
            yield _build_listing_batch(root, chunk)


def _read_blocks(
    folder: str, block_bytes: int, with_lines: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store, root = filesystem.resolve_arrow_path(folder)
    for file in (row for batch in batches for row in batch.to_pylist()):
        offset = file.pop("block")
        path = f"{root}/{file['file_name']}"
        # Include the preceding byte to detect whether the block starts on a line boundary.
        content = _read_to_line_end(
            store, path, max(offset - 1, 0), min(offset + block_bytes, file["size"])
        )
        matches_listing = _build_listing_batch(
            root, [store.get_file_info(path)]
        ).to_pylist() == [file]
        values = [sha256(content).hexdigest() if matches_listing else None]
        if with_lines:
            text = content.decode(errors="replace").replace("\r\n", "\n")
            values += filter(
                None,
                (
                    text.split("\n")[1:]
                    if offset
                    else text.removeprefix("\ufeff").split("\n")
                ),
            )
        yield pa.record_batch(
            {
                "file_name": pa.repeat(file["file_name"], len(values)),
                "block": pa.repeat(offset, len(values)),
                "place": range(_DIGEST_POSITION, _DIGEST_POSITION + len(values)),
                "line": pa.array(values, pa.string()),
            }
        )


def _read_to_line_end(store: FileSystem, path: str, start: int, stop: int) -> bytearray:
    """Read a byte range through the end of its last line. A truncated or deleted file returns fewer or no bytes."""
    try:
        with store.open_input_file(path) as file:
            file.seek(min(start, file.size()))
            content = bytearray(file.read(stop - start))
            while not content.endswith(b"\n") and (
                chunk := file.read(_READ_AHEAD_BYTES)
            ):
                content += b"".join(chunk.partition(b"\n")[:2])
            return content
    except FileNotFoundError:
        return bytearray()
