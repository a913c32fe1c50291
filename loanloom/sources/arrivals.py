"""Detect new, fully uploaded file deliveries in a source.

Files are keyed by name. Each delivery of a file is identified by its metadata (size and modification time) and its
content digest. A file with new metadata but the same digest is an unchanged redelivery.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    octet_length,
    sha2,
    struct,
    timestamp_diff,
    when,
)

from loanloom.runtime import materialize, materialize_with_size
from loanloom.sources import deliveries, landing

# Change detection modes for previously delivered files.
BY_STAMP = "stamp"
BY_CONTENT = "content"

# Reasons for deferring an upload to a later run.
UNMARKED = "it has not been marked as done"
TOO_RECENT = "it changed within the quiet period"
UNSTEADY = "it changed while it was read"

# Maximum time a run waits for the quiet period of recently modified files to elapse.
MAX_WAIT_SECONDS = 5.0

_LAST_DELIVERY = "struct<delivery_no int, received_at timestamp_ntz, size bigint, digest string, run bigint>"

# Returns the ``last`` delivery of each previously seen ``file_name``, or ``None`` if there are no deliveries yet.
LastDeliveryLookup = Callable[[DataFrame], DataFrame | None]


@dataclass(frozen=True)
class ArrivalPolicy:
    """Upload completeness and change detection settings for a landing folder.

    An upload is complete once it has been unmodified for ``quiet_seconds`` and does not change while being read. If
    ``done_suffix`` is set (e.g. ".done"), it also needs a sibling marker with that suffix, no older than the file.
    ``compare`` is "stamp" to read only files whose size or modification time changed, or "content" to hash all files.
    """

    quiet_seconds: float = 2.0
    done_suffix: str = ""
    compare: str = BY_STAMP

    def __post_init__(self) -> None:
        if self.quiet_seconds < 0 or self.compare not in (BY_STAMP, BY_CONTENT):
            raise ValueError(
                f"The quiet period may not be negative, and files compare by {BY_STAMP} or {BY_CONTENT}."
            )


class PollResult(NamedTuple):
    """The result of polling a source once.

    ``arrived`` has one row per new delivery: ``file_name``, ``delivery_no``, file metadata, ``digest``,
    ``is_changed``, and the ``earlier_run`` that last validated the file. ``changed`` holds the lines of the changed
    files, and ``held`` lists the incomplete uploads with the ``reason`` each was deferred.
    """

    arrived: DataFrame
    changed: deliveries.Delivery
    held: DataFrame


def poll_uploads(uploads: DataFrame, last_deliveries: LastDeliveryLookup) -> PollResult:
    """Poll a table of whole-file uploads, keeping the latest row per file name to mirror overwrites in a folder."""
    hashed_uploads = uploads.withColumns(
        {"size": octet_length("content").cast("long"), "digest": sha2("content", 256)}
    )
    latest_uploads = hashed_uploads.groupBy("file_name").agg(
        F.max(struct("received_at", "size", "digest")), count("*")
    )
    files, duplicate_count = materialize_with_size(
        latest_uploads.toDF("file_name", "newest", "rows"), col("rows") - 1
    )
    previous_deliveries = last_deliveries(files)
    arrivals = _assign_delivery_numbers(
        _join_last_delivery(
            files.select("file_name", "newest.*"), previous_deliveries
        ).filter(_is_metadata_changed() | _is_content_changed())
    )
    if previous_deliveries is None and not duplicate_count:
        return _build_poll_result(arrivals, deliveries.from_uploads(uploads))
    arrivals = materialize(arrivals)
    join_keys = ["file_name", "received_at", "digest"]
    changed_uploads = hashed_uploads.join(
        arrivals.filter("is_changed").select(*join_keys, "delivery_no"), join_keys
    )
    return _build_poll_result(
        arrivals,
        deliveries.from_uploads(
            changed_uploads.distinct() if duplicate_count else changed_uploads
        ),
    )


def poll_folder(
    spark: SparkSession,
    folder: str,
    last_deliveries: LastDeliveryLookup,
    rules: ArrivalPolicy,
) -> PollResult:
    """Poll a landing folder recursively for new deliveries."""
    listing = _with_marker_flag(landing.list_files(spark, folder), rules.done_suffix)
    previous_deliveries = last_deliveries(listing)
    files = _join_last_delivery(listing, previous_deliveries)
    candidates = files.filter(_is_metadata_changed())
    if rules.compare == BY_CONTENT and previous_deliveries is not None:
        same_metadata_files = materialize(files.filter(~_is_metadata_changed()))
        digests = landing.compute_file_digests(
            landing.read_blocks(folder, same_metadata_files, with_lines=False)
        )
        candidates = candidates.unionByName(
            same_metadata_files.join(digests, "file_name")
            .filter(_is_content_changed())
            .drop("digest")
        )
    candidates = materialize(candidates)

    is_too_recent = _await_quiet(candidates, rules.quiet_seconds)
    candidates = candidates.withColumn(
        "reason", when(~col("is_marked"), UNMARKED).when(is_too_recent, TOO_RECENT)
    )
    blocks = materialize(
        landing.read_blocks(folder, candidates.filter(isnull("reason")))
    )
    hashed_candidates = candidates.join(
        landing.compute_file_digests(blocks), "file_name", "left"
    )
    arrivals = materialize(
        _assign_delivery_numbers(
            hashed_candidates, coalesce("reason", when(isnull("digest"), UNSTEADY))
        )
    )
    return _build_poll_result(
        arrivals,
        deliveries.from_blocks(
            blocks, arrivals.filter("is_changed AND reason IS NULL")
        ),
    )


def _with_marker_flag(files: DataFrame, suffix: str) -> DataFrame:
    """Drop marker files and set ``is_marked`` on files with an up-to-date marker, or on all if there is no suffix."""
    if not suffix:
        return files.withColumn("is_marked", lit(True))
    is_marker = col("file_name").endswith(suffix)
    data_file_name = left("file_name", length("file_name") - len(suffix))
    markers = files.filter(is_marker).select(
        data_file_name.alias("file_name"), col("received_at").alias("marked_at")
    )
    files_with_markers = files.filter(~is_marker).join(markers, "file_name", "left")
    return files_with_markers.selectExpr(
        *files.columns, "coalesce(marked_at >= received_at, false) AS is_marked"
    )


def _await_quiet(files: DataFrame, quiet_seconds: float) -> Column:
    """Wait for quiet periods that are nearly over, and return a predicate for files that are still too recent.

    A file with a future timestamp has an unknown age, so it gets the full quiet period, capped at ``MAX_WAIT_SECONDS``.
    """
    now = lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    age_seconds = timestamp_diff("MICROSECOND", "received_at", now) / 1e6
    remaining_seconds = when(
        age_seconds < 0, min(quiet_seconds, MAX_WAIT_SECONDS)
    ).otherwise(quiet_seconds - age_seconds)
    (wait_seconds,) = (
        files.filter(col("is_marked") & (remaining_seconds <= MAX_WAIT_SECONDS))
        .agg(F.max(remaining_seconds))
        .first()
    )
    time.sleep(max(wait_seconds or 0, 0))
    return remaining_seconds > MAX_WAIT_SECONDS


def _join_last_delivery(
    files: DataFrame, previous_deliveries: DataFrame | None
) -> DataFrame:
    if previous_deliveries is None:
        return files.withColumn("last", lit(None).cast(_LAST_DELIVERY))
    return files.join(previous_deliveries, "file_name", "left")


def _is_metadata_changed() -> Column:
    return ~expr("size <=> last.size AND received_at <=> last.received_at")


def _is_content_changed() -> Column:
    return ~expr("digest <=> last.digest") | isnull("last")


def _assign_delivery_numbers(
    files: DataFrame, reason: Column | None = None
) -> DataFrame:
    return files.select(
        "file_name",
        expr("coalesce(last.delivery_no, 0) + 1").alias("delivery_no"),
        "received_at",
        "size",
        "digest",
        _is_content_changed().alias("is_changed"),
        col("last.run").alias("earlier_run"),
        lit(reason).cast("string").alias("reason"),
    )


def _build_poll_result(arrivals: DataFrame, changed: deliveries.Delivery) -> PollResult:
    deferred = arrivals.filter(isnotnull("reason")).select(
        "file_name", "received_at", "size", "reason"
    )
    return PollResult(
        arrivals.filter(isnull("reason")).drop("reason"), changed, deferred
    )
