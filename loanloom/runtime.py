"""Helpers for Spark session setup, checkpointing and concurrent actions."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from typing import TypeVar
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanloom.sources import filesystem

T = TypeVar("T")

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs have more stages than the default codegen cache holds, and recompiled code needs JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
}
TUNING_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # IDs share a prefix and sort slowly, so prefer shuffled hash joins when partitions fit in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_ACTIONS = 12

_SESSIONS_WITH_LIBRARY = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a tuned SparkSession. ``settings`` and the cluster configuration override the tuning defaults."""
    builder = SparkSession.builder.appName("loanloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(spark, TUNING_DEFAULTS)
    return spark


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply defaults for config keys that are not explicitly set, and return those keys."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys


@contextmanager
def settings_supplied(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Call :func:`apply_default_settings` on entry and unset the applied keys on exit."""
    applied_keys = apply_default_settings(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="loanloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/loanloom-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_size(frame: DataFrame, size: Column) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame with :func:`materialize` and sum ``size`` over its rows in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(frame.observe(observation, F.sum(size).alias("size")))
    return checkpointed_df, observation.get["size"] or 0


def written(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Unlike :func:`materialize`, this allows column pruning."""
    path = new_scratch_path(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip so that tasks can import it even if it is not installed."""
    if spark.sparkContext in _SESSIONS_WITH_LIBRARY:
        return

    def iter_source_files(directory, prefix: str) -> Iterator[tuple[str, bytes]]:
        for entry in directory.iterdir():
            if entry.is_dir():
                yield from iter_source_files(entry, f"{prefix}/{entry.name}")
            elif entry.name.endswith(".py"):
                yield f"{prefix}/{entry.name}", entry.read_bytes()

    zip_buffer = io.BytesIO()
    zip_path = f"{new_scratch_path(spark)}.zip"
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in iter_source_files(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source)
    filesystem.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _SESSIONS_WITH_LIBRARY.add(spark.sparkContext)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count to use where AQE does not apply: the larger of shuffle partitions and cores.

    Spark's default of 200 shuffle partitions is meant for clusters, so local mode only honors an explicit value.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return num_cores
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), num_cores)


def concurrently(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def in_background(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> Iterator[None]:
    """Run actions in the background during a ``with`` block. Wait for them on exit and propagate any failure."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            inheritable_thread_target(spark)(concurrently), spark, actions
        )
        yield
        future.result()
