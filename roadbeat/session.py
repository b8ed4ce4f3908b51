"""Spark session setup."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results; the library also works with an externally created session.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams run the same plans in every micro-batch. The default cache size of 100 forces recompilation each time.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Maps each overridden (session, setting) to its original value and a reference count of active overrides.
_changed_settings: dict[tuple[SparkSession, str], tuple[str, int]] = {}
_SETTINGS_LOCK = threading.Lock()


def build_session(
    app_name: str = "roadbeat",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the value passed to spark-submit is used."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def core_count(spark: SparkSession) -> int:
    """Return the number of concurrent tasks, as given by the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution must not coalesce."""
    return max(core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a SQL setting for the duration of a `with` block.

    Blocks may overlap across threads. The original value is restored when the last one exits.
    """
    with _SETTINGS_LOCK:
        original_value, ref_count = _changed_settings.get((spark, name)) or (
            spark.conf.get(name),
            0,
        )
        _changed_settings[spark, name] = original_value, ref_count + 1
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            if ref_count := _changed_settings.pop((spark, name))[1] - 1:
                _changed_settings[spark, name] = original_value, ref_count
            else:
                spark.conf.set(name, original_value)


@contextmanager
def meanwhile(spark: SparkSession, work: Callable[[], object]) -> Iterator[None]:
    """Run the Spark jobs in `work` concurrently with a `with` block. Wait for both and raise if either fails."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(work))
        yield
        future.result()
