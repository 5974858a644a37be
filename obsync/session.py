"""SparkSession setup and helpers for running independent steps concurrently."""

import io
from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from threading import Lock
from typing import TypeVar
from zipfile import ZipFile

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from obsync.sinks.files import Files
from obsync.sinks.scratch import scratch_folder

K = TypeVar("K")
T = TypeVar("T")

# None of these settings affect job results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimise skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when runtime statistics show small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A nightly run generates several hundred classes, many repeated across sources; the default cache size is 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column doubles the time it takes to build the wide climate plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("obsync").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they do not need it installed."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        # A package imported from an archive has already been distributed with --py-files.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for path in package_dir.rglob("*.py"):
                archive.write(path, path.relative_to(package_dir.parent))
        scratch_files = Files(spark, scratch_folder(spark))
        scratch_files.publish("code", "obsync.zip", buffer.getvalue())
        sc.addPyFile(f"{scratch_files.uri()}/code/obsync.zip")
        _shipped_app_ids.add(sc.applicationId)


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps as concurrent Spark jobs, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Collection[K], func: Callable[[K], T]
) -> dict[K, T]:
    """Apply ``func`` concurrently to a small collection of sources or tables and return the results keyed by item."""
    return dict(
        zip(
            items,
            run_concurrently(spark, [partial(func, item) for item in items]),
            strict=True,
        )
    )
