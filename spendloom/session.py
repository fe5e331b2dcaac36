"""Spark session defaults and helpers for running independent jobs concurrently."""

import warnings
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12

# Let AQE split skewed join partitions across tasks. Splits target the size of the non-skewed partitions,
# with the two byte limits as a floor. The limits are low because fact rows compress to about 15 bytes,
# so even 4 MB takes a task several seconds to process.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4MB",
}

# Above this many shuffle partitions, Spark tracks only the average shuffle block size, which hides skew
# from AQE. The setting that records accurate sizes for skewed blocks can only be set at startup.
MAX_ACCURATE_SIZE_PARTITIONS = 2_000
SKEWED_BLOCK_FACTOR = "spark.shuffle.accurateBlockSkewedFactor"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def apply_defaults(spark: SparkSession) -> None:
    """Apply any ``ADAPTIVE_SETTINGS`` that aren't already set on the session."""
    for name, value in ADAPTIVE_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if (
        get_shuffle_partitions(spark) > MAX_ACCURATE_SIZE_PARTITIONS
        and spark.conf.get(SKEWED_BLOCK_FACTOR, None) is None
    ):
        warnings.warn(
            f"joins on hot keys won't be split unless the session starts with {SKEWED_BLOCK_FACTOR}=5"
        )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. ``master`` defaults to the one passed to spark-submit."""
    builder = (
        SparkSession.builder.appName("spendloom")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(SKEWED_BLOCK_FACTOR, "5")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def start(spark: SparkSession, job: Callable[[], Result]) -> Future[Result]:
    """Start ``job`` in a background thread."""
    pool = ThreadPoolExecutor(1)
    future = _submit(pool, spark, job)
    pool.shutdown(wait=False)
    return future


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``job`` on each item concurrently, so that the resulting Spark jobs share the cluster.

    Results are returned in input order. All calls finish before any exception is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [_submit(pool, spark, job, item) for item in items]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently. See :func:`map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)


def _submit(
    pool: ThreadPoolExecutor, spark: SparkSession, job: Callable[..., Result], *args
) -> Future[Result]:
    """Submit ``job``, propagating the caller's job group, scheduler pool and context variables."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(job), *args)
