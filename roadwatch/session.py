"""SparkSession setup and helpers for running actions concurrently."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Avoid recompiling plans that a job repeats for every load or micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Use RocksDB so that the state of long-running jobs does not have to fit in the executor heap.
STREAMING_SPARK_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("roadwatch").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that straggler tasks don't leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_pipelined(
    spark: SparkSession, items: Iterable[T], steps: Sequence[Callable[[T], None]]
) -> None:
    """Run each item through all steps, with different steps processing items concurrently.

    Each step processes items in order. A failure skips all work that depends on it: the failed
    step and all later steps, for that item and all later items.
    """

    def run_step(
        dependencies: list[Future], step: Callable[[T], None], item: T
    ) -> None:
        for dependency in dependencies:
            dependency.result()
        step(item)

    task = inheritable_thread_target(spark)(run_step)
    with ThreadPoolExecutor(len(steps) ** 2) as pool:
        prev_item_futures: list[Future] = []
        for item in items:
            item_futures: list[Future] = []
            for index, step in enumerate(steps):
                dependencies = item_futures[-1:] + prev_item_futures[index : index + 1]
                item_futures.append(pool.submit(task, dependencies, step, item))
            prev_item_futures = item_futures
        for future in prev_item_futures:
            future.result()
