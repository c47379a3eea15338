"""SparkSession setup and helpers for eventmart jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Read only once, at application startup.
_LAUNCH_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only when neither the cluster nor the caller has set a value.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "eventmart", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Jobs produce the same results with any other session."""
    builder_conf = {**_LAUNCH_CONF, **(conf or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=builder_conf).getOrCreate()
    )
    context_conf = spark.sparkContext.getConf()
    for key, value in _SQL_DEFAULTS.items():
        if key not in builder_conf and not context_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring AQE's initial count if it is set."""
    aqe_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_count or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Override session settings and restore them when the context exits."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply `func` to each item concurrently, in the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
