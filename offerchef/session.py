"""Spark session setup, library configuration and helpers for running concurrent actions."""

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import islice
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES_CONF = "spark.offerchef.broadcastBytes"
HOT_KEY_ROWS_CONF = "spark.offerchef.hotKeyRows"


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the cluster's setting applies."""
    builder = SparkSession.builder.appName("offerchef").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum decoded size of a broadcast table; negative if broadcasts are disabled.

    Building a broadcast uses several times its size in memory, so small heaps get a lower default.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return int(
        spark.conf.get(BROADCAST_BYTES_CONF, str(min(128 * 2**20, heap_bytes // 32)))
    )


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count at which a key is considered too skewed for a single task."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list:
    """Run independent Spark actions concurrently, so small jobs use slots large ones leave idle.

    All actions run to completion even if one fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, at_once: int | None = None
) -> list:
    """Apply ``func`` to each item using ``run_concurrently`` and return results in input order."""
    return run_concurrently(
        spark, *[partial(func, item) for item in items], at_once=at_once
    )


def run_in_worker_pool(
    spark: SparkSession, func: Callable, items: Iterable, n_lanes: int
) -> None:
    """Apply ``func`` to all items using ``n_lanes`` workers, each taking the next item when idle.

    After a failure or an interrupt, in-flight items finish and no new ones are started.
    """
    pending = iter(items)
    lock = threading.Lock()
    stop_event = threading.Event()

    def take_next() -> list:
        with lock:
            return [] if stop_event.is_set() else list(islice(pending, 1))

    def run_worker() -> None:
        try:
            while args := take_next():
                func(*args)
        finally:
            stop_event.set()

    try:
        run_concurrently(spark, *[run_worker] * n_lanes, at_once=n_lanes)
    finally:
        stop_event.set()
