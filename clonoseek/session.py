"""Spark session setup and utilities, with defaults tuned for these jobs."""

from __future__ import annotations

import contextvars
import pickle
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast, SparkConf, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.app.name": "clonoseek",
    "spark.ui.enabled": "false",
    # Keep the plan description short: it is regenerated for the event log after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single job compiles more than the default 100 classes and would evict its own cache entries.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording Python call sites costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 8


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the defaults.

    Results do not depend on these settings, so any other classic session also works.
    """
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages that adaptive query execution cannot size.

    Uses ``spark.sql.shuffle.partitions``, or the default parallelism if that is unset in local mode.
    """
    conf_key = "spark.sql.shuffle.partitions"
    sc = spark.sparkContext
    if spark.conf.get(conf_key, None) is None and sc.master.startswith("local"):
        return sc.defaultParallelism
    return int(spark.conf.get(conf_key))


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class _PickleByValue:
    """Serialise ``value`` with cloudpickle, like a task closure, so executors without this library can load it."""

    def __init__(self, value: Any) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


@contextmanager
def short_lived_broadcast(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast ``value`` once for all jobs in the block, and destroy the broadcast on exit.

    Capturing it in a closure instead would leave one copy behind per job.
    """
    broadcast = spark.sparkContext.broadcast(_PickleByValue(value))
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently to make use of otherwise idle cores."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_job_group(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
