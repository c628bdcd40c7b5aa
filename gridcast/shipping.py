"""Helpers for serializing the functions that run in Python workers and shipping them to executors."""

import sys
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Tool = TypeVar("Tool")


def register_module_by_value(module_name: str) -> None:
    """Register a module's functions to be pickled by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Tool], *args
) -> Callable[[], Tool]:
    """Return a getter that calls ``factory(*args)`` once per Python worker and caches the result for later tasks.

    The arguments are broadcast, so their size must not depend on the data.
    """
    broadcast_cache = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps((factory, args))}
    )

    def get_resource():
        cache = broadcast_cache.value
        if "tool" not in cache:
            worker_factory, worker_args = cloudpickle.loads(cache["recipe"])
            cache["tool"] = worker_factory(*worker_args)
        return cache["tool"]

    return get_resource
