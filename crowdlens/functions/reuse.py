"""Reuse of built Column lists.

A Column is an unresolved expression and can be used in any number of
DataFrames, but each one built from Python costs a round trip to the JVM.
Projections that every job repeats (the union alignment, the conformed raw
schema, the staging model, the measure aggregates) are therefore built once
per Spark context and argument set and reused.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import TypeVar

from pyspark import SparkContext

R = TypeVar("R")


def per_context(fn: Callable[..., R]) -> Callable[..., R]:
    """Memoise ``fn`` by its (hashable) arguments, separately for each active Spark context."""
    cache: dict[tuple, R] = {}

    @functools.wraps(fn)
    def wrapper(*args):
        sc = SparkContext._active_spark_context
        key = (id(sc), sc.applicationId if sc is not None else None, args)
        if key not in cache:
            cache[key] = fn(*args)
        return cache[key]

    return wrapper


def schema_key(fields) -> tuple:
    """A hashable description of a schema's field names and types."""
    return tuple((f.name, f.dataType.simpleString()) for f in fields)
