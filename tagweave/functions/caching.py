"""Caches that end with the job that made them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

_held: ContextVar[list[DataFrame] | None] = ContextVar("held_caches", default=None)


def cached(df: DataFrame) -> DataFrame:
    """Cache ``df``; inside a :func:`cache_scope` the cache is dropped when the scope ends."""
    df = df.persist()
    held = _held.get()
    if held is not None:
        held.append(df)
    return df


@contextmanager
def cache_scope() -> Iterator[None]:
    """Drop the caches made inside, for jobs that have written all their results by then.

    Also serves as a decorator.  A frame used after the scope is computed again, never wrong.
    """
    held: list[DataFrame] = []
    token = _held.set(held)
    try:
        yield
    finally:
        _held.reset(token)
        for df in held:
            df.unpersist()
