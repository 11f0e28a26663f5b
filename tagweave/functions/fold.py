"""Ordered folds per key over sorted partitions.

Some rules are true folds: each event's outcome depends on the state left by the
previous events of the same key (version chains, login lockouts).  Rows are
hash-partitioned by key and sorted within each partition; a ``mapInPandas``
generator then walks the Arrow batches in order, carrying one key's state from
batch to batch.  Memory stays at one batch plus one state, however many rows a
key has; only the per-event step is Python.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Step = Callable[[Any, dict], tuple[Any, dict]]


def ship_by_value(*functions: Callable) -> None:
    """Send the step code with the task, so executors need not have this package installed."""
    for name in {__name__, *(f.__module__ for f in functions)}:
        module = sys.modules.get(name)
        if module is not None and name != "__main__":
            cloudpickle.register_pickle_by_value(module)


def fold_by_key(
    df: DataFrame,
    key: str | list[str],
    order: list[str],
    start: Callable[[dict], Any],
    step: Step,
    schema: T.StructType,
    partitions: int | None = None,
) -> DataFrame:
    """Apply ``step(state, row) -> (state, output row)`` to each key's rows in ``order``.

    ``key`` is a column or a list of columns.  ``start(first_row)`` gives the
    initial state of a key.  ``partitions`` defaults to the session's shuffle
    partition count.
    """
    keys = [key] if isinstance(key, str) else list(key)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ship_by_value(start, step)
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = object()
        state = None
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                k = tuple(row[c] for c in keys)
                if k != current:
                    current, state = k, start(row)
                state, emitted = step(state, row)
                out.append(emitted)
            if out:
                yield pd.DataFrame(out, columns=names)

    return df.repartition(n, *keys).sortWithinPartitions(*keys, *order).mapInPandas(run, schema)
