"""Running counts and serial ids in request order, without a single hot window.

A window partitioned only by a key sends every row of that key to one task, and a
window with no partition sends the whole table there.  These helpers split the
order column into fixed ranges: rows are counted inside each (key, range), the
per-range totals (one small row per range) are turned into offsets, and the two
are added.  No task ever holds more than one range of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGE = 1 << 16


def prior_count(
    df: DataFrame,
    keys: list[str],
    order: str | list[str],
    flag: Column,
    name: str,
    range_width: int = DEFAULT_RANGE,
) -> DataFrame:
    """Add column ``name``: rows with the same ``keys``, earlier in ``order`` and ``flag`` true.

    ``order`` is a column, or a list of columns compared in turn, that is unique
    within a key (a request sequence number, or a time and a sequence number).
    Ranges are taken on its first, numeric column.  Null keys form their own group.
    """
    order = [order] if isinstance(order, str) else list(order)
    d = df.withColumn("_rng", F.floor(F.col(order[0]) / F.lit(range_width)).cast("long")).withColumn(
        "_flag", F.coalesce(flag.cast("long"), F.lit(0))
    )
    local = Window.partitionBy(*keys, "_rng").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.coalesce(F.sum("_flag").over(local), F.lit(0)))
    totals = d.groupBy(*keys, "_rng").agg(F.sum("_flag").alias("_tot"))
    earlier = Window.partitionBy(*keys).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(earlier), F.lit(0))).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_rng").alias("_r"), "_off"
    )
    cond = [d[k].eqNullSafe(offsets[f"_k_{k}"]) for k in keys] + [d["_rng"] == offsets["_r"]]
    joined = d.join(offsets, cond, "left")
    return joined.withColumn(name, (F.col("_off") + F.col("_local")).cast("long")).drop(
        "_rng", "_flag", "_local", "_r", "_off", *[f"_k_{k}" for k in keys]
    )


def prior_max(
    df: DataFrame,
    order: str,
    value: str,
    name: str,
    range_width: int = DEFAULT_RANGE,
) -> DataFrame:
    """Add column ``name``: the largest ``value`` among rows with a smaller ``order``.

    Null for the first row.  Computed per range of ``order`` plus a running
    maximum over the (few) per-range maxima, as for :func:`prior_count`.
    """
    d = df.withColumn("_rng", F.floor(F.col(order) / F.lit(range_width)).cast("long"))
    local = Window.partitionBy("_rng").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.max(value).over(local))
    tops = d.groupBy("_rng").agg(F.max(value).alias("_top"))
    earlier = Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tops.select(F.col("_rng").alias("_r"), F.max("_top").over(earlier).alias("_off"))
    joined = d.join(offsets, d["_rng"] == offsets["_r"], "left")
    return joined.withColumn(name, F.greatest("_off", "_local")).drop("_rng", "_local", "_r", "_off")


def serial_ids(
    df: DataFrame,
    order: str,
    flag: Column,
    base: Column,
    name: str,
    range_width: int = DEFAULT_RANGE,
) -> DataFrame:
    """Add ``name`` = ``base`` + rank by ``order`` among flagged rows; null when not flagged.

    This is how serial keys are handed out: the largest stored id plus the
    position of the row among accepted rows, with no gaps.
    """
    d = df.withColumn("_one", F.lit(1))
    d = prior_count(d, ["_one"], order, flag, "_before", range_width)
    return d.withColumn(name, F.when(flag, base + F.col("_before") + 1).cast("long")).drop("_one", "_before")
