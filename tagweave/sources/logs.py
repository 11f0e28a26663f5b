"""Month-partitioned storage of the activity and connection logs.

Logs are stored as Parquet folders partitioned by ``year`` and ``month`` of the
event time.  Range scans add an explicit predicate on those two columns so that
only the overlapping month folders are listed and read; a predicate on the
timestamp alone would prune nothing.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagweave.functions.timeutil import ntz_lit


def with_month(log: DataFrame, ts_col: str = "ts") -> DataFrame:
    return log.withColumn("year", F.year(ts_col)).withColumn("month", F.month(ts_col))


def write_monthly_log(log: DataFrame, path: str, ts_col: str = "ts", mode: str = "overwrite") -> None:
    """Write each row under the folder of its calendar year and month, any month accepted.

    Rows are rebalanced by month first, so a month gets few files; adaptive execution
    splits a busy month over several tasks.
    """
    with_month(log, ts_col).hint("rebalance", "year", "month").write.mode(mode).partitionBy("year", "month").parquet(path)


def read_monthly_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a month-partitioned log with its declared schema plus ``year`` and ``month``."""
    full = T.StructType(list(schema.fields) + [
        T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    ])
    return spark.read.schema(full).parquet(path)


def monthly_counts(stored: DataFrame) -> DataFrame:
    """Rows per stored (year, month); reads partition values only."""
    return stored.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def _instant(value: datetime | date | str) -> datetime:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    text = str(value)
    if len(text) == 10:
        return datetime.fromisoformat(text)
    return datetime.fromisoformat(text.replace("Z", "")).replace(tzinfo=None)


def scan_log_range(
    stored: DataFrame, start: datetime | date | str, end: datetime | date | str,
    event_type: str | None = None, ts_col: str = "ts",
) -> DataFrame:
    """Rows with ``start`` ≤ ts ≤ ``end`` (a date as ``end`` means its midnight).

    The month predicate is on partition columns, so only the months the range
    overlaps are read; ``event_type`` is compared exactly.
    """
    lo, hi = _instant(start), _instant(end)
    lo_key, hi_key = lo.year * 100 + lo.month, hi.year * 100 + hi.month
    month_key = F.col("year") * 100 + F.col("month")
    rows = stored.where((month_key >= lo_key) & (month_key <= hi_key)).where(
        F.col(ts_col).between(ntz_lit(lo), ntz_lit(hi))
    )
    if event_type is not None:
        rows = rows.where(F.col("event_type") == event_type)
    return rows.drop("year", "month")


def partition_report(log: DataFrame, first_month: str = "2023-01", last_month: str = "2024-12",
                     prefix: str = "historial_actividad") -> DataFrame:
    """Each row's monthly partition name and half-open bounds; other months go to default."""
    fy, fm = (int(x) for x in first_month.split("-"))
    ly, lm = (int(x) for x in last_month.split("-"))
    key = F.year("ts") * 100 + F.month("ts")
    inside = (key >= fy * 100 + fm) & (key <= ly * 100 + lm)
    lower = F.make_timestamp_ntz(F.year("ts"), F.month("ts"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    upper = F.timestamp_add("MONTH", F.lit(1), lower)
    name = F.format_string(f"{prefix}_%04d_%02d", F.year("ts"), F.month("ts"))
    return log.select(
        "id", "ts",
        F.when(inside, name).otherwise(F.lit(f"{prefix}_default")).alias("partition"),
        F.when(inside, lower).alias("lower_bound"),
        F.when(inside, upper).alias("upper_bound"),
    )


def monthly_connection_summary(stored: DataFrame) -> DataFrame:
    """Events, anonymous events and distinct users per month and normalised event type."""
    return stored.groupBy(
        "year", "month", F.upper(F.trim(F.col("event_type"))).alias("event_type")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous"),
        F.count_distinct("user_id").alias("users"),
    )
