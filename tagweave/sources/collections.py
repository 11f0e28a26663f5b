"""Document collections and table snapshots as files.

A collection is a folder of nested Parquet files that is replaced as a whole;
a snapshot is a copy of every table under a folder named by its instant.
Counts are taken with ``observe`` while the data is written, so no extra scan
is needed to report them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTS = T.StructType([
    T.StructField("collection", T.StringType()), T.StructField("inserted", T.LongType()),
    T.StructField("skipped", T.LongType()),
])


def write_collection(docs: DataFrame, path: str, key: list[str] | None = None) -> tuple[int, int]:
    """Replace the collection at ``path``; keep one document per key; return (inserted, skipped).

    Without a key every document is inserted.  Duplicate keys are dropped by a
    shuffle on the key with partial aggregation, so a repeated key never gathers
    more than one row per task before the final pick.
    """
    (docs.dropDuplicates(key) if key else docs).write.mode("overwrite").parquet(path)
    # Counting what was written stays right when tasks are repeated after a failure.
    inserted = docs.sparkSession.read.schema(docs.schema).parquet(path).count()
    return inserted, docs.count() - inserted if key else 0


def write_documents(spark: SparkSession, docs: DataFrame, path: str, name: str,
                    key: list[str] | None = None) -> DataFrame:
    """Write one collection and report it as (collection, inserted, skipped)."""
    inserted, skipped = write_collection(docs, path, key)
    return spark.createDataFrame([(name, inserted, skipped)], COUNTS)


def collection_counts(spark: SparkSession, collections: dict[str, str]) -> DataFrame:
    """Documents per collection folder, to verify a migration."""
    frames = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("documents")).select(
            F.lit(name).alias("collection"), "documents"
        )
        for name, path in collections.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


SNAPSHOT_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_written", T.LongType()),
    T.StructField("rows_read_back", T.LongType()), T.StructField("equal", T.BooleanType()),
])


def snapshot_folder(root: str, as_of: datetime) -> str:
    return f"{root.rstrip('/')}/{as_of.strftime('%Y%m%dT%H%M%S')}"


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                    as_of: datetime) -> DataFrame:
    """Copy every table under a folder named by ``as_of``; read each back and compare.

    Equality is of multisets: ``exceptAll`` both ways must be empty, so repeated
    rows count.  Other snapshots under ``root`` are left untouched.
    """
    folder = snapshot_folder(root, as_of)
    report = []
    for name, df in tables.items():
        written = Observation(f"snapshot_{name}")
        df.observe(written, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{folder}/{name}")
        back = restore_table(spark, root, as_of, name, df.schema)
        same = back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()
        report.append((name, int(written.get["n"]), back.count(), same))
    return spark.createDataFrame(report, SNAPSHOT_REPORT)


def restore_table(spark: SparkSession, root: str, as_of: datetime, name: str,
                  schema: T.StructType | None = None) -> DataFrame:
    """Read one table from the snapshot taken at ``as_of``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{snapshot_folder(root, as_of)}/{name}")
