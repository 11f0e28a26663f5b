"""Numbers that tell the rows of a table apart where its own ids do not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.functions.ordering import serial_ids
from tagweave.sources.storage import run_dir, write_parquet


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_ids(documents: DataFrame, key: str, name: str, unique: bool = False) -> tuple[DataFrame, int]:
    """Add column ``name``: the key, or for rows without one a number above the largest key; and that key.

    With ``unique``, rows that share a key get numbers of their own in the same way.  Renumbered
    rows are written once, so that each keeps its number.
    """
    spark = documents.sparkSession
    rows = documents.withColumn(name, F.col(key).cast("long"))
    keys = rows.groupBy(name).agg(F.count(F.lit(1)).alias("n"))
    highest, unnamed, repeated = keys.agg(
        F.max(name), F.count_if(F.col(name).isNull()), F.count_if(F.col(name).isNotNull() & (F.col("n") > 1))).first()
    highest = highest or 0
    kept, rest = rows.where(F.col(name).isNotNull()), rows.where(F.col(name).isNull())
    if unique and repeated:
        shared = keys.where("n > 1").select(name)
        rest = rest.unionByName(kept.join(shared, name, "left_semi"))
        kept = kept.join(shared, name, "left_anti")
    elif not unnamed:
        return rows, highest
    written = free_name(rest, "written")
    rest = write_parquet(rest.withColumn(name, F.monotonically_increasing_id()), f"{run_dir(spark, 'renumbered')}/rows")
    rest = serial_ids(rest.withColumnRenamed(name, written), written, F.lit(True), F.lit(highest), name).drop(written)
    return kept.unionByName(rest), highest
