"""Continuous jobs: monthly log ingest and the profile-change audit.

Both are stateless per row, so they run as plain Structured Streaming queries
into file sinks.  The file sink records each micro-batch in its own log, and the
checkpoint records the source offsets, so a query stopped at any point and
started again appends every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagweave.operators.audit import audit_admin_changes, audit_email_changes
from tagweave.sources.logs import monthly_counts, read_monthly_log, with_month
from tagweave.sources.tables import SCHEMAS


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_log_stream(spark: SparkSession, source_dir: str, out: str, table: str = "connection_log",
                      files_per_batch: int = 1) -> DataFrame:
    """Append every row of the log files under ``source_dir`` to month folders under ``out``.

    Rows go to the month of their own event time, however late they arrive.
    Returns rows per stored (year, month).
    """
    schema = SCHEMAS[table]
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        with_month(stream).writeStream.format("parquet")
        .partitionBy("year", "month")
        .option("path", f"{out}/data")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    return monthly_counts(read_monthly_log(spark, f"{out}/data", schema))


def audit_changes_stream(spark: SparkSession, source_dir: str, accounts: DataFrame, out: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Append email and administrator audit rows for the change files under ``source_dir``.

    The administrator check joins each micro-batch with the accounts table as
    stored (a stream–static semi join).  Returns the email audit table.
    """
    stream = (
        spark.readStream.schema(SCHEMAS["profile_changes"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    for name, rows in (
        ("email_audit", audit_email_changes(stream)),
        ("admin_audit", audit_admin_changes(stream, accounts)),
    ):
        query = (
            rows.writeStream.format("parquet")
            .option("path", f"{out}/{name}")
            .option("checkpointLocation", f"{out}/checkpoint_{name}")
            .trigger(availableNow=True)
            .start()
        )
        _drain(query)
    return read_audit(spark, out, "email_audit")


def read_audit(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Read an audit table written by the stream (only committed batches are visible)."""
    return spark.read.parquet(f"{out}/{name}").select(
        *(["seq", "user_id", "old_email", "new_email", "changed_at"] if name == "email_audit" else
          ["seq", "field", "admin_user_id", "user_id", "old_value", "new_value", "changed_at"])
    )
