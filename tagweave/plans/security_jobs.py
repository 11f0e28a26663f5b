"""Security jobs over the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagweave.operators import security as S
from tagweave.plans.document_jobs import monthly_connections
from tagweave.sources.storage import run_dir, write_parquet
from tagweave.sources.tables import Tables


def access_threats_report(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """Failed logins per address, from the connection log stored by month under ``stored``.

    The stored log is only read; without one it is written first.
    """
    return S.access_threats(monthly_connections(spark, tables_dir, stored))


def login_sessions_job(spark: SparkSession, tables_dir: str, hours: int = 24, out: str | None = None) -> DataFrame:
    """Actions per login; the activity rows without a valid login go to ``without_login``."""
    out = out or run_dir(spark, "login_sessions")
    t = Tables(spark, tables_dir)
    sessions, loose = S.login_sessions(t.connection_log, t.activity_log, hours)
    write_parquet(loose, f"{out}/without_login")
    return write_parquet(sessions, f"{out}/sessions")
