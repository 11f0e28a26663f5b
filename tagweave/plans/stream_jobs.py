"""Lockout, streaming and seed-generation jobs over a folder of source tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.sources import synth as S
from tagweave.sources.tables import Tables
from tagweave.streaming import lockout as L

DEFAULT_STATUS_AT = datetime(2024, 7, 1)


def lockout_replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored login attempt with its lockout decision and resulting state."""
    t = Tables(spark, tables_dir)
    return L.replay(t.auth_attempts, t.accounts)


def lockout_status_report(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_STATUS_AT) -> DataFrame:
    """Lockout state of every email at ``as_of`` (UTC)."""
    return L.lockout_status(lockout_replay_report(spark, tables_dir), as_of)


def plain_user_role(roles: DataFrame) -> int:
    row = roles.where(F.col("name") == "usuario").agg(F.min("role_id")).first()
    return int(row[0]) if row and row[0] is not None else 1


def synth_users_report(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = 42,
                       as_of: date | datetime = date(2025, 1, 1)) -> DataFrame:
    """Seed accounts, as many as the stored accounts unless ``n`` is given."""
    t = Tables(spark, tables_dir)
    count = n if n is not None else t.accounts.count()
    return S.synth_users(spark, count, seed, as_of, plain_user_role(t.roles))


def synth_interests_report(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Three to eight stored categories for each generated seed account."""
    t = Tables(spark, tables_dir)
    users = synth_users_report(spark, tables_dir, seed=seed)
    return S.synth_interests(users, t.interest_categories, seed)
