"""Audit trails of profile changes.

Both audits are stateless per change, so the same functions serve a batch of
changes and each micro-batch of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.functions.timeutil import ntz_as_utc

ADMIN_ROLE = 3

# Audited fields: (name written in the audit, field of the old/new state).
ADMIN_FIELDS = [("nombre", "name"), ("email", "email"), ("bio", "bio"), ("rol_id", "role_id"),
                ("activo", "active")]


def audit_email_changes(changes: DataFrame) -> DataFrame:
    """One row per change whose email differs null-safely (case alone counts)."""
    return changes.where(~F.col("old.email").eqNullSafe(F.col("new.email"))).select(
        "seq", "user_id", F.col("old.email").alias("old_email"), F.col("new.email").alias("new_email"),
        ntz_as_utc(F.col("ts")).alias("changed_at"),
    )


def _as_text(col: F.Column) -> F.Column:
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(col.cast("string"))


def audit_admin_changes(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per changed field when an administrator edits another user.

    The actor's role is looked up with a semi join against administrators; each
    change then becomes at most five rows through ``inline`` of a filtered array.
    """
    admins = accounts.where(F.col("role_id") == ADMIN_ROLE).select(F.col("user_id").alias("_admin"))
    audited = (
        changes.where(
            F.col("actor_id").isNotNull() & (F.col("actor_id") != 0) & (F.col("actor_id") != F.col("user_id"))
        )
        .join(admins, F.col("actor_id") == F.col("_admin"), "left_semi")
    )
    fields = F.array(*[
        F.struct(
            F.lit(label).alias("field"),
            _as_text(F.col(f"old.{name}")).alias("old_value"),
            _as_text(F.col(f"new.{name}")).alias("new_value"),
            (~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))).alias("changed"),
        )
        for label, name in ADMIN_FIELDS
    ])
    return audited.select(
        "seq", F.col("actor_id").alias("admin_user_id"), "user_id", ntz_as_utc(F.col("ts")).alias("changed_at"),
        F.inline(F.filter(fields, lambda f: f["changed"])),
    ).select("seq", "field", "admin_user_id", "user_id", "old_value", "new_value", "changed_at")
