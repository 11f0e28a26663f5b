"""Account lookups, profiles, photo galleries and paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PUBLIC_COLUMNS = ["user_id", "name", "username", "email", "bio", "created_at", "role_id", "birth_date", "sex"]


def users_by_id(accounts: DataFrame, ids: DataFrame) -> DataFrame:
    """Public columns of active accounts among the requested ids; no password hash.

    Repeated ids are harmless: the lookup is a semi join, one row per account.
    """
    wanted = ids.select("user_id").where(F.col("user_id").isNotNull())
    return accounts.where(F.col("active")).join(wanted, "user_id", "left_semi").select(*PUBLIC_COLUMNS)


def users_by_email(accounts: DataFrame, emails: DataFrame, active_only: bool = True) -> DataFrame:
    """Accounts whose email equals a requested email exactly (case and spaces matter)."""
    found = accounts.join(emails.select("email").where(F.col("email").isNotNull()), "email", "left_semi")
    if active_only:
        found = found.where(F.col("active"))
    return found.select("email", "user_id", "username", "active", "role_id")


def user_profiles(accounts: DataFrame, photos: DataFrame) -> DataFrame:
    """Active accounts with the URL of their oldest photo (ties: smaller photo id) or null.

    The oldest photo is a ``min_by`` aggregate, combined map-side, so an account
    with many photos never gathers them in one place.
    """
    oldest = photos.groupBy("user_id").agg(
        F.min_by("url", F.struct("uploaded_at", "photo_id")).alias("profile_photo_url")
    )
    return (
        accounts.where(F.col("active"))
        .join(oldest, "user_id", "left")
        .select("user_id", "username", "email", "bio", "role_id", "profile_photo_url")
    )


def photo_gallery(accounts: DataFrame, photos: DataFrame) -> DataFrame:
    """Every account's photos, oldest first, with the account's total and profile flag.

    The total is an aggregate joined back (combined map-side), not a window over
    the whole account, so an account with very many photos is never buffered;
    the position is a streaming row number over the account's sorted photos.
    """
    owned = photos.join(accounts.select("user_id"), "user_id", "left_semi")
    totals = owned.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    ordered = Window.partitionBy("user_id").orderBy("uploaded_at", "photo_id")
    return owned.select(
        "user_id", "photo_id", "url", "caption", "uploaded_at",
        F.row_number().over(ordered).alias("position"),
    ).join(totals, "user_id").withColumn("is_profile", F.col("position") == 1)


def page_users(accounts: DataFrame, limit: int = 20, offset: int = 0) -> DataFrame:
    """One page of active accounts, newest first then by id; ``total`` is the page size.

    Only the first ``offset + limit`` rows survive a bounded top-n, so numbering
    them in one partition touches at most that many rows.
    """
    order = [F.desc("created_at"), F.asc("user_id")]
    head = accounts.where(F.col("active")).orderBy(*order).limit(offset + limit)
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    page = numbered.where(F.col("position") > offset)
    return page.select(
        "position", "user_id", "username", "email", "created_at",
        F.count(F.lit(1)).over(Window.partitionBy()).alias("total"),
    )
