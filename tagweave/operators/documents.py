"""Reshaping relational tables into nested documents, and migration checks.

Child rows are aggregated per parent separately (photos, then interests) and only
then joined to the accounts, so the two child lists never multiply each other.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagweave.functions.timeutil import ntz_lit

DEFAULT_ROLE = "usuario"
ORIGIN = "postgresql"

PHOTO_DOC = T.StructType([
    T.StructField("photo_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("caption", T.StringType()), T.StructField("uploaded_at", T.TimestampNTZType()),
])
INTEREST_DOC = T.StructType([
    T.StructField("category_id", T.LongType()), T.StructField("category_name", T.StringType()),
    T.StructField("level", T.ShortType()), T.StructField("added_at", T.TimestampNTZType()),
])


def _empty(struct: T.StructType) -> F.Column:
    return F.array().cast(T.ArrayType(struct))


def user_documents(
    roles: DataFrame, accounts: DataFrame, categories: DataFrame, interests: DataFrame,
    photos: DataFrame, as_of: datetime,
) -> DataFrame:
    """One document per account, inactive included, with photos and interests embedded.

    Photos are ordered by upload time then id; interests (of existing categories)
    by category id.  An account with neither gets empty arrays, never null.
    """
    photo_lists = photos.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("uploaded_at", "photo_id", "url", "caption"))).alias("_p")
    ).select("user_id", F.transform("_p", lambda p: F.struct(
        p["photo_id"].alias("photo_id"), p["url"].alias("url"), p["caption"].alias("caption"),
        p["uploaded_at"].alias("uploaded_at"),
    )).alias("photos"))
    named = interests.join(
        categories.select("category_id", F.col("name").alias("category_name")), "category_id"
    )
    interest_lists = named.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("category_id", "category_name", "level", "added_at"))).alias(
            "interests"
        )
    )
    role_names = roles.select("role_id", F.col("name").alias("role"))
    docs = (
        accounts.join(role_names, "role_id", "left")
        .join(photo_lists, "user_id", "left")
        .join(interest_lists, "user_id", "left")
    )
    return docs.select(
        F.col("user_id").alias("_id"), F.col("user_id").alias("source_id"), "username", "email",
        "password_hash", "bio", "active", F.col("birth_date").cast("timestamp_ntz").alias("birth_date"),
        "created_at", F.coalesce("role", F.lit(DEFAULT_ROLE)).alias("role"),
        F.coalesce("photos", _empty(PHOTO_DOC)).alias("photos"),
        F.coalesce("interests", _empty(INTEREST_DOC)).alias("interests"),
        ntz_lit(as_of).alias("migrated_at"), F.lit(ORIGIN).alias("origin"),
    )


def category_documents(categories: DataFrame, as_of: datetime) -> DataFrame:
    return categories.select(
        F.col("category_id").alias("_id"), F.col("category_id").alias("source_id"), "name",
        "description", "icon", ntz_lit(as_of).alias("migrated_at"),
    )


def activity_documents(log: DataFrame, as_of: datetime) -> DataFrame:
    """Activity rows as documents; year and month fields replace the partitions."""
    return log.select(
        F.col("id").alias("source_id"), "user_id", "action", "module", "ip", "detail", "ts",
        F.year("ts").alias("year"), F.month("ts").alias("month"), ntz_lit(as_of).alias("migrated_at"),
    )


def connection_documents(log: DataFrame, as_of: datetime) -> DataFrame:
    """Connection rows as documents, anonymous users and missing durations kept."""
    return log.select(
        F.col("id").alias("source_id"), "user_id", "event_type", "ip", "user_agent", "duration_ms", "ts",
        F.year("ts").alias("year"), F.month("ts").alias("month"), ntz_lit(as_of).alias("migrated_at"),
    )


def document_summaries(user_docs: DataFrame) -> DataFrame:
    """Name, email, role and embedded counts of every user document; no password hash."""
    return user_docs.select(
        "_id", "username", "email", "role", F.size("photos").cast("int").alias("photo_count"),
        F.size("interests").cast("int").alias("interest_count"),
    )


def active_users_with_interests(user_docs: DataFrame) -> DataFrame:
    return user_docs.where(F.col("active") & (F.size("interests") > 0)).agg(
        F.count(F.lit(1)).alias("users")
    )


def failed_connections(log: DataFrame, since_year: int = 2023) -> DataFrame:
    """Exact 'FALLIDA' events from ``since_year`` on; repeated rows count each time."""
    return log.where((F.col("event_type") == "FALLIDA") & (F.col("ts") >= ntz_lit(datetime(since_year, 1, 1)))).agg(
        F.count(F.lit(1)).alias("failures")
    )


def document_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(_id, change, fields)`` of the documents in ``new`` that ``old`` lacks or holds differently.

    ``fields`` lists the top-level fields that differ, in alphabetical order, and is null for
    added documents.  The time of migration is not compared.
    """
    fields = sorted(c for c in new.columns if c not in ("_id", "migrated_at"))
    pairs = new.alias("n").join(old.alias("o"), F.col("n._id") == F.col("o._id"), "left")
    differ = [F.when(~F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")), F.lit(c)) for c in fields]
    added = F.col("o._id").isNull()
    return pairs.select(
        F.col("n._id").alias("_id"), F.when(added, "added").otherwise("replaced").alias("change"),
        F.when(~added, F.array_compact(F.array(*differ))).alias("fields")).where("fields is null or size(fields) > 0")
