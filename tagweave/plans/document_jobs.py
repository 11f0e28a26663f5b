"""Migration of the relational tables into document collections, and log jobs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.functions.caching import cache_scope, cached
from tagweave.operators import documents as D
from tagweave.operators import packages as P
from tagweave.operators.changes import register_users
from tagweave.plans.change_jobs import CHANGE_TABLES, apply_change_batch
from tagweave.sources import collections as S
from tagweave.sources import logs as L
from tagweave.sources.storage import run_dir, write_parquet
from tagweave.sources.tables import SCHEMAS, Tables

DEFAULT_AS_OF = datetime(2025, 1, 1)

# Collection names of the document store.
USERS, CATEGORIES, ACTIVITY, CONNECTIONS = "usuarios", "categorias", "historial_actividad", "logs_conexiones"


def user_documents_report(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.user_documents(t.roles, t.accounts, t.interest_categories, t.account_interests, t.photos, as_of)


def category_documents_report(spark: SparkSession, tables_dir: str,
                              as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return D.category_documents(Tables(spark, tables_dir).interest_categories, as_of)


def activity_documents_report(spark: SparkSession, tables_dir: str,
                              as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return D.activity_documents(Tables(spark, tables_dir).activity_log, as_of)


def connection_documents_report(spark: SparkSession, tables_dir: str,
                                as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return D.connection_documents(Tables(spark, tables_dir).connection_log, as_of)


def document_summaries_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.document_summaries(user_documents_report(spark, tables_dir))


def active_users_with_interests_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.active_users_with_interests(user_documents_report(spark, tables_dir))


def write_activity_documents(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                             out: str | None = None) -> DataFrame:
    """Replace the activity collection, one document per (source_id, ts)."""
    out = out or run_dir(spark, "documents")
    docs = D.activity_documents(Tables(spark, tables_dir).activity_log, as_of)
    return S.write_documents(spark, docs, f"{out}/{ACTIVITY}", ACTIVITY, ["source_id", "ts"])


def migrate_documents(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                      out: str | None = None) -> DataFrame:
    """Whole migration: four collections written under ``out``, with per-collection counts.

    Tables are read with their declared schemas.  Users and categories are keyed by
    ``_id``; the two logs have no key, so exact repeats stay.  Each collection is
    replaced, so a rerun never appends.  The written counts are verified against
    the source row counts.
    """
    out = out or run_dir(spark, "documents")
    t = Tables(spark, tables_dir)
    plan = [
        (USERS, D.user_documents(t.roles, t.accounts, t.interest_categories, t.account_interests,
                                 t.photos, as_of), ["_id"], t.accounts),
        (CATEGORIES, D.category_documents(t.interest_categories, as_of), ["_id"], t.interest_categories),
        (ACTIVITY, D.activity_documents(t.activity_log, as_of), None, t.activity_log),
        (CONNECTIONS, D.connection_documents(t.connection_log, as_of), None, t.connection_log),
    ]
    rows = []
    for name, docs, key, source in plan:
        inserted, skipped = S.write_collection(docs, f"{out}/{name}", key)
        expected = source.count()
        if inserted + skipped != expected:
            raise RuntimeError(f"collection {name}: wrote {inserted + skipped} of {expected} rows")
        rows.append((name, inserted, skipped))
    return spark.createDataFrame(rows, S.COUNTS)


def migrated_collection_counts(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                               out: str | None = None) -> DataFrame:
    """Run the migration, then count the documents of each written collection."""
    out = out or run_dir(spark, "documents")
    migrate_documents(spark, tables_dir, as_of, out)
    return S.collection_counts(spark, {n: f"{out}/{n}" for n in (USERS, CATEGORIES, ACTIVITY, CONNECTIONS)})


SNAPSHOT_TABLES = ["roles", "accounts", "interest_categories", "account_interests", "photos", "connections",
                   "activity_log", "connection_log"]


def snapshot_job(spark: SparkSession, tables_dir: str, root: str | None = None,
                 as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Versioned logical copy of all tables, verified by reading it back."""
    root = root or run_dir(spark, "snapshots")
    t = Tables(spark, tables_dir)
    return S.snapshot_tables(spark, {n: t[n] for n in SNAPSHOT_TABLES}, root, as_of)


def write_monthly_activity(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store the activity log by year and month; returns rows per stored month."""
    out = out or run_dir(spark, "activity_by_month")
    L.write_monthly_log(Tables(spark, tables_dir).activity_log, out)
    return L.monthly_counts(L.read_monthly_log(spark, out, SCHEMAS["activity_log"]))


def stored_connection_log(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the connection log by month and return the month-partitioned stored frame."""
    out = out or run_dir(spark, "connections_by_month")
    L.write_monthly_log(Tables(spark, tables_dir).connection_log, out)
    return L.read_monthly_log(spark, out, SCHEMAS["connection_log"])


def monthly_connections(spark: SparkSession, tables_dir: str, stored: str | None) -> DataFrame:
    """The log stored by month under ``stored``; without one it is written first."""
    if stored is None:
        return stored_connection_log(spark, tables_dir)
    return L.read_monthly_log(spark, stored, SCHEMAS["connection_log"])


def scan_connection_range(spark: SparkSession, tables_dir: str, start: date | datetime | str = "2023-06-01",
                          end: date | datetime | str = "2024-06-30", event_type: str | None = None,
                          stored: str | None = None) -> DataFrame:
    return L.scan_log_range(monthly_connections(spark, tables_dir, stored), start, end, event_type)


def monthly_connection_summary_report(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    return L.monthly_connection_summary(monthly_connections(spark, tables_dir, stored))


def failed_connections_report(spark: SparkSession, tables_dir: str, since_year: int = 2023) -> DataFrame:
    return D.failed_connections(Tables(spark, tables_dir).connection_log, since_year)


def partition_report(spark: SparkSession, tables_dir: str, first_month: str = "2023-01",
                     last_month: str = "2024-12") -> DataFrame:
    return L.partition_report(Tables(spark, tables_dir).activity_log, first_month, last_month)


PERSONAL_TABLES = ["accounts", "account_interests", "photos", "connections", "activity_log", "connection_log",
                   "auth_attempts", "profile_changes", "change_requests"]


def export_personal_data(spark: SparkSession, tables_dir: str, users: DataFrame | None = None,
                         out: str | None = None) -> DataFrame:
    """Write the package of every account, or of ``users``, and report its rows per table.

    Packages are stored in order of account and table, so the rows of one account lie together and
    a filter on ``user_id`` reads only its files.  The package of a very busy account runs over
    several files instead of passing through one task.
    """
    out = out or run_dir(spark, "personal_data")
    t = Tables(spark, tables_dir)
    rows = P.personal_rows({name: t[name] for name in PERSONAL_TABLES}, users)
    packages = write_parquet(rows.repartitionByRange("user_id", "table_name", F.xxhash64("row")).sortWithinPartitions(
        "user_id", "table_name"), f"{out}/packages")
    return packages.groupBy("user_id", "table_name").agg(F.count(F.lit(1)).alias("rows"))


@cache_scope()
def update_documents(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, stored: str | None = None,
                     out: str | None = None) -> DataFrame:
    """Apply the change log and the sign-ups, and replace the account documents that differ.

    ``stored`` is the collection as last migrated; without it, it is first made from the
    tables.  Only accounts that a request names and new accounts can differ, so only their
    documents are built and compared.  Returns ``_id, change, fields``; the updated collection
    goes to ``out/usuarios``, unchanged documents with it as they were.
    """
    out = out or run_dir(spark, "updated_documents")
    t = Tables(spark, tables_dir)
    if stored is None:
        before = D.user_documents(t.roles, t.accounts, t.interest_categories, t.account_interests, t.photos, as_of)
        old = write_parquet(before, f"{out}/earlier")
    else:
        old = spark.read.parquet(stored)
    _, tables, _ = apply_change_batch({name: t[name] for name in CHANGE_TABLES}, t.change_requests)
    registered, accounts = register_users(tables["accounts"], t.signup_requests)
    touched = cached(t.change_requests.select("user_id").unionByName(registered.select("user_id")).distinct())
    state = {"accounts": accounts, "account_interests": tables["account_interests"], "photos": tables["photos"]}
    state = {name: write_parquet(df, f"{out}/tables/{name}") for name, df in state.items()}
    accounts, interests, photos = (df.join(touched, "user_id", "left_semi") for df in state.values())
    new = D.user_documents(t.roles, accounts, t.interest_categories, interests, photos, as_of)
    changes = D.document_changes(old, new)
    replaced = write_parquet(new.join(changes, "_id").select(*[F.col(c) for c in new.columns], "change", "fields"), f"{out}/replaced")
    write_parquet(old.join(replaced, "_id", "left_anti").unionByName(replaced.drop("change", "fields")), f"{out}/{USERS}")
    return replaced.select("_id", "change", "fields")
