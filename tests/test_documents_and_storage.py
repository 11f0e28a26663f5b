"""Documents, collections, snapshots, month-partitioned logs and file-sink streams."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tagweave.operators import documents as D
from tagweave.plans import document_jobs
from tagweave.sources import collections as S
from tagweave.sources import logs as L
from tagweave.sources.tables import SCHEMAS, SchemaMismatch, Tables, load_table, read_tables
from tagweave.streaming import ingest as I
from tagweave.operators.audit import audit_admin_changes, audit_email_changes
from tests.conftest import assert_same, spark_rows, tables

AS_OF = dt.datetime(2025, 1, 1)


def test_user_documents_shape(spark):
    t = Tables(spark, tables("odd"))
    docs = D.user_documents(t.roles, t.accounts, t.interest_categories, t.account_interests, t.photos, AS_OF)
    docs = docs.persist()
    assert docs.count() == t.accounts.count() == docs.select("_id").distinct().count()
    assert docs.where(F.col("photos").isNull() | F.col("interests").isNull()).count() == 0
    sorted_photos = F.transform("photos", lambda p: F.struct(p["uploaded_at"], p["photo_id"]))
    assert docs.where(F.array_sort(sorted_photos) != sorted_photos).count() == 0
    ids = F.transform("interests", lambda i: i["category_id"])
    assert docs.where(F.array_sort(ids) != ids).count() == 0
    known = t.account_interests.join(t.interest_categories, "category_id", "left_semi").count()
    assert docs.select(F.sum(F.size("interests"))).first()[0] == known
    assert docs.select(F.sum(F.size("photos"))).first()[0] == t.photos.join(t.accounts, "user_id", "left_semi").count()
    assert docs.where("role IS NULL").count() == 0
    row = docs.where("birth_date IS NOT NULL").first()
    assert row.birth_date.hour == 0 and row.origin == "postgresql" and row.migrated_at == AS_OF


def test_write_documents_counts_and_replaces(spark, scratch):
    t = Tables(spark, tables("odd"))
    docs = D.activity_documents(t.activity_log, AS_OF)
    path = f"{scratch}/activity"
    inserted, skipped = S.write_collection(docs, path, ["source_id", "ts"])
    distinct = t.activity_log.select("id", "ts").distinct().count()
    assert (inserted, skipped) == (distinct, t.activity_log.count() - distinct)
    assert skipped > 0
    assert S.write_collection(docs.limit(0), path, ["source_id", "ts"]) == (0, 0)
    assert spark.read.parquet(path).count() == 0


def test_migration_counts_and_rerun(spark, scratch):
    folder = tables("odd")
    first = {r.collection: (r.inserted, r.skipped) for r in document_jobs.migrate_documents(
        spark, folder, AS_OF, scratch).collect()}
    t = Tables(spark, folder)
    assert first == {"usuarios": (t.accounts.count(), 0), "categorias": (t.interest_categories.count(), 0),
                     "historial_actividad": (t.activity_log.count(), 0),
                     "logs_conexiones": (t.connection_log.count(), 0)}
    document_jobs.migrate_documents(spark, folder, AS_OF, scratch)
    counts = {r.collection: r.documents for r in S.collection_counts(
        spark, {n: f"{scratch}/{n}" for n in first}).collect()}
    assert counts == {n: v[0] for n, v in first.items()}


def test_snapshots_are_versioned(spark, scratch):
    folder = tables("sf0.001")
    one = document_jobs.snapshot_job(spark, folder, scratch, dt.datetime(2025, 1, 1))
    assert all(r.equal and r.rows_written == r.rows_read_back for r in one.collect())
    t = Tables(spark, folder)
    changed = {"accounts": t.accounts.limit(3)}
    S.snapshot_tables(spark, changed, scratch, dt.datetime(2025, 2, 1))
    assert S.restore_table(spark, scratch, dt.datetime(2025, 1, 1), "accounts").count() == t.accounts.count()
    assert S.restore_table(spark, scratch, dt.datetime(2025, 2, 1), "accounts").count() == 3


def test_monthly_log_round_trip_and_pruning(spark, scratch):
    t = Tables(spark, tables("odd"))
    L.write_monthly_log(t.connection_log, scratch)
    stored = L.read_monthly_log(spark, scratch, SCHEMAS["connection_log"])
    back = stored.drop("year", "month")
    assert back.exceptAll(t.connection_log).isEmpty() and t.connection_log.exceptAll(back).isEmpty()
    scan = L.scan_log_range(stored, "2023-06-01", dt.date(2024, 6, 30), "FALLIDA")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan.split("PartitionFilters")[1][:300]
    expected = t.connection_log.where(
        (F.col("ts") >= F.lit(dt.datetime(2023, 6, 1)).cast("timestamp_ntz"))
        & (F.col("ts") <= F.lit(dt.datetime(2024, 6, 30)).cast("timestamp_ntz"))
        & (F.col("event_type") == "FALLIDA")
    )
    assert_same(spark_rows(scan), spark_rows(expected), "range scan")


def test_read_tables_refuses_changed_types(spark, scratch):
    good = tables("sf0.001")
    counts = {r.table_name: r.rows for r in read_tables(spark, good).collect()}
    assert counts["accounts"] == Tables(spark, good).accounts.count()
    bad = f"{scratch}/bad"
    accounts = spark.read.parquet(f"{good}/accounts.parquet").withColumn("version", F.col("version").cast("string"))
    accounts.write.parquet(f"{bad}/accounts.parquet")
    with pytest.raises(SchemaMismatch, match="accounts.*version"):
        load_table(spark, bad, "accounts")
    spark.read.parquet(f"{good}/roles.parquet").drop("name").write.parquet(f"{bad}/roles.parquet")
    with pytest.raises(SchemaMismatch, match="roles.*name"):
        load_table(spark, bad, "roles")


def arrival_files(df, column, path, parts=4):
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        df.where((F.col(column) >= lo + i * step) & (F.col(column) < lo + (i + 1) * step)).coalesce(1) \
            .write.mode("append").parquet(path)


def test_ingest_stream_restarts_without_loss_or_repeats(spark, scratch):
    t = Tables(spark, tables("odd"))
    log = t.connection_log
    cut = log.approxQuantile("id", [0.5], 0.0)[0]
    arrival_files(log.where(F.col("id") <= cut), "id", f"{scratch}/src")
    I.ingest_log_stream(spark, f"{scratch}/src", f"{scratch}/out")
    arrival_files(log.where(F.col("id") > cut), "id", f"{scratch}/src")
    counts = I.ingest_log_stream(spark, f"{scratch}/src", f"{scratch}/out", files_per_batch=2)
    expected = log.groupBy(F.year("ts").alias("year"), F.month("ts").alias("month")).agg(F.count("*").alias("rows"))
    assert_same(spark_rows(counts), spark_rows(expected), "months")
    stored = L.read_monthly_log(spark, f"{scratch}/out/data", SCHEMAS["connection_log"]).drop("year", "month")
    assert stored.exceptAll(log).isEmpty() and log.exceptAll(stored).isEmpty()


def test_audit_stream_equals_batch_audits(spark, scratch):
    t = Tables(spark, tables("sf0.01"))
    changes = t.profile_changes
    cut = changes.approxQuantile("seq", [0.5], 0.0)[0]
    arrival_files(changes.where(F.col("seq") <= cut), "seq", f"{scratch}/src")
    I.audit_changes_stream(spark, f"{scratch}/src", t.accounts, f"{scratch}/out")
    arrival_files(changes.where(F.col("seq") > cut), "seq", f"{scratch}/src")
    email = I.audit_changes_stream(spark, f"{scratch}/src", t.accounts, f"{scratch}/out")
    assert_same(spark_rows(email), spark_rows(audit_email_changes(changes)), "email audit")
    admin = I.read_audit(spark, f"{scratch}/out", "admin_audit")
    assert_same(spark_rows(admin), spark_rows(audit_admin_changes(changes, t.accounts)), "admin audit")


def test_stored_log_is_read_without_rewriting(spark, scratch):
    folder = tables("sf0.001")
    path = f"{scratch}/log"
    document_jobs.stored_connection_log(spark, folder, path)
    files = sorted((p, p.stat().st_mtime_ns) for p in Path(path).rglob("*.parquet"))
    months = {p.parent for p, _ in files}
    assert len(files) <= 2 * len(months)
    for _ in range(2):
        got = document_jobs.scan_connection_range(spark, folder, stored=path)
        assert_same(spark_rows(got), spark_rows(document_jobs.scan_connection_range(spark, folder)))
    assert files == sorted((p, p.stat().st_mtime_ns) for p in Path(path).rglob("*.parquet"))
