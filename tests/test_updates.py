"""Friendships, documents and packages kept in step with changes, against plain models."""

from __future__ import annotations

import json
from itertools import combinations

import pytest

from tagweave.plans import document_jobs
from tagweave.sources.tables import SCHEMAS, Tables
from tests.conftest import assert_same, normalise, spark_rows, tables
from tests.test_changes import rows


def friendships(edges: set[tuple], vertices: set[int]) -> dict[tuple, list[str]]:
    tags = {}
    for user, tag in edges:
        if user in vertices:
            tags.setdefault(user, set()).add(tag)
    holders = {}
    for user, own in tags.items():
        for pair in combinations(sorted(own), 2):
            holders.setdefault(pair, []).append(user)
    pairs = {p for users in holders.values() for p in combinations(sorted(users), 2)}
    return {(a, b): sorted(tags[a] & tags[b]) for a, b in pairs}


def test_documents_equal_a_whole_migration_and_updating_again_changes_nothing(spark, scratch):
    folder = tables("odd")
    report = document_jobs.update_documents(spark, folder, out=f"{scratch}/first")
    state = {n: spark.read.parquet(f"{scratch}/first/tables/{n}") for n in ("accounts", "account_interests", "photos")}
    t = Tables(spark, folder)
    new, old = (document_jobs.D.user_documents(t.roles, x["accounts"], t.interest_categories, x["account_interests"],
                                               x["photos"], document_jobs.DEFAULT_AS_OF) for x in (state, t))
    whole = {r["_id"]: r.asDict() for r in new.collect()}
    earlier = {r["_id"]: r.asDict() for r in old.collect()}
    expected = []
    for key, doc in whole.items():
        fields = None if key not in earlier else sorted(f for f in doc if doc[f] != earlier[key][f])
        if fields != []:
            expected.append((key, "added" if fields is None else "replaced", fields))
    assert {r[1] for r in expected} == {"added", "replaced"}
    assert_same(spark_rows(report), normalise(expected), "changes")
    stored = spark.read.parquet(f"{scratch}/first/usuarios")
    assert_same(spark_rows(stored.select(new.columns)), spark_rows(new), "collection")
    assert document_jobs.D.document_changes(stored, new).count() == 0


def test_packages_hold_whole_rows_without_password_hashes(spark, scratch):
    folder = tables("odd")
    asked = spark.createDataFrame([(1,), (1,), (2,), (10**12,)], "user_id long")
    counts = document_jobs.export_personal_data(spark, folder, asked, scratch)
    assert {r.user_id for r in counts.collect()} == {1, 2}
    held = spark.read.parquet(f"{scratch}/packages").where("table_name in ('accounts', 'photos') and user_id = 2").collect()
    columns = {name: {f.name for f in SCHEMAS[name].fields} - {"password_hash"} for name in ("accounts", "photos")}
    assert held and all(set(json.loads(r.row)) == columns[r.table_name] for r in held)
