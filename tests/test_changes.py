"""Change application: batch results against a one-request-at-a-time model."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
import regex

from tagweave.operators import changes as C
from tagweave.plans import change_jobs
from tagweave.sources.tables import SCHEMAS, Tables
from tests.conftest import assert_same, normalise, spark_rows, tables

BANNED = regex.compile(
    r"(?<![\p{L}\p{N}_])(?:feo|fea|gordo|gorda|flaco|flaca|horrible|asqueroso|asquerosa)(?![\p{L}\p{N}_])",
    regex.IGNORECASE,
)


def refused(bio):
    return bio is not None and BANNED.search(bio) is not None


def rows(folder: str, name: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def simulate(folder: str):
    """Apply every change request in seq order, one at a time, by the written rules."""
    accounts = {a["user_id"]: dict(a) for a in rows(folder, "accounts")}
    categories = {c["category_id"]: c["name"] for c in rows(folder, "interest_categories")}
    interests = {(i["user_id"], i["category_id"]): i["level"] for i in rows(folder, "account_interests")}
    per_user = {}
    for (u, _c) in interests:
        per_user[u] = per_user.get(u, 0) + 1
    photos = {}
    for p in rows(folder, "photos"):
        photos[p["user_id"]] = photos.get(p["user_id"], 0) + 1
    pairs = {(c["user_id_1"], c["user_id_2"]) for c in rows(folder, "connections")}
    edges = {(u, categories[c]) for (u, c) in interests
             if u in accounts and accounts[u]["active"] and c in categories}
    out = []

    def active(u):
        return u is not None and u in accounts and accounts[u]["active"]

    for r in sorted(rows(folder, "change_requests"), key=lambda r: r["seq"]):
        u, kind = r["user_id"], r["kind"]
        outcome, reason = None, None
        if kind == "add_photo":
            if not active(u):
                reason = "inactive_user"
            elif photos.get(u, 0) >= 6:
                reason = "over_quota"
            elif r["url"] is None:
                reason = "not_null"
            else:
                photos[u] = photos.get(u, 0) + 1
            outcome = "accepted" if reason is None else "rejected"
        elif kind == "add_interest":
            c, level = r["category_id"], r["level"]
            if not active(u):
                reason = "inactive_user"
            elif per_user.get(u, 0) >= 15:
                reason = "over_quota"
            elif level is not None and not 1 <= level <= 5:
                reason = "bad_level"
            elif (u, c) in interests:
                reason = "duplicate"
            elif c not in categories:
                reason = "unknown_category"
            else:
                interests[(u, c)] = level if level is not None else 1
                per_user[u] = per_user.get(u, 0) + 1
                edges.add((u, categories[c]))
            outcome = "accepted" if reason is None else "rejected"
        elif kind == "set_level":
            c, level = r["category_id"], r["level"]
            if (u, c) not in interests:
                outcome = "not_found"
            elif level is not None and not 1 <= level <= 5:
                outcome = "bad_level"
            else:
                outcome = "applied"
                interests[(u, c)] = level
        elif kind == "set_bio":
            if not active(u):
                outcome = "inactive_user"
            elif refused(r["bio"]):
                outcome = "banned_words"
            else:
                outcome = "applied"
                accounts[u]["bio"] = r["bio"]
        elif kind == "set_bio_versioned":
            acc = accounts.get(u) if u is not None else None
            if acc is None or r["read_version"] is None or r["read_version"] != acc["version"]:
                outcome = "conflict"
            elif refused(r["bio"]):
                outcome = "banned_words"
            else:
                outcome = "applied"
                acc["bio"] = r["bio"]
                acc["version"] += 1
        elif kind == "deactivate":
            if u is None or u not in accounts:
                outcome = "not_found"
            elif not accounts[u]["active"]:
                outcome = "already_inactive"
            else:
                outcome = "deactivated"
                accounts[u]["active"] = False
        elif kind == "connect":
            a, b = u, r["other_user_id"]
            if a is None or b is None or a == b:
                outcome = "invalid_pair"
            elif a not in accounts or b not in accounts:
                outcome = "unknown_user"
            elif (min(a, b), max(a, b)) in pairs:
                outcome = "exists"
            else:
                outcome = "created"
                pairs.add((min(a, b), max(a, b)))
        elif kind == "add_tags":
            tags = r["tags"]
            if not active(u):
                reason = "unknown_user"
            elif tags is None or len(tags) == 0:
                reason = "empty_list"
            elif any(t["name"] is None or t["name"] == "" for t in tags):
                reason = "missing_name"
            else:
                for t in tags:
                    edges.add((u, t["name"]))
            outcome = "applied" if reason is None else "rejected"
        out.append((r["seq"], kind, u, outcome, reason))
    return out, accounts, interests, photos, pairs, edges


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_batch_equals_sequential_model(spark, scale):
    folder = tables(scale)
    expected, accounts, interests, photos, pairs, edges = simulate(folder)
    t = Tables(spark, folder)
    outcomes, new, _ = change_jobs.apply_change_batch({n: t[n] for n in change_jobs.CHANGE_TABLES},
                                                      t.change_requests)
    assert_same(spark_rows(outcomes), normalise(expected), f"outcomes at {scale}")
    got_accounts = spark_rows(new["accounts"].select("user_id", "active", "bio", "version"))
    want_accounts = normalise((u, a["active"], a["bio"], a["version"]) for u, a in accounts.items())
    assert_same(got_accounts, want_accounts, "accounts")
    got_levels = spark_rows(new["account_interests"].select("user_id", "category_id", "level"))
    assert_same(got_levels, normalise((u, c, lv) for (u, c), lv in interests.items()), "interests")
    got_photos = spark_rows(new["photos"].groupBy("user_id").count())
    assert_same(got_photos, normalise(photos.items()), "photos")
    got_pairs = spark_rows(new["connections"].select("user_id_1", "user_id_2").distinct())
    assert_same(got_pairs, normalise(pairs), "connections")
    assert_same(spark_rows(new["interest_edges"]), normalise(edges), "edges")


def test_split_batch_equals_whole_batch(spark, tmp_path):
    """Applying the log in two parts, through written tables, gives the same state."""
    folder = tables("sf0.01")
    t = Tables(spark, folder)
    base = {n: t[n] for n in change_jobs.CHANGE_TABLES}
    whole_out, whole, _ = change_jobs.apply_change_batch(base, t.change_requests)
    cut = t.change_requests.approxQuantile("seq", [0.5], 0.0)[0]
    first = t.change_requests.where(f"seq <= {cut}")
    second = t.change_requests.where(f"seq > {cut}")
    out1, mid, _ = change_jobs.apply_change_batch(base, first)
    written = {}
    for name in ("accounts", "account_interests", "photos", "connections"):
        mid[name].write.parquet(str(tmp_path / name))
        written[name] = spark.read.schema(SCHEMAS[name]).parquet(str(tmp_path / name))
    written["interest_categories"] = t.interest_categories
    mid["interest_edges"].write.parquet(str(tmp_path / "edges"))
    edges = spark.read.parquet(str(tmp_path / "edges"))
    out2, end, _ = change_jobs.apply_change_batch(written, second, edges)
    assert_same(spark_rows(out1.unionByName(out2)), spark_rows(whole_out), "outcomes")
    for name in ("accounts", "account_interests", "photos", "connections", "interest_edges"):
        assert_same(spark_rows(end[name]), spark_rows(whole[name]), name)


REQUEST = SCHEMAS["change_requests"]


def requests(spark, items):
    full = []
    for i, item in enumerate(items):
        row = {f.name: None for f in REQUEST.fields}
        row.update(seq=i + 1, ts=dt.datetime(2024, 1, 1, 0, 0, i), **item)
        full.append(row)
    return spark.createDataFrame(full, REQUEST)


def accounts_frame(spark, ids_active, version=1):
    base = dt.datetime(2023, 1, 1)
    data = [(u, None, f"u{u}", f"u{u}@x.org", "h", None, base, base, act, 1, None, None, version)
            for u, act in ids_active]
    return spark.createDataFrame(data, SCHEMAS["accounts"])


def test_photo_quota_counts_only_accepted(spark):
    acc = accounts_frame(spark, [(1, True)])
    stored = spark.createDataFrame(
        [(i, 1, f"p{i}.jpg", None, dt.datetime(2023, 1, 1)) for i in range(1, 6)], SCHEMAS["photos"]
    )
    req = requests(spark, [{"kind": "add_photo", "user_id": 1, "url": None},
                           {"kind": "add_photo", "user_id": 1, "url": "a.jpg"},
                           {"kind": "add_photo", "user_id": 1, "url": "b.jpg"},
                           {"kind": "add_photo", "user_id": 1, "url": "c.jpg"}])
    out, added = C.add_photos(C.AccountState(acc), stored, req)
    got = [(r.seq, r.outcome, r.reason, r.photo_id) for r in out.orderBy("seq").collect()]
    assert got == [(1, "rejected", "not_null", None), (2, "accepted", None, 6),
                   (3, "rejected", "over_quota", None), (4, "rejected", "over_quota", None)]


def test_interest_duplicate_then_quota(spark):
    acc = accounts_frame(spark, [(1, True)])
    cats = spark.createDataFrame([(c, f"c{c}", None, None) for c in range(1, 20)], SCHEMAS["interest_categories"])
    stored = spark.createDataFrame([(1, c, 3, dt.datetime(2023, 1, 1)) for c in range(1, 15)],
                                   SCHEMAS["account_interests"])
    req = requests(spark, [{"kind": "add_interest", "user_id": 1, "category_id": 3, "level": 2},
                           {"kind": "add_interest", "user_id": 1, "category_id": 16, "level": None},
                           {"kind": "add_interest", "user_id": 1, "category_id": 17, "level": 2}])
    out, _ = C.add_interests(C.AccountState(acc), stored, cats, req)
    got = [(r.outcome, r.reason, r.level) for r in out.orderBy("seq").collect()]
    assert got == [("rejected", "duplicate", None), ("accepted", None, 1), ("rejected", "over_quota", None)]


def test_versions_chain_within_a_batch(spark):
    acc = accounts_frame(spark, [(1, True)])
    req = requests(spark, [{"kind": "set_bio_versioned", "user_id": 1, "bio": "uno", "read_version": 1},
                           {"kind": "set_bio_versioned", "user_id": 1, "bio": "dos", "read_version": 1},
                           {"kind": "set_bio_versioned", "user_id": 1, "bio": "tres", "read_version": 2},
                           {"kind": "set_bio_versioned", "user_id": 9, "bio": "x", "read_version": 1}])
    out, table = C.update_bios_versioned(acc, req)
    got = [(r.outcome, r.version_after) for r in out.orderBy("seq").collect()]
    assert got == [("applied", 2), ("conflict", 2), ("applied", 3), ("conflict", None)]
    final = table.where("user_id = 1").first()
    assert (final.version, final.bio) == (3, "tres")


def test_level_changes(spark):
    stored = spark.createDataFrame([(1, 1, 2, dt.datetime(2023, 1, 1))], SCHEMAS["account_interests"])
    req = requests(spark, [{"kind": "set_level", "user_id": 1, "category_id": 1, "level": lv}
                           for lv in (0, 5, 6, None)] + [{"kind": "set_level", "user_id": 1, "category_id": 2,
                                                          "level": 3}])
    out, table = C.update_interest_levels(stored, req)
    assert [r.outcome for r in out.orderBy("seq").collect()] == ["bad_level", "applied", "bad_level", "applied",
                                                                 "not_found"]
    row = table.first()
    assert row.level is None and row.added_at == dt.datetime(2024, 1, 1, 0, 0, 3)


def test_connections_are_stored_once(spark):
    acc = accounts_frame(spark, [(1, True), (2, False), (3, True)])
    empty = spark.createDataFrame([], SCHEMAS["connections"])
    req = requests(spark, [{"kind": "connect", "user_id": 2, "other_user_id": 1},
                           {"kind": "connect", "user_id": 1, "other_user_id": 2},
                           {"kind": "connect", "user_id": 3, "other_user_id": 3},
                           {"kind": "connect", "user_id": 3, "other_user_id": 7},
                           {"kind": "connect", "user_id": None, "other_user_id": 1}])
    out, table = C.create_connections(acc, empty, req)
    got = [(r.user_id_1, r.user_id_2, r.outcome) for r in out.orderBy("seq").collect()]
    assert got == [(1, 2, "created"), (1, 2, "exists"), (3, 3, "invalid_pair"), (3, 7, "unknown_user"),
                   (None, None, "invalid_pair")]
    assert [(r.user_id_1, r.user_id_2) for r in table.collect()] == [(1, 2)]


def test_registration_ids_and_taken_emails(spark):
    acc = accounts_frame(spark, [(10, False)])
    schema = SCHEMAS["signup_requests"]
    base = dt.datetime(2024, 5, 1)

    def form(seq, email, bio=None):
        return (seq, base, "nombre", email, "secreto1", "secreto1", "h", dt.date(1990, 1, 1), "F", bio, [1])

    signups = spark.createDataFrame([
        form(1, "u10@x.org"), form(2, "new@x.org", "muy FEO"), form(3, "new@x.org"), form(4, "new@x.org"),
        form(5, "New@x.org"),
    ], schema)
    decided, table = C.register_users(acc, signups)
    got = [(r.seq, r.outcome, r.user_id) for r in decided.orderBy("seq").collect()]
    assert got == [(1, "email_taken", None), (2, "banned_words", None), (3, "accepted", 11),
                   (4, "email_taken", None), (5, "accepted", 12)]
    assert table.count() == 3


def test_bulk_tags_count_new_edges_once(spark):
    acc = accounts_frame(spark, [(1, True), (2, False)])
    edges = spark.createDataFrame([(1, "Viajes")], "user_id bigint, tag string")

    def tags(*names):
        return [{"name": n} for n in names]

    req = requests(spark, [{"kind": "add_tags", "user_id": 1, "tags": tags("Viajes", "Cine", "Cine")},
                           {"kind": "add_tags", "user_id": 1, "tags": tags("Cine", " cine", "Yoga")},
                           {"kind": "add_tags", "user_id": 1, "tags": tags("Arte", None)},
                           {"kind": "add_tags", "user_id": 1, "tags": []},
                           {"kind": "add_tags", "user_id": 2, "tags": tags("Arte")}])
    out, new_edges, changed = C.add_tags_bulk(C.AccountState(acc), edges, req)
    got = [(r.outcome, r.reason, r.tags_added) for r in out.orderBy("seq").collect()]
    assert got == [("applied", None, 1), ("applied", None, 2), ("rejected", "missing_name", 0),
                   ("rejected", "empty_list", 0), ("rejected", "unknown_user", 0)]
    assert new_edges.count() == 4 and [r.user_id for r in changed.collect()] == [1]
