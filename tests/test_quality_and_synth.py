"""Validation rules, schema evolution, deletes, graph merge and seed generation."""

from __future__ import annotations

import base64
import datetime as dt

import pytest
from pyspark.sql import functions as F
from tagweave.operators.graph import InterestGraph
from tagweave.plans import graph_jobs
from tagweave.sources import synth as S
from tagweave.sources.tables import SCHEMAS, Tables
from tests.conftest import assert_same, spark_rows, tables


def form(seq, username="nombre", email="a@b.co", password="secreto", confirm=None, birth=dt.date(1990, 1, 1),
         sex="F", ts=dt.datetime(2024, 1, 1)):
    return (seq, ts, username, email, password, confirm if confirm is not None else password, "h", birth, sex,
            None, None)


def test_merge_graph_is_idempotent_and_prune_rebuilds(spark):
    t = Tables(spark, tables("sf0.001"))
    cut = F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz")
    old = InterestGraph.from_tables(t.accounts.where(F.col("created_at") < cut), t.interest_categories,
                                    t.account_interests.where(F.col("added_at") < cut))
    args = (t.accounts, t.interest_categories, t.account_interests)
    v1, e1, f1 = graph_jobs.merge_graph(old.vertices, old.edges.select("user_id", "tag"),
                                        old.friends.select("src", "dst"), *args)
    v2, e2, f2 = graph_jobs.merge_graph(v1, e1, f1, *args)
    assert_same(spark_rows(f2), spark_rows(f1), "friends")
    assert_same(spark_rows(e2), spark_rows(e1), "edges")
    assert_same(spark_rows(v2), spark_rows(v1), "vertices")
    fresh = InterestGraph.from_tables(*args)
    _, _, pruned = graph_jobs.merge_graph(v1, e1, f1, *args, prune=True)
    assert_same(spark_rows(pruned), spark_rows(fresh.friends.select("src", "dst")), "prune")
    assert f1.join(old.friends.select("src", "dst"), ["src", "dst"], "left_semi").count() == old.friends.count()


def test_synthetic_users_and_interests(spark):
    users = S.synth_users(spark, 500, seed=7, as_of=dt.date(2025, 1, 1)).persist()
    assert users.count() == 500 and users.agg(F.min("user_id"), F.max("user_id")).first() == (1, 500)
    assert users.select("email").distinct().count() == 500
    bad = users.where(F.col("email").rlike("[A-ZáéíóúüñÁÉÍÓÚÜÑ ]") | ~F.col("email").contains("@"))
    assert bad.count() == 0
    nulls = users.where("bio IS NULL").count()
    assert 40 <= nulls <= 130
    lo, hi = dt.date(2025, 1, 1) - dt.timedelta(days=70 * 365), dt.date(2025, 1, 1) - dt.timedelta(days=18 * 365)
    assert users.where((F.col("birth_date") < lo) | (F.col("birth_date") > hi)).count() == 0
    assert_same(spark_rows(S.synth_users(spark, 500, seed=7, as_of=dt.date(2025, 1, 1))), spark_rows(users), "same")
    cats = Tables(spark, tables("sf0.001")).interest_categories
    picks = S.synth_interests(users, cats, seed=7).persist()
    per_user = picks.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("category_id").alias("d"))
    assert per_user.where("n < 3 OR n > 8 OR n <> d").count() == 0 and per_user.count() == 500
    assert picks.join(cats, "category_id", "left_anti").count() == 0
    assert picks.where("level < 1 OR level > 5").count() == 0


def test_bulk_load_assigns_ids_from_one(spark, scratch):
    users = S.synth_users(spark, 50, seed=3)
    rows = users.withColumn("n", F.col("user_id") * 10 + 5).drop("user_id")
    cats = Tables(spark, tables("sf0.001")).interest_categories
    interests = S.synth_interests(users, cats, seed=3).withColumn("n", F.col("user_id") * 10 + 5).drop("user_id")
    loaded = S.bulk_load(spark, rows, interests, scratch, dt.datetime(2025, 1, 1))
    assert sorted(r.user_id for r in loaded.collect()) == list(range(1, 51))
    stored = spark.read.parquet(f"{scratch}/account_interests")
    assert stored.count() == interests.count()
    assert stored.join(loaded, "user_id", "left_anti").count() == 0


def test_interests_spread_over_all_categories(spark):
    """With many categories each user draws from the whole range, without repeats."""
    users = spark.range(1, 2001).select(F.col("id").alias("user_id"))
    categories = spark.range(1500).select(F.col("id").alias("category_id"))
    picks = S.synth_interests(users, categories)
    by_user = picks.groupBy("user_id").agg(
        F.count_distinct("category_id").alias("distinct"), F.count(F.lit(1)).alias("n"),
        (F.max("category_id") - F.min("category_id")).alias("spread")).persist()
    assert by_user.where("distinct <> n or n not between 3 and 8").count() == 0
    assert by_user.agg(F.avg("spread")).first()[0] > 800
    assert picks.select("category_id").distinct().count() > 1450


def test_merged_friendships_come_from_numbered_tags(spark, monkeypatch):
    compared, derive = [], graph_jobs.derive_friendships

    def watched(edges, min_shared, key="tag_id"):
        compared.append(dict(edges.dtypes)[key])
        return derive(edges, min_shared, key)

    monkeypatch.setattr(graph_jobs, "derive_friendships", watched)
    none = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("accounts", "interest_categories", "account_interests")}
    people = spark.createDataFrame([(u, f"u{u}", f"u{u}@example.com") for u in (1, 2, 3)], "user_id long, username string, email string")
    edges = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "b"), (3, "B")], "user_id long, tag string")
    old = spark.createDataFrame([(2, 3), (3, 2)], "src long, dst long")
    _, _, friends = graph_jobs.merge_graph(people, edges, old, *none.values())
    assert sorted(map(tuple, friends.collect())) == [(1, 2), (2, 1), (2, 3), (3, 2)]
    assert compared == ["bigint"]
