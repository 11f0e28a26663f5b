"""Recommendations on a small worked graph and against direct set computations."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tagweave.operators import recommend as R
from tagweave.operators.graph import InterestGraph
from tagweave.sources.tables import SCHEMAS, Tables
from tests.conftest import assert_same, normalise, spark_rows, tables

# A small graph: user -> category ids held.  Users 11..30 hold nothing.
SMALL = {1: [1, 2, 3], 2: [5, 8, 9, 11], 3: [10, 19, 20], 4: [1, 3], 5: [7, 8, 9], 6: [8, 18], 7: [7, 9],
         8: [10, 24], 9: [27, 28], 10: [13, 28]}


def tag(c: int) -> str:
    return f"t{c:02d}"


@pytest.fixture(scope="module")
def small(spark):
    base = dt.datetime(2023, 1, 1)
    accounts = spark.createDataFrame(
        [(u, None, f"user{u}", f"user{u}@x.org", "h", None, base, base, True, 1, None, None, 1) for u in range(1, 31)],
        SCHEMAS["accounts"],
    )
    cats = spark.createDataFrame([(c, tag(c), None, None) for c in range(1, 37)], SCHEMAS["interest_categories"])
    held = spark.createDataFrame(
        [(u, c, 1, base) for u, cs in SMALL.items() for c in cs], SCHEMAS["account_interests"]
    )
    return InterestGraph.from_tables(accounts, cats, held).persist()


def test_small_graph_friendships(small):
    pairs = {(r.src, r.dst) for r in small.friends.collect()}
    assert pairs == {(1, 4), (4, 1), (2, 5), (5, 2), (5, 7), (7, 5)}


def test_small_graph_friends_of_friends(small):
    got = {(r.user_id, r.candidate_id, r.mutual_friends) for r in R.friends_of_friends(small).collect()}
    assert got == {(2, 7, 1), (7, 2, 1)}


def test_small_graph_common_interests(small):
    got = {(r.user_id, r.candidate_id, r.shared_count) for r in R.common_interests(small).collect()}
    expected = {(1, 4, 2), (2, 5, 2), (2, 6, 1), (2, 7, 1), (3, 8, 1), (4, 1, 2), (5, 2, 2), (5, 7, 2), (5, 6, 1),
                (6, 2, 1), (6, 5, 1), (7, 5, 2), (7, 2, 1), (8, 3, 1), (9, 10, 1), (10, 9, 1)}
    assert got == expected


def test_small_graph_suggested_tags(small):
    got = {(r.user_id, r.tag, r.popularity) for r in R.suggested_tags(small).collect()}
    expected = {
        (2, 7, 2), (2, 18, 1), (3, 24, 1), (4, 2, 1), (5, 5, 1), (5, 11, 1), (5, 18, 1),
        (6, 9, 3), (6, 7, 2), (6, 5, 1), (6, 11, 1), (7, 8, 2), (7, 5, 1), (7, 11, 1), (7, 18, 1),
        (8, 19, 1), (8, 20, 1), (9, 13, 1), (10, 27, 1),
    }
    assert got == {(u, tag(c), p) for u, c, p in expected}


def test_small_graph_collaborative_tags(small):
    got = {(r.user_id, r.tag, r.score, r.recommenders) for r in R.collaborative_tags(small).collect()}
    expected = {
        (2, 7, 3, 2), (2, 18, 1, 1), (3, 24, 1, 1), (4, 2, 2, 1), (5, 5, 2, 1), (5, 11, 2, 1), (5, 18, 1, 1),
        (6, 9, 2, 2), (6, 5, 1, 1), (6, 7, 1, 1), (6, 11, 1, 1), (7, 8, 3, 2), (7, 5, 1, 1), (7, 11, 1, 1),
        (8, 19, 1, 1), (8, 20, 1, 1), (9, 13, 1, 1), (10, 27, 1, 1),
    }
    assert got == {(u, tag(c), s, n) for u, c, s, n in expected}


def test_small_graph_network_stats(small):
    got = {(r.user_id, r.friend_count, r.interest_count, r.reach) for r in R.network_stats(small).collect()}
    expected = {(1, 1, 3, 0), (2, 1, 4, 1), (3, 0, 3, 0), (4, 1, 2, 0), (5, 2, 3, 0), (6, 0, 2, 0), (7, 1, 2, 1),
                (8, 0, 2, 0), (9, 0, 2, 0), (10, 0, 2, 0)} | {(u, 0, 0, 0) for u in range(11, 31)}
    assert got == expected
    approx = {(r.user_id, r.friend_count, r.interest_count, r.reach) for r in R.network_stats_approx(small).collect()}
    assert approx == expected


def test_seeds_restrict_whose_lists_only(small, spark):
    seeds = spark.createDataFrame([(2,), (99,)], "user_id bigint")
    got = {(r.user_id, r.candidate_id) for r in R.common_interests(small, seeds).collect()}
    assert got == {(2, 5), (2, 6), (2, 7)}
    bundle = {r.user_id: r for r in R.recommendation_bundle(small, seeds).collect()}
    assert set(bundle) == {2, 99}
    assert bundle[99].friends == [] and bundle[99].reach is None
    assert [c.candidate_id for c in bundle[2].common] == [5, 6, 7]


def brute_suggested(folder: str, k: int = 15):
    """Supporters of each tag for each user, by the rules, with plain sets."""
    con = duckdb.connect()
    edges = con.execute(f"""
        SELECT DISTINCT i.user_id, c.name FROM read_parquet('{folder}/account_interests.parquet') i
        JOIN read_parquet('{folder}/accounts.parquet') a USING (user_id)
        JOIN read_parquet('{folder}/interest_categories.parquet') c USING (category_id) WHERE a.active""").fetchall()
    tags, holders = defaultdict(set), defaultdict(set)
    for u, t in edges:
        tags[u].add(t)
        holders[t].add(u)
    friends = defaultdict(set)
    for u in tags:
        for v in tags:
            if u < v and len(tags[u] & tags[v]) >= 2:
                friends[u].add(v)
                friends[v].add(u)
    out = []
    for u in tags:
        near = set().union(*(holders[x] for x in tags[u])) - {u}
        anywhere = set(near)
        for w in near:
            anywhere |= friends[w]
        two = set().union(*(friends[a] for a in friends[u])) if friends[u] else set()
        anywhere |= two
        for b in two:
            anywhere |= friends[b]
        anywhere.discard(u)
        via = defaultdict(set)
        for a in friends[u]:
            for x in tags[a]:
                for s in holders[x]:
                    if s not in (a, u):
                        via[s].add(x)
        counts = defaultdict(int)
        for s in anywhere | set(via):
            for t in tags[s] - tags[u]:
                if s in anywhere or via[s] - {t}:
                    counts[t] += 1
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        out += [(u, i + 1, t, p) for i, (t, p) in enumerate(ranked)]
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_suggested_tags_equal_direct_sets(spark, scale):
    folder = tables(scale)
    t = Tables(spark, folder)
    g = InterestGraph.from_tables(t.accounts, t.interest_categories, t.account_interests).persist()
    assert_same(spark_rows(R.suggested_tags(g)), normalise(brute_suggested(folder)), scale)


def test_people_near_a_user_never_become_rows(spark):
    edges = spark.createDataFrame(
        [(u, t, f"t{t:03d}") for u in range(1, 101) for t in (0, u)], "user_id long, tag_id long, tag string")
    suggested = R.suggested_tags(InterestGraph(edges.select("user_id").distinct(), edges), None, 2)
    assert "Join" not in suggested._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in suggested.where("user_id = 1").orderBy("rank").collect()] == [(1, 1, "t002", 1), (1, 2, "t003", 1)]


def test_votes_for_tags_never_become_rows(spark):
    held = {1: "ab", 2: "abc", 3: "acd", 4: "bd", 5: "e"}
    edges = spark.createDataFrame([(u, ord(t), t) for u, tags in held.items() for t in tags], "user_id long, tag_id long, tag string")
    voted = R.collaborative_tags(InterestGraph(edges.select("user_id").distinct(), edges), None, 1)
    assert "Join" not in voted._jdf.queryExecution().optimizedPlan().toString()
    # c and d: users 2 and 3 give user 1's c three votes, users 3 and 4 give d two.
    assert {tuple(r) for r in voted.collect()} == {(1, 1, "c", 3, 2), (2, 1, "d", 3, 2), (3, 1, "b", 4, 3), (4, 1, "a", 3, 3)}


def test_approximate_reach_is_close(spark):
    t = Tables(spark, tables("sf0.01"))
    g = InterestGraph.from_tables(t.accounts, t.interest_categories, t.account_interests).persist()
    exact = {r.user_id: r.reach for r in R.network_stats(g).collect()}
    approx = {r.user_id: r.reach for r in R.network_stats_approx(g).collect()}
    assert set(exact) == set(approx)
    assert all(approx[u] == 0 for u, r in exact.items() if r == 0)
    off = [u for u, r in exact.items() if r and abs(approx[u] - r) > 0.05 * r]
    assert len(off) <= 0.01 * len(exact)


@pytest.mark.parametrize("hot_key_rows", [None, "2"])
def test_no_cartesian_products_in_recommendation_plans(spark, small, hot_key_rows):
    if hot_key_rows:
        spark.conf.set("tagweave.hot_key_rows", hot_key_rows)
    try:
        g = InterestGraph(small.vertices, small.edges)
        for df in (R.common_interests(g), R.friends_of_friends(g), R.suggested_tags(g),
                   R.collaborative_tags(g), R.network_stats(g)):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    finally:
        spark.conf.unset("tagweave.hot_key_rows")


def test_bundle_equals_its_parts(spark):
    t = Tables(spark, tables("sf0.01"))
    g = InterestGraph.from_tables(t.accounts, t.interest_categories, t.account_interests).persist()
    k = 10
    bundle = R.recommendation_bundle(g, None, k).persist()
    parts = {
        "friends": (R.friends_of_friends(g, None, k), ["candidate_id", "username", "email", "mutual_friends"]),
        "common": (R.common_interests(g, None, 1, k),
                   ["candidate_id", "username", "email", "shared_tags", "shared_count"]),
        "suggested": (R.suggested_tags(g, None, k), ["tag", "popularity"]),
        "collaborative": (R.collaborative_tags(g, None, k), ["tag", "score", "recommenders"]),
    }
    for name, (df, fields) in parts.items():
        listed = bundle.select("user_id", F.inline(name))
        assert_same(spark_rows(listed), spark_rows(df.select("user_id", "rank", *fields)), name)
    stats = bundle.select("user_id", "friend_count", "interest_count", "reach")
    assert_same(spark_rows(stats), spark_rows(R.network_stats(g)), "network_stats")


def test_split_hot_keys_pairs_every_row_once(spark):
    from tagweave.operators.graph import split_hot_keys
    # Key 1 is hot on both sides; key 2 is not; key 3 has no partner.
    left = spark.createDataFrame([(1, i) for i in range(40)] + [(2, 100), (2, 101), (3, 102)], "k long, a long")
    right = spark.createDataFrame([(1, i) for i in range(25)] + [(2, 200)], "k long, b long")
    a, b = split_hot_keys(left, "k", right, "k", rows_per_bucket=4)
    assert b.where("k = 1").select("_bucket").distinct().count() == 7
    got = sorted(tuple(r) for r in a.join(b, ["k", "_bucket"]).select("k", "a", "b").collect())
    want = sorted(tuple(r) for r in left.join(right, "k").select("k", "a", "b").collect())
    assert got == want
    spark.conf.set("tagweave.hot_key_rows", "5")
    try:
        _, b = split_hot_keys(left, "k", right, "k")
        assert b.where("k = 1").select("_bucket").distinct().count() == 5
    finally:
        spark.conf.unset("tagweave.hot_key_rows")


def test_sides_of_a_split_join_are_never_gathered_in_the_driver(spark):
    from tagweave.operators.graph import split_hot_keys
    # A small table whose rows explode into many: its size estimate is far below what it holds.
    rows = spark.range(20).select("id", F.explode(F.sequence(F.lit(0), F.lit(500))).alias("k"))
    a, b = split_hot_keys(rows, "k", rows, "k")
    joined = a.alias("a").join(b.alias("b"), ["k", "_bucket"])
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=merge" in plan
    assert joined.count() == 501 * 20 * 20


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_graph_results_do_not_depend_on_hot_key_splitting(spark, scale):
    folder = tables(scale)
    t = Tables(spark, folder)
    g = InterestGraph.from_tables(t.accounts, t.interest_categories, t.account_interests).persist()
    jobs = {
        "friends": lambda: spark_rows(g.friends),
        "friends_of_friends": lambda: spark_rows(R.friends_of_friends(g)),
        "common": lambda: spark_rows(R.common_interests(g)),
        "suggested": lambda: spark_rows(R.suggested_tags(g)),
        "collaborative": lambda: spark_rows(R.collaborative_tags(g)),
        "stats": lambda: spark_rows(R.network_stats(g)),
    }
    plain = {name: job() for name, job in jobs.items()}
    spark.conf.set("tagweave.hot_key_rows", "3")
    try:
        g = InterestGraph.from_tables(t.accounts, t.interest_categories, t.account_interests).persist()
        for name, job in jobs.items():
            assert_same(job(), plain[name], f"{name} split at {scale}")
        assert_same(spark_rows(R.suggested_tags(g)), normalise(brute_suggested(folder)), f"brute at {scale}")
    finally:
        spark.conf.unset("tagweave.hot_key_rows")


def test_reach_by_bitmaps_equals_reach_by_walks(spark):
    rng = random.Random(8)
    # Ids on both sides of the first bitmaps' bounds; user 5 is a friend of nearly everybody.
    ids = [5, *rng.sample(range(32_700, 32_840), 30), *rng.sample(range(65_500, 65_600), 10)]
    pairs = {tuple(sorted(rng.sample(ids, 2))) for _ in range(60)} | {(5, u) for u in ids[1:30]}
    friends = spark.createDataFrame([p for a, b in pairs for p in ((a, b), (b, a))], "src long, dst long")
    around = {u: {b if a == u else a for a, b in pairs if u in (a, b)} for u in ids}
    expected = {u: len(set().union(*(around[f] for f in found)) - {u}) for u, found in around.items() if found}
    assert dict(R.reach_by_bitmaps(friends).collect()) == expected
    seeds = spark.createDataFrame([(5,), (ids[1],)], "user_id long")
    assert dict(R.reach_by_bitmaps(friends, seeds).collect()) == {u: expected[u] for u in (5, ids[1])}
    far = spark.createDataFrame([(u * 100_000, v * 100_000) for u, v in ((1, 2), (2, 1), (2, 3), (3, 2))], "src long, dst long")
    assert R.bitmaps_pay(far) is False and R.bitmaps_pay(far.limit(0)) is False
    tight = [(a, b) for a in range(80) for b in range(80) if a != b]
    assert R.bitmaps_pay(spark.createDataFrame(tight, "src long, dst long")) is True


def test_large_tight_networks_send_no_bitmaps(spark, monkeypatch):
    tight = spark.createDataFrame([(a, b) for a in range(80) for b in range(80) if a != b], "src long, dst long")
    monkeypatch.setattr(R, "MOST_BITMAPS", 79 * 80 - 1)
    assert R.bitmaps_pay(tight) is False
