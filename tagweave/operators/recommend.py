"""Recommendations and network statistics for a table of seed users at once.

Notation: T(u) is the tag set of user u and F(u) its friends.  ``seeds`` is an
optional frame with a ``user_id`` column; it limits whose results are computed,
never who may be recommended.  Ties are broken by id or tag name, ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.functions.caching import cached
from tagweave.operators.graph import InterestGraph, restrict, tag_arrays, top_k
from tagweave.operators.nearby_tags import nearby_tags, voted_tags
from tagweave.operators.shared_tags import most_shared
from tagweave.operators.two_steps import two_steps


def _directed(friends: DataFrame) -> DataFrame:
    return friends.select("src", "dst")


def friends_of_friends(g: InterestGraph, seeds: DataFrame | None = None, k: int = 10,
                       nearby: DataFrame | None = None) -> DataFrame:
    """People two friend hops from each seed, not already friends, by mutual friends.

    ``nearby`` (:func:`two_steps` with the same ``k``) holds the best of every part of the
    people; names are attached to the best of all parts.
    """
    nearby = two_steps(g.friends, seeds, k) if nearby is None else nearby
    fresh = nearby.select("user_id", F.inline(F.arrays_zip("candidates", "mutual_friends"))).withColumnRenamed(
        "candidates", "candidate_id")
    best = top_k(fresh, "user_id", [F.desc("mutual_friends"), F.asc("candidate_id")], k)
    people = g.vertices.select(F.col("user_id").alias("candidate_id"), "username", "email")
    return best.join(people, "candidate_id").select(
        "user_id", F.col("rank").cast("int"), "candidate_id", "username", "email",
        F.col("mutual_friends").cast("long"),
    )


def _named_arrays(g: InterestGraph) -> DataFrame:
    """Per user its tags as (tag, tag_id) structs sorted by tag text."""
    return g.edges.groupBy("user_id").agg(
        F.array_sort(F.collect_set(F.struct("tag", "tag_id"))).alias("named")
    )


def common_interests(
    g: InterestGraph, seeds: DataFrame | None = None, min_shared: int = 1, k: int = 10
) -> DataFrame:
    """Other users sharing the most tags with each seed, existing friends included.

    :func:`most_shared` finds the k best by tag id; the text of the shared tags is attached to
    these, from the candidate's own tags.
    """
    best = most_shared(g, seeds, k).join(tag_arrays(g.edges), "user_id").select(
        "user_id", "tags", F.posexplode("best").alias("pos", "candidate_id"))
    people = g.vertices.join(_named_arrays(g), "user_id").withColumnRenamed("user_id", "candidate_id").select(
        "candidate_id", "username", "email", "named")
    return best.join(people, "candidate_id").select(
        "user_id", (F.col("pos") + 1).alias("rank"), "candidate_id", "username", "email",
        F.expr("transform(filter(named, t -> array_contains(tags, t.tag_id)), t -> t.tag)").alias("shared_tags"),
    ).withColumn("shared_count", F.size("shared_tags").cast("long")).where(F.col("shared_count") >= min_shared)


def collaborative_tags(g: InterestGraph, seeds: DataFrame | None = None, k: int = 10) -> DataFrame:
    """Tags voted for by users sharing tags with each seed, weighted by overlap.

    score(u, t) = sum over x in T(u) of the number of users holding both x and t,
    which needs only the tag co-occurrence counts, never user pairs.  The number
    of distinct voters does not factor that way, so it is counted only for tags
    whose score reaches the seed's k-th best score (:func:`voted_tags`).
    """
    listed = voted_tags(g, seeds, k).select("user_id", F.posexplode(F.arrays_zip("tags", "score", "recommenders")))
    return listed.select("user_id", (F.col("pos") + 1).alias("rank"), F.col("col.tags").alias("tag"), "col.score",
                         "col.recommenders")


def suggested_tags(g: InterestGraph, seeds: DataFrame | None = None, k: int = 15) -> DataFrame:
    """Tags a seed lacks, ranked by distinct nearby holders (supporters).

    User s ≠ u supports t ∈ T(s) − T(u) when s shares a tag with u; or s is a
    friend of a user sharing a tag with u; or s is two or three friend steps
    from u (walks); or some friend a ≠ s of u shares with s a tag other than t.
    :func:`nearby_tags` counts them without a row for each pair of users.
    """
    listed = nearby_tags(g, seeds, k).select("user_id", F.posexplode(F.arrays_zip("tags", "popularity")))
    return listed.select("user_id", (F.col("pos") + 1).alias("rank"), F.col("col.tags").alias("tag"), "col.popularity")


# Ids to a bitmap, the walks through a friend above which uniting its bitmap is cheaper, and
# the bitmaps (4 KB each) that may be sent to be united.
BITMAP_IDS, WALKS_PER_BITMAP, MOST_BITMAPS = 1 << 15, 32, 250_000


def bitmaps_pay(friends: DataFrame) -> bool:
    """Whether the friends of friends fill bitmaps well enough: few bitmaps stand for many walks.

    One small aggregate over the friendships.  Ids of a large, loose network are too scattered,
    and a large, tight one has too many bitmaps.
    """
    filled = friends.groupBy("src", F.floor(F.col("dst") / BITMAP_IDS).alias("part")).agg(F.count(F.lit(1)).alias("n"))
    users = filled.groupBy("src").agg(F.sum("n").alias("friends"), F.count(F.lit(1)).alias("maps"))
    walks, maps = users.agg(F.sum(F.col("friends") * F.col("friends")), F.sum(F.col("friends") * F.col("maps"))).first()
    return bool(maps) and maps <= MOST_BITMAPS and walks >= WALKS_PER_BITMAP * maps


def reach_by_bitmaps(friends: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """``(user_id, reach)``: distinct users two friend steps away, by uniting the friends' own friend bitmaps."""
    maps = friends.groupBy(F.col("src").alias("friend"), F.floor(F.col("dst") / BITMAP_IDS).alias("part")).agg(
        F.bitmap_construct_agg(F.pmod("dst", F.lit(BITMAP_IDS))).alias("bits"))
    united = restrict(friends, seeds, "src").join(maps, F.col("dst") == F.col("friend")).groupBy(
        F.col("src").alias("user_id"), "part").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
    return united.groupBy("user_id").agg((F.sum("n") - 1).alias("reach"))  # every friend also lists the user


def network_stats(g: InterestGraph, seeds: DataFrame | None = None, nearby: DataFrame | None = None) -> DataFrame:
    """Friends, tags and distinct two-hop reach per seed vertex.

    Each statistic is aggregated on its own and then left-joined to the seed
    vertices, so the three never multiply each other.  Reach comes from ``nearby``
    (:func:`two_steps`) where that is at hand, else from bitmaps in a small, tightly knit
    network and from :func:`two_steps` in any other.
    """
    who = restrict(g.vertices.select("user_id"), seeds)
    friends = restrict(_directed(g.friends), seeds, "src").groupBy(F.col("src").alias("user_id")).agg(
        F.count(F.lit(1)).alias("friend_count")
    )
    tags = restrict(g.edges, seeds).groupBy("user_id").agg(F.count(F.lit(1)).alias("interest_count"))
    if nearby is None and bitmaps_pay(_directed(g.friends)):
        reach = reach_by_bitmaps(_directed(g.friends), seeds)
    else:
        nearby = two_steps(g.friends, seeds) if nearby is None else nearby
        reach = nearby.groupBy("user_id").agg(F.sum("reach").alias("reach"))
    return _stats_frame(who, friends, tags, reach)


def _stats_frame(who: DataFrame, friends: DataFrame, tags: DataFrame, reach: DataFrame) -> DataFrame:
    out = who.join(friends, "user_id", "left").join(tags, "user_id", "left").join(reach, "user_id", "left")
    return out.select(
        "user_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("friend_count", "interest_count", "reach")],
    )


def network_stats_approx(g: InterestGraph, seeds: DataFrame | None = None, lg_k: int = 12) -> DataFrame:
    """Network statistics with reach estimated from mergeable distinct-count sketches.

    Each vertex keeps one HyperLogLog sketch of its friends; a seed's reach is the
    union of its friends' sketches, minus the seed itself (every friend lists it).
    The work is one sketch per friend edge instead of one row per two-hop walk.
    With 2^12 buckets the relative standard error is about 1.6%, and small sets
    are held exactly, so a reach of 0 is reported as 0.
    """
    who = restrict(g.vertices.select("user_id"), seeds)
    f = _directed(g.friends)
    friends = restrict(f, seeds, "src").groupBy(F.col("src").alias("user_id")).agg(
        F.count(F.lit(1)).alias("friend_count")
    )
    tags = restrict(g.edges, seeds).groupBy("user_id").agg(F.count(F.lit(1)).alias("interest_count"))
    sketches = f.groupBy(F.col("src").alias("mid")).agg(F.hll_sketch_agg("dst", lg_k).alias("sk"))
    reach = (
        restrict(f, seeds, "src")
        .join(sketches, F.col("dst") == F.col("mid"))
        .groupBy(F.col("src").alias("user_id"))
        .agg(F.hll_union_agg("sk").alias("sk"))
        .select("user_id", F.greatest(F.hll_sketch_estimate("sk") - 1, F.lit(0)).alias("reach"))
    )
    return _stats_frame(who, friends, tags, reach)


def recommendation_bundle(g: InterestGraph, seeds: DataFrame | None = None, k: int = 10) -> DataFrame:
    """One row per seed with its four ranked lists and its statistics.

    Lists are gathered per seed (at most k entries each) and ordered by rank;
    unknown seeds get empty lists and null statistics.
    """
    if seeds is None:
        who = g.vertices.select("user_id")
    else:
        who = seeds.select("user_id").where(F.col("user_id").isNotNull()).distinct()

    def gather(df: DataFrame, name: str, fields: list[str]) -> DataFrame:
        return df.groupBy("user_id").agg(
            F.array_sort(F.collect_list(F.struct("rank", *fields))).alias(name)
        )

    nearby = two_steps(g.friends, seeds, k).transform(cached)
    parts = [
        ("friends", gather(friends_of_friends(g, seeds, k, nearby), "friends",
                           ["candidate_id", "username", "email", "mutual_friends"])),
        ("common", gather(common_interests(g, seeds, 1, k), "common",
                          ["candidate_id", "username", "email", "shared_tags", "shared_count"])),
        ("suggested", gather(suggested_tags(g, seeds, k), "suggested", ["tag", "popularity"])),
        ("collaborative", gather(collaborative_tags(g, seeds, k), "collaborative",
                                 ["tag", "score", "recommenders"])),
    ]
    out = who
    for _, df in parts:
        out = out.join(df, "user_id", "left")
    out = out.join(network_stats(g, seeds, nearby), "user_id", "left")
    empty = {name: F.coalesce(F.col(name), F.array().cast(df.schema[name].dataType)) for name, df in parts}
    return out.select(
        "user_id", *[empty[name].alias(name) for name, _ in parts], "friend_count", "interest_count", "reach"
    )
