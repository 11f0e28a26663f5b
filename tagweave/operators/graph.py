"""The user–tag interest graph and the friendships derived from it.

The graph is four DataFrames: user vertices, tag vertices, user→tag edges and
friend edges.  A tag is a category name exactly as stored; two users are friends
when they hold at least ``min_shared`` tags in common.  Friendship never comes
from the stored connections table.

Internally every tag also carries ``tag_id``, the smallest category id with that
name, so the heavy joins compare longs instead of strings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagweave.functions.caching import cached


def user_vertices(accounts: DataFrame, limit: int = 0) -> DataFrame:
    """Active accounts that enter the graph; with ``limit`` > 0 only the smallest ids.

    A positive limit is a bounded top-n (``TakeOrderedAndProject``), so no global
    sort of the table is needed.
    """
    active = accounts.where(F.col("active")).select("user_id", "username", "email")
    if limit and limit > 0:
        active = active.orderBy("user_id").limit(limit)
    return active


def category_tags(categories: DataFrame) -> DataFrame:
    """Each category with its tag: the name as stored and the tag's id.

    Names are compared as exact text; categories sharing a name share a tag.
    """
    named = categories.select("category_id", F.col("name").alias("tag")).where(F.col("tag").isNotNull())
    first = named.groupBy("tag").agg(F.min("category_id").alias("tag_id"))
    return named.join(first, "tag").select("category_id", "tag_id", "tag")


def interest_edges(vertices: DataFrame, categories: DataFrame, interests: DataFrame) -> DataFrame:
    """Distinct (user_id, tag_id, tag) for graph vertices holding a known category.

    Levels and times are not part of the graph.
    """
    held = interests.select("user_id", "category_id").join(
        vertices.select("user_id"), "user_id", "left_semi"
    )
    return held.join(category_tags(categories), "category_id").select("user_id", "tag_id", "tag").distinct()


def tag_vertices(edges: DataFrame) -> DataFrame:
    """Tags that at least one vertex holds."""
    return edges.select("tag").distinct()


def tag_arrays(edges: DataFrame, key: str = "tag_id") -> DataFrame:
    """Per user the ascending array of its tags (small: one user's interests)."""
    return edges.groupBy("user_id").agg(F.array_sort(F.collect_set(key)).alias("tags"))


def combinations_expr(array_col: str, m: int) -> F.Column:
    """All m-element combinations of an array, in lexicographic order of positions."""
    n = f"size({array_col})"
    names = [f"i{j}" for j in range(m)]

    def level(j: int, start: str) -> str:
        var = names[j]
        rng = f"filter(sequence({start}, {n}), x -> x >= {start} AND x <= {n})"
        if j == m - 1:
            items = ", ".join(f"element_at({array_col}, {v})" for v in names)
            return f"transform({rng}, {var} -> array({items}))"
        return f"flatten(transform({rng}, {var} -> {level(j + 1, f'{var} + 1')}))"

    return F.expr(level(0, "1"))


def derive_friendships(edges: DataFrame, min_shared: int = 2, key: str = "tag_id") -> DataFrame:
    """Ordered pairs (src, dst, shared_count) of users sharing at least ``min_shared`` tags.

    Each user emits its ``min_shared``-element tag combinations; users meeting on a
    combination share at least that many tags, so every joined pair is a friendship
    and no pair sharing fewer tags is ever produced.  A pair is kept only under the
    smallest combination of its shared tags, which removes repeats without a shuffle.
    A combination held by very many users is split over several tasks
    (:func:`split_hot_keys`).  Both directions are emitted.  ``key`` names the tag
    column (an id or the text).
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    arrays = tag_arrays(edges, key).where(F.size("tags") >= min_shared)
    keyed = arrays.select("user_id", "tags", F.explode(combinations_expr("tags", min_shared)).alias("combo"))
    a, b = split_hot_keys(keyed, "combo", keyed, "combo")
    a = a.alias("a")
    b = b.alias("b")
    shared = F.array_intersect(F.col("a.tags"), F.col("b.tags"))
    pairs = (
        a.join(b, (F.col("a.combo") == F.col("b.combo")) & (F.col("a._bucket") == F.col("b._bucket")))
        .where(F.col("a.user_id") < F.col("b.user_id"))
        .where(F.slice(shared, 1, min_shared) == F.col("a.combo"))
        .select(
            F.col("a.user_id").alias("u"), F.col("b.user_id").alias("v"),
            F.size(shared).cast("long").alias("shared_count"),
        )
    )
    both = F.array(
        F.struct(F.col("u").alias("src"), F.col("v").alias("dst")),
        F.struct(F.col("v").alias("src"), F.col("u").alias("dst")),
    )
    return pairs.select(F.inline(both), "shared_count")


def friendships_of(edges: DataFrame, users: DataFrame, min_shared: int = 2, key: str = "tag") -> DataFrame:
    """``(user_id_1, user_id_2, shared_tags)``: the friendships that have at least one end in ``users``.

    Works like :func:`derive_friendships`, starting from the tags of ``users`` only; the
    smaller id comes first and the shared tags are sorted.
    """
    arrays = tag_arrays(edges, key).where(F.size("tags") >= min_shared)
    keyed = arrays.select("user_id", "tags", F.explode(combinations_expr("tags", min_shared)).alias("combo"))
    a, b = split_hot_keys(keyed.join(users.select("user_id").distinct(), "user_id", "left_semi"), "combo", keyed, "combo")
    a, b = a.alias("a"), b.alias("b")
    shared = F.array_intersect(F.col("a.tags"), F.col("b.tags"))
    pairs = a.join(b, (F.col("a.combo") == F.col("b.combo")) & (F.col("a._bucket") == F.col("b._bucket"))).where(
        (F.col("a.user_id") != F.col("b.user_id")) & (F.slice(shared, 1, min_shared) == F.col("a.combo")))
    return pairs.select(
        F.least("a.user_id", "b.user_id").alias("user_id_1"), F.greatest("a.user_id", "b.user_id").alias("user_id_2"),
        shared.alias("shared_tags")).dropDuplicates(["user_id_1", "user_id_2"])


def friend_pair_count(friends: DataFrame) -> DataFrame:
    """Number of unordered friend pairs, as a one-row frame."""
    return friends.where(F.col("src") < F.col("dst")).agg(F.count(F.lit(1)).alias("friend_pairs"))


@dataclass
class InterestGraph:
    """Vertices, tags and edges of the interest graph, with friendships on demand."""

    vertices: DataFrame  # user_id, username, email
    edges: DataFrame  # user_id, tag_id, tag
    min_shared: int = 2
    _friends: DataFrame | None = None

    @classmethod
    def from_tables(
        cls, accounts: DataFrame, categories: DataFrame, interests: DataFrame, limit: int = 0,
        min_shared: int = 2,
    ) -> "InterestGraph":
        vertices = user_vertices(accounts, limit)
        return cls(vertices, interest_edges(vertices, categories, interests), min_shared)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "InterestGraph":
        """A stored graph: its vertices, edges and friendships as written, later additions included.

        Where stored edges carry the tag's text only, it also serves as the tag's id.
        """
        edges = spark.read.parquet(f"{folder}/interest_edges")
        tag_id = "tag_id" if "tag_id" in edges.columns else "tag"
        edges = edges.select("user_id", F.col(tag_id).alias("tag_id"), "tag").distinct()
        friends = spark.read.parquet(f"{folder}/friendships").select("src", "dst")
        return cls(spark.read.parquet(f"{folder}/user_vertices"), edges, _friends=friends)

    @property
    def tags(self) -> DataFrame:
        return self.edges.select("tag_id", "tag").distinct()

    @property
    def friends(self) -> DataFrame:
        if self._friends is None:
            self._friends = derive_friendships(self.edges, self.min_shared)
        return self._friends

    def persist(self) -> "InterestGraph":
        """Cache edges and friendships when several reports reuse them."""
        self.edges = cached(self.edges)
        self._friends = cached(self.friends)
        return self


def restrict(df: DataFrame, seeds: DataFrame | None, column: str = "user_id") -> DataFrame:
    """Rows whose ``column`` is a seed; all rows when there are no seeds."""
    if seeds is None:
        return df
    keys = seeds.select(F.col("user_id").alias("_seed")).where(F.col("_seed").isNotNull())
    return df.join(keys, F.col(column) == F.col("_seed"), "left_semi")


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition ``df`` on ``cols`` into the session's shuffle partition count.

    Used on the driving side of a join whose output is much larger than its
    inputs: a small input may otherwise be coalesced into one partition, and the
    whole expansion would run in one task.  The explicit count is kept by
    adaptive execution.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *cols)


# Rows of one join key that one task takes from the dealt side of a split join;
# the session setting ``tagweave.hot_key_rows`` overrides it.
HOT_KEY_ROWS = 100_000


def split_hot_keys(
    driving: DataFrame, driving_keys: str | list[str], other: DataFrame, other_keys: str | list[str],
    rows_per_bucket: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_bucket`` column to both sides of an expanding join so a hot key runs in many tasks.

    Keys with more than ``rows_per_bucket`` rows in ``other`` get
    ceil(rows / rows_per_bucket) buckets: ``other``'s rows of such a key are dealt
    into them by a hash of the row, and ``driving``'s rows of the key are repeated
    once per bucket.  Joining on the keys plus ``_bucket`` then pairs every two
    rows exactly once, and both sides are hash-partitioned on keys and bucket.
    Dealing by a hash of the row keeps the assignment the same when a task is
    retried.  Other keys keep bucket 0 and are not repeated.

    The table of hot keys has at most |other| / rows_per_bucket rows; adaptive
    execution broadcasts it only when its measured size allows.  The two sides
    themselves are marked for a merge join: they often hold many rows for each row
    read, which size estimates do not see, and must not be gathered in the driver.
    """
    if rows_per_bucket is None:
        rows_per_bucket = int(other.sparkSession.conf.get("tagweave.hot_key_rows", str(HOT_KEY_ROWS)))
    dk = [driving_keys] if isinstance(driving_keys, str) else list(driving_keys)
    ok = [other_keys] if isinstance(other_keys, str) else list(other_keys)
    hot = (
        other.groupBy(*[F.col(c).alias(f"_hk{i}") for i, c in enumerate(ok)])
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > rows_per_bucket)
        .select(*[f"_hk{i}" for i in range(len(ok))], F.ceil(F.col("_n") / rows_per_bucket).cast("int").alias("_buckets"))
    )

    def attach(df: DataFrame, keys: list[str]) -> DataFrame:
        cond = [df[c] == hot[f"_hk{i}"] for i, c in enumerate(keys)]
        return df.join(hot, cond, "left").drop(*[f"_hk{i}" for i in range(len(keys))])

    single = F.col("_buckets").isNull()
    dealt = attach(other, ok).withColumn(
        "_bucket", F.when(single, F.lit(0)).otherwise(F.pmod(F.xxhash64(*other.columns), F.col("_buckets")))
    ).drop("_buckets")
    copied = attach(driving, dk).withColumn(
        "_bucket",
        F.explode(F.when(single, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_buckets") - 1))),
    ).drop("_buckets")
    return spread(copied, *dk, "_bucket").hint("merge"), spread(dealt, *ok, "_bucket").hint("merge")


def top_k(df: DataFrame, part: str, order: list, k: int, name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per ``part`` by ``order`` and number them from 1.

    The filter on ``row_number`` lets Spark insert a partial group limit before
    the shuffle, so a key with many rows sends at most ``k`` per task.
    """
    w = Window.partitionBy(part).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
