"""Graph and recommendation jobs over a folder of source tables.

Each function takes a Spark session and the folder holding the tables, reads
what it needs with declared schemas and returns the result frame.  Jobs that
write put their files under ``out`` (default: a run folder in the session's
checkpoint folder) and return frames read back from what they wrote.
Recommendation jobs read a stored graph instead of the tables when given its
folder as ``graph_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.functions.caching import cache_scope
from tagweave.operators import cards as C
from tagweave.operators import recommend as R
from tagweave.operators.graph import (
    InterestGraph,
    derive_friendships,
    friend_pair_count,
    tag_vertices,
    user_vertices,
)
from tagweave.sources.storage import cut_lineage, run_dir, write_parquet, written_once
from tagweave.sources.tables import Tables


def load_graph(spark: SparkSession, tables_dir: str, limit: int = 0, min_shared: int = 2) -> InterestGraph:
    t = Tables(spark, tables_dir)
    return InterestGraph.from_tables(t.accounts, t.interest_categories, t.account_interests, limit, min_shared)


def stored_or_built(spark: SparkSession, tables_dir: str, graph_dir: str | None) -> InterestGraph:
    """The graph stored under ``graph_dir``, or one built from the tables when none is given."""
    return InterestGraph.from_folder(spark, graph_dir) if graph_dir else load_graph(spark, tables_dir)


def graph_vertices_report(spark: SparkSession, tables_dir: str, limit: int = 0) -> DataFrame:
    """Users entering the graph: active accounts, optionally the first ``limit`` by id."""
    return user_vertices(Tables(spark, tables_dir).accounts, limit)


def interest_edges_report(spark: SparkSession, tables_dir: str, limit: int = 0) -> DataFrame:
    """User–tag edges of the graph cohort (tag = category name as stored)."""
    g = load_graph(spark, tables_dir, limit)
    return g.edges.select("user_id", "tag")


def friendships_report(spark: SparkSession, tables_dir: str, min_shared: int = 2) -> DataFrame:
    """Friend edges, both directions, with the number of shared tags."""
    return load_graph(spark, tables_dir, 0, min_shared).friends


def interest_edges_job(spark: SparkSession, tables_dir: str, limit: int = 0, out: str | None = None) -> DataFrame:
    """Write the cohort's user–tag edges and its tag vertices; return the edges read back."""
    out = out or run_dir(spark, "interest_edges")
    g = load_graph(spark, tables_dir, limit)
    edges = g.edges.select("user_id", "tag")
    edges.write.mode("overwrite").parquet(f"{out}/interest_edges")
    tag_vertices(g.edges).write.mode("overwrite").parquet(f"{out}/tag_vertices")
    return spark.read.schema(edges.schema).parquet(f"{out}/interest_edges")


def friendships_job(spark: SparkSession, tables_dir: str, min_shared: int = 2, out: str | None = None) -> DataFrame:
    """Write friend edges and the number of unordered friend pairs; return the edges read back."""
    out = out or run_dir(spark, "friendships")
    friends = load_graph(spark, tables_dir, 0, min_shared).friends
    friends.write.mode("overwrite").parquet(f"{out}/friendships")
    written = spark.read.schema(friends.schema).parquet(f"{out}/friendships")
    friend_pair_count(written).write.mode("overwrite").parquet(f"{out}/friend_pairs")
    return written


def write_graph(g: InterestGraph, out: str) -> dict[str, DataFrame]:
    """Write the four graph tables under ``out`` and return frames reading them back.

    Each table is written with ``overwrite``, so a rerun after a failure part-way
    replaces partial output and ends with the same files' contents.
    """
    spark = g.vertices.sparkSession
    frames = {
        "user_vertices": g.vertices,
        "tag_vertices": tag_vertices(g.edges),
        "interest_edges": g.edges.select("user_id", "tag"),
        "friendships": g.friends.select("src", "dst"),
    }
    result = {}
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        result[name] = spark.read.schema(df.schema).parquet(f"{out}/{name}")
    return result


def sync_interest_graph(spark: SparkSession, tables_dir: str, limit: int = 0, out: str | None = None) -> DataFrame:
    """Nightly graph build: vertices, tags, edges and friendships written to ``out``.

    Returns the written friendship table; ``friend_pairs`` of the same folder
    holds the number of unordered pairs.
    """
    out = out or run_dir(spark, "interest_graph")
    g = load_graph(spark, tables_dir, limit)
    written = write_graph(g, out)
    friend_pair_count(written["friendships"]).write.mode("overwrite").parquet(f"{out}/friend_pairs")
    return written["friendships"]


def merge_graph(
    old_vertices: DataFrame,
    old_edges: DataFrame,
    old_friends: DataFrame,
    accounts: DataFrame,
    categories: DataFrame,
    interests: DataFrame,
    limit: int = 0,
    prune: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge the current tables into an existing graph without deleting anything.

    Vertices of the new cohort overwrite name and email; old vertices stay.
    Edges are the distinct union; friendships are the old ones plus those derived
    over the merged edges.  With ``prune`` the result is a fresh build.  Merging
    the same input twice gives the same graph as merging once.
    """
    fresh = InterestGraph.from_tables(accounts, categories, interests, limit)
    new_edges = fresh.edges.select("user_id", "tag")
    if prune:
        return fresh.vertices, new_edges, fresh.friends.select("src", "dst")
    vertices = fresh.vertices.unionByName(
        old_vertices.select("user_id", "username", "email").join(fresh.vertices, "user_id", "left_anti")
    )
    edges = old_edges.select("user_id", "tag").unionByName(new_edges).distinct()
    # Friendships are derived from numbers, as users' tags are moved many times; stored, since numbers given anew may differ.
    tags = cut_lineage(edges.select("tag").distinct().withColumn("tag_id", F.monotonically_increasing_id()))
    friends = (
        old_friends.select("src", "dst")
        .unionByName(derive_friendships(edges.join(tags, "tag"), 2).select("src", "dst"))
        .distinct()
    )
    return vertices, edges, friends


def merge_graph_job(
    spark: SparkSession, tables_dir: str, old_graph_dir: str, limit: int = 0, prune: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Merge the tables into the graph stored under ``old_graph_dir``; write the result.

    Returns the merged friendships read back from ``out``.
    """
    out = out or run_dir(spark, "merged_graph")
    t = Tables(spark, tables_dir)
    old = {n: spark.read.parquet(f"{old_graph_dir}/{n}") for n in ("user_vertices", "interest_edges", "friendships")}
    vertices, edges, friends = merge_graph(
        old["user_vertices"], old["interest_edges"], old["friendships"],
        t.accounts, t.interest_categories, t.account_interests, limit, prune,
    )
    for name, df in (("user_vertices", vertices), ("tag_vertices", edges.select("tag").distinct()),
                     ("interest_edges", edges), ("friendships", friends)):
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/friendships")


def export_graph(g: InterestGraph) -> DataFrame:
    """Every node with its label and every directed edge with its type, in one frame."""
    users = g.vertices.select(
        F.lit("user").alias("label"), F.col("user_id").cast("string").alias("id"),
        F.col("username").alias("name"), F.lit(None).cast("string").alias("target"),
    )
    tags = tag_vertices(g.edges).select(
        F.lit("tag").alias("label"), F.col("tag").alias("id"), F.col("tag").alias("name"),
        F.lit(None).cast("string").alias("target"),
    )
    interested = g.edges.select(
        F.lit("interested_in").alias("label"), F.col("user_id").cast("string").alias("id"),
        F.lit(None).cast("string").alias("name"), F.col("tag").alias("target"),
    )
    friends = g.friends.select(
        F.lit("friend_of").alias("label"), F.col("src").cast("string").alias("id"),
        F.lit(None).cast("string").alias("name"), F.col("dst").cast("string").alias("target"),
    )
    return users.unionByName(tags).unionByName(interested).unionByName(friends)


def export_graph_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Back up the whole graph as files partitioned by label; returns the read-back dump."""
    out = out or run_dir(spark, "graph_export")
    dump = export_graph(load_graph(spark, tables_dir))
    dump.write.mode("overwrite").partitionBy("label").parquet(out)
    return spark.read.parquet(out).select("label", "id", "name", "target")


def friends_of_friends_report(spark: SparkSession, tables_dir: str, k: int = 10,
                              seeds: DataFrame | None = None, graph_dir: str | None = None) -> DataFrame:
    return R.friends_of_friends(stored_or_built(spark, tables_dir, graph_dir).persist(), seeds, k)


def common_interests_report(spark: SparkSession, tables_dir: str, k: int = 10, min_shared: int = 1,
                            seeds: DataFrame | None = None, graph_dir: str | None = None) -> DataFrame:
    return R.common_interests(stored_or_built(spark, tables_dir, graph_dir), seeds, min_shared, k)


def suggested_tags_report(spark: SparkSession, tables_dir: str, k: int = 15,
                          seeds: DataFrame | None = None, graph_dir: str | None = None) -> DataFrame:
    return R.suggested_tags(stored_or_built(spark, tables_dir, graph_dir).persist(), seeds, k)


def collaborative_tags_report(spark: SparkSession, tables_dir: str, k: int = 10,
                              seeds: DataFrame | None = None, graph_dir: str | None = None) -> DataFrame:
    return R.collaborative_tags(stored_or_built(spark, tables_dir, graph_dir), seeds, k)


def network_stats_report(spark: SparkSession, tables_dir: str, seeds: DataFrame | None = None,
                         graph_dir: str | None = None) -> DataFrame:
    return R.network_stats(stored_or_built(spark, tables_dir, graph_dir).persist(), seeds)


def network_stats_approx_report(spark: SparkSession, tables_dir: str,
                                seeds: DataFrame | None = None, graph_dir: str | None = None) -> DataFrame:
    return R.network_stats_approx(stored_or_built(spark, tables_dir, graph_dir), seeds)


def recommend_in_batches(spark: SparkSession, graph: InterestGraph, out: str, batches: int, k: int = 10,
                         seeds: DataFrame | None = None) -> DataFrame:
    """Home-screen recommendations, computed and written one batch of seed users at a time.

    A user's batch follows from its id, and whom a user is recommended does not depend
    on the batch, so the rows are the same for any number of batches.  Finished batches
    are kept when the job is started again with the same ``out``.  Caches of a batch end
    with it, so memory and scratch space do not grow with the number of users.
    """
    users = (graph.vertices if seeds is None else seeds).select("user_id")
    parts = []
    for number in range(batches):
        batch = users.where(F.pmod(F.xxhash64("user_id"), F.lit(batches)) == number)
        with cache_scope():
            parts.append(f"{out}/batch_{number}_of_{batches}")
            written_once(spark, parts[-1], lambda: R.recommendation_bundle(graph, batch, k))
    return spark.read.parquet(*parts)


@cache_scope()
def recommendation_bundle_job(spark: SparkSession, tables_dir: str, k: int = 10,
                              seeds: DataFrame | None = None, out: str | None = None,
                              graph_dir: str | None = None, batches: int = 1) -> DataFrame:
    """Home-screen bundle for every seed, written as one table and read back.

    A large network needs several ``batches`` of seeds, each written as a table of its own.
    """
    out = out or run_dir(spark, "recommendation_bundle")
    g = stored_or_built(spark, tables_dir, graph_dir).persist()
    if batches > 1:
        return recommend_in_batches(spark, g, out, batches, k, seeds)
    return write_parquet(R.recommendation_bundle(g, seeds, k), out)


def classify_tags_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.classify_tags(Tables(spark, tables_dir).interest_categories)


def match_cards_report(spark: SparkSession, tables_dir: str, k: int = 10, graph_dir: str | None = None) -> DataFrame:
    return C.match_cards(R.common_interests(stored_or_built(spark, tables_dir, graph_dir), None, 1, k))


def card_connections_report(spark: SparkSession, tables_dir: str, k: int = 10, n: int = 4,
                            graph_dir: str | None = None) -> DataFrame:
    g = stored_or_built(spark, tables_dir, graph_dir).persist()
    cards = C.match_cards(R.common_interests(g, None, 1, k))
    return C.card_connections(cards, g, n)
