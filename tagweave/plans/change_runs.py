"""Replaying the change log in runs, each starting from the tables the last one wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.functions.caching import cache_scope
from tagweave.operators.graph import InterestGraph, category_tags
from tagweave.plans.change_jobs import apply_change_batch
from tagweave.sources.storage import path_exists, run_dir
from tagweave.sources.tables import Tables

STATE_TABLES = ["accounts", "account_interests", "photos", "connections", "interest_edges"]


def even_cuts(requests: DataFrame, runs: int) -> list[int]:
    """Sequence numbers that cut the log into ``runs`` runs of about equal width."""
    low, high = requests.agg(F.min("seq"), F.max("seq")).first()
    return [] if low is None else [low + (high - low) * n // runs for n in range(1, runs)]


def account_states(accounts: DataFrame, interests: DataFrame, photos: DataFrame, connections: DataFrame,
                   edges: DataFrame, categories: DataFrame) -> DataFrame:
    """Every account with its profile state and the numbers of its photos, interests, tags and connections."""

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    named = interests.join(category_tags(categories), "category_id").select("user_id", "tag")
    ends = F.array_distinct(F.array("user_id_1", "user_id_2"))
    counts = {
        "photos": photos, "interests": interests,
        "tags": named.unionByName(edges.select("user_id", "tag")).distinct(),
        "connections": connections.select(F.explode(ends).alias("user_id")),
    }
    out = accounts.select("user_id", "active", "bio", "version")
    for name, rows in counts.items():
        out = out.join(count(rows, name), "user_id", "left")
    return out.select("user_id", "active", "bio", "version",
                      *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts])


def replay_change_log(spark: SparkSession, tables_dir: str, cuts: list[int] | None = None,
                      out: str | None = None) -> DataFrame:
    """Apply the change log run by run and report every account's final state.

    ``cuts`` are the last sequence numbers of all runs but the last one; by default the
    log is cut into three.  Each run reads only the tables its predecessor wrote and
    writes its own under ``out``, the outcomes last: a run with finished outcomes is
    complete.  A job that was stopped and is started again with the same ``out`` and
    cuts skips complete runs and redoes the one that was under way, from the same
    input, so no request is lost or applied twice.
    """
    out = out or run_dir(spark, "change_runs")
    t = Tables(spark, tables_dir)
    categories = t.interest_categories
    state = {name: t[name] for name in STATE_TABLES[:-1]}
    state["interest_edges"] = InterestGraph.from_tables(t.accounts, categories, t.account_interests).edges
    bounds = [None, *sorted(even_cuts(t.change_requests, 3) if cuts is None else cuts), None]
    for number, (after, upto) in enumerate(zip(bounds, bounds[1:])):
        folder = f"{out}/run_{number}"
        if not path_exists(spark, f"{folder}/outcomes/_SUCCESS"):
            requests = t.change_requests
            if after is not None:
                requests = requests.where(F.col("seq") > after)
            if upto is not None:
                requests = requests.where(F.col("seq") <= upto)
            with cache_scope():
                outcomes, tables, _ = apply_change_batch(state | {"interest_categories": categories}, requests,
                                                         state["interest_edges"])
                for name in STATE_TABLES:
                    tables[name].write.mode("overwrite").parquet(f"{folder}/{name}")
                outcomes.write.mode("overwrite").parquet(f"{folder}/outcomes")
        state = {name: spark.read.parquet(f"{folder}/{name}") for name in STATE_TABLES}
    return account_states(state["accounts"], state["account_interests"], state["photos"], state["connections"],
                          state["interest_edges"], categories)
