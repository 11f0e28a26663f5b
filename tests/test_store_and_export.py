"""Stored recommendation results (lifetimes, invalidation), graph export and sign-up links."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from tagweave.operators.changes import link_signup_tags
from tagweave.operators.graph import InterestGraph
from tagweave.plans.change_jobs import common_interests_after_updates
from tagweave.plans.graph_jobs import common_interests_report, export_graph, write_graph
from tagweave.sources.tables import SCHEMAS, Tables
from tests.conftest import  tables

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def graph(spark):
    t = Tables(spark, tables("sf0.001"))
    return InterestGraph.from_tables(t.accounts, t.interest_categories, t.account_interests).persist()


def test_export_holds_every_node_and_edge(graph):
    dump = export_graph(graph)
    counts = {r.label: r.n for r in dump.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {
        "user": graph.vertices.count(),
        "tag": graph.edges.select("tag").distinct().count(),
        "interested_in": graph.edges.count(),
        "friend_of": graph.friends.count(),
    }
    back = dump.where(F.col("label") == "friend_of").select(
        F.col("id").cast("long").alias("src"), F.col("target").cast("long").alias("dst"))
    assert back.exceptAll(graph.friends.select("src", "dst")).count() == 0


def test_signup_links_keep_known_distinct_ids_of_accepted_rows(spark):
    cats = spark.createDataFrame([(1, "Yoga", None, None), (2, "Cine", None, None)], SCHEMAS["interest_categories"])
    at = dt.datetime(2024, 1, 1)
    registered = spark.createDataFrame(
        [(10, "accepted", [1, 1, 2, 99, None], at), (11, "rejected", [1], at), (12, "accepted", [], at)],
        "user_id long, outcome string, tag_ids array<long>, ts timestamp_ntz",
    )
    got = sorted(tuple(r) for r in link_signup_tags(registered, cats).collect())
    assert got == [(10, 1, "Yoga", 1.0, at), (10, 2, "Cine", 1.0, at)]
