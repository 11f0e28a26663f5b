"""Groups, connectors, threats, sessions, spellings and backtests on small and hard cases."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tagweave.operators import security, spellings
from tagweave.sources.tables import SCHEMAS
from tests.conftest import  normalise, spark_rows

DAY = dt.datetime(2024, 1, 31, 12)


def accounts_frame(spark, ids, inactive=()):
    return spark.createDataFrame([(u, None, f"user{u}", f"u{u}@x.org", "h", None, DAY, DAY, u not in inactive, 1, None,
                                   None, 1) for u in ids], SCHEMAS["accounts"])


def event(number, at, kind, user=None, ip="a"):
    return (number, user, kind, ip, None, None, at)


def test_runs_of_failures_span_months_and_ties_go_by_id(spark):
    later = dt.datetime(2024, 2, 3)
    log = [event(1, DAY, "FALLIDA", 5), event(2, DAY, " fallida "), event(2, DAY, " fallida "), event(3, later, "BLOQUEADA", 5),
           event(4, later, "exitosa", 5), event(5, later, "FALLIDA", 6), event(6, later, "TIMEOUT"),
           event(7, later, "FALLIDA", 6), event(8, later, "FALLIDA", 7), event(9, later, "EXITOSA", 7, "b")]
    got = [tuple(r) for r in security.access_threats(spark.createDataFrame(log, SCHEMAS["connection_log"])).collect()]
    assert got == [("a", 8, 6, 3, 1, 3, DAY, later)]


def test_a_login_is_valid_for_less_than_a_day(spark):
    logins = spark.createDataFrame([event(1, DAY, "EXITOSA", 5), event(2, DAY, "EXITOSA", 5, "b"),
                                    event(3, DAY, "FALLIDA", 6)], SCHEMAS["connection_log"])
    moments = [DAY, DAY + dt.timedelta(hours=24, microseconds=-1), DAY + dt.timedelta(hours=24), DAY - dt.timedelta(hours=1)]
    acts = [(n, 5, "LIKE", None, "a", None, at) for n, at in enumerate(moments)] + [(9, 6, "LIKE", None, "a", None, DAY)]
    sessions, loose = security.login_sessions(logins, spark.createDataFrame(acts, SCHEMAS["activity_log"]))
    assert spark_rows(sessions) == normalise([(1, DAY, 5, "a", 0, None, 0), (2, DAY, 5, "b", 2, moments[1], 1)])
    assert sorted(r.id for r in loose.collect()) == [2, 3, 9]


def test_spellings_unite_and_uniting_again_changes_nothing(spark):
    categories = spark.createDataFrame([(7, "Música  y Baile", None, None), (3, " musica y baile", None, None),
                                        (9, "Año", None, None)], SCHEMAS["interest_categories"])
    asked = spark.createDataFrame([(1, [("MUSICA Y BAILE",), ("MUSICA Y BAILE",), (None,), ("",), (" \t",)]),
                                   (2, [("ano",), ("Ñu",), ("ñu",)]), (3, None)], "seq long, tags array<struct<name string>>")
    mapping = spellings.unify_tags(categories, asked)
    got = {r.spelling: (r.unified, r.category_id, r.mentions) for r in mapping.collect()}
    music = (" musica y baile", 3)
    assert got == {"Música  y Baile": (*music, 0), " musica y baile": (*music, 0), "MUSICA Y BAILE": (*music, 1),
                   "Año": ("Año", 9, 0), "ano": ("Año", 9, 1), "Ñu": ("Ñu", None, 1), "ñu": ("Ñu", None, 1)}
    assert all(got[unified][0] == unified for unified, _, _ in got.values())
    edges = spark.createDataFrame([(1, "ano"), (1, "Año"), (1, " \t"), (2, "ñu")], "user_id long, tag string")
    once = spellings.unified_edges(edges, mapping)
    assert spark_rows(once) == normalise([(1, "Año"), (1, " \t"), (2, "Ñu")])
    assert spark_rows(spellings.unified_edges(once, mapping)) == spark_rows(once)
