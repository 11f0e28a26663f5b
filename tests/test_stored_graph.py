"""The stored graph with additions, its recommendation batches, and the change log replayed in runs."""

from __future__ import annotations

import datetime as dt
from tagweave.operators.recommend import recommendation_bundle
from tagweave.plans import change_runs
from tagweave.sources.storage import path_exists
from tests.conftest import assert_same, normalise, rewrite_tables, spark_rows, tables
from tests.test_changes import REQUEST, requests, simulate

DAY = dt.datetime(2024, 1, 1)


def small_network(spark, folder: str, with_additions: bool) -> None:
    """Six made-up users; with additions, a bulk tag makes 3 a friend of 1, and a sign-up joins them."""
    people = [(u, None, f"user{u}", f"u{u}@x.org", "h", None, DAY, DAY, u != 6, 1, None, None, 1) for u in range(1, 7)]
    held = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 2), (3, 3), (4, 1), (4, 3), (5, 4), (6, 1), (6, 2)]
    asked = [{"kind": "add_tags", "user_id": 3, "tags": [{"name": "Yoga"}, {"name": "Nuevo"}]}] if with_additions else []
    forms = [(1, DAY, "ana", "ana@x.org", "p", "p", "h", None, None, None, [1, 3])] if with_additions else []
    rewrite_tables(spark, folder, {
        "accounts": people,
        "interest_categories": [(1, "Yoga", None, None), (2, "Cine", None, None), (3, "Arte", None, None),
                                (4, "Ajedrez", None, None)],
        "account_interests": [(u, c, 1, DAY) for u, c in held],
        "signup_requests": forms,
    })
    frame = requests(spark, asked) if asked else spark.createDataFrame([], REQUEST)
    frame.write.parquet(f"{folder}/change_requests.parquet")


def test_replay_equals_sequential_model_for_any_cuts(spark, scratch):
    folder = tables("odd")
    _, accounts, interests, photos, pairs, edges = simulate(folder)
    names = {r.category_id: r.name for r in spark.read.parquet(f"{folder}/interest_categories.parquet").collect()}
    held, tags = {}, {}
    for user, category in interests:
        held[user] = held.get(user, 0) + 1
        if category in names:
            tags.setdefault(user, set()).add(names[category])
    for user, tag in edges:
        tags.setdefault(user, set()).add(tag)
    ends = {}
    for pair in pairs:
        for user in set(pair):
            ends[user] = ends.get(user, 0) + 1
    expected = normalise((u, a["active"], a["bio"], a["version"], photos.get(u, 0), held.get(u, 0),
                          len(tags.get(u, ())), ends.get(u, 0)) for u, a in accounts.items())
    assert_same(spark_rows(change_runs.replay_change_log(spark, folder, out=f"{scratch}/thirds")), expected, "thirds")
    cuts = change_runs.even_cuts(spark.read.parquet(f"{folder}/change_requests.parquet"), 7)
    odd_cuts = [-1, cuts[0], cuts[0]]  # the first run and the third are empty
    assert_same(spark_rows(change_runs.replay_change_log(spark, folder, odd_cuts, f"{scratch}/odd")), expected, "odd cuts")


def test_replay_goes_on_after_a_stop(spark, scratch, monkeypatch):
    small_network(spark, scratch, False)
    rewrite_tables(spark, scratch, {"photos": [], "connections": []})
    asked = [{"kind": "add_photo", "user_id": 1, "url": f"{n}.jpg"} for n in range(4)]
    requests(spark, asked).write.mode("overwrite").parquet(f"{scratch}/change_requests.parquet")
    whole, calls = change_runs.apply_change_batch, []

    def stops_at_the_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")
        return whole(*args)

    monkeypatch.setattr(change_runs, "apply_change_batch", stops_at_the_second)
    out = f"{scratch}/runs"
    try:
        change_runs.replay_change_log(spark, scratch, [1, 2], out)
    except RuntimeError:
        pass
    assert path_exists(spark, f"{out}/run_0/outcomes/_SUCCESS") and not path_exists(spark, f"{out}/run_1/outcomes")
    rows = {r.user_id: r.photos for r in change_runs.replay_change_log(spark, scratch, [1, 2], out).collect()}
    assert rows == {1: 4, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0}
    assert len(calls) == 4
    seqs = sorted(r.seq for r in spark.read.parquet(*[f"{out}/run_{n}/outcomes" for n in range(3)]).collect())
    assert seqs == [1, 2, 3, 4]
