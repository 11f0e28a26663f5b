"""Login lockout: replay against a direct model, worked cases, and stream = replay."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from tagweave.sources.tables import SCHEMAS, Tables
from tagweave.streaming import lockout as L
from tests.conftest import assert_same, normalise, spark_rows, tables

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def model(attempts, accounts, max_failures=5, block_s=900, window_s=86_400):
    """Decide attempts one email at a time, in (ts, seq) order, by the written rules."""
    state = {}
    out = []
    for seq, ts, email, ok in sorted(attempts, key=lambda a: (a[2], a[1], a[0])):
        count, counter, blocked = state.get(email, (0, None, None))
        if counter is not None and ts >= counter:
            count, counter = 0, None
        if blocked is not None and ts >= blocked:
            blocked = None
        if blocked is not None:
            outcome = "blocked"
        elif email not in accounts or not ok:
            if count == 0:
                counter = ts + dt.timedelta(seconds=window_s)
            count += 1
            if count >= max_failures:
                blocked = ts + dt.timedelta(seconds=block_s)
                outcome = "locked_now"
            else:
                outcome = "bad_credentials"
        elif not accounts[email]:
            outcome = "inactive"
        else:
            outcome, count, counter = "ok", 0, None
        state[email] = (count, counter, blocked)
        retry = 0 if blocked is None else math.ceil((blocked - ts).total_seconds())
        out.append((seq, email, ts, outcome, count, max(0, max_failures - count), retry, counter, blocked))
    return out


def stored(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    attempts = [
        (s, ts.astimezone(UTC).replace(tzinfo=None), e, ok)
        for s, ts, e, ok in con.execute(
            f"SELECT seq, ts, email, password_ok FROM read_parquet('{folder}/auth_attempts.parquet')"
        ).fetchall()
    ]
    accounts = dict(con.execute(f"SELECT email, active FROM read_parquet('{folder}/accounts.parquet')").fetchall())
    return attempts, accounts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_equals_model(spark, scale):
    folder = tables(scale)
    attempts, accounts = stored(folder)
    t = Tables(spark, folder)
    assert_same(spark_rows(L.replay(t.auth_attempts, t.accounts)), normalise(model(attempts, accounts)), scale)


def frames(spark, attempts, accounts):
    a = spark.createDataFrame(
        [(s, ts.replace(tzinfo=UTC), e, ok) for s, ts, e, ok in attempts], SCHEMAS["auth_attempts"]
    )
    base = dt.datetime(2023, 1, 1)
    acc = spark.createDataFrame(
        [(i + 1, None, e, e, "h", None, base, base, act, 1, None, None, 1) for i, (e, act) in enumerate(accounts.items())],
        SCHEMAS["accounts"],
    )
    return a, acc


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


# Made-up addresses for the worked cases.
ACCOUNTS = {"ana@x.org": True, "ivo@x.org": False}


def decide(spark, times_ok, email="ana@x.org"):
    attempts = [(i + 1, at(s), email, ok) for i, (s, ok) in enumerate(times_ok)]
    a, acc = frames(spark, attempts, ACCOUNTS)
    return [(r.outcome, r.failure_count, r.attempts_left, r.retry_after_s)
            for r in L.replay(a, acc).orderBy("seq").collect()]


def test_lock_then_blocked_then_relock(spark):
    got = decide(spark, [(0, False), (0.5, False), (1, False), (1.5, False), (2, False), (10, True),
                         (902, False), (1802, True), (1803, False)])
    assert [g[0] for g in got] == ["bad_credentials"] * 4 + ["locked_now", "blocked", "locked_now", "ok",
                                                             "bad_credentials"]
    assert [g[2] for g in got[:4]] == [4, 3, 2, 1]
    assert got[5][3] == 892 and got[6][1] == 6 and got[8][2] == 4


def test_counter_window_is_anchored_at_first_failure(spark):
    got = decide(spark, [(0, False), (1, False), (2, False), (3, False), (86_400, False)])
    assert got[-1][:2] == ("bad_credentials", 1)


def test_block_outlasts_counter(spark):
    got = decide(spark, [(0, False), (1, False), (2, False), (3, False), (86_399, False), (86_500, False),
                         (87_299, False)])
    assert [g[0] for g in got[-3:]] == ["locked_now", "blocked", "bad_credentials"]
    assert got[-1][1] == 1


def test_inactive_and_unknown(spark):
    assert [g[:2] for g in decide(spark, [(0, False), (1, True), (2, False)], "ivo@x.org")] == [
        ("bad_credentials", 1), ("inactive", 1), ("bad_credentials", 2)]
    assert [g[0] for g in decide(spark, [(i, True) for i in range(5)], "nobody@x.org")][-1] == "locked_now"


def test_status_at_an_instant(spark):
    attempts = [(i + 1, at(i), "ana@x.org", False) for i in range(5)]
    a, acc = frames(spark, attempts, ACCOUNTS)
    status = L.lockout_status(L.replay(a, acc), at(4 + 130.5)).first()
    assert (status.blocked, status.attempts_left, status.block_minutes, status.block_seconds) == (True, 0, 12, 50)
    later = L.lockout_status(L.replay(a, acc), at(86_400)).first()
    assert (later.blocked, later.attempts_left, later.block_minutes, later.block_seconds) == (False, 5, 0, 0)


def write_arrivals(spark, df, path, cuts):
    """Write attempts as one file per seq range, in arrival order."""
    bounds = [0] + cuts + [1 << 62]
    for lo, hi in zip(bounds, bounds[1:]):
        df.where(f"seq > {lo} AND seq <= {hi}").coalesce(1).write.mode("append").parquet(path)


def not_late(attempts, delay_s):
    kept, top = [], None
    for s, ts, e, ok in sorted(attempts):
        if top is None or ts >= top - dt.timedelta(seconds=delay_s):
            kept.append((s, ts, e, ok))
        top = ts if top is None else max(top, ts)
    return kept


def test_stream_equals_replay_across_restarts(spark, tmp_path):
    folder = tables("sf0.01")
    attempts, accounts = stored(folder)
    t = Tables(spark, folder)
    source, root = str(tmp_path / "source"), str(tmp_path / "job")
    ordered = t.auth_attempts
    seqs = sorted(a[0] for a in attempts)
    cuts = [seqs[len(seqs) * i // 6] for i in range(1, 6)]
    first, second = cuts[:3], cuts[3:]
    write_arrivals(spark, ordered.where(f"seq <= {cuts[3]}"), source, first)
    L.run_lockout_stream(spark, source, t.accounts, root, delay_s=3_600, files_per_batch=1)
    write_arrivals(spark, ordered.where(f"seq > {cuts[3]}"), source, second)
    got = L.run_lockout_stream(spark, source, t.accounts, root, delay_s=3_600, files_per_batch=2)
    expected = model(not_late(attempts, 3_600), accounts)
    assert len(expected) < len(attempts)
    assert_same(spark_rows(got), normalise(expected), "stream")


@pytest.mark.parametrize("idle", [1, 2])
def test_stream_decides_held_attempts_after_idle_restarts(spark, tmp_path, idle):
    """Restarts without new input, then more attempts, within the lateness bound."""
    attempts = [(i + 1, at(10 * i), "ana@x.org", False) for i in range(5)]
    rows, accounts = frames(spark, attempts, ACCOUNTS)
    source, root = str(tmp_path / "source"), str(tmp_path / "job")
    rows.where("seq <= 3").coalesce(1).write.mode("append").parquet(source)
    for _ in range(1 + idle):
        assert L.run_lockout_stream(spark, source, accounts, root).count() == 3
    rows.where("seq > 3").coalesce(1).write.mode("append").parquet(source)
    stopped = L.run_lockout_stream(spark, source, accounts, root, drain=False)
    assert stopped.count() == 0  # stopped between the batch and the flush
    got = L.run_lockout_stream(spark, source, accounts, root)
    assert_same(spark_rows(got), spark_rows(L.replay(rows, accounts)), "after idle restarts")
