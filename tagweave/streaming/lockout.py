"""Login lockout: per-email counters and blocks decided from login attempts.

State per email is (count, counter_expires_at, blocked_until); a timer expires
at exactly its deadline and an expired counter reads 0.  For each attempt, the
first rule that matches decides:

1. a block is still running → ``blocked``; nothing changes;
2. unknown email or wrong password → count + 1; the first failure starts the
   counter timer; a count of ``max_failures`` or more starts a block →
   ``locked_now``, else ``bad_credentials``;
3. right password on an inactive account → ``inactive``; state kept;
4. otherwise → ``ok``, and the counter is cleared.

A block never resets the counter.  Times travel as microseconds since the epoch,
so the arithmetic does not depend on the session time zone.

``replay`` decides a stored history with an ordered fold per email.
``run_lockout_stream`` decides a stream exactly as the replay would on the attempts
that are not late, whatever the micro-batch boundaries and restarts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from tagweave.functions.fold import fold_by_key, ship_by_value
from tagweave.functions.ordering import prior_count, prior_max
from tagweave.functions.timeutil import utc_lit
from tagweave.sources.storage import write_parquet, written_once

SECOND = 1_000_000


@dataclass(frozen=True)
class Rules:
    max_failures: int = 5
    block_s: int = 900
    window_s: int = 86_400


DECISION_US = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("email", T.StringType()),
    T.StructField("ts_us", T.LongType()), T.StructField("outcome", T.StringType()),
    T.StructField("failure_count", T.IntegerType()), T.StructField("attempts_left", T.IntegerType()),
    T.StructField("retry_after_s", T.LongType()), T.StructField("counter_us", T.LongType()),
    T.StructField("blocked_us", T.LongType()),
])


def _none(v):
    if v is None:
        return None
    try:
        if math.isnan(v):
            return None
    except TypeError:
        pass
    return int(v)


def make_step(rules: Rules):
    block_us, window_us = rules.block_s * SECOND, rules.window_s * SECOND

    def start(row: dict):
        return (int(_none(row.get("_count")) or 0), _none(row.get("_counter_us")), _none(row.get("_blocked_us")))

    def step(state, row: dict):
        count, counter, blocked = state
        t = int(row["ts_us"])
        if counter is not None and t >= counter:
            count, counter = 0, None
        if blocked is not None and t >= blocked:
            blocked = None
        known = row["_active"] is not None and row["_active"] == row["_active"]
        if blocked is not None:
            outcome = "blocked"
        elif not known or not bool(row["password_ok"]):
            if count == 0:
                counter = t + window_us
            count += 1
            if count >= rules.max_failures:
                blocked = t + block_us
                outcome = "locked_now"
            else:
                outcome = "bad_credentials"
        elif not bool(row["_active"]):
            outcome = "inactive"
        else:
            outcome = "ok"
            count, counter = 0, None
        retry = 0 if blocked is None else -(-(blocked - t) // SECOND)
        emitted = {
            "seq": int(row["seq"]), "email": row["email"], "ts_us": t, "outcome": outcome,
            "failure_count": count, "attempts_left": max(0, rules.max_failures - count),
            "retry_after_s": retry, "counter_us": counter, "blocked_us": blocked,
        }
        return (count, counter, blocked), emitted

    return start, step


def _prepare(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attempts with event time in microseconds and the exact-email account's activity."""
    acc = accounts.select("email", F.col("active").alias("_active"))
    return attempts.select("seq", "email", "password_ok", F.unix_micros("ts").alias("ts_us")).join(
        acc, "email", "left"
    )


def _finish(decisions: DataFrame) -> DataFrame:
    return decisions.select(
        "seq", "email", F.timestamp_micros("ts_us").alias("ts"), "outcome", "failure_count", "attempts_left",
        "retry_after_s", F.timestamp_micros("counter_us").alias("counter_expires_at"),
        F.timestamp_micros("blocked_us").alias("blocked_until"),
    )


def segments(prepared: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add ``_segment``: the number of certain resets of the email up to each attempt.

    A right password on an active account is certainly ``ok`` when no failure of
    the same email came within the block period before it, since only a failure
    can start a block; after it the state is empty whatever came before.  Each
    email's history is therefore cut at those attempts, and the pieces are
    folded independently, so an email with a large share of all attempts does
    not pass through one task.  The latest earlier failure is found per block
    period (the current and the previous one suffice); the reset count uses
    per-range offsets, so no window spans a whole email.
    """
    block_us = rules.block_s * SECOND
    failed = F.col("_active").isNull() | ~F.col("password_ok")
    d = prepared.withColumn("_period", F.floor(F.col("ts_us") / F.lit(block_us)).cast("long")).withColumn(
        "_fail_us", F.when(failed, F.col("ts_us"))
    )
    earlier = Window.partitionBy("email", "_period").orderBy("ts_us", "seq").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local_fail", F.max("_fail_us").over(earlier))
    previous = d.groupBy("email", (F.col("_period") + 1).alias("_period")).agg(F.max("_fail_us").alias("_prev_fail"))
    d = d.join(previous, ["email", "_period"], "left")
    last_fail = F.greatest("_local_fail", "_prev_fail")
    reset = (
        ~failed & F.col("_active") & (last_fail.isNull() | (last_fail <= F.col("ts_us") - F.lit(block_us)))
    )
    d = d.withColumn("_reset", reset)
    d = prior_count(d, ["email"], ["ts_us", "seq"], F.col("_reset"), "_before", range_width=SECOND * 86_400)
    return d.withColumn("_segment", F.col("_before") + F.col("_reset").cast("long")).drop(
        "_period", "_fail_us", "_local_fail", "_prev_fail", "_reset", "_before"
    )


def replay(attempts: DataFrame, accounts: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Decide every stored attempt, per email in (ts, seq) order.

    Each email's history is folded in independent segments (see ``segments``).
    """
    start, step = make_step(rules)
    prepared = segments(_prepare(attempts, accounts), rules)
    return _finish(fold_by_key(prepared, ["email", "_segment"], ["ts_us", "seq"], start, step, DECISION_US))


def lockout_status(decisions: DataFrame, as_of, rules: Rules = Rules()) -> DataFrame:
    """Per email at ``as_of``: blocked, attempts left and block time left (min, s)."""
    at = utc_lit(as_of)
    last = decisions.where(F.col("ts") <= at).groupBy("email").agg(
        F.max_by(F.struct("failure_count", "counter_expires_at", "blocked_until"), F.struct("ts", "seq")).alias("s")
    )
    left_us = F.unix_micros(F.col("s.blocked_until")) - F.unix_micros(at)
    remaining = F.when(F.col("s.blocked_until") > at, F.ceil(left_us / F.lit(SECOND))).otherwise(F.lit(0)).cast("long")
    counter_live = F.col("s.counter_expires_at").isNotNull() & (at < F.col("s.counter_expires_at"))
    return last.select(
        "email",
        F.coalesce(F.col("s.blocked_until") > at, F.lit(False)).alias("blocked"),
        F.when(counter_live, F.greatest(F.lit(0), F.lit(rules.max_failures) - F.col("s.failure_count")))
        .otherwise(F.lit(rules.max_failures)).cast("int").alias("attempts_left"),
        F.floor(remaining / 60).cast("long").alias("block_minutes"),
        (remaining % 60).cast("long").alias("block_seconds"),
    )


# ------------------------------------------------------------------------ streaming

ATTEMPT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("email", T.StringType()), T.StructField("password_ok", T.BooleanType()),
])
HELD = "seq long, ts_us long, password_ok boolean, _active boolean"
CARRIED = "_count int, _counter_us long, _blocked_us long"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def drop_late(batch: DataFrame, batch_id: int, root: str, delay_s: int) -> None:
    """Write the attempts of a micro-batch that are not late to ``root/on_time``.

    An attempt is late when its time is more than ``delay_s`` before the largest time among
    attempts with a smaller seq.  All that one batch needs of the earlier ones is that largest
    time, kept in ``root/latest``.  A batch that is run again writes nothing twice.
    """
    spark = batch.sparkSession
    latest = None
    if batch_id:
        latest = spark.read.parquet(f"{root}/latest").where(F.col("batch") < batch_id).agg(F.max("ts_us")).first()[0]
    timed = batch.withColumn("ts_us", F.unix_micros("ts"))
    seen = prior_max(timed, "seq", "ts_us", "_before").withColumn("_seen", F.greatest("_before", F.lit(latest).cast("long")))
    kept = seen.where(F.col("_seen").isNull() | (F.col("ts_us") >= F.col("_seen") - delay_s * SECOND))
    written_once(spark, f"{root}/on_time/batch={batch_id}", lambda: kept.select(*ATTEMPT.names))
    written_once(spark, f"{root}/latest/batch={batch_id}", lambda: timed.agg(F.max("ts_us").alias("ts_us")))


class LockoutDecider(StatefulProcessor):
    """Decides the attempts of each email in time order, in Spark's keyed state.

    The state of an email is its counter and block, and the attempts that an attempt still to
    arrive could precede.  The watermark tells when none can; a timer then has them decided.
    """

    def __init__(self, rules: Rules):
        self.start, self.step = make_step(rules)

    def init(self, handle) -> None:
        self.handle = handle
        self.held = handle.getListState("held", HELD)
        self.carried = handle.getValueState("carried", CARRIED)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        arrived = [(int(r.seq), int(r.ts_us), bool(r.password_ok), None if pd.isna(r.active) else bool(r.active))
                   for frame in rows for r in frame.itertuples()]
        return self._decide(key[0], arrived, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._decide(key[0], [], timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass

    def _decide(self, email: str, arrived: list[tuple], watermark_ms: int) -> Iterator[pd.DataFrame]:
        held, carried = [tuple(row) for row in self.held.get()], self.carried.get()
        attempts = sorted(held + arrived, key=lambda row: (row[1], row[0]))
        mark = watermark_ms * 1_000
        ready = [row for row in attempts if row[1] <= mark]
        state = tuple(carried) if carried else (0, None, None)
        decided = []
        for seq, ts_us, password_ok, active in ready:
            state, row = self.step(state, {"seq": seq, "ts_us": ts_us, "email": email, "password_ok": password_ok,
                                           "_active": active})
            decided.append(row)
        waiting = attempts[len(ready):]
        deadline = max(state[1] or 0, state[2] or 0)
        if deadline > mark:
            if decided:
                self.carried.update(state)
        elif carried:
            self.carried.clear()  # what has run out by now counts for no later attempt
        if waiting:
            self.held.put(waiting)
        elif held:
            self.held.clear()
        if waiting or deadline > mark:
            self.handle.registerTimer(-(-(waiting[0][1] if waiting else deadline) // 1_000))
        if decided:
            yield pd.DataFrame(decided, columns=DECISION_US.names).astype({"counter_us": "Int64", "blocked_us": "Int64"})


@contextmanager
def _keyed_state(spark: SparkSession) -> Iterator[None]:
    """Use the state store that keyed processors need."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def _decide_held(spark: SparkSession, checkpoint: str, rules: Rules) -> DataFrame:
    """Decisions on the attempts still held in the stream's state, as if none followed; the state stays."""

    def read(name: str) -> DataFrame:
        return spark.read.format("statestore").option("stateVarName", name).load(checkpoint)

    held = read("held").select(F.col("key.email").alias("email"), "list_element.*")
    carried = read("carried").select(F.col("key.email").alias("email"), "value.*")
    start, step = make_step(rules)
    return fold_by_key(held.join(carried, "email", "left"), "email", ["ts_us", "seq"], start, step, DECISION_US)


def run_lockout_stream(spark: SparkSession, source_dir: str, accounts: DataFrame, root: str,
                       delay_s: int = 3_600, rules: Rules = Rules(), files_per_batch: int = 1,
                       drain: bool = True) -> DataFrame:
    """Decide the attempt files under ``source_dir`` (in seq order) and return the table of all decisions.

    Two streams run in turn over what is there, each with its checkpoint under ``root``: the
    first drops late attempts, the second decides the others per email.  Calling this again
    after a stop, with or without new files, goes on where they left off.  With ``drain``
    the attempts still held at the end are decided as if none followed; their state is kept, so
    that they are decided again, together with later input, by the next call.
    """
    stream = spark.readStream.schema(ATTEMPT).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    stream.writeStream.foreachBatch(lambda batch, batch_id: drop_late(batch, batch_id, root, delay_s)).option(
        "checkpointLocation", f"{root}/checkpoints/on_time").trigger(availableNow=True).start().awaitTermination()

    # All attempts there are go into one batch, so none of them is behind the watermark of another.
    on_time = spark.readStream.schema(ATTEMPT).parquet(f"{root}/on_time/*")
    known = accounts.select("email", "active")
    prepared = on_time.withWatermark("ts", f"{delay_s * 1_000 + 1} milliseconds").join(known, "email", "left").select(
        "email", "seq", "ts", F.unix_micros("ts").alias("ts_us"), "password_ok", "active")
    ship_by_value(make_step)
    checkpoint = f"{root}/checkpoints/decisions"
    with _keyed_state(spark):
        prepared.groupBy("email").transformWithStateInPandas(
            LockoutDecider(rules), DECISION_US, "Append", "EventTime").writeStream.format("parquet").option(
            "checkpointLocation", checkpoint).trigger(availableNow=True).start(f"{root}/decided").awaitTermination()
        decisions = spark.read.schema(DECISION_US).parquet(f"{root}/decided")
        if drain:
            decisions = decisions.unionByName(_decide_held(spark, checkpoint, rules))
        return write_parquet(_finish(decisions), f"{root}/decisions")
