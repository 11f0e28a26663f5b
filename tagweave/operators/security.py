"""Security reports over the stored logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagweave.functions.ordering import prior_count
from tagweave.functions.timeutil import ntz_micros

SUCCESS, FAILURES = "EXITOSA", ("FALLIDA", "BLOQUEADA")
DAY_US = 86_400 * 1_000_000


def access_threats(log: DataFrame) -> DataFrame:
    """Per address with failed logins: its failures, whom it tried, and its longest run of failures.

    A run of failures ends with a success of the same address, so it is the group of
    failures with equal numbers of earlier successes.  Those are counted within each
    day and then added up over the days, and a busy address is spread over as many
    tasks as it has days; runs may span months.
    """
    events = log.select("id", "ts", "ip", "user_id", F.upper(F.trim("event_type")).alias("kind")).dropDuplicates(
        ["id", "ts"]).withColumn("at", ntz_micros(F.col("ts")))
    events = events.withColumn("failed", F.col("kind").isin(*FAILURES))
    totals = events.groupBy("ip").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("failed").alias("failures"),
        F.count_distinct(F.when(F.col("failed"), F.col("user_id"))).alias("users"),
        F.count_if(F.col("failed") & F.col("user_id").isNull()).alias("anonymous")).where("failures > 0")
    decisive = events.where(F.col("failed") | (F.col("kind") == SUCCESS)).select("ip", "at", "id", "ts", "failed")
    numbered = prior_count(decisive, ["ip"], ["at", "id"], ~F.col("failed"), "run", DAY_US)
    runs = numbered.where("failed").groupBy("ip", "run").agg(
        F.count(F.lit(1)).alias("length"), F.min("ts").alias("run_start"), F.max("ts").alias("run_end"))
    longest = runs.groupBy("ip").agg(F.max_by(
        F.struct("length", "run_start", "run_end"), F.struct("length", -F.col("run"))).alias("best"))
    return totals.join(longest, "ip").select(
        "ip", "events", "failures", "users", "anonymous", F.col("best.length").alias("longest_run"),
        "best.run_start", "best.run_end")


def login_sessions(connections: DataFrame, activity: DataFrame, hours: int = 24) -> tuple[DataFrame, DataFrame]:
    """Tie every logged action to the login it ran under.

    A login is valid for less than ``hours`` hours, and an action belongs to the
    latest login of its user that is valid at its time.  Returns one row per login with
    its actions (``connection_id, started_at, user_id, ip, actions, last_action_at,
    other_ips``) and the activity rows without a valid login.

    Logins and actions are cut into slices of time as long as a login is valid.  The
    login of an action then starts in the action's own slice or the one before, so the
    latest start is looked up per user and slice, and a busy user is spread over many
    tasks.
    """
    width = hours * 3_600 * 1_000_000
    logins = connections.where(F.col("user_id").isNotNull() & (F.upper(F.trim("event_type")) == SUCCESS)).select(
        F.col("id").alias("connection_id"), F.col("ts").alias("started_at"), "user_id", "ip"
    ).dropDuplicates(["connection_id", "started_at"])
    actions = activity.dropDuplicates(["id", "ts"])
    starts = logins.select(
        "user_id", ntz_micros(F.col("started_at")).alias("at"), F.lit(0).alias("is_action"), "connection_id",
        F.struct("connection_id", "started_at", "ip").alias("login"), F.lit(None).cast(actions.schema).alias("action"))
    slot = F.floor(F.col("at") / width)
    starts = starts.withColumn("slot", F.explode(F.array(slot, slot + 1)))
    acts = actions.select(
        "user_id", ntz_micros(F.col("ts")).alias("at"), F.lit(1).alias("is_action"),
        F.lit(None).cast("long").alias("connection_id"), F.lit(None).cast(starts.schema["login"].dataType).alias("login"),
        F.struct(*actions.columns).alias("action")).withColumn("slot", slot)
    order = Window.partitionBy("user_id", "slot").orderBy("at", "is_action", "connection_id")
    tied = starts.unionByName(acts).withColumn("latest", F.last("login", ignorenulls=True).over(order)).where("is_action = 1")
    valid = F.col("at") - ntz_micros(F.col("latest.started_at")) < width
    tied = tied.withColumn("latest", F.when(valid, F.col("latest")))
    per_login = tied.where("latest is not null").groupBy("latest.connection_id", "latest.started_at").agg(
        F.count(F.lit(1)).alias("actions"), F.max("action.ts").alias("last_action_at"),
        F.count_distinct(F.when(F.col("action.ip") != F.col("latest.ip"), F.col("action.ip"))).alias("other_ips"))
    sessions = logins.join(per_login, ["connection_id", "started_at"], "left").select(
        "connection_id", "started_at", "user_id", "ip", F.coalesce("actions", F.lit(0)).cast("long").alias("actions"),
        "last_action_at", F.coalesce("other_ips", F.lit(0)).cast("long").alias("other_ips"))
    return sessions, tied.where("latest is null").select("action.*")
