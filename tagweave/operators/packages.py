"""Everything stored about a person, gathered from all tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables whose rows belong to the account in their user_id, and the logs among them, where rows
# equal in id and time are copies.
OWNED = ["accounts", "account_interests", "photos", "activity_log", "connection_log", "profile_changes", "change_requests"]
LOGS = ["activity_log", "connection_log"]
SECRET = "password_hash"


def personal_rows(tables: dict[str, DataFrame], users: DataFrame | None = None) -> DataFrame:
    """``(user_id, table_name, row)``: every stored row of every account, as JSON with all its columns.

    A connection belongs to both its accounts, a login attempt to the account with exactly its
    email.  Password hashes are left out.  ``users`` limits the accounts; ids without an
    account have no rows.
    """
    people = tables["accounts"].select("user_id", "email")
    if users is not None:
        people = people.join(users.select("user_id").distinct(), "user_id", "left_semi")
    owned = {name: tables[name].withColumn("_owner", F.col("user_id")) for name in OWNED}
    for name in LOGS:
        owned[name] = owned[name].dropDuplicates(["id", "ts"])
    ends = F.explode(F.array_distinct(F.array("user_id_1", "user_id_2")))
    owned["connections"] = tables["connections"].withColumn("_owner", ends)
    owned["auth_attempts"] = tables["auth_attempts"].join(
        people.select("email", F.col("user_id").alias("_owner")), "email")
    out = None
    for name, rows in owned.items():
        columns = [c for c in rows.columns if c not in ("_owner", SECRET)]
        part = rows.select(F.col("_owner").alias("user_id"), F.lit(name).alias("table_name"),
                           F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out.join(people.select("user_id"), "user_id", "left_semi")
