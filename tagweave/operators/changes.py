"""Applying batches of change requests under the business rules.

Requests take effect as if applied one at a time in ``seq`` order.  Most rules
reduce to set operations plus running counts in ``seq`` order:

* quotas: a request is over quota when stored rows plus *earlier accepted*
  requests reach the cap; rejected requests use no quota;
* duplicates: only the first eligible request of a key can be accepted, found
  with a ``min(seq)`` aggregate rather than a window, so a hot key stays spread;
* serial ids: the largest stored id plus the rank among accepted requests.

Only the versioned bio edit is a true fold (versions chain within a batch).

Decided requests that feed both the outcomes and a new table are cached, so
writing both does not decide the requests twice.

Every function takes an ``AccountState``, which says whether an account is
active at a given ``seq``: stored activity, ended by the first deactivation in
the same batch.  On their own the functions see the stored state only; the whole
batch threads deactivations through all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagweave.functions.caching import cached
from tagweave.functions.fold import fold_by_key
from tagweave.functions.ordering import prior_count, serial_ids
from tagweave.functions.text import is_refused
from tagweave.operators.graph import category_tags

PHOTO_CAP = 6
INTEREST_CAP = 15


@dataclass
class AccountState:
    """Stored accounts plus, per account, the seq of its deactivation in this batch."""

    accounts: DataFrame
    deactivated_at: DataFrame | None = None  # user_id, deactivated_seq

    def frame(self) -> DataFrame:
        base = self.accounts.select("user_id", F.col("active").alias("_active"))
        if self.deactivated_at is None:
            return base.withColumn("_deact", F.lit(None).cast("long"))
        return base.join(
            self.deactivated_at.select("user_id", F.col("deactivated_seq").alias("_deact")), "user_id", "left"
        )

    def attach(self, requests: DataFrame) -> DataFrame:
        """Add ``_known`` and ``_active_now`` (active at the request's seq) to requests."""
        joined = requests.join(self.frame(), "user_id", "left")
        active_now = F.coalesce(
            F.col("_active") & (F.col("_deact").isNull() | (F.col("seq") < F.col("_deact"))), F.lit(False)
        )
        return joined.withColumn("_known", F.col("_active").isNotNull()).withColumn("_active_now", active_now).drop(
            "_active", "_deact"
        )


def of_kind(requests: DataFrame, kind: str) -> DataFrame:
    return requests.where(F.col("kind") == kind)


def _count_by_user(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))


def _max_or_zero(df: DataFrame, col: str) -> int:
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


# ------------------------------------------------------------------------- photos


def add_photos(state: AccountState, photos: DataFrame, requests: DataFrame,
               cap: int = PHOTO_CAP) -> tuple[DataFrame, DataFrame]:
    """Outcomes of 'add_photo' requests and the photos they add.

    Reasons, first that applies: inactive_user, over_quota, not_null (no url).
    """
    req = state.attach(of_kind(requests, "add_photo")).join(_count_by_user(photos, "_stored"), "user_id", "left")
    req = req.withColumn("_stored", F.coalesce("_stored", F.lit(0)))
    eligible = F.col("_active_now") & F.col("url").isNotNull()
    req = prior_count(req, ["user_id"], "seq", eligible, "_before")
    over = F.col("_before") >= F.lit(cap) - F.col("_stored")
    reason = (
        F.when(~F.col("_active_now"), "inactive_user").when(over, "over_quota").when(F.col("url").isNull(), "not_null")
    )
    req = req.withColumn("reason", reason).withColumn("_ok", F.col("reason").isNull())
    req = serial_ids(req, "seq", F.col("_ok"), F.lit(_max_or_zero(photos, "photo_id")), "photo_id").transform(cached)
    outcomes = req.select(
        "seq", "user_id", F.when(F.col("_ok"), "accepted").otherwise("rejected").alias("outcome"), "reason",
        "photo_id",
    )
    added = req.where("_ok").select(
        "photo_id", "user_id", "url", "caption", F.col("ts").alias("uploaded_at")
    )
    return outcomes, added


# ---------------------------------------------------------------------- interests


def add_interests(state: AccountState, interests: DataFrame, categories: DataFrame, requests: DataFrame,
                  cap: int = INTEREST_CAP) -> tuple[DataFrame, DataFrame]:
    """Outcomes of 'add_interest' requests and the interest rows they add (with their seq).

    Reasons, first that applies: inactive_user, over_quota, bad_level, duplicate,
    unknown_category.  A null level is stored as 1.
    """
    pairs = interests.select("user_id", "category_id").distinct().withColumn("_stored_pair", F.lit(True))
    known = categories.select("category_id").distinct().withColumn("_known_cat", F.lit(True))
    req = (
        state.attach(of_kind(requests, "add_interest"))
        .join(pairs, ["user_id", "category_id"], "left")
        .join(known, "category_id", "left")
        .join(_count_by_user(interests, "_stored"), "user_id", "left")
        .withColumn("_stored", F.coalesce("_stored", F.lit(0)))
        .withColumn("_stored_pair", F.coalesce("_stored_pair", F.lit(False)))
        .withColumn("_known_cat", F.coalesce("_known_cat", F.lit(False)))
        .withColumn("_level_ok", F.col("level").isNull() | F.col("level").between(1, 5))
    )
    eligible = F.col("_active_now") & F.col("_level_ok") & F.col("_known_cat") & ~F.col("_stored_pair")
    req = req.withColumn("_eligible", eligible)
    first = req.where("_eligible").groupBy("user_id", "category_id").agg(F.min("seq").alias("_first"))
    req = req.join(first, ["user_id", "category_id"], "left")
    candidate = F.col("_eligible") & (F.col("seq") == F.col("_first"))
    req = prior_count(req, ["user_id"], "seq", candidate, "_before")
    reason = (
        F.when(~F.col("_active_now"), "inactive_user")
        .when(F.col("_before") >= F.lit(cap) - F.col("_stored"), "over_quota")
        .when(~F.col("_level_ok"), "bad_level")
        .when(F.col("_stored_pair") | (F.col("_first") < F.col("seq")), "duplicate")
        .when(~F.col("_known_cat"), "unknown_category")
    )
    req = req.withColumn("reason", reason).withColumn("_ok", F.col("reason").isNull()).transform(cached)
    stored_level = F.coalesce(F.col("level"), F.lit(1).cast("short")).cast("short")
    outcomes = req.select(
        "seq", "user_id", "category_id", F.when(F.col("_ok"), "accepted").otherwise("rejected").alias("outcome"),
        "reason", F.when(F.col("_ok"), stored_level).alias("level"),
    )
    added = req.where("_ok").select(
        "user_id", "category_id", stored_level.alias("level"), F.col("ts").alias("added_at"), "seq"
    )
    return outcomes, added


def update_interest_levels(interests: DataFrame, requests: DataFrame,
                           added: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Outcomes of 'set_level' requests and the new interests table.

    A pair exists when stored, or when added by an earlier request (``added``
    carries the adding request's seq).  Outcomes: not_found, bad_level, applied;
    a null level is applied.  The last applied request per pair sets the level
    and resets the added time.
    """
    base = interests.select("user_id", "category_id", "level", "added_at", F.lit(None).cast("long").alias("_since"))
    if added is not None:
        base = base.unionByName(added.select("user_id", "category_id", "level", "added_at",
                                             F.col("seq").alias("_since")))
    exists_since = base.groupBy("user_id", "category_id").agg(
        F.max(F.col("_since").isNull()).alias("_stored"), F.min("_since").alias("_since")
    )
    req = of_kind(requests, "set_level").join(exists_since, ["user_id", "category_id"], "left")
    exists = F.coalesce(F.col("_stored"), F.lit(False)) | F.coalesce(F.col("_since") < F.col("seq"), F.lit(False))
    outcome = (
        F.when(~exists, "not_found")
        .when(F.col("level").isNotNull() & ~F.col("level").between(1, 5), "bad_level")
        .otherwise("applied")
    )
    req = req.withColumn("outcome", outcome).transform(cached)
    last = req.where(F.col("outcome") == "applied").groupBy("user_id", "category_id").agg(
        F.max_by(F.struct("level", "ts"), "seq").alias("_last")
    )
    table = base.drop("_since").join(last, ["user_id", "category_id"], "left").select(
        "user_id", "category_id",
        F.when(F.col("_last").isNotNull(), F.col("_last.level")).otherwise(F.col("level")).alias("level"),
        F.when(F.col("_last").isNotNull(), F.col("_last.ts")).otherwise(F.col("added_at")).alias("added_at"),
    )
    return req.select("seq", "user_id", "category_id", "outcome"), table


# --------------------------------------------------------------------------- bios


def set_bios(state: AccountState, requests: DataFrame) -> DataFrame:
    """Outcomes of 'set_bio' requests: inactive_user, banned_words or applied (with bio, ts)."""
    req = state.attach(of_kind(requests, "set_bio"))
    outcome = (
        F.when(~F.col("_active_now"), "inactive_user")
        .when(is_refused(F.col("bio")), "banned_words")
        .otherwise("applied")
    )
    return req.select("seq", "user_id", outcome.alias("outcome"), "bio")


def apply_bios(accounts: DataFrame, applied: DataFrame) -> DataFrame:
    """Set each account's bio from its applied request with the largest seq (null clears)."""
    last = applied.groupBy("user_id").agg(F.max_by(F.struct("bio"), "seq").alias("_last"))
    return accounts.join(last, "user_id", "left").withColumn(
        "bio", F.when(F.col("_last").isNotNull(), F.col("_last.bio")).otherwise(F.col("bio"))
    ).drop("_last").select(*accounts.columns)


def update_bios(state: AccountState, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    outcomes = set_bios(state, requests)
    table = apply_bios(state.accounts, outcomes.where(F.col("outcome") == "applied"))
    return outcomes.select("seq", "user_id", "outcome"), table


VERSIONED_OUT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("version_after", T.IntegerType()),
    T.StructField("bio", T.StringType()),
])


def _versioned_start(row: dict):
    stored = row["_version"]
    return None if stored is None or stored != stored else int(stored)


def _versioned_step(version, row: dict):
    read = row["read_version"]
    read = None if read is None or read != read else int(read)
    if version is None or read is None or read != version:
        outcome = "conflict"
    elif row["_refused"]:
        outcome = "banned_words"
    else:
        outcome = "applied"
        version += 1
    return version, {"seq": int(row["seq"]), "user_id": row["user_id"], "outcome": outcome,
                     "version_after": version, "bio": row["bio"]}


def update_bios_versioned(accounts: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bio edits applied only when the version read equals the current one.

    Versions chain inside a batch (read 1, 1, 2 on version 1 gives applied,
    conflict, applied), so each account's requests are folded in seq order.
    Unknown accounts always conflict and report a null version.
    """
    req = of_kind(requests, "set_bio_versioned").join(
        accounts.select("user_id", F.col("version").alias("_version")), "user_id", "left"
    ).select("seq", "user_id", "read_version", "bio", "_version", is_refused(F.col("bio")).alias("_refused"))
    folded = fold_by_key(req, "user_id", ["seq"], _versioned_start, _versioned_step, VERSIONED_OUT).transform(cached)
    final = folded.where(F.col("outcome") == "applied").groupBy("user_id").agg(
        F.max("version_after").alias("_v")
    )
    table = apply_bios(accounts, folded.where(F.col("outcome") == "applied").select("seq", "user_id", "bio"))
    table = table.join(final, "user_id", "left").withColumn(
        "version", F.coalesce("_v", "version").cast("int")
    ).drop("_v").select(*accounts.columns)
    return folded, table


# -------------------------------------------------------------------- deactivation


def deactivations(accounts: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes of 'deactivate' requests and, per account, the seq that deactivated it."""
    req = of_kind(requests, "deactivate").join(
        accounts.select("user_id", F.col("active").alias("_active")), "user_id", "left"
    )
    first = req.where(F.col("_active")).groupBy("user_id").agg(F.min("seq").alias("deactivated_seq"))
    req = req.join(first, "user_id", "left")
    outcome = (
        F.when(F.col("_active").isNull(), "not_found")
        .when(~F.col("_active") | (F.col("seq") > F.col("deactivated_seq")), "already_inactive")
        .otherwise("deactivated")
    )
    return req.select("seq", "user_id", outcome.alias("outcome")), first


def deactivate_users(accounts: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    outcomes, first = deactivations(accounts, requests)
    return outcomes, apply_deactivations(accounts, first)


def apply_deactivations(accounts: DataFrame, first: DataFrame) -> DataFrame:
    return accounts.join(first.select("user_id", F.lit(True).alias("_gone")), "user_id", "left").withColumn(
        "active", F.col("active") & F.col("_gone").isNull()
    ).drop("_gone").select(*accounts.columns)


# --------------------------------------------------------------------- connections


def create_connections(accounts: DataFrame, connections: DataFrame,
                       requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes of 'connect' requests and the new connections table.

    Pairs are stored once as (smaller, larger).  Outcomes: invalid_pair (a null or
    self pair), unknown_user (either id has no account; inactive is allowed),
    exists (stored or created earlier in the batch), created.
    """
    ids = accounts.select("user_id").distinct()
    both = F.col("user_id").isNotNull() & F.col("other_user_id").isNotNull()
    req = of_kind(requests, "connect").select(
        "seq", "ts",
        F.when(both, F.least("user_id", "other_user_id")).alias("user_id_1"),
        F.when(both, F.greatest("user_id", "other_user_id")).alias("user_id_2"),
    )
    req = (
        req.join(ids.select(F.col("user_id").alias("user_id_1"), F.lit(True).alias("_k1")), "user_id_1", "left")
        .join(ids.select(F.col("user_id").alias("user_id_2"), F.lit(True).alias("_k2")), "user_id_2", "left")
        .join(connections.select("user_id_1", "user_id_2").distinct().withColumn("_stored", F.lit(True)),
              ["user_id_1", "user_id_2"], "left")
    )
    invalid = F.col("user_id_1").isNull() | (F.col("user_id_1") == F.col("user_id_2"))
    unknown = F.col("_k1").isNull() | F.col("_k2").isNull()
    req = req.withColumn("_valid", ~invalid & ~unknown & F.col("_stored").isNull())
    first = req.where("_valid").groupBy("user_id_1", "user_id_2").agg(F.min("seq").alias("_first"))
    req = req.join(first, ["user_id_1", "user_id_2"], "left")
    outcome = (
        F.when(invalid, "invalid_pair").when(unknown, "unknown_user")
        .when(F.col("_stored").isNotNull() | (F.col("seq") > F.col("_first")), "exists")
        .otherwise("created")
    )
    req = req.withColumn("outcome", outcome).transform(cached)
    created = req.where(F.col("outcome") == "created").select(
        "user_id_1", "user_id_2", F.col("ts").alias("connected_at")
    )
    return req.select("seq", "user_id_1", "user_id_2", "outcome"), connections.unionByName(created)


# ---------------------------------------------------------------------- tag lists


def add_tags_bulk(state: AccountState, edges: DataFrame, requests: DataFrame,
                  earlier_edges: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Attach named tags to users, all or nothing per request.

    Rejections, first that applies: unknown_user (null or not an active account),
    empty_list, missing_name (an item with a null or empty name).  ``tags_added``
    counts the (user, tag) edges a request is first to create; ``earlier_edges``
    (user_id, tag, seq) are edges created by other requests of the batch.
    Returns outcomes, the new edges and the users with any added edge.
    """
    req = state.attach(of_kind(requests, "add_tags"))
    names = F.transform("tags", lambda t: t["name"])
    reason = (
        F.when(~F.col("_active_now"), "unknown_user")
        .when(F.col("tags").isNull() | (F.size("tags") == 0), "empty_list")
        .when(F.exists(names, lambda n: n.isNull() | (n == "")), "missing_name")
    )
    req = req.withColumn("reason", reason)
    wanted = req.where(F.col("reason").isNull()).select(
        "user_id", "seq", F.explode(F.array_distinct(names)).alias("tag")
    )
    events = edges.select("user_id", "tag", F.lit(None).cast("long").alias("seq"), F.lit(False).alias("_mine"))
    if earlier_edges is not None:
        events = events.unionByName(earlier_edges.select("user_id", "tag", "seq", F.lit(False).alias("_mine")))
    events = events.unionByName(wanted.select("user_id", "tag", "seq", F.lit(True).alias("_mine")))
    # The creator of each edge: stored edges sort first (null seq), then by seq.
    creator = events.groupBy("user_id", "tag").agg(
        F.min_by(F.struct("seq", "_mine"), F.coalesce("seq", F.lit(-(1 << 62)))).alias("_c")
    ).where(F.col("_c._mine"))
    creator = creator.transform(cached)
    credited = creator.groupBy(F.col("_c.seq").alias("seq")).agg(F.count(F.lit(1)).alias("tags_added"))
    outcomes = req.join(credited, "seq", "left").select(
        "seq", "user_id", F.when(F.col("reason").isNull(), "applied").otherwise("rejected").alias("outcome"),
        "reason", F.coalesce("tags_added", F.lit(0)).cast("long").alias("tags_added"),
    )
    new_edges = creator.select("user_id", "tag")
    changed = new_edges.select("user_id").distinct()
    return outcomes, edges.select("user_id", "tag").unionByName(new_edges), changed


# -------------------------------------------------------------------- registration

ACCOUNT_COLUMNS = ["user_id", "name", "username", "email", "password_hash", "bio", "created_at", "updated_at",
                   "active", "role_id", "birth_date", "sex", "version"]


def register_users(accounts: DataFrame, signups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide sign-ups in seq order and create the accepted accounts.

    email_taken: an account (active or not) or an earlier accepted request has
    the same exact email; banned_words: the bio is refused; else accepted, with
    user_id = largest stored id + rank among accepted.  Returns the decided
    requests (all input columns plus outcome and user_id) and the new accounts.
    """
    stored = accounts.select("email").distinct().withColumn("_taken", F.lit(True))
    req = signups.join(stored, "email", "left").withColumn("_banned", is_refused(F.col("bio")))
    ok = F.col("_taken").isNull() & ~F.col("_banned")
    first = req.where(ok).groupBy("email").agg(F.min("seq").alias("_first"))
    req = req.join(first, "email", "left")
    outcome = (
        F.when(F.col("_taken").isNotNull() | (F.col("_first") < F.col("seq")), "email_taken")
        .when(F.col("_banned"), "banned_words")
        .otherwise("accepted")
    )
    req = req.withColumn("outcome", outcome)
    req = serial_ids(req, "seq", F.col("outcome") == "accepted", F.lit(_max_or_zero(accounts, "user_id")), "user_id")
    decided = req.drop("_taken", "_banned", "_first").transform(cached)
    new_accounts = decided.where(F.col("outcome") == "accepted").select(
        "user_id", F.lit(None).cast("string").alias("name"), "username", "email", "password_hash", "bio",
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"), F.lit(True).alias("active"),
        F.lit(1).alias("role_id"), "birth_date", "sex", F.lit(1).alias("version"),
    )
    return decided, accounts.select(*ACCOUNT_COLUMNS).unionByName(new_accounts)


def link_signup_tags(registered: DataFrame, categories: DataFrame) -> DataFrame:
    """One edge per distinct known category id chosen at sign-up, strength 1.0."""
    chosen = registered.where(F.col("outcome") == "accepted").select(
        "user_id", "ts", F.explode(F.array_distinct("tag_ids")).alias("category_id")
    ).where(F.col("category_id").isNotNull())
    return chosen.join(category_tags(categories), "category_id").select(
        "user_id", "category_id", "tag", F.lit(1.0).alias("strength"), F.col("ts").alias("linked_at")
    )


def signup_vertices(registered: DataFrame, links: DataFrame) -> DataFrame:
    """A vertex for every accepted user, with the number of distinct edges created."""
    counts = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("tags_linked"))
    return registered.where(F.col("outcome") == "accepted").select("user_id", "username", "email").join(
        counts, "user_id", "left"
    ).withColumn("tags_linked", F.coalesce("tags_linked", F.lit(0)).cast("long"))
