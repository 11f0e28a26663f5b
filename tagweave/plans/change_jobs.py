"""Change, registration and audit jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.functions.caching import cache_scope, cached
from tagweave.operators import audit as A
from tagweave.operators import cache as K
from tagweave.operators import changes as C
from tagweave.operators import quality as Q
from tagweave.operators.graph import InterestGraph, category_tags
from tagweave.operators.recommend import common_interests
from tagweave.plans.graph_jobs import write_graph
from tagweave.sources.storage import run_dir
from tagweave.sources.tables import Tables


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache_scope()
def add_photos_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Decide 'add_photo' requests; write the new photos table; return the outcomes."""
    out = out or run_dir(spark, "add_photos")
    t = Tables(spark, tables_dir)
    outcomes, added = C.add_photos(C.AccountState(t.accounts), t.photos, t.change_requests)
    outcomes = _write(outcomes, f"{out}/outcomes")
    _write(t.photos.unionByName(added), f"{out}/photos")
    return outcomes


@cache_scope()
def add_interests_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "add_interests")
    t = Tables(spark, tables_dir)
    outcomes, added = C.add_interests(C.AccountState(t.accounts), t.account_interests, t.interest_categories,
                                      t.change_requests)
    outcomes = _write(outcomes, f"{out}/outcomes")
    _write(t.account_interests.unionByName(added.drop("seq")), f"{out}/account_interests")
    return outcomes


@cache_scope()
def update_interest_levels_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "interest_levels")
    t = Tables(spark, tables_dir)
    outcomes, table = C.update_interest_levels(t.account_interests, t.change_requests)
    outcomes = _write(outcomes, f"{out}/outcomes")
    _write(table, f"{out}/account_interests")
    return outcomes


@cache_scope()
def update_bios_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "bios")
    t = Tables(spark, tables_dir)
    outcomes, table = C.update_bios(C.AccountState(t.accounts), t.change_requests)
    outcomes = _write(outcomes, f"{out}/outcomes")
    _write(table, f"{out}/accounts")
    return outcomes


@cache_scope()
def update_bios_versioned_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "bios_versioned")
    t = Tables(spark, tables_dir)
    outcomes, table = C.update_bios_versioned(t.accounts, t.change_requests)
    outcomes = _write(outcomes.select("seq", "user_id", "outcome", "version_after"), f"{out}/outcomes")
    _write(table, f"{out}/accounts")
    return outcomes


@cache_scope()
def deactivate_users_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "deactivations")
    t = Tables(spark, tables_dir)
    outcomes, table = C.deactivate_users(t.accounts, t.change_requests)
    outcomes = _write(outcomes, f"{out}/outcomes")
    _write(table, f"{out}/accounts")
    return outcomes


@cache_scope()
def create_connections_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "connections")
    t = Tables(spark, tables_dir)
    outcomes, table = C.create_connections(t.accounts, t.connections, t.change_requests)
    outcomes = _write(outcomes, f"{out}/outcomes")
    _write(table, f"{out}/connections")
    return outcomes


@cache_scope()
def add_tags_bulk_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Apply bulk tag requests to the interest graph; write edges and changed users."""
    out = out or run_dir(spark, "add_tags")
    t = Tables(spark, tables_dir)
    g = InterestGraph.from_tables(t.accounts, t.interest_categories, t.account_interests)
    outcomes, edges, changed = C.add_tags_bulk(C.AccountState(t.accounts), g.edges.select("user_id", "tag"),
                                               t.change_requests)
    outcomes = _write(outcomes, f"{out}/outcomes")
    _write(edges, f"{out}/interest_edges")
    _write(changed, f"{out}/changed_users")
    return outcomes


def apply_change_batch(
    tables: dict[str, DataFrame], requests: DataFrame, edges: DataFrame | None = None
) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Apply a whole change log in seq order across all kinds.

    Each kind is decided by its own rules against the state left by every
    request with a smaller seq: deactivations end an account's activity for later
    requests, set_level sees interests added earlier, and bulk tags see edges
    added by earlier interests.  ``edges`` (user_id, tag) is the current user-tag
    graph, for example the snapshot written by an earlier batch; by default it is
    built from the tables.  Returns one outcome per request, the new
    accounts, account_interests, photos, connections and interest_edges, and the
    users whose tags or activity changed (accepted interests, bulk tags that
    added an edge, deactivations).
    """
    accounts, interests, categories = tables["accounts"], tables["account_interests"], tables["interest_categories"]
    deact_out, first_deact = C.deactivations(accounts, requests)
    first_deact = cached(first_deact)
    state = C.AccountState(accounts, first_deact)

    photo_out, photos_added = C.add_photos(state, tables["photos"], requests)
    interest_out, interests_added = C.add_interests(state, interests, categories, requests)
    interests_added = cached(interests_added)
    level_out, new_interests = C.update_interest_levels(interests, requests, interests_added)
    bio_out = C.set_bios(state, requests)
    versioned_out, _ = C.update_bios_versioned(accounts, requests)
    versioned_out = cached(versioned_out)
    connect_out, new_connections = C.create_connections(accounts, tables["connections"], requests)

    if edges is None:
        edges = InterestGraph.from_tables(accounts, categories, interests).edges.select("user_id", "tag")
    named = interests_added.join(category_tags(categories), "category_id").select("user_id", "tag", "seq")
    tags_out, new_edges, tagged = C.add_tags_bulk(state, edges.select("user_id", "tag"), requests, named)
    new_edges = new_edges.unionByName(named.select("user_id", "tag")).distinct()

    applied_bios = bio_out.where(F.col("outcome") == "applied").select("seq", "user_id", "bio").unionByName(
        versioned_out.where(F.col("outcome") == "applied").select("seq", "user_id", "bio")
    )
    new_accounts = C.apply_bios(C.apply_deactivations(accounts, first_deact), applied_bios)
    versions = versioned_out.where(F.col("outcome") == "applied").groupBy("user_id").agg(F.max("version_after").alias("_v"))
    new_accounts = new_accounts.join(versions, "user_id", "left").withColumn(
        "version", F.coalesce("_v", "version").cast("int")
    ).select(*accounts.columns)

    def no_reason(df: DataFrame) -> DataFrame:
        return df.select("seq", "outcome", F.lit(None).cast("string").alias("reason"))

    parts = [
        photo_out.select("seq", "outcome", "reason"),
        interest_out.select("seq", "outcome", "reason"),
        no_reason(level_out), no_reason(bio_out), no_reason(versioned_out), no_reason(deact_out),
        no_reason(connect_out), tags_out.select("seq", "outcome", "reason"),
    ]
    decided = parts[0]
    for p in parts[1:]:
        decided = decided.unionByName(p)
    outcomes = requests.select("seq", "kind", "user_id").join(decided, "seq", "left").select(
        "seq", "kind", "user_id", F.coalesce("outcome", F.lit("unsupported_kind")).alias("outcome"), "reason"
    )
    new_tables = {
        "accounts": new_accounts,
        "account_interests": new_interests,
        "photos": tables["photos"].unionByName(photos_added),
        "connections": new_connections,
        "interest_edges": new_edges,
    }
    changed = (
        interests_added.select("user_id").unionByName(tagged)
        .unionByName(first_deact.select("user_id")).distinct()
    )
    return outcomes, new_tables, changed


CHANGE_TABLES = ["accounts", "interest_categories", "account_interests", "photos", "connections"]


@cache_scope()
def apply_change_batch_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Apply the change log; write outcomes and new snapshots under ``out``."""
    out = out or run_dir(spark, "change_batch")
    t = Tables(spark, tables_dir)
    outcomes, new_tables, _ = apply_change_batch({n: t[n] for n in CHANGE_TABLES}, t.change_requests)
    outcomes = _write(outcomes, f"{out}/outcomes")
    for name, df in new_tables.items():
        _write(df, f"{out}/{name}")
    return outcomes


@cache_scope()
def refresh_after_changes(spark: SparkSession, tables: dict[str, DataFrame], requests: DataFrame,
                          stored: DataFrame, as_of, out: str, seeds: DataFrame | None = None) -> DataFrame:
    """Apply a change batch, drop stored results of changed users, refresh every seed.

    Writes the new table snapshots, the dropped-results report and the new
    result store under ``out``; returns the refreshed rows.  Seeds default to
    every user of the graph built from the new tables.
    """
    outcomes, new_tables, changed = apply_change_batch(tables, requests)
    _write(outcomes, f"{out}/outcomes")
    written = {name: _write(df, f"{out}/tables/{name}") for name, df in new_tables.items()}
    changed = _write(changed, f"{out}/changed_users")
    invalidate_store(stored, f"{out}/invalidated", users=changed)
    remaining = stored.sparkSession.read.schema(K.STORE).parquet(f"{out}/invalidated/store")
    g = InterestGraph.from_tables(written["accounts"], tables["interest_categories"],
                                  written["account_interests"]).persist()
    return refresh_store(remaining, g, as_of, f"{out}/refreshed", seeds)


def refresh_store(stored: DataFrame, g: InterestGraph, as_of, out: str, seeds: DataFrame | None = None,
                  params: dict[str, dict] | None = None) -> DataFrame:
    """Refresh a result store at ``as_of``; write the new store and the refreshed rows.

    Seeds default to every graph user.  Returns the refreshed rows (one per seed,
    kind and parameters), read back from ``out/rows``.
    """
    who = seeds if seeds is not None else g.vertices.select("user_id")
    rows = _write(K.refresh_recommendations(stored, g, who, as_of, params), f"{out}/rows")
    _write(K.new_store(stored, rows), f"{out}/store")
    return rows


def invalidate_store(stored: DataFrame, out: str, users: DataFrame | None = None,
                     kinds: list[str] | None = None) -> DataFrame:
    """Drop stored results of ``users`` and ``kinds``; write the remaining store and the report.

    Returns dropped counts per kind and user, read back from ``out/dropped``.
    """
    dropped, remaining = K.invalidate_recommendations(stored, users, kinds)
    _write(remaining, f"{out}/store")
    return _write(dropped, f"{out}/dropped")


@cache_scope()
def register_users_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "registrations")
    t = Tables(spark, tables_dir)
    decided, new_accounts = C.register_users(t.accounts, t.signup_requests)
    outcomes = _write(decided.select("seq", "outcome", "user_id"), f"{out}/outcomes")
    _write(new_accounts, f"{out}/accounts")
    return outcomes


@cache_scope()
def link_signup_tags_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Graph edges for accepted sign-ups; also writes a vertex per accepted user."""
    out = out or run_dir(spark, "signup_tags")
    t = Tables(spark, tables_dir)
    decided, _ = C.register_users(t.accounts, t.signup_requests)
    decided = cached(decided)
    links = _write(C.link_signup_tags(decided, t.interest_categories), f"{out}/interest_edges")
    _write(C.signup_vertices(decided, links), f"{out}/user_vertices")
    return links


def registration_batch(accounts: DataFrame, categories: DataFrame,
                       signups: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Validate forms, register the valid ones in seq order and link their tags.

    Returns outcomes (seq, outcome, user_id, tags_linked), new accounts, new
    user vertices and new user-tag edges.
    """
    checked = Q.validate_signups(signups).select("seq", "valid")
    forms = signups.join(checked, "seq")
    decided, new_accounts = C.register_users(accounts, forms.where("valid").drop("valid"))
    links = C.link_signup_tags(decided, categories)
    vertices = C.signup_vertices(decided, links)
    invalid = forms.where(~F.col("valid")).select(
        "seq", F.lit("invalid_form").alias("outcome"), F.lit(None).cast("long").alias("user_id"),
        F.lit(0).cast("long").alias("tags_linked"),
    )
    valid = decided.select("seq", "outcome", "user_id").join(
        vertices.select("user_id", "tags_linked"), "user_id", "left"
    ).select("seq", "outcome", "user_id", F.coalesce("tags_linked", F.lit(0)).cast("long").alias("tags_linked"))
    return valid.unionByName(invalid), new_accounts, vertices, links


@cache_scope()
def registration_batch_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "registration_batch")
    t = Tables(spark, tables_dir)
    outcomes, new_accounts, vertices, links = registration_batch(t.accounts, t.interest_categories,
                                                                 t.signup_requests)
    _write(new_accounts, f"{out}/accounts")
    _write(vertices, f"{out}/user_vertices")
    _write(links, f"{out}/interest_edges")
    return _write(outcomes, f"{out}/outcomes")


@cache_scope()
def common_interests_after_updates(spark: SparkSession, tables_dir: str, k: int = 10,
                                   out: str | None = None) -> DataFrame:
    """Common-interest lists from a stored graph to which bulk tags and sign-ups were added.

    Stores the graph of the tables, then the graph after the bulk tag requests and
    accepted sign-ups, and recommends from the latter without deriving it again.
    Friendships stay as last derived.
    """
    out = out or run_dir(spark, "graph_updates")
    t = Tables(spark, tables_dir)
    write_graph(InterestGraph.from_tables(t.accounts, t.interest_categories, t.account_interests), f"{out}/synced")
    stored = InterestGraph.from_folder(spark, f"{out}/synced")
    _, edges, _ = C.add_tags_bulk(C.AccountState(t.accounts), stored.edges, t.change_requests)
    _, _, joined, links = registration_batch(t.accounts, t.interest_categories, t.signup_requests)
    vertices = stored.vertices.unionByName(joined.select("user_id", "username", "email"))
    edges = edges.unionByName(links.select("user_id", "tag"))
    write_graph(InterestGraph(vertices, edges, _friends=stored.friends), f"{out}/updated")
    return common_interests(InterestGraph.from_folder(spark, f"{out}/updated"), None, 1, k)


def audit_email_changes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.audit_email_changes(Tables(spark, tables_dir).profile_changes)


def audit_admin_changes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.audit_admin_changes(t.profile_changes, t.accounts)
