"""Deterministic generation of seed accounts and interests, and bulk loading.

Every random choice is a hash of (seed, row id, purpose), so the same
parameters give the same rows on any cluster layout, and generation is a plain
distributed projection over ``spark.range``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.functions.ordering import serial_ids
from tagweave.functions.timeutil import ntz_lit

FIRST_NAMES = ["María", "José", "Lucía", "Andrés", "Sofía", "Martín", "Valentina", "Sebastián", "Camila",
               "Nicolás", "Isabel", "Tomás", "Daniela", "Matías", "Paula", "Joaquín", "Elena", "Ramón",
               "Inés", "Raúl"]
LAST_NAMES = ["García", "Rodríguez", "Martínez", "Hernández", "López", "González", "Pérez", "Sánchez",
              "Ramírez", "Torres", "Flores", "Rivera", "Gómez", "Díaz", "Muñoz", "Álvarez", "Romero",
              "Ibáñez", "Peña", "Castaño"]
DOMAINS = ["example.com", "example.org", "example.net"]
BIOS = ["Me gusta viajar y conocer gente nueva.", "Amante del café y los libros.",
        "Siempre buscando la próxima aventura.", "Fotografía, montaña y buena música.",
        "Aprendiendo a cocinar platos del mundo.", "Corredor de fin de semana."]

# Accented letters and the plain letters they fold to in emails.
ACCENTED = "áéíóúüñÁÉÍÓÚÜÑ"
PLAIN = "aeiouunAEIOUUN"


def _pick(options: list[str], h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(o) for o in options]), (F.pmod(h, F.lit(len(options))) + 1).cast("int"))


def _h(seed: int, *parts) -> Column:
    return F.xxhash64(F.lit(seed), *parts)


def synth_users(spark: SparkSession, n: int, seed: int = 42, as_of: date | datetime = date(2025, 1, 1),
                role_id: int = 1) -> DataFrame:
    """Exactly ``n`` accounts with ids 1..n, accent-free unique emails and adult birth dates.

    Bio is null for about 3 rows in 18; birth dates lie between 70×365 and
    18×365 days before ``as_of``.
    """
    day = as_of.date() if isinstance(as_of, datetime) else as_of
    uid = F.col("id")
    first = _pick(FIRST_NAMES, _h(seed, uid, F.lit("first")))
    last = _pick(LAST_NAMES, _h(seed, uid, F.lit("last")))
    local = F.lower(F.translate(F.concat(first, F.lit("."), last), ACCENTED, PLAIN))
    email = F.concat(F.regexp_replace(local, r"\s", ""), uid.cast("string"), F.lit("@"),
                     _pick(DOMAINS, _h(seed, uid, F.lit("domain"))))
    bio = F.when(F.pmod(_h(seed, uid, F.lit("bio?")), F.lit(18)) >= 3, _pick(BIOS, _h(seed, uid, F.lit("bio"))))
    span = (70 - 18) * 365
    back = F.lit(18 * 365) + F.pmod(_h(seed, uid, F.lit("birth")), F.lit(span + 1))
    return spark.range(1, n + 1).select(
        uid.alias("user_id"), F.concat_ws(" ", first, last).alias("name"),
        F.concat(F.lower(F.translate(first, ACCENTED, PLAIN)), F.lit("_"), uid.cast("string")).alias("username"),
        email.alias("email"), bio.alias("bio"),
        F.date_sub(F.lit(day), back.cast("int")).alias("birth_date"),
        F.lit(True).alias("active"), F.lit(role_id).alias("role_id"), F.lit(1).alias("version"),
    )


def synth_interests(users: DataFrame, categories: DataFrame, seed: int = 42) -> DataFrame:
    """Three to eight distinct random categories per user (at most all of them), levels 1–5.

    Categories get a dense index 0..C−1.  Each user draws k distinct indexes from the
    whole range by Floyd's sampling: for j from C−k to C−1 a random index up to j is
    taken, or j itself if that index is already taken.  So every set of k categories is
    equally likely, at k steps per user.
    """
    indexed = serial_ids(
        categories.select("category_id"), "category_id", F.lit(True), F.lit(-1), "idx"
    )
    total = categories.count()
    if total == 0:
        return users.sparkSession.createDataFrame([], "user_id bigint, category_id bigint, level smallint")
    uid = F.col("user_id")
    k = F.least(F.lit(3) + F.pmod(_h(seed, uid, F.lit("k")), F.lit(6)), F.lit(total)).cast("long")

    def draw(taken: Column, j: Column) -> Column:
        index = F.pmod(_h(seed, uid, F.lit("draw"), j), j + 1)
        return F.array_append(taken, F.when(F.array_contains(taken, index), j).otherwise(index))

    drawn = F.aggregate(F.sequence(F.lit(total).cast("long") - k, F.lit(total - 1).cast("long")),
                        F.array().cast("array<bigint>"), draw)
    picks = users.select("user_id", F.explode(drawn).alias("idx"))
    chosen = picks.join(indexed, "idx").select("user_id", "category_id")
    level = (F.lit(1) + F.pmod(_h(seed, uid, F.col("category_id"), F.lit("level")), F.lit(5))).cast("short")
    return chosen.select("user_id", "category_id", level.alias("level"))


# Defaults of generated accounts.
ACCOUNT_DEFAULTS = {"active": True, "role_id": 1, "version": 1}


def bulk_load(spark: SparkSession, rows: DataFrame, interests: DataFrame, out: str,
              as_of: datetime) -> DataFrame:
    """Replace the accounts and interests under ``out`` from generated rows.

    ``rows`` carry a sequence number ``n`` and no ids; accounts get user_id = rank
    of n from 1 with no gaps, default activity, role and version, and creation
    times of ``as_of`` when absent.  ``interests`` reference their account by
    ``n``.  Accounts are written before interests.  Returns the loaded accounts.
    """
    ids = serial_ids(rows, "n", F.lit(True), F.lit(0), "user_id")
    stamp = ntz_lit(as_of)
    cols = set(rows.columns)
    accounts = ids.select(
        "n", "user_id",
        *[F.col(c) if c in cols else F.lit(None).cast(t).alias(c) for c, t in (
            ("name", "string"), ("username", "string"), ("email", "string"), ("password_hash", "string"),
            ("bio", "string"), ("birth_date", "date"), ("sex", "string"))],
        *[(F.coalesce(F.col(c), F.lit(v)) if c in cols else F.lit(v)).alias(c) for c, v in ACCOUNT_DEFAULTS.items()],
        *[(F.coalesce(F.col(c), stamp) if c in cols else stamp).alias(c) for c in ("created_at", "updated_at")],
    )
    accounts = accounts.persist()
    accounts.drop("n").write.mode("overwrite").parquet(f"{out}/accounts")
    loaded_interests = interests.join(accounts.select("n", "user_id"), "n").select(
        "user_id", "category_id", F.col("level").cast("short").alias("level"),
        (F.coalesce(F.col("added_at"), stamp) if "added_at" in interests.columns else stamp).alias("added_at"),
    )
    loaded_interests.write.mode("overwrite").parquet(f"{out}/account_interests")
    accounts.unpersist()
    loaded = spark.read.parquet(f"{out}/accounts")
    return loaded.select("user_id", "username", "email", "active", F.col("role_id").cast("int"),
                         F.col("version").cast("int"), "created_at")

