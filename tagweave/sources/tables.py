"""Declared schemas of the source tables and a validating reader.

Every table is read with the schema declared here, never an inferred one.  The
file's own schema (read from the Parquet footer only, no data scan) is compared
with the declaration first, so a missing column or a changed type fails loudly
instead of being coerced or silently filled with nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()
_NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PROFILE_STATE = _struct(("name", _S), ("email", _S), ("bio", _S), ("role_id", _I), ("active", _B))

SCHEMAS: dict[str, T.StructType] = {
    "roles": _struct(("role_id", _I), ("name", _S), ("description", _S)),
    "accounts": _struct(
        ("user_id", _L), ("name", _S), ("username", _S), ("email", _S), ("password_hash", _S),
        ("bio", _S), ("created_at", _NTZ), ("updated_at", _NTZ), ("active", _B), ("role_id", _I),
        ("birth_date", T.DateType()), ("sex", _S), ("version", _I),
    ),
    "interest_categories": _struct(("category_id", _L), ("name", _S), ("description", _S), ("icon", _S)),
    "account_interests": _struct(
        ("user_id", _L), ("category_id", _L), ("level", T.ShortType()), ("added_at", _NTZ)
    ),
    "photos": _struct(
        ("photo_id", _L), ("user_id", _L), ("url", _S), ("caption", _S), ("uploaded_at", _NTZ)
    ),
    "connections": _struct(("user_id_1", _L), ("user_id_2", _L), ("connected_at", _NTZ)),
    "activity_log": _struct(
        ("id", _L), ("user_id", _L), ("action", _S), ("module", _S), ("ip", _S), ("detail", _S),
        ("ts", _NTZ),
    ),
    "connection_log": _struct(
        ("id", _L), ("user_id", _L), ("event_type", _S), ("ip", _S), ("user_agent", _S),
        ("duration_ms", _I), ("ts", _NTZ),
    ),
    "auth_attempts": _struct(("seq", _L), ("ts", T.TimestampType()), ("email", _S), ("password_ok", _B)),
    "profile_changes": _struct(
        ("seq", _L), ("ts", _NTZ), ("user_id", _L), ("actor_id", _L), ("old", PROFILE_STATE),
        ("new", PROFILE_STATE),
    ),
    "signup_requests": _struct(
        ("seq", _L), ("ts", _NTZ), ("username", _S), ("email", _S), ("password", _S),
        ("password_confirm", _S), ("password_hash", _S), ("birth_date", T.DateType()), ("sex", _S),
        ("bio", _S), ("tag_ids", T.ArrayType(_L, True)),
    ),
    "change_requests": _struct(
        ("seq", _L), ("ts", _NTZ), ("kind", _S), ("user_id", _L), ("category_id", _L),
        ("level", T.ShortType()), ("url", _S), ("caption", _S), ("bio", _S), ("read_version", _I),
        ("other_user_id", _L), ("tags", T.ArrayType(_struct(("name", _S)), True)),
    ),
}

# Tables of separate communities, each shaped like one of the tables above.
COMMUNITY_TABLES = {"dense_accounts": "accounts", "dense_interests": "account_interests"}

# Columns each table promises never to hold null.
NOT_NULL: dict[str, list[str]] = {
    "roles": ["role_id", "name"],
    "accounts": ["user_id", "username", "email", "password_hash", "created_at", "updated_at",
                 "active", "role_id", "version"],
    "interest_categories": ["category_id", "name"],
    "account_interests": ["user_id", "category_id", "added_at"],
    "photos": ["photo_id", "user_id", "url", "uploaded_at"],
    "connections": ["user_id_1", "user_id_2", "connected_at"],
    "activity_log": ["id", "user_id", "action", "ts"],
    "connection_log": ["id", "event_type", "ip", "ts"],
    "auth_attempts": ["seq", "ts", "email", "password_ok"],
    "profile_changes": ["seq", "ts", "user_id", "old", "new"],
    "signup_requests": ["seq", "ts", "username", "email", "password", "password_confirm",
                        "password_hash"],
    "change_requests": ["seq", "ts", "kind"],
}


class SchemaMismatch(ValueError):
    """A stored file does not match the declared schema of its table."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    # Nullability differences are not schema changes; compare the shape only.
    if isinstance(declared, T.StructType):
        if not isinstance(found, T.StructType):
            return False
        have = {f.name: f.dataType for f in found.fields}
        return all(f.name in have and _same_type(have[f.name], f.dataType) for f in declared.fields)
    if isinstance(declared, T.ArrayType):
        return isinstance(found, T.ArrayType) and _same_type(found.elementType, declared.elementType)
    return found == declared


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    have = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"table {name}: declared column {field.name} is missing")
        if not _same_type(have[field.name], field.dataType):
            raise SchemaMismatch(
                f"table {name}: column {field.name} has type {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def load_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read one table with its declared schema.

    With ``validate`` the Parquet footer is checked against the declaration before
    any data is read.
    """
    path = table_path(root, name)
    declared = SCHEMAS[COMMUNITY_TABLES.get(name, name)]
    if validate:
        check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazy, memoised access to the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, validate: bool = True):
        self.spark = spark
        self.root = root
        self.validate = validate
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = load_table(self.spark, self.root, name, self.validate)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or COMMUNITY_TABLES.get(name, name) not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


def null_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: the row count and, per column, how many rows hold null there."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )


def read_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Load each table with its declared schema, check never-null columns, count rows.

    Raises :class:`SchemaMismatch` for a column that is missing or typed differently
    and ``ValueError`` for a null in a never-null column.  Each table costs one scan
    with a single aggregate; only the per-table totals reach the driver.
    """
    names = names or list(SCHEMAS)
    totals = []
    for name in names:
        row = null_violations(load_table(spark, root, name), NOT_NULL[name]).first()
        bad = [c for c in NOT_NULL[name] if row[c]]
        if bad:
            raise ValueError(f"table {name}: null values in never-null columns {bad}")
        totals.append((name, int(row["rows"])))
    schema = T.StructType([T.StructField("table_name", _S), T.StructField("rows", _L)])
    return spark.createDataFrame(totals, schema)
