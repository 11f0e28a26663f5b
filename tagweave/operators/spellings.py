"""One name for all spellings of a tag."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagweave.functions.fold import ship_by_value


def tag_form(name: str) -> str | None:
    """What all spellings of a tag have in common: letters without case, accents or extra white space.

    None for a name of white space only.
    """
    if not name.split():
        return None
    letters = unicodedata.normalize("NFD", " ".join(name.split()).lower())
    plain = "".join(c for c in letters if not unicodedata.category(c).startswith("M"))
    return " ".join(plain.split())


def _tag_forms(names: pd.Series) -> pd.Series:
    return names.map(tag_form)


def unify_tags(categories: DataFrame, requests: DataFrame) -> DataFrame:
    """Map every spelling of a tag, from categories and bulk tag requests, to one name.

    Columns ``spelling, unified, category_id, mentions``.  The unified name is the
    spelling of the oldest category (smallest id) among them, or without one the first
    spelling in code point order; ``mentions`` counts the requests naming exactly this
    spelling.  Names of white space only are no tags.  Accents are removed in Python,
    once for each distinct spelling.
    """
    ship_by_value(tag_form)
    form = F.pandas_udf(_tag_forms, T.StringType())
    stored = categories.select(F.col("name").alias("spelling"), "category_id", F.lit(0).alias("mention"))
    asked = requests.select(F.explode(F.array_distinct(F.transform("tags", lambda t: t["name"]))).alias("spelling"))
    asked = asked.select("spelling", F.lit(None).cast("long").alias("category_id"), F.lit(1).alias("mention"))
    spellings = stored.unionByName(asked).where("spelling is not null").groupBy("spelling").agg(
        F.min("category_id").alias("own_id"), F.sum("mention").alias("mentions"))
    formed = spellings.withColumn("form", form("spelling")).where("form is not null")
    names = formed.groupBy("form").agg(
        F.coalesce(F.min_by("spelling", "own_id"), F.min("spelling")).alias("unified"),
        F.min("own_id").alias("category_id"))
    return formed.join(names, "form").select("spelling", "unified", "category_id", "mentions")


def unified_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """The distinct (user_id, tag) edges with every tag under its unified name."""
    named = edges.join(mapping.select(F.col("spelling").alias("tag"), "unified"), "tag", "left")
    return named.select("user_id", F.coalesce("unified", "tag").alias("tag")).distinct()
