"""Column expressions on text: moderation, tag classes, initials, form checks.

All of these are built from Spark's own functions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Banned word forms for bios, matched ignoring case.
BANNED_FORMS = ["feo", "fea", "gordo", "gorda", "flaco", "flaca", "horrible", "asqueroso", "asquerosa"]

# Keyword groups for tag classes, tested in this order against the lower-cased
# name; the first group with a keyword contained in the name gives the class.
TAG_CLASS_KEYWORDS = [
    ("tech", ["tecnolog", "program", "inteligencia", "ciber", "software"]),
    ("music", ["música", "musica", "cine", "series"]),
    ("active", ["fitness", "deporte", "fútbol", "futbol", "yoga", "outdoor"]),
    ("art", ["fotograf", "arte", "diseño", "literatura"]),
]
DEFAULT_TAG_CLASS = "social"

# A word character for whole-word matching: any Unicode letter or digit, or underscore.
_WORD_CHAR = r"[\p{L}\p{N}_]"


def banned_pattern(terms: list[str] | None = None, whole_word: bool = True) -> str:
    alternatives = "|".join(terms or BANNED_FORMS)
    if whole_word:
        return rf"(?iu)(?<!{_WORD_CHAR})(?:{alternatives})(?!{_WORD_CHAR})"
    return rf"(?iu)(?:{alternatives})"


def is_refused(text: Column, terms: list[str] | None = None, whole_word: bool = True) -> Column:
    """True when ``text`` holds a banned form; null text is never refused."""
    return F.coalesce(text.rlike(banned_pattern(terms, whole_word)), F.lit(False))


def tag_class(name: Column) -> Column:
    """The class of a tag name: first keyword group found in the lower-cased name."""
    lowered = F.lower(name)
    expr = None
    for label, words in TAG_CLASS_KEYWORDS:
        cond = None
        for w in words:
            c = lowered.contains(w)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_TAG_CLASS))


def display_name(username: Column, email: Column) -> Column:
    """Username, or the email when the username is null or empty."""
    return F.coalesce(F.nullif(username, F.lit("")), email)


def initials(name: Column) -> Column:
    """Upper-cased first characters of the first two space-separated parts; '?' for null."""
    parts = F.slice(F.split(name, " ", -1), 1, 2)
    firsts = F.transform(parts, lambda p: F.substring(p, 1, 1))
    return F.when(name.isNull(), F.lit("?")).otherwise(F.upper(F.array_join(firsts, "")))


# Non-space text, '@', non-space text, '.', non-space text, anywhere in the value.
EMAIL_SHAPE = r"(?U)\S+@\S+\.\S+"


def media_type(path: Column) -> Column:
    """Image media type from a file extension, ignoring case; null for other files."""
    ext = F.lower(F.regexp_extract(path, r"\.([^./]+)$", 1))
    return (
        F.when(ext.isin("jpg", "jpeg"), F.lit("image/jpeg"))
        .when(ext == "png", F.lit("image/png"))
        .when(ext == "webp", F.lit("image/webp"))
        .when(ext == "gif", F.lit("image/gif"))
    )
