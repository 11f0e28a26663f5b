"""Licences named or quoted in texts, by ordered signature rules, in SQL functions only.

A text becomes a line of lower-case words with one space between them.  Rules are tried only if the line
holds their keyword, which few texts do.  Every match is an interval of words with the priority of
its rule.  Matches inside another one of the same or a higher priority are dropped ("Apache License" in
"licensed under the Apache License, Version 2.0"); of equal intervals the higher priority stays,
then the earlier rule.
"""

from __future__ import annotations

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagweave.llm.license_rules import CERTAIN, MENTION, NAMED, Rule, ordered_rules

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# How sure a text has a licence, by the highest priority among its matches.
CONFIDENCE = {MENTION: 0.5, NAMED: 0.8, CERTAIN: 1.0}

RULES = "array<struct<number:int,label:string,rank:int,keyword:string,pattern:string,base:boolean>>"
HIT = "struct<first:int,length:int,rank:int,number:int,label:string,base:boolean>"


def word_line(text: Column) -> Column:
    """The lower-case words of ``text``, each between single spaces; one space if there are none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    words = F.concat(F.lit(" "), F.ltrim(F.regexp_replace(lowered, NOT_A_WORD, " ")))
    return F.concat(F.rtrim(words), F.lit(" "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _rule_table(rules: list[Rule]) -> Column:
    rows = [{"number": number, "label": rule.label, "rank": -rule.priority, "keyword": rule.keyword,
             "pattern": f"(?<= )(?:{rule.pattern})(?= )", "base": rule.base} for number, rule in enumerate(rules)]
    return F.from_json(F.lit(json.dumps(rows)), RULES)


def _places(line: Column, rule: Column) -> Column:
    """All matches of one rule as word intervals, from the words between and inside the matches."""
    gaps = F.transform(F.split(line, rule["pattern"], -1), _spaces)
    sizes = F.transform(F.regexp_extract_all(line, rule["pattern"], F.lit(0)), _spaces)
    start = F.struct(F.lit(-1).alias("at"), F.array().cast(f"array<{HIT}>").alias("hits"))

    def step(done: Column, match: Column) -> Column:
        at = done["at"] + match["gap"]
        hit = F.struct(at.alias("first"), (-match["size"]).alias("length"), rule["rank"].alias("rank"),
                       rule["number"].alias("number"), rule["label"].alias("label"), rule["base"].alias("base")).cast(HIT)
        return F.struct((at + match["size"]).alias("at"), F.concat(done["hits"], F.array(hit)).alias("hits")).cast(
            f"struct<at:int,hits:array<{HIT}>>")

    matches = F.filter(F.arrays_zip(gaps.alias("gap"), sizes.alias("size")), lambda m: m["size"].isNotNull())
    return F.aggregate(matches, start.cast(f"struct<at:int,hits:array<{HIT}>>"), step)["hits"]


def keywords(line: Column, rules: list[Rule]) -> Column:
    """The keywords of ``rules`` that a :func:`word_line` holds."""
    return F.array_intersect(F.split(line, " "), F.split(F.lit(" ".join(sorted({rule.keyword for rule in rules}))), " "))


def with_licenses(texts: DataFrame, text: str = "text", name: str = "licenses", rules: list[Rule] | None = None) -> DataFrame:
    """Add to ``texts`` all matches in column ``text``, and the number of words as ``<name>_words``.

    The new column ``name`` is an array of structs: ``first`` counts words from 0, ``length`` is minus the
    number of words after the first, and ``rank`` minus the priority, so that the order of the array
    is the order of suppression.  A null text has no words.
    """
    rules = ordered_rules() if rules is None else rules
    line, held = F.col(f"{name}_line"), F.col(f"{name}_held")
    lines = texts.withColumn(f"{name}_line", word_line(F.col(text)))
    lines = lines.withColumn(f"{name}_held", keywords(line, rules))
    tried = F.filter(_rule_table(rules), lambda rule: F.array_contains(held, rule["keyword"]))
    hits = F.array_sort(F.flatten(F.transform(tried, lambda rule: _places(line, rule))))
    return lines.withColumns({
        name: F.when(F.size(held) > 0, hits).otherwise(F.array().cast(f"array<{HIT}>")),
        f"{name}_words": (_spaces(line) - 1).cast("long")}).drop(f"{name}_line", f"{name}_held")


def outermost(hits: Column) -> Column:
    """The matches that no other match of the same or a higher priority contains, as ``labels`` and ``rank``.

    In the order of :func:`with_licenses` a match comes after all that contain it, so it is enough to
    remember, for each priority, how far the matches so far reach.
    """
    state = "struct<mention:int,named:int,certain:int,labels:array<string>,rank:int>"
    start = F.struct(F.lit(-1), F.lit(-1), F.lit(-1), F.array().cast("array<string>"), F.lit(0)).cast(state)

    def step(done: Column, hit: Column) -> Column:
        last, priority = hit["first"] - hit["length"], -hit["rank"]
        over = F.when(priority == MENTION, F.greatest(done["mention"], done["named"], done["certain"])).when(
            priority == NAMED, F.greatest(done["named"], done["certain"])).otherwise(done["certain"])

        def reach(name: str, own: int) -> Column:
            return F.when(priority == own, F.greatest(done[name], last)).otherwise(done[name])

        kept = F.struct(reach("mention", MENTION), reach("named", NAMED), reach("certain", CERTAIN),
                        F.array_union(done["labels"], F.array(hit["label"])), F.least(done["rank"], hit["rank"])).cast(state)
        return F.when(over >= last, done).otherwise(kept)

    return F.aggregate(hits, start, step)


def confidence(rank: Column) -> Column:
    """From 0 (no licence found) to 1 (a licence text, notice or tag)."""
    value = F.lit(0.0)
    for priority, sure in CONFIDENCE.items():
        value = F.when(rank == -priority, F.lit(sure)).otherwise(value)
    return value
