"""URL filtering against a sorted array of key digests.

A rule is ``host/path``: it fits its host and every subdomain, if the URL's path starts
with the rule's path; of the rules that fit, the longest decides.  ``write_rule_index``
stores the xxhash64 digests of all rules in ascending order, and beside them the rules'
full strings.  Executors memory-map their copy of the three files, so a list of any size
costs each worker only the pages it touches.  All keys that a batch of URLs could
match are looked up with one vectorised binary search, and a digest that is found counts
only if the stored string is the key itself, so a hash collision never decides.

URLs that are null or hold no ``://`` have an empty host and path and fit no rule.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def write_rule_index(rules: Iterable[tuple[str, str]], folder: str, name: str) -> list[str]:
    """Write (rule, verdict) pairs as digests in order, string ends and strings."""
    entries = sorted((xxhash.xxh64_intdigest(rule), rule, verdict) for rule, verdict in dict(rules).items())
    texts = [f"{verdict} {rule}".encode() for _, rule, verdict in entries]
    arrays = {
        "keys": np.array([digest for digest, _, _ in entries], dtype="<u8"),
        "ends": np.cumsum([len(t) for t in texts], dtype="<i8") if texts else np.zeros(0, "<i8"),
        "text": np.frombuffer(b"".join(texts) or b"\0", dtype="u1"),
    }
    path_lengths = sorted({len(rule) - rule.index("/") for _, rule, _ in entries})
    longest_host = max((rule.index("/") for _, rule, _ in entries), default=0)
    arrays["lens"] = np.array([longest_host, *path_lengths], dtype="<i8")
    paths = []
    for part, values in arrays.items():
        paths.append(os.path.join(folder, f"{name}-{part}.npy"))
        np.save(paths[-1], values)
    return paths


class RuleIndex:
    """A memory-mapped rule list."""

    def __init__(self, keys: str, ends: str, text: str, lens: str):
        self.keys, self.ends, self.text = (np.load(p, mmap_mode="r") for p in (keys, ends, text))
        self.longest_host, *self.path_lengths = np.load(lens).tolist()

    def candidates(self, host: str, path: str) -> list[str]:
        """Every rule that would fit: each parent domain with each path prefix of a rule's length."""
        found, rest = [], host
        if len(host) > self.longest_host:  # no rule names a longer domain
            rest = host[len(host) - self.longest_host - 1:].partition(".")[2]
        prefixes = [path[:n] for n in self.path_lengths if n <= len(path)]
        while prefixes:
            found += [rest + prefix for prefix in prefixes]
            _, dot, rest = rest.partition(".")
            if not dot:
                break
        return found

    def stored(self, at: int) -> tuple[str, str]:
        start = int(self.ends[at - 1]) if at else 0
        verdict, _, rule = bytes(self.text[start:int(self.ends[at])]).decode().partition(" ")
        return rule, verdict

    def match(self, hosts: Iterable[str], paths: Iterable[str]) -> list[tuple[str | None, str | None]]:
        """The longest fitting rule and its verdict for each URL, else nulls."""
        keys, owners = [], []
        best: list[tuple[str | None, str | None]] = []
        for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            best.append((None, None))
            for key in self.candidates(host, path):
                keys.append(key)
                owners.append(i)
        if not keys or not len(self.keys):
            return best
        digests = np.fromiter((xxhash.xxh64_intdigest(k) for k in keys), dtype="<u8", count=len(keys))
        first = np.searchsorted(self.keys, digests)
        hits = np.flatnonzero((first < len(self.keys)) & (self.keys[np.minimum(first, len(self.keys) - 1)] == digests))
        for hit in hits.tolist():
            at, key, owner = int(first[hit]), keys[hit], owners[hit]
            while at < len(self.keys) and self.keys[at] == digests[hit]:
                rule, verdict = self.stored(at)
                if rule == key and len(rule) > len(best[owner][0] or ""):
                    best[owner] = (rule, verdict)
                at += 1
        return best


@lru_cache(maxsize=8)
def open_index(name: str) -> RuleIndex:
    return RuleIndex(*(SparkFiles.get(f"{name}-{part}.npy") for part in ("keys", "ends", "text", "lens")))


def match_rules(spark: SparkSession, rules: Iterable[tuple[str, str]], host: Column, path: Column) -> Column:
    """Struct column ``(rule, verdict)`` of the longest rule fitting each host and path, or nulls.

    The index files travel to every executor with the application's files.
    """
    name = f"rules-{uuid.uuid4().hex}"
    for file in write_rule_index(rules, tempfile.mkdtemp(prefix="url-rules-"), name):
        spark.sparkContext.addFile(file)

    @F.pandas_udf("rule string, verdict string")
    def longest(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(open_index(name).match(hosts, paths), columns=["rule", "verdict"], dtype=object)

    return longest(host, path)
