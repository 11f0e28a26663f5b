"""Severity of toxic language by cumulative-link ordinal regression.

Severity grades are ordered: 0 harmless, 1 toxic, 2 mostly toxic.  One weight vector is
shared by all thresholds: ``P(grade > k) = sigmoid(w . x - t_k)`` with ``t_0 < t_1``, and the
expected severity is the sum of these chances.  Features are the words of a text and
their beginnings of 4 to 7 letters (which carry over to unseen inflections), each with
the square root of its share of the text's words.

Labels say only whether a document is toxic.  Its grade follows from how much of it
consists of terms that are typical of toxic documents: 2 for the upper half of the toxic
documents, 1 for the lower.

The model is fitted on at most ``TRAINING_ROWS`` labelled documents, those with the lowest
hashes of their ids.  Null and empty texts get severity of a text without any known
term.  Labels that are null, or whose document is missing or null, are not used; without
toxic and harmless labels there is nothing to fit and ``fit`` raises ``ValueError``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_ROWS = 10_000
FEATURES = 1_000
TOXIC = 0.4  # chance of being toxic from which a document counts as toxic
POWER = 0.5  # of a term's share of the words
CACHED_WORDS = 500_000
_WORD = re.compile(r"[^\W_]+")


def terms(word: str) -> list[str]:
    """The word itself and its beginnings, which end in a hyphen."""
    return [word, *(f"{word[:n]}-" for n in range(4, min(8, len(word) + 1)))]


def word_counts(text: str | None) -> Counter:
    return Counter(_WORD.findall((text or "").lower()))


@dataclass
class Vectoriser:
    """Maps texts to the features of a fixed list of terms."""

    vocabulary: dict[str, int]
    known: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary, "known": {}}

    def features(self, text: str | None) -> dict[int, float]:
        counts = word_counts(text)
        found: dict[int, int] = {}
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for word, n in counts.items():
            at = self.known.get(word)
            if at is None:
                at = self.known[word] = tuple(self.vocabulary[t] for t in terms(word) if t in self.vocabulary)
            for i in at:
                found[i] = found.get(i, 0) + n
        total = sum(counts.values())
        return {i: (n / total) ** POWER for i, n in found.items()}


@dataclass
class OrdinalModel:
    vectoriser: Vectoriser
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """The chance that the text's grade is above 0, above 1 and so on."""
        score = sum(self.weights[i] * x for i, x in self.vectoriser.features(text).items())
        return 1 / (1 + np.exp(self.thresholds - score))


def fit_cumulative(x: np.ndarray, grades: np.ndarray, penalty: float = 1e-4, steps: int = 800,
                   rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds by Adam on the mean log-likelihood with an L1 penalty."""
    levels = int(grades.max())
    weights = np.zeros(x.shape[1])
    # Thresholds are the first one plus positive gaps, so they stay in order.
    free = np.concatenate([[np.log(((grades == 0).sum() + 1) / ((grades > 0).sum() + 1))], np.zeros(levels - 1)])
    state = np.zeros((2, x.shape[1] + levels))
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        thresholds = np.concatenate([free[:1], free[0] + np.cumsum(np.exp(free[1:]))])
        above = 1 / (1 + np.exp(thresholds - (x @ weights.astype(x.dtype))[:, None]))
        ladder = np.concatenate([np.ones((len(x), 1)), above, np.zeros((len(x), 1))], axis=1)
        chance = np.maximum(ladder[rows, grades] - ladder[rows, grades + 1], 1e-9)
        slope = ladder * (1 - ladder)
        by_score = -(slope[rows, grades] - slope[rows, grades + 1]) / chance / len(x)
        by_threshold = np.zeros(levels + 2)
        np.add.at(by_threshold, grades, slope[rows, grades] / chance / len(x))
        np.add.at(by_threshold, grades + 1, -slope[rows, grades + 1] / chance / len(x))
        by_threshold = by_threshold[1:-1]
        tails = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([by_score.astype(x.dtype) @ x + penalty * np.sign(weights), tails[:1], tails[1:] * np.exp(free[1:])])
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.99 * state[1] + 0.01 * gradient ** 2
        move = rate * (state[0] / (1 - 0.9 ** step)) / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-8)
        weights -= 10 * move[:len(weights)]
        free -= move[len(weights):]
    return weights, np.concatenate([free[:1], free[0] + np.cumsum(np.exp(free[1:]))])


def typical_terms(labelled: DataFrame, size: int) -> list[tuple[str, float]]:
    """The terms whose presence differs most between toxic and harmless documents, with z-scores."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
                seen[toxic].update({t for w in word_counts(text) for t in terms(w)})
        both = list(seen[0] | seen[1])
        for at in range(0, len(both), 50_000):
            part = both[at:at + 50_000]
            yield pd.DataFrame({"term": part, "clean": [seen[0][t] for t in part], "toxic": [seen[1][t] for t in part]})

    totals = labelled.groupBy().agg(F.count_if(F.expr("toxic = 0")), F.count_if(F.expr("toxic = 1"))).first()
    if not all(totals):
        raise ValueError("labels need both toxic and harmless documents")
    clean, toxic = (F.col(c) / n for c, n in zip(("clean", "toxic"), totals, strict=True))
    pooled = (F.col("clean") + F.col("toxic") + 1) / (sum(totals) + 2)
    z = (toxic - clean) / F.sqrt(pooled * (1 - pooled) * (1 / totals[0] + 1 / totals[1]))
    counts = labelled.select("text", "toxic").mapInPandas(count, "term string, clean long, toxic long")
    counts = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    top = counts.where("clean + toxic >= 3").select("term", z.alias("z")).orderBy(F.abs("z").desc(), "term").limit(size)
    return [(r.term, r.z) for r in top.collect()]


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
        rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Fit the severity model on at most ``rows`` labelled documents."""
    marks = labels.where(F.col(toxic).isin(0, 1)).select(F.col(key).alias("id"), F.col(toxic).cast("int").alias("toxic"))
    marks = marks.groupBy("id").agg(F.max("toxic").alias("toxic"))
    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    chosen = marks.orderBy(F.xxhash64("id"), "id").limit(rows)
    labelled = texts.join(chosen, "id").select("text", "toxic").persist()
    try:
        scores = typical_terms(labelled, FEATURES)
        vectoriser = Vectoriser({term: i for i, (term, _) in enumerate(scores)})

        def vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                found = [vectoriser.features(t) for t in frame["text"]]
                yield pd.DataFrame({"toxic": frame["toxic"], "at": [list(f) for f in found],
                                    "x": [list(f.values()) for f in found]})

        sample = labelled.mapInPandas(vectors, "toxic int, at array<int>, x array<double>").toPandas()
    finally:
        labelled.unpersist()
    x = np.zeros((len(sample), len(scores)), dtype=np.float32)
    for row, (at, values) in enumerate(zip(sample["at"], sample["x"], strict=True)):
        x[row, np.asarray(at, dtype=int)] = values
    grades = sample["toxic"].to_numpy().astype(int)
    share = (x ** (1 / POWER)) @ (np.array([z for _, z in scores]) > 5)
    grades += (grades == 1) & (share >= np.median(share[grades == 1]))
    weights, thresholds = fit_cumulative(x, grades)
    return OrdinalModel(vectoriser, weights, thresholds)


def severity(text: Column, model: OrdinalModel) -> Column:
    """Struct column ``(severity, toxicity)``: the expected grade and the chance of being toxic."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("severity double, toxicity double")
    def score(texts: pd.Series) -> pd.DataFrame:
        above = np.array([shared.value.above(t) for t in texts]).reshape(len(texts), -1)
        return pd.DataFrame({"severity": above.sum(axis=1), "toxicity": above[:, 0]})

    return score(text)
