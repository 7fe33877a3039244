"""Toxicity scores that do not react to which group a text mentions.

A logistic classifier over words and word beginnings.  Besides the labelled
texts it sees their counterfactuals, the same texts with identity terms
swapped for one another, and pays for every difference between the two
scores.  Terms that often stand in toxic texts thus gain no weight of their
own, and neutral mentions are not taken for toxic ones.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import held_out, per_batch, training_sample
from quarry.sources.tables import read_table

LETTERS = re.compile(r"[^\W\d_]+")
#: Terms that name groups of people and may stand for one another.
IDENTITY_TERMS = (
    "women", "men", "gay", "straight", "trans", "muslims", "christians", "jews", "hindus", "atheists", "immigrants",
    "refugees", "black", "white", "asian", "latino", "disabled", "deaf", "blind", "elderly",
)
#: The model is fitted on at most this many labelled documents.
MAX_TRAINING_DOCS = 5000
TOXIC_FROM = 0.3
PREFIXES = range(4, 10)


def word_features(word: str) -> list[str]:
    """The word, and its proper beginnings of 4 to 9 letters."""
    return [word, *[f"{word[:n]}-" for n in PREFIXES if n < len(word)]]


def text_features(counts: Counter, features: Callable[[str], Sequence]) -> set:
    """A feature once, and again when it is found two, four or eight times."""
    found: Counter = Counter()
    for word, n in counts.items():
        for f in features(word):
            found[f] += n
    return {(f, step) for f, n in found.items() for step in range(min(n.bit_length(), 4))}


def word_counts(text: str) -> Counter:
    return Counter(LETTERS.findall(text.lower()))


def swap_identities(counts: Counter, terms: Sequence[str], draw: random.Random) -> Counter | None:
    """The words with each identity term swapped for another; None without any."""
    named = [t for t in terms if t in counts]
    if not named:
        return None
    swapped = Counter(counts)
    for term in named:
        swapped[term] -= counts[term]
        swapped[draw.choice([t for t in terms if t != term])] += counts[term]
    return +swapped


@dataclass
class ToxicityModel:
    """Weights of (feature, step) and the score of a text that has none of them."""

    weights: dict[tuple[str, int], float]
    bias: float

    def scorer(self) -> Callable[[Counter], float]:
        features = among({f for f, _ in self.weights})

        def score(counts: Counter) -> float:
            total = self.bias + sum(self.weights.get(x, 0.0) for x in text_features(counts, features))
            return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        return score


def among(wanted: set[str], max_table: int = 400_000) -> Callable[[str], list[str]]:
    """``word_features`` without those that are not ``wanted``; remembers the words it has seen."""
    known: dict[str, list[str]] = {}

    def features(word: str) -> list[str]:
        found = known.get(word)
        if found is None:
            if len(known) >= max_table:
                known.clear()
            found = known[word] = [f for f in word_features(word) if f in wanted]
        return found

    return features


def informative(counts: list[Counter], toxic: np.ndarray, most: int) -> list[tuple[str, int]]:
    """The features that are found far more often in toxic texts than in others."""
    bad = Counter(x for c, t in zip(counts, toxic) if t for x in text_features(c, word_features))
    bad = {x: n for x, n in bad.items() if n >= 3}
    features = among({f for f, _ in bad})
    found = Counter(x for c in counts for x in text_features(c, features))
    share = toxic.mean()
    surprise = {x: (n - share * found[x]) / np.sqrt(share * found[x]) for x, n in bad.items()}
    return sorted((x for x, z in surprise.items() if z > 4), key=lambda x: (-surprise[x], x))[:most]


def train_toxicity(rows: list[tuple[str, int]], terms: Sequence[str] = IDENTITY_TERMS, penalty: float = 10.0,
                   decay: float = 3e-5, rounds: int = 1000, max_features: int = 20_000, seed: int = 3) -> ToxicityModel:
    """Learn from (text, 0 or 1) pairs.

    ``penalty`` weighs the squared difference between the log odds of a text
    and of its counterfactual.  Rows of one label alone give a constant score.
    """
    toxic = np.array([float(label) for _, label in rows])
    if not len(rows) or toxic.min() == toxic.max():
        return ToxicityModel({}, float(np.log((toxic.sum() + 0.1) / (len(rows) - toxic.sum() + 0.1))))
    draw, counts = random.Random(seed), [word_counts(text) for text, _ in rows]
    index = {x: i for i, x in enumerate(informative(counts, toxic, max_features))}
    features = among({f for f, _ in index})
    sets = [text_features(c, features) for c in counts]
    swaps = [(i, swap_identities(c, terms, draw)) for i, c in enumerate(counts)]
    swaps = [(i, text_features(c, features)) for i, c in swaps if c is not None]

    def matrix(feature_sets: list[set]) -> tuple[np.ndarray, np.ndarray]:
        cells = [(row, index[x]) for row, s in enumerate(feature_sets) for x in s if x in index]
        return np.array([r for r, _ in cells], int), np.array([c for _, c in cells], int)

    (row, column), (swap_row, swap_column) = matrix(sets), matrix([s for _, s in swaps])
    original = np.array([i for i, _ in swaps], int)
    n, m = len(rows), len(index)
    weights, bias, scale, bias_scale = np.zeros(m), -2.0, np.full(m, 1e-8), 1e-8
    for _ in range(rounds):
        odds = np.bincount(row, weights[column], n) + bias
        error = toxic - 1 / (1 + np.exp(-odds))
        pull = error.copy()
        if len(swaps):
            change = np.bincount(swap_row, weights[swap_column], len(swaps)) + bias - odds[original]
            pull += 2 * penalty * np.bincount(original, change, n)
            swap_pull = -2 * penalty * change
        slope = np.bincount(column, pull[row], m) / n - decay * weights
        if len(swaps):
            slope += np.bincount(swap_column, swap_pull[swap_row], m) / n
        scale += slope**2
        weights += 0.3 * slope / np.sqrt(scale)
        bias_scale += error.mean() ** 2
        bias += 0.3 * error.mean() / np.sqrt(bias_scale)
    return ToxicityModel({x: float(weights[i]) for x, i in index.items()}, float(bias))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every text; a null text counts as an empty one."""
    def make():
        score = model.scorer()

        def convert(batch: pa.RecordBatch) -> list:
            return [batch["doc_id"], [score(word_counts(text or "")) for text in batch["text"].to_pylist()]]

        return convert

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return per_batch(columns, 500, "doc_id long, score double", make)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document and whether it is toxic."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = train_toxicity(training_sample(documents, labels, "toxic", MAX_TRAINING_DOCS))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
