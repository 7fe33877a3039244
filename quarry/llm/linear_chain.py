"""A linear-chain conditional random field over items with text features.

An item is anything hashable (a word, the measures of a line); its features
are strings.  Equal items score alike, so each distinct item is scored once
and sequences are arrays of item numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Hashable, Sequence

import numpy as np

Features = Callable[[Hashable], list[str]]


def forward_backward(potentials: np.ndarray, lengths: np.ndarray, steps: np.ndarray):
    """Label marginals of every position, and the expected label pairs.

    ``potentials`` (n, k) holds the sequences one after another, ``steps``
    (k, k) the potential of each pair of neighbouring labels.  All sequences
    advance together, longest first, one position at a time.
    """
    n, k = potentials.shape
    lengths = np.asarray(lengths)
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    alive = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    forward, backward = np.empty((n, k)), np.ones((n, k))
    for t, m in enumerate(alive):
        at = first[:m] + t
        a = potentials[at] if t == 0 else (forward[at - 1] @ steps) * potentials[at]
        forward[at] = a / a.sum(1, keepdims=True)
    for t in range(len(alive) - 2, -1, -1):
        at = first[: alive[t + 1]] + t
        b = (backward[at + 1] * potentials[at + 1]) @ steps.T
        backward[at] = b / b.sum(1, keepdims=True)
    marginals = forward * backward
    marginals /= marginals.sum(1, keepdims=True)
    inner = np.ones(n, bool)
    inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    right = np.flatnonzero(inner)
    left_side, right_side = forward[right - 1], potentials[right] * backward[right]
    weight = 1 / np.einsum("ni,ij,nj->n", left_side, steps, right_side, optimize=True)
    pairs = steps * ((left_side * weight[:, None]).T @ right_side)
    return marginals, pairs


class ChainModel:
    """Learned feature weights and transitions.  ``table`` numbers the items seen."""

    def __init__(self, labels: Sequence, features: Features, index: dict[str, int], weights: np.ndarray,
                 transitions: np.ndarray, max_table: int = 400_000):
        self.labels, self.features, self.index = list(labels), features, index
        self.weights, self.transitions, self.max_table = weights, transitions, max_table
        self.table: dict[Hashable, int] = {}
        self.scores = np.zeros((0, len(self.labels)))

    def _score(self, items: list) -> np.ndarray:
        number, flat, sizes = self.index.get, [], []
        for x in items:
            known = [i for i in map(number, self.features(x)) if i is not None]
            flat += known
            sizes.append(len(known))
        rows, values = np.repeat(np.arange(len(items)), sizes), self.weights[np.array(flat, int)]
        return np.stack([np.bincount(rows, values[:, j], len(items)) for j in range(len(self.labels))], 1)

    def marginals(self, sequences: list[list]) -> np.ndarray:
        """Label probabilities of every item, the sequences one after another.

        The table of distinct items starts anew when it is full, so a task's
        memory does not grow with its input.
        """
        if len(self.table) > self.max_table:
            self.table, self.scores = {}, self.scores[:0]
        new = list(set().union(*sequences).difference(self.table))
        if new:
            self.table.update(zip(new, range(len(self.table), len(self.table) + len(new))))
            self.scores = np.concatenate([self.scores, self._score(new)])
        lengths = np.array([len(s) for s in sequences], int)
        items = np.fromiter((i for s in sequences for i in map(self.table.__getitem__, s)), int, lengths.sum())
        scores = self.scores[items]
        potentials = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30.0)) if len(scores) else scores
        return forward_backward(potentials, lengths, np.exp(self.transitions))[0]


def train(sequences: list[list], targets: list[list[int]], labels: Sequence, features: Features,
          rounds: int = 30, rate: float = 0.3, decay: float = 1e-5, min_count: int = 3) -> ChainModel:
    """Fit a chain by maximum likelihood with adaptive gradient steps.

    ``targets`` has a label number for every item.  Features found on fewer
    than ``min_count`` distinct items, or in that many places, are left out.
    """
    places = Counter(x for s in sequences for x in s)
    distinct = list(places)
    named = [features(x) for x in distinct]
    found: Counter = Counter()
    for item, names in zip(distinct, named):
        for name in names:
            found[name] += places[item]
    index = {name: i for i, name in enumerate(sorted(f for f, n in found.items() if n >= min_count))}
    number = {x: i for i, x in enumerate(distinct)}
    known = [[index[f] for f in names if f in index] for names in named]
    rows = np.repeat(np.arange(len(distinct)), [len(x) for x in known])
    columns = np.fromiter((i for x in known for i in x), int, len(rows))
    items = np.fromiter((number[x] for s in sequences for x in s), int)
    truth = np.fromiter((t for s in targets for t in s), int)
    lengths, k = np.array([len(s) for s in sequences], int), len(labels)

    inner = np.ones(len(items), bool)
    inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    right = np.flatnonzero(inner)
    true_pairs = np.bincount(truth[right - 1] * k + truth[right], minlength=k * k).reshape(k, k)
    true_nodes = np.stack([np.bincount(items, truth == j, len(distinct)) for j in range(k)], 1)
    weights, transitions = np.zeros((len(index), k)), np.zeros((k, k))
    weight_scale, transition_scale = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    for _ in range(rounds if len(items) else 0):
        scores = np.stack([np.bincount(rows, weights[columns, j], len(distinct)) for j in range(k)], 1)
        scores -= scores.max(1, keepdims=True)
        marginals, pairs = forward_backward(np.exp(np.maximum(scores, -30.0))[items], lengths, np.exp(transitions))
        error = true_nodes - np.stack([np.bincount(items, marginals[:, j], len(distinct)) for j in range(k)], 1)
        slope = np.stack([np.bincount(columns, error[rows, j], len(index)) for j in range(k)], 1) / len(items)
        slope -= decay * weights
        weight_scale += slope**2
        weights += rate * slope / np.sqrt(weight_scale)
        slope = (true_pairs - pairs) / len(items) - decay * transitions
        transition_scale += slope**2
        transitions += rate * slope / np.sqrt(transition_scale)
    return ChainModel(labels, features, index, weights.astype("f4"), np.clip(transitions, -10, 10))
