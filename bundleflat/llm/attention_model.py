"""A small causal self-attention model of subword ids, trained and applied with numpy.

Each subword looks back over a window of the text before it.  The output has two levels: the network
gives the class of the next subword, and its share in the class comes from how often it occurs.
Frequent subwords are classes of their own; the others are grouped by what they tend to follow.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 40  # subwords seen at once
FRESH = 32  # of these, the last ones are scored; the others are their context
DIMENSIONS = 16
CLASSES, OWN = 192, 160  # all classes, and those of a single subword
INPUTS = 4096  # frequent subwords with an embedding of their own; the others share one
STEPS, BATCH, RATE = 1500, 32, 0.02
MASK = np.where(np.arange(WINDOW) <= np.arange(WINDOW - FRESH, WINDOW)[:, None], 0, -1e9).astype(np.float32)


def windows(texts: list[np.ndarray], start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts in overlapping windows: what is seen, and what comes next.

    Every subword and the ``end`` of each text comes next exactly once; -1 fills up the last window.
    """
    n = np.array([len(t) + 1 for t in texts])
    per_text = -(-n // FRESH)
    first = np.concatenate([[0], np.cumsum(per_text)])
    seen = np.full((first[-1], FRESH), start, np.int32)
    following = np.full((first[-1], FRESH), -1, np.int32)
    flat_seen, flat_following = seen.reshape(-1), following.reshape(-1)
    for text, at in zip(texts, first * FRESH):
        flat_following[at : at + len(text)] = text
        flat_following[at + len(text)] = end
        flat_seen[at + 1 : at + 1 + len(text)] = text
    # The context of a window is the end of the one before it; a text's first window has only starts.
    context = np.roll(seen, 1, axis=0)[:, 2 * FRESH - WINDOW :]
    context[first[:-1]] = start
    return np.hstack([context, seen]), following


@dataclass
class AttentionModel:
    """The trained network with the tables that lead from subwords to inputs and classes."""

    inputs: np.ndarray  # subword id to embedding row
    classes: np.ndarray  # subword id to class
    shares: np.ndarray  # subword id to the natural logarithm of its share in the class
    weights: dict[str, np.ndarray]

    @property
    def start(self) -> int:
        return len(self.classes) - 1

    @property
    def end(self) -> int:
        return len(self.classes) - 2

    def _attend(self, seen: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        x = w["embed"].take(self.inputs.take(seen), axis=0) + w["place"]
        q, k, v = x[:, -FRESH:] @ w["query"], x @ w["key"], x @ w["value"]
        a = q @ k.transpose(0, 2, 1)
        a += MASK
        np.exp(a, out=a)
        heard = (a @ v) / (a @ np.ones((WINDOW, 1), np.float32))
        h = np.tanh(np.concatenate([x[:, -FRESH:], heard], axis=2).reshape(-1, 2 * DIMENSIONS) @ w["mix"])
        # What usually follows the last subword is a table; attention adds what the context tells.
        p = h @ w["out"]
        p += w["after"].take(self.classes.take(seen[:, -FRESH:]).reshape(-1), axis=0)
        np.exp(p, out=p)
        return x, q, k, v, a, h, p

    def log_probabilities(self, texts: list[np.ndarray], at_once: int = 16) -> np.ndarray:
        """The natural logarithm of the probability of each subword and end, text after text."""
        seen, following = windows(texts, self.start, self.end)
        scores = np.empty(following.shape, np.float32)
        for first in range(0, len(seen), at_once):
            part = slice(first, first + at_once)
            p = self._attend(seen[part])[-1]
            target = following[part].reshape(-1)
            own = p[np.arange(len(p)), self.classes[target]]
            scores[part] = (np.log(own / (p @ np.ones(CLASSES, np.float32))) + self.shares[target]).reshape(-1, FRESH)
        return scores[following >= 0]


def group_subwords(counts: np.ndarray, sample: np.ndarray, seed: int = 3) -> np.ndarray:
    """The class of every subword: the frequent ones alone, the others by what they follow in ``sample``."""
    rng = np.random.default_rng(seed)
    order = np.argsort(-counts, kind="stable")
    classes = np.full(len(counts), CLASSES - 1)
    classes[order[:OWN]] = np.arange(OWN)
    rest = order[OWN:]
    place = np.full(len(counts), -1)
    place[rest] = np.arange(len(rest))
    before, after = sample[:-1], sample[1:]
    tail = (place[after] >= 0) & (place[before] < 0)
    profile = np.zeros((len(rest), OWN), np.float32)
    np.add.at(profile, (place[after[tail]], classes[before[tail]]), 1)
    known = np.flatnonzero(profile.sum(axis=1) > 0)
    groups = min(CLASSES - OWN - 1, len(known))  # the last class is for subwords that the sample lacks
    if groups:
        weight = profile[known].sum(axis=1)
        profile = np.sqrt(profile[known] / weight[:, None])
        centres = profile[rng.choice(len(known), groups, replace=False, p=weight / weight.sum())]
        for _ in range(12):
            nearest = (profile @ centres.T).argmax(axis=1)
            for g in range(groups):
                if (nearest == g).any():
                    centre = weight[nearest == g] @ profile[nearest == g]
                    centres[g] = centre / max(np.linalg.norm(centre), 1e-9)
        classes[rest[known]] = OWN + nearest
    return classes.astype(np.int32)


def train(texts: list[np.ndarray], counts: np.ndarray, seed: int = 3) -> AttentionModel:
    """Fit a model to texts of subword ids.

    ``counts`` says how often each id occurs in the whole corpus.  Its last two ids are the end of a
    text and the start, which is never scored.
    """
    rng = np.random.default_rng(seed)
    start, end = len(counts) - 1, len(counts) - 2
    running = np.concatenate([part for t in texts for part in ([start], t, [end])] or [[start]]).astype(np.int64)
    smooth = counts + 1.0
    smooth[start] = 0
    classes = group_subwords(np.where(np.arange(len(counts)) >= end, counts.sum() + 1, counts), running)
    sizes = np.bincount(classes, smooth, minlength=CLASSES)
    shares = np.log(np.maximum(smooth, 1e-300) / np.maximum(sizes[classes], 1e-300)).astype(np.float32)
    inputs = np.full(len(counts), INPUTS - 1, np.int32)
    common = np.argsort(-counts, kind="stable")[: INPUTS - 3]
    inputs[common] = np.arange(len(common))
    inputs[[start, end]] = INPUTS - 3, INPUTS - 2

    usual = (sizes + 1) / (sizes + 1).sum()
    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs, (classes[running[:-1]], classes[running[1:]]), 1)
    after = np.log((pairs + 5 * usual) / (pairs.sum(axis=1, keepdims=True) + 5))
    d = DIMENSIONS
    shapes = {"embed": (INPUTS, d), "place": (WINDOW, d), "query": (d, d), "key": (d, d), "value": (d, d), "mix": (2 * d, 2 * d), "out": (2 * d, CLASSES)}
    scale = {"embed": 0.5, "place": 0.1, "out": 0.01}
    w = {name: rng.normal(0, scale.get(name, d**-0.5), shape).astype(np.float32) for name, shape in shapes.items()}
    w["after"] = after.astype(np.float32)
    model = AttentionModel(inputs, classes, shares, w)
    if not texts:
        return model

    seen, following = windows(texts, start, end)
    learner = Learner(model)
    order = np.empty(0, int)
    for step in range(1, STEPS + 1):
        if len(order) < BATCH:
            order = np.concatenate([order, rng.permutation(len(seen))])
        own, order = order[:BATCH], order[BATCH:]
        learner.learn(seen[own], following[own], RATE * (1 - step / (STEPS + 1)))
    return model


class Learner:
    """Fits the weights of ``model`` to one batch of windows after the other."""

    def __init__(self, model: AttentionModel) -> None:
        self.model, self.step = model, 0
        self.first = {name: np.zeros_like(p) for name, p in model.weights.items()}
        self.second = {name: np.zeros_like(p) for name, p in model.weights.items()}

    def learn(self, seen: np.ndarray, following: np.ndarray, rate: float) -> None:
        self.step += 1
        rate *= np.sqrt(1 - 0.99**self.step) / (1 - 0.9**self.step)
        for name, c in _gradients(self.model, seen, following).items():
            first, second = self.first[name], self.second[name]
            first += 0.1 * (c - first)
            second += 0.01 * (c * c - second)
            self.model.weights[name] -= rate * first / (np.sqrt(second) + 1e-6)


def _sum_rows(places: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows, each the sum of the ``rows`` that have its place."""
    order = np.argsort(places, kind="stable")
    used, first = np.unique(places[order], return_index=True)
    out = np.zeros((n, rows.shape[1]), rows.dtype)
    out[used] = np.add.reduceat(rows[order], first)
    return out


def _gradients(model: AttentionModel, seen: np.ndarray, following: np.ndarray) -> dict[str, np.ndarray]:
    """How the mean loss over ``following`` changes with each weight."""
    w, d, n = model.weights, DIMENSIONS, len(seen)
    x, q, k, v, a, h, p = model._attend(seen)
    a /= a.sum(axis=2, keepdims=True)
    target = following.reshape(-1)
    p /= p.sum(axis=1, keepdims=True)
    p[np.arange(len(p)), model.classes[target]] -= 1
    p *= (target >= 0)[:, None] / max(1, (target >= 0).sum())
    out = {"out": h.T @ p}
    out["after"] = _sum_rows(model.classes[seen[:, -FRESH:]].reshape(-1), p, CLASSES)
    back = (p @ w["out"].T) * (1 - h * h)
    joined = np.concatenate([x[:, -FRESH:], a @ v], axis=2).reshape(-1, 2 * d)
    out["mix"] = joined.T @ back
    back = (back @ w["mix"].T).reshape(n, FRESH, 2 * d)
    to_x = np.zeros_like(x)
    to_x[:, -FRESH:] = back[:, :, :d]
    heard = back[:, :, d:]
    to_v = a.transpose(0, 2, 1) @ heard
    to_a = heard @ v.transpose(0, 2, 1)
    to_a = a * (to_a - (to_a * a).sum(axis=2, keepdims=True))
    to_q, to_k = to_a @ k, to_a.transpose(0, 2, 1) @ q
    flat = x.reshape(-1, d)
    out["query"] = x[:, -FRESH:].reshape(-1, d).T @ to_q.reshape(-1, d)
    out["key"], out["value"] = flat.T @ to_k.reshape(-1, d), flat.T @ to_v.reshape(-1, d)
    to_x[:, -FRESH:] += to_q @ w["query"].T
    to_x += to_k @ w["key"].T + to_v @ w["value"].T
    out["place"] = to_x.sum(axis=0)
    out["embed"] = _sum_rows(model.inputs[seen].reshape(-1), to_x.reshape(-1, d), INPUTS)
    return out
