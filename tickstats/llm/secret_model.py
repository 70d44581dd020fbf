"""A small character convolutional network that tells secrets from other strings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Characters before a place in a candidate and from there on that one window shows.
BEFORE, AFTER = 20, 44
#: Characters around a candidate count as other symbols than its own, from AROUND on.
AROUND = 128
SYMBOLS, EMBEDDED, REACH, FILTERS = 2 * AROUND, 8, 5, 24


@dataclass
class SecretModel:
    """Weights, the calibration of the score and the least probability that counts."""

    weights: list[np.ndarray]
    scale: float = 1.0
    shift: float = 0.0
    least: float = 0.5

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        embedding, kernel, bias, top, base = self.weights
        seen = embedding[windows]
        patches = np.lib.stride_tricks.sliding_window_view(seen, REACH, 1).reshape(len(windows), BEFORE + AFTER - REACH + 1, -1)
        layer = patches @ kernel + bias
        best = layer.argmax(1)
        pooled = np.maximum(np.take_along_axis(layer, best[:, None], 1)[:, 0], 0)
        return pooled @ top + base[0], pooled, best, patches

    def probability(self, windows: np.ndarray) -> np.ndarray:
        """The calibrated chance that each candidate is a secret."""
        scores = [self.forward(windows[i : i + 512])[0] for i in range(0, len(windows), 512)]
        return sigmoid(self.scale * np.concatenate(scores or [np.zeros(0)]) + self.shift)

    def suspects(self, windows: np.ndarray) -> np.ndarray:
        """Whether each shows a likely secret, by itself or with the text around it."""
        alone = np.where(windows >= AROUND, 0, windows)
        return np.maximum(self.probability(windows), self.probability(alone)) >= self.least


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def windows_of(raw: np.ndarray, low: np.ndarray, high: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Characters around each start, blank outside of its text (bytes ``low`` to ``high``)."""
    at = starts[:, None] + np.arange(-BEFORE, AFTER)
    inside = (at >= low[:, None]) & (at < high[:, None])
    return np.where(inside, np.minimum(raw[np.where(inside, at, 0)], AROUND - 1), 0).astype(np.uint8)


def candidate_windows(raw: np.ndarray, low: np.ndarray, high: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows that show whole candidates and ``BEFORE`` characters on both sides, and whose they are."""
    beyond = np.maximum(ends - starts - (AFTER - BEFORE), 0)
    count = 1 - -beyond // AFTER
    owner = np.repeat(np.arange(len(starts)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = starts[owner] + beyond[owner] * nth // np.maximum(count[owner] - 1, 1)
    windows = windows_of(raw, low[owner], high[owner], at)
    place = np.arange(-BEFORE, AFTER)
    own = (place >= (starts[owner] - at)[:, None]) & (place < (ends[owner] - at)[:, None])
    windows[~own & (windows > 0)] += AROUND
    return windows, owner


def _gradients(model: SecretModel, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    score, pooled, best, patches = model.forward(windows)
    embedding, kernel, _, top, _ = model.weights
    error = (sigmoid(score) - labels) / len(labels)
    back = error[:, None] * top * (pooled > 0)
    picked = np.take_along_axis(patches, best[:, :, None], 1)  # row, filter, patch
    by_patch = (back[:, :, None] * kernel.T).reshape(len(windows), FILTERS, EMBEDDED, REACH)
    symbols = windows[np.arange(len(windows))[:, None, None], best[:, :, None] + np.arange(REACH)]
    by_symbol = np.zeros_like(embedding)
    np.add.at(by_symbol, symbols, by_patch.transpose(0, 1, 3, 2))
    return [by_symbol, np.einsum("nf,nfp->pf", back, picked), back.sum(0), pooled.T @ error, np.array([error.sum()])]


def _half_alone(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The windows, half of them without the text around the candidate."""
    return np.where((rng.random(len(windows)) < 0.5)[:, None] & (windows >= AROUND), 0, windows)


LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
#: Characters that made-up secrets of each kind consist of.
ALPHABETS = tuple(np.frombuffer(a.encode(), np.uint8) for a in (
    LETTERS + "0123456789", LETTERS + "0123456789+/", LETTERS + "0123456789-_", LETTERS, LETTERS[:26] + "0123456789",
    LETTERS[26:] + "0123456789", "0123456789ABCDEF"))


def made_up_secrets(windows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The windows with a random string in place of each candidate, and the alphabet of each.

    The text around a candidate stays. Strings have 20 characters or more, a
    quarter of them begin with a short name and a separator, and some fill the
    whole window, as the middle of a long secret does.
    """
    made, kinds = np.zeros_like(windows), rng.integers(len(ALPHABETS), size=len(windows))
    for new, old, kind in zip(made, windows, kinds):
        body = rng.choice(ALPHABETS[kind], BEFORE + AFTER)
        if rng.random() < 0.1:
            new[:] = body
            continue
        if rng.random() < 0.25:
            name = rng.integers(2, 8)
            body[:name] = rng.choice(ALPHABETS[3][26:], name)
            body[name] = ord(rng.choice(["_", "-"]))
        own = np.flatnonzero((old > 0) & (old < AROUND))
        after = old[own[-1] + 1 :] if len(own) else old[:0]
        size = rng.integers(20, AFTER + 1)
        new[:BEFORE] = np.where(old[:BEFORE] >= AROUND, old[:BEFORE], 0)
        new[BEFORE : BEFORE + size] = body[:size]
        rest = after[: AFTER - size]
        new[BEFORE + size : BEFORE + size + len(rest)] = rest
    return made, kinds


def fit_secrets(windows: np.ndarray, labels: np.ndarray, kinds: np.ndarray | None = None, recall: float = 0.98, epochs: int = 8, rate: float = 0.01) -> SecretModel:
    """Train on four fifths of the findings; calibrate and set the threshold on the rest.

    The threshold is the highest that still finds ``recall`` of the held-out
    secrets of every kind (``kinds``; one kind if not given). The text around half of the candidates is blanked, so that the
    string itself counts as well as the words that announce it, and the
    threshold also holds for secrets that nothing announces. Without
    findings of both kinds nothing counts as a secret.
    """
    rng = np.random.default_rng(7)
    shapes = [(SYMBOLS, EMBEDDED), (EMBEDDED * REACH, FILTERS), (FILTERS,), (FILTERS,), (1,)]
    model = SecretModel([rng.normal(0, 0.3, s) if len(s) > 1 or s == (FILTERS,) else np.zeros(s) for s in shapes])
    held = np.arange(len(labels)) % 5 == 0
    if len(set(labels[held].tolist())) < 2 or len(set(labels[~held].tolist())) < 2:
        model.least = 2.0
        return model
    first, second = ([np.zeros(s) for s in shapes] for _ in range(2))
    rows, step = np.flatnonzero(~held), 0
    for _ in range(epochs):
        for some in np.array_split(rng.permutation(rows), len(rows) // 128 + 1):
            seen = _half_alone(windows[some], rng)
            step += 1
            for w, g, m, v in zip(model.weights, _gradients(model, seen, labels[some]), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    tried, truth = _half_alone(windows[held], rng), labels[held]
    score = model.forward(tried)[0]
    for _ in range(500):  # logistic calibration of the held-out scores
        error = sigmoid(model.scale * score + model.shift) - truth
        model.scale -= 0.02 * float((error * score).mean() + 1e-3 * model.scale)
        model.shift -= 0.02 * float(error.mean())
    of = np.zeros(len(truth), int) if kinds is None else kinds[held]
    chance = model.probability(tried)
    found = [np.sort(chance[(truth == 1) & (of == k)]) for k in np.unique(of[truth == 1])]
    model.least = float(min(f[int((1 - recall) * len(f))] for f in found))
    return model
