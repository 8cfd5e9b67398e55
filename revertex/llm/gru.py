"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words.  A word's input is its own vector, if the word was
frequent enough in the training texts to have one, beside the mean vector of its
hashed character trigrams, which every word has.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np

HIDDEN = 8
WORD = 12
CHAR = 8
TRIGRAMS = 4096
#: Windows that go through the network at once.
CHUNK = 2048


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def trigrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of words with a space at both ends, one for each byte, and where each word's begin."""
    codes = np.frombuffer(b" " + b" ".join(words) + b"  ", np.uint8).astype(np.uint32)
    lengths = np.array([len(w) for w in words])
    first = np.cumsum(lengths + 1) - (lengths + 1)
    hashed = (codes[:-2] * np.uint32(961) + codes[1:-1] * np.uint32(31) + codes[2:]) * np.uint32(2654435761) >> np.uint32(20)
    inside = np.ones(len(hashed), bool)
    inside[first[1:] - 1] = False
    inside[first[-1] + lengths[-1] :] = False
    return hashed[inside].astype(np.int64), np.cumsum(lengths) - lengths


def sums(rows: np.ndarray, index: np.ndarray, n: int) -> np.ndarray:
    """For each number below ``n``, the sum of the rows that have it as their index."""
    order = np.argsort(index, kind="stable")
    index = index[order]
    first = np.flatnonzero(np.diff(index, prepend=-1))
    made = np.zeros((n, rows.shape[1]), rows.dtype)
    made[index[first]] = np.add.reduceat(rows[order], first, axis=0)
    return made


class Network:
    """Parameters, scoring of windows, and training by Adam."""

    def __init__(self, vocabulary: dict[bytes, int], seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, by=0.1: (rng.standard_normal(shape) * by).astype(np.float32)
        self.vocabulary = vocabulary  # numbers from 1; 0 is any other word
        inputs = WORD + CHAR
        self.p = {
            "word": draw(len(vocabulary) + 1, WORD),
            "char": draw(TRIGRAMS, CHAR),
            "w": draw(inputs, 6 * HIDDEN, by=inputs**-0.5),
            "b": np.zeros(6 * HIDDEN, np.float32),
            "u0": draw(HIDDEN, 3 * HIDDEN, by=HIDDEN**-0.5),
            "u1": draw(HIDDEN, 3 * HIDDEN, by=HIDDEN**-0.5),
            "attend": draw(2 * HIDDEN),
            "out": draw(2 * HIDDEN, by=0.3),
            "bias": np.zeros(1, np.float32),
        }
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self.steps = 0

    def word_inputs(self, words: list[bytes]) -> tuple[np.ndarray, tuple]:
        """The input vectors of distinct words, and what their gradient needs."""
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        grams, first = trigrams(words)
        count = np.diff(np.append(first, len(grams)))[:, None]
        chars = np.add.reduceat(self.p["char"][grams], first, axis=0) / count
        return np.concatenate([self.p["word"][ids], chars], 1), (ids, grams, count)

    def projected(self, words: list[bytes]) -> np.ndarray:
        """What the gates of both directions get from each word; enough for scoring."""
        return self.word_inputs(words)[0] @ self.p["w"] + self.p["b"]

    def _run(self, a: np.ndarray, mask: np.ndarray, u: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """States after each step of ``a`` (steps, windows, gates); a masked step leaves the state."""
        h, saved = np.zeros((a.shape[1], HIDDEN), np.float32), []
        states = np.empty((*a.shape[:2], HIDDEN), np.float32)
        for t in range(len(a)):
            hu = h @ u
            gates = sigmoid(a[t, :, : 2 * HIDDEN] + hu[:, : 2 * HIDDEN])
            r, z = gates[:, :HIDDEN], gates[:, HIDDEN:]
            c = np.tanh(a[t, :, 2 * HIDDEN :] + r * hu[:, 2 * HIDDEN :])
            move = (1 - z) * mask[t]
            if keep:
                saved.append((h, r, z, c, hu[:, 2 * HIDDEN :]))
            h = h + move * (c - h)
            states[t] = h
        return states, saved

    def forward(self, a: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Logits of windows from projected inputs (steps, windows, 6 x hidden) and a mask (steps, windows, 1)."""
        ahead, s0 = self._run(a[..., : 3 * HIDDEN], mask, self.p["u0"], keep)
        back, s1 = self._run(a[::-1, :, 3 * HIDDEN :], mask[::-1], self.p["u1"], keep)
        states = np.concatenate([ahead, back[::-1]], 2)
        weight = np.exp(np.clip(states @ self.p["attend"], -30, 30)) * mask[..., 0]
        weight /= weight.sum(0) + 1e-9
        pooled = (weight[..., None] * states).sum(0)
        return pooled @ self.p["out"] + self.p["bias"], (states, weight, pooled, s0, s1)

    def _back(self, d: np.ndarray, mask: np.ndarray, u: np.ndarray, saved: list) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``a`` and ``u`` from those of the states."""
        da, du, dh = np.empty((*d.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(u), 0
        for t in range(len(d) - 1, -1, -1):
            h, r, z, c, hc = saved[t]
            dh = dh + d[t]
            dz = dh * (h - c) * mask[t] * z * (1 - z)
            dc = dh * (1 - z) * mask[t] * (1 - c * c)
            dr = dc * hc * r * (1 - r)
            da[t] = np.concatenate([dr, dz, dc], 1)
            dhu = np.concatenate([dr, dz, dc * r], 1)
            du += h.T @ dhu
            dh = dh * (1 - (1 - z) * mask[t]) + dhu @ u.T
        return da, du

    def learn(self, windows: list[list[bytes]], labels: np.ndarray, rate: float, hide: np.random.Generator) -> float:
        """One step of Adam on the cross-entropy of some windows; a fifth of the words lose their own vector."""
        place: dict[bytes, int] = {}
        ids = [[place.setdefault(w, len(place)) for w in ws] for ws in windows]
        words = list(place)
        x, (word_ids, grams, count) = self.word_inputs(words)
        hidden = hide.random(len(words)) < 0.2
        word_ids = np.where(hidden, 0, word_ids)
        x[:, :WORD] = self.p["word"][word_ids]
        steps = max(map(len, ids))
        index, mask = np.zeros((steps, len(ids)), np.int64), np.zeros((steps, len(ids), 1), np.float32)
        for k, ws in enumerate(ids):
            index[: len(ws), k], mask[: len(ws), k] = ws, 1
        logits, (states, weight, pooled, s0, s1) = self.forward((x @ self.p["w"] + self.p["b"])[index], mask, keep=True)
        dlogit = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        g = {"out": pooled.T @ dlogit, "bias": dlogit.sum(keepdims=True)}
        dpooled = dlogit[:, None] * self.p["out"]
        dscore = weight * ((states - pooled) * dpooled).sum(2)
        g["attend"] = np.einsum("tn,tnh->h", dscore, states)
        dstates = weight[..., None] * dpooled + dscore[..., None] * self.p["attend"]
        a0, g["u0"] = self._back(dstates[..., :HIDDEN], mask, self.p["u0"], s0)
        a1, g["u1"] = self._back(dstates[::-1, :, HIDDEN:], mask[::-1], self.p["u1"], s1)
        da = np.concatenate([a0, a1[::-1]], 2).reshape(-1, 6 * HIDDEN)
        dwords = sums(da, index.ravel(), len(words))
        g["w"], g["b"] = x.T @ dwords, dwords.sum(0)
        dx = dwords @ self.p["w"].T
        g["word"] = sums(dx[:, :WORD], word_ids, len(self.p["word"]))
        g["char"] = sums(np.repeat(dx[:, WORD:] / count, count[:, 0], axis=0), grams, TRIGRAMS)
        self._adam(g, rate)
        return float(np.mean(np.logaddexp(0, logits) - labels * logits))

    def _adam(self, gradients: dict[str, np.ndarray], rate: float) -> None:
        self.steps += 1
        for k, g in gradients.items():
            m, v = self.moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            step = (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-7)
            self.p[k] -= rate * (step + 0.01 * self.p[k])
