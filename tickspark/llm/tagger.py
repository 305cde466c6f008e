"""Character tagger: a bidirectional LSTM whose outputs feed a linear-chain CRF, trained in numpy.

Texts of a batch have one length.  Both directions run side by side in one
array: direction 1 reads its characters from the end.
"""

from __future__ import annotations

import numpy as np

CLASSES = 130
OTHER, PADDING = 128, 129


def classes(codes: np.ndarray) -> np.ndarray:
    """Input class of each code point: ASCII by itself, one class for all others."""
    return np.where(codes < OTHER, codes, OTHER).astype(np.int64)


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Parameters and their use; ``tags`` counts the tags, tag 0 means no entity."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.normal(0, 1, shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.hidden, self.tags = hidden, tags
        self.p = {"x": 4 * normal(2, CLASSES, 4 * hidden), "h": normal(2, hidden, 4 * hidden),
                  "b": np.zeros((2, 1, 4 * hidden), np.float32), "o": normal(2, hidden, tags),
                  "c": np.zeros(tags, np.float32), "t": np.zeros((tags, tags), np.float32)}
        self.p["b"][:, :, hidden:2 * hidden] = 1

    def _run(self, x: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """Tag scores (text, position, tag); with ``keep`` also what the gradient needs."""
        n, size = x.shape
        both, k = np.stack([x, x[:, ::-1]]), self.hidden
        h = c = np.zeros((2, n, k), np.float32)
        outs, steps = np.empty((2, size, n, k), np.float32), []
        for t in range(size):
            gates = np.stack([self.p["x"][0][both[0, :, t]], self.p["x"][1][both[1, :, t]]]) + h @ self.p["h"] \
                + self.p["b"]
            # A logistic gate is half a tanh of half its input, so one tanh serves all four.
            gates[:, :, :3 * k] *= 0.5
            np.tanh(gates, out=gates)
            gates[:, :, :3 * k] = 0.5 * gates[:, :, :3 * k] + 0.5
            i, f, o, g = (gates[:, :, j * k:(j + 1) * k] for j in range(4))
            was, h_was = c, h
            c = f * c + i * g
            th = np.tanh(c)
            h = o * th
            outs[:, t] = h
            if keep:
                steps.append((gates, was, th, h_was))
        scores = outs[0] @ self.p["o"][0] + outs[1, ::-1] @ self.p["o"][1] + self.p["c"]
        return scores.transpose(1, 0, 2), [both, outs, steps]

    def loss_and_gradient(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of the tag sequences ``y`` and its gradient."""
        scores, (both, outs, steps) = self._run(x, True)
        n, size, k = *x.shape, self.hidden
        s, trans = scores.astype(np.float64), self.p["t"].astype(np.float64)
        ahead, behind = np.empty_like(s), np.zeros_like(s)
        ahead[:, 0] = s[:, 0]
        for t in range(1, size):
            ahead[:, t] = s[:, t] + _logsumexp(ahead[:, t - 1, :, None] + trans, 1)
        for t in range(size - 2, -1, -1):
            behind[:, t] = _logsumexp(trans + (s[:, t + 1] + behind[:, t + 1])[:, None], 2)
        total = _logsumexp(ahead[:, -1], 1)
        rows, at = np.arange(n)[:, None], np.arange(size)
        gold = s[rows, at, y].sum(1) + trans[y[:, :-1], y[:, 1:]].sum(1)
        d_scores = np.exp(ahead + behind - total[:, None, None])
        pairs = np.exp(ahead[:, :-1, :, None] + trans + (s[:, 1:] + behind[:, 1:])[:, :, None]
                       - total[:, None, None, None]).sum((0, 1))
        np.subtract.at(pairs, (y[:, :-1], y[:, 1:]), 1)
        d_scores[rows, at, y] -= 1
        d = (d_scores / n).astype(np.float32).transpose(1, 0, 2)
        grad = {"t": (pairs / n).astype(np.float32), "c": d.sum((0, 1)),
                "o": np.stack([np.einsum("tnk,tnj->kj", outs[0], d), np.einsum("tnk,tnj->kj", outs[1, ::-1], d)]),
                "h": np.zeros_like(self.p["h"]), "b": np.zeros_like(self.p["b"])}
        into = np.stack([d @ self.p["o"][0].T, (d @ self.p["o"][1].T)[::-1]])
        dh = dc = np.zeros((2, n, k), np.float32)
        dzs = np.empty((2, size, n, 4 * k), np.float32)
        for t in range(size - 1, -1, -1):
            gates, was, th, h_was = steps[t]
            i, f, o, g = (gates[:, :, j * k:(j + 1) * k] for j in range(4))
            dh = dh + into[:, t]
            dc = dc + dh * o * (1 - th * th)
            dz = dzs[:, t] = np.concatenate([dc * g * i * (1 - i), dc * was * f * (1 - f), dh * th * o * (1 - o),
                                 dc * i * (1 - g * g)], 2)
            grad["h"] += h_was.transpose(0, 2, 1) @ dz
            grad["b"] += dz.sum(1, keepdims=True)
            dh, dc = dz @ self.p["h"].transpose(0, 2, 1), dc * f
        seen = np.eye(CLASSES, dtype=np.float32)[both.transpose(0, 2, 1).reshape(2, -1)]
        grad["x"] = seen.transpose(0, 2, 1) @ dzs.reshape(2, size * n, 4 * k)
        return float((total - gold).mean()), grad

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.02,
            seed: int = 5) -> list[float]:
        """Train with Adam on random batches; returns the loss of each step."""
        rng, losses = np.random.default_rng(seed), []
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            loss, grad = self.loss_and_gradient(x[rows], y[rows])
            losses.append(loss)
            norm = np.sqrt(sum(float((g * g).sum()) for g in grad.values()))
            now = rate * min(1.0, 4 * (1 - (step - 1) / steps))
            for k, g in grad.items():
                g = g * min(1.0, 5 / (norm + 1e-9))
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.p[k] -= now * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
        return losses

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Most probable tag sequence of each text."""
        scores, _ = self._run(x, False)
        n, size = x.shape
        best, back = scores[:, 0], np.empty((size, n, self.tags), np.int8)
        for t in range(1, size):
            ways = best[:, :, None] + self.p["t"]
            back[t] = ways.argmax(1)
            best = ways.max(1) + scores[:, t]
        tags = np.empty((n, size), np.int8)
        tags[:, -1] = best.argmax(1)
        for t in range(size - 1, 0, -1):
            tags[:, t - 1] = back[t][np.arange(n), tags[:, t]]
        return tags
