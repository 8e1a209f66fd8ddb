"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads blocks of word vectors and gives every window of a block one logit:
the attention is shared out anew among the words of each window, while the
recurrent states are computed once for the block. The two directions run side
by side as one batch, each with weights of its own.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(inputs: int, hidden: int, rng: np.random.Generator) -> Weights:
    def normal(*shape: int) -> np.ndarray:
        return (rng.normal(size=shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "x": normal(2, 3 * hidden, inputs),
        "h": normal(2, 3 * hidden, hidden),
        "b": np.zeros((2, 3 * hidden, 1), np.float32),
        "a": normal(hidden, 2 * hidden),
        "v": normal(1, hidden),
        "o": normal(1, 2 * hidden),
        "c": np.zeros(1, np.float32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place; several times as fast as numpy's tanh."""
    np.negative(x, out=x)
    np.exp(np.minimum(x, 80, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _tanh(x: np.ndarray) -> np.ndarray:
    x *= 2
    x = _sigmoid(x)
    x *= 2
    x -= 1
    return x


def gate_inputs(weights: Weights, vectors: np.ndarray) -> np.ndarray:
    """What each word vector (a row) adds to the gates, for both directions."""
    return weights["x"] @ vectors.T + weights["b"]


def forward(weights: Weights, gates: np.ndarray, words: np.ndarray, window: int, keep: bool = False) -> tuple[np.ndarray, tuple | None]:
    """Logits of all windows of ``window`` words: a row for each place in a block where one starts, a column for each block.

    ``words`` has, per block, the columns of ``gates`` to read. With ``keep``,
    also what ``gradients`` needs.
    """
    blocks, length = words.shape
    hidden = weights["h"].shape[2]
    state = np.zeros((2, hidden, blocks), np.float32)
    both = np.empty((length, 2 * hidden, blocks), np.float32)
    columns = np.ascontiguousarray(words.T)
    steps = []
    for t in range(length):
        given = np.empty((2, 3 * hidden, blocks), np.float32)
        np.take(gates[0], columns[t], axis=1, out=given[0], mode="clip")
        np.take(gates[1], columns[length - 1 - t], axis=1, out=given[1], mode="clip")
        own = weights["h"] @ state
        zr = _sigmoid(given[:, : 2 * hidden] + own[:, : 2 * hidden])
        z, r = zr[:, :hidden], zr[:, hidden:]
        new = _tanh(given[:, 2 * hidden :] + r * own[:, 2 * hidden :])
        if keep:
            steps.append((state, z, r, new, own[:, 2 * hidden :]))
        state = new + z * (state - new)
        both[t, :hidden], both[length - 1 - t, hidden:] = state
    seen = _tanh(weights["a"] @ both)
    # The scores are sums of a few bounded terms, so their exponentials stay finite.
    force = np.exp((weights["v"] @ seen)[:, 0])
    worth = force * (weights["o"] @ both)[:, 0]
    starts = length - window + 1
    logits = sum(worth[i : i + starts] for i in range(window)) / sum(force[i : i + starts] for i in range(window)) + weights["c"]
    return logits, (steps, both, seen, force) if keep else None


def gradients(weights: Weights, vectors: np.ndarray, words: np.ndarray, kept: tuple, start: np.ndarray, window: int, error: np.ndarray) -> Weights:
    """Gradients of all weights by one window of each block, which begins at ``start``; ``error`` is the loss's gradient by its logit."""
    steps, both, seen, force = kept
    length, hidden = len(steps), weights["h"].shape[2]
    place = np.arange(length)[:, None] - start
    share = np.where((place >= 0) & (place < window), force, np.float32(0))
    share /= share.sum(axis=0)
    pooled = (share[:, None] * both).sum(axis=0)
    out = {k: np.zeros_like(v) for k, v in weights.items()}
    out["c"][:] = error.sum()
    out["o"] = (pooled @ error)[None]
    to_pooled = weights["o"].T * error
    to_share = (both * to_pooled).sum(axis=1)
    to_score = share * (to_share - (share * to_share).sum(axis=0))
    out["v"] = np.einsum("thn,tn->h", seen, to_score)[None]
    to_seen = to_score[:, None] * weights["v"].T * (1 - seen**2)
    out["a"] = np.einsum("tin,tjn->ij", to_seen, both)
    to_both = share[:, None] * to_pooled + weights["a"].T @ to_seen
    down = np.zeros_like(steps[0][0])
    for t in range(length - 1, -1, -1):
        before, z, r, new, own = steps[t]
        down = down + np.stack([to_both[t, :hidden], to_both[length - 1 - t, hidden:]])
        to_new = down * (1 - z) * (1 - new**2)
        to_z = down * (before - new) * z * (1 - z)
        to_r = to_new * own * r * (1 - r)
        given = np.concatenate([to_z, to_r, to_new], axis=1)
        own_side = np.concatenate([to_z, to_r, to_new * r], axis=1)
        out["x"] += given @ np.stack([vectors[words[:, t]], vectors[words[:, length - 1 - t]]])
        out["b"] += given.sum(axis=2, keepdims=True)
        out["h"] += own_side @ before.transpose(0, 2, 1)
        down = down * z + weights["h"].transpose(0, 2, 1) @ own_side
    return out


class Adam:
    """Adaptive moment steps over a set of weights."""

    def __init__(self, weights: Weights, rate: float) -> None:
        self.weights, self.rate, self.count = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, slopes: Weights) -> None:
        self.count += 1
        for k, g in slopes.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9**self.count), self.square[k] / (1 - 0.99**self.count)
            self.weights[k] -= (self.rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
