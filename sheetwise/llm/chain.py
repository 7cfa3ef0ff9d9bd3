"""A two-label linear-chain conditional random field on flat arrays.

Items (lines or words) of many sequences stand behind one another; ``first``
marks where a sequence starts.  An item has a fixed number of feature ids, and
its score for label 1 against label 0 is the sum of their weights.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Sequences of steps run side by side in the recursions.
LANES = 2048


def _sweep(odds: np.ndarray, step: np.ndarray, start: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Forward messages: the share of label 1 after each item, shape (n,).

    The recursion is linear, so the items are cut into lanes that advance
    together from both possible labels; the true label shares at each lane's
    start are then carried across the lanes and mixed in.  The result is that
    of one pass from left to right, whatever the sequences' lengths.
    """
    n = len(odds)
    lanes = max(1, min(LANES, n // 16))
    steps = -(-n // lanes)
    pad = lanes * steps - n
    odds = np.concatenate([odds, np.ones(pad)]).reshape(lanes, steps).T.copy()
    first = np.concatenate([first, np.zeros(pad, bool)]).reshape(lanes, steps).T.copy()
    out = np.empty((4, steps, lanes))
    a0, a1, b0, b1 = np.ones(lanes), np.zeros(lanes), np.zeros(lanes), np.ones(lanes)
    for k in range(steps):
        new = first[k]
        p00, p01 = np.where(new, start[0], step[0, 0]), np.where(new, start[1], step[0, 1])
        p10, p11 = np.where(new, start[0], step[1, 0]), np.where(new, start[1], step[1, 1])
        a0, a1 = a0 * p00 + a1 * p10, (a0 * p01 + a1 * p11) * odds[k]
        b0, b1 = b0 * p00 + b1 * p10, (b0 * p01 + b1 * p11) * odds[k]
        scale = 1 / (a0 + a1 + b0 + b1)
        a0, a1, b0, b1 = a0 * scale, a1 * scale, b0 * scale, b1 * scale
        out[:, k] = a0, a1, b0, b1
    share = np.empty(lanes)
    at = 0.5
    for i, (x0, x1, y0, y1) in enumerate(out[:, -1].T.tolist()):
        share[i] = at
        zero, one = (1 - at) * x0 + at * y0, (1 - at) * x1 + at * y1
        at = one / (zero + one)
    zero = (1 - share) * out[0] + share * out[2]
    one = (1 - share) * out[1] + share * out[3]
    return np.clip(one / (zero + one), 1e-12, 1 - 1e-12).T.reshape(-1)[:n]


@dataclass
class Chain:
    """Weights of the field; ``fit`` learns them by the exact gradient."""

    weights: np.ndarray
    step: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    start: np.ndarray = field(default_factory=lambda: np.zeros(2))

    def _messages(self, ids: np.ndarray, first: np.ndarray):
        odds = np.exp(np.clip(self.weights[ids].sum(axis=1, dtype=np.float64), -30, 30))
        step, start = np.exp(self.step), np.exp(self.start)
        ahead = _sweep(odds, step, start, first)
        # Backwards, a sequence's last item is its first, and no label is preferred there.
        last = np.append(first[1:], True)
        back = _sweep(odds[::-1], step.T.copy(), np.ones(2), last[::-1])[::-1]
        return odds, step, start, ahead, back

    def marginals(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each item's probability of label 1, given its whole sequence."""
        if not len(first):
            return np.zeros(0)
        odds, _, _, ahead, back = self._messages(ids, first)
        one, zero = ahead * back / odds, (1 - ahead) * (1 - back)
        return one / (one + zero)

    @classmethod
    def fit(cls, ids: np.ndarray, first: np.ndarray, labels: np.ndarray, size: int,
            rounds: int = 80, rate: float = 0.2, ridge: float = 1e-5) -> Chain:
        """Maximum likelihood by full-batch Adam; weights start at zero."""
        chain, n = cls(np.zeros(size)), max(1, len(labels))
        if not len(labels):
            return chain
        flat, width = ids.ravel(), ids.shape[1]
        inner = np.flatnonzero(~first)
        pairs = np.bincount(labels[inner - 1] * 2 + labels[inner], minlength=4).reshape(2, 2)
        starts = np.bincount(labels[first], minlength=2)
        state = [(np.zeros(s), np.zeros(s)) for s in (size, (2, 2), 2)]
        for k in range(1, rounds + 1):
            odds, step, start, ahead, back = chain._messages(ids, first)
            one, zero = ahead * back / odds, (1 - ahead) * (1 - back)
            p = one / (one + zero)
            before, after = ahead[inner - 1], back[inner]
            joint = np.stack([(1 - before) * (1 - after) * step[0, 0], (1 - before) * after * step[0, 1],
                              before * (1 - after) * step[1, 0], before * after * step[1, 1]])
            expected = (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
            begun = p[first].sum()
            slopes = (np.bincount(flat, np.repeat(labels - p, width), size) / n - ridge * chain.weights,
                      (pairs - expected) / n,
                      (starts - [first.sum() - begun, begun]) / n)
            for value, slope, (mean, square) in zip((chain.weights, chain.step, chain.start), slopes, state):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                value += rate * (mean / (1 - 0.9 ** k)) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-8)
        return chain
