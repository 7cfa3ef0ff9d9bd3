"""SentencePiece's character map as a transducer that rewrites texts before they meet the pieces.

The map is stored as a double-array trie.  Its rules are read out once; at every
character the longest rule that matches is applied, as the transducer's only path.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sheetwise.llm.batches import Hasher, strings_of, utf8_bytes


def read_rules(packed: bytes) -> dict[bytes, bytes]:
    """Source and target of every rule of a packed character map.

    The format: the trie's size in bytes, the trie in units of 32 bits, and the
    targets, each with a zero behind it.  A unit holds its label in the lowest
    byte, whether it ends a source in bit 8, and the way to its children above.
    """
    if not packed:
        return {}
    size = int.from_bytes(packed[:4], "little")
    units, targets = np.frombuffer(packed[4:4 + size], "<u4"), packed[4 + size:]
    labels = np.arange(1, 256, dtype=np.uint32)

    def base(at: np.ndarray) -> np.ndarray:
        unit = units[at]
        return at ^ (unit >> 10 << ((unit & 512) >> 6))

    rules, bases, names = {}, base(np.zeros(1, np.uint32)), [b""]
    while len(bases):
        child = bases[:, None] ^ labels
        inside = child < len(units)
        row, label = np.nonzero(inside & ((units[np.where(inside, child, 0)] & 0x800000FF) == labels))
        at = child[row, label]
        names = [names[r] + bytes([b + 1]) for r, b in zip(row.tolist(), label.tolist())]
        bases = base(at)
        for k in np.flatnonzero(units[at] >> 8 & 1).tolist():
            start = int(units[bases[k]] & 0x7FFFFFFF)
            rules[names[k]] = targets[start:targets.index(0, start)]
    return rules


class Normaliser:
    """The compiled rules; without any, texts stay as they are."""

    def __init__(self, packed: bytes):
        rules = read_rules(packed)
        sources = list(rules)
        self.sizes = np.unique([len(s) for s in sources]).astype(int)[::-1] if rules else []
        data, ends = np.frombuffer(b"".join(sources), np.uint8), np.cumsum([0, *map(len, sources)])
        hashes = Hasher(data)(ends[:-1], ends[1:]) if rules else np.zeros(0, np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.targets = [rules[sources[k]] for k in order.tolist()]
        #: ASCII characters that a rule of ASCII characters alone begins with.
        self.plain = np.zeros(256, bool)
        self.plain[[s[0] for s in sources if s.isascii()]] = True

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Texts with every rule applied, from left to right; null counts as empty."""
        data, ends = utf8_bytes(texts)
        if not self.targets or not len(data):
            return texts
        first = (data & 0xC0) != 0x80
        wide = data >= 128
        at = np.flatnonzero(first & (wide | np.append(wide[1:], False) | self.plain[data]))
        stop = ends[np.searchsorted(ends, at, side="right")]
        rule, size, hashed = np.full(len(at), -1), np.zeros(len(at), np.int64), Hasher(data)
        for length in self.sizes:
            free = np.flatnonzero((rule < 0) & (at + length <= stop))
            key = hashed(at[free], at[free] + length)
            found = np.minimum(np.searchsorted(self.hashes, key), len(self.hashes) - 1)
            same = self.hashes[found] == key
            rule[free[same]], size[free[same]] = found[same], length
        some = np.flatnonzero(rule >= 0)
        raw, pieces, lengths, done = data.tobytes(), [], np.ones(len(data), np.int64), 0
        for start, length, target in zip(at[some].tolist(), size[some].tolist(), rule[some].tolist()):
            if start >= done:                       # else a longer rule took this character already
                new = self.targets[target]
                pieces += [raw[done:start], new]
                done = start + length
                lengths[start:done] = 0
                lengths[start] = len(new)
        pieces.append(raw[done:])
        moved = np.concatenate([[0], np.cumsum(lengths)])
        return strings_of(np.frombuffer(b"".join(pieces), np.uint8), moved[ends], pa.large_string())
