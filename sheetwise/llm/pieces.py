"""A vocabulary of text pieces as a weighted transducer over bytes.

The transducer has an arc for each piece, and one that passes over a character
the vocabulary lacks.  Composed with an input, it gives a lattice whose paths
are the input's segmentations.  All inputs of a batch are composed and searched
side by side, in the tropical semiring for the best path and in the log
semiring for the sum over all paths.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from sheetwise.llm.batches import Hasher
from sheetwise.llm.normaliser import Normaliser

#: How the vocabulary writes a space.
SPACE = "▁"
#: Bytes from which an input without a break is searched in windows, their step and how far they overlap.
LONG, STEP, OVERLAP = 2048, 512, 96
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6


def piece_texts(proto) -> list[bytes]:
    """What each piece stands for; empty for control signs."""
    def text(piece) -> bytes:
        if piece.type == _BYTE:
            return bytes([int(piece.piece[3:5], 16)])
        return piece.piece.replace(SPACE, " ").encode() if piece.type == _NORMAL else b""
    return [text(p) for p in proto.pieces]


def read_model(serialized: bytes):
    """A SentencePiece model file's content."""
    proto = model_pb2.ModelProto()
    proto.ParseFromString(serialized)
    return proto


@dataclass
class Lattice:
    """Arcs by the place in their stretch where they end, in steps of one byte.

    A stretch is the part of an input between two places that every path passes;
    ``first`` has each input's first one.  Places number the bytes of all
    stretches, with one more for each one's start.
    """

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    steps: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    places: int
    first: np.ndarray


class Pieces:
    """The compiled vocabulary of a SentencePiece model."""

    def __init__(self, serialized: bytes):
        proto = read_model(serialized)
        norm, kind = proto.normalizer_spec, proto.trainer_spec.model_type
        if not norm.escape_whitespaces or kind not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models that write spaces as a sign can be compiled")
        self.normaliser, self.fallback = Normaliser(norm.precompiled_charsmap), proto.trainer_spec.byte_fallback
        self.prefix, self.squeeze = norm.add_dummy_prefix, norm.remove_extra_whitespaces
        self.texts = piece_texts(proto)
        self.unk = next((i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN), proto.trainer_spec.unk_id)
        self.bytes = np.full(256, self.unk, np.int32)
        for i, p in enumerate(proto.pieces):
            if p.type == _BYTE:
                self.bytes[self.texts[i][0]] = i
        self.size = self.unknown = len(self.texts)
        if any(b" " in t.lstrip(b" ") or (b"\n" in t and len(t) > 1) for t in self.texts):
            raise ValueError("a piece goes on after a word's end")
        normal = np.array([p.type == _NORMAL for p in proto.pieces])
        scores = np.array([p.score for p in proto.pieces])
        self.weights = np.append(-scores, 10 - scores[normal].min())
        self.merges = kind == _BPE
        if self.merges:
            normal &= self._merge_order(normal, scores)
            self.weights[:] = 0       # the acceptor of pairs leaves one path, so weights can't matter
        ids = np.flatnonzero(normal)
        self.sizes = np.append([len(t) for t in self.texts], 0)
        data = np.frombuffer(b"".join(self.texts[i] for i in ids), np.uint8)
        ends = np.cumsum(self.sizes[ids])
        hashes = Hasher(data)(ends - self.sizes[ids], ends)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], ids[order].astype(np.int32)
        self.lengths = np.unique(self.sizes[ids])
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def _merge_order(self, normal: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Learn how each piece comes about; returns which pieces can come about at all.

        ``left`` and ``right`` are the parts a piece is last merged from, ``rank``
        the order of merges, and ``joins`` the rank at which two parts would merge.
        """
        names = {self.texts[i].decode(): int(i) for i in np.flatnonzero(normal)}
        self.rank = np.append(np.unique(-scores, return_inverse=True)[1], -1)
        self.left, self.right = np.full((2, self.size + 1), -1)
        alive, keys, ranks = np.zeros(self.size, bool), [], []
        for text, piece in names.items():
            parts, whole = list(text), [None]
            while len(parts) > 1:
                found = [(self.rank[names[t]], k) for k in range(len(parts) - 1) if (t := parts[k] + parts[k + 1]) in names]
                if not found:
                    break
                k = min(found)[1]
                whole = parts[k:k + 2]
                parts[k:k + 2] = ["".join(whole)]
            alive[piece] = len(parts) == 1
            if len(text) > 1 and alive[piece]:
                self.left[piece], self.right[piece] = (names.get(w, self.size) for w in whole)
            for k in range(1, len(text)):
                if text[:k] in names and text[k:] in names:
                    keys.append(names[text[:k]] * (self.size + 1) + names[text[k:]])
                    ranks.append(self.rank[piece])
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = np.array(keys)[order], np.array(ranks)[order]
        self.never = self.rank.max() + 1
        self.seen, self.fits = np.full(1 << 20, -1), np.zeros(1 << 20, bool)
        return alive

    def _joins(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * (self.size + 1) + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], self.never)

    def follows(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves ``a`` and ``b`` side by side.

        The merges that made both are undone, the latest first.  Whenever the
        parts then at the border would have merged earlier than that, the pair
        can't occur.  Answers are kept in a table of fixed size.
        """
        keys = a.astype(np.int64) * (self.size + 1) + b
        slot = (keys * 0x9E3779B1 >> 7) & (len(self.seen) - 1)
        new = np.flatnonzero(self.seen[slot] != keys)
        out = self.fits[slot]
        if len(new):
            unique, back = np.unique(keys[new], return_inverse=True)
            x, y = unique // (self.size + 1), unique % (self.size + 1)
            fits = self._joins(x, y) == self.never
            todo = np.flatnonzero(fits)
            x, y = x[todo], y[todo]
            while len(todo):
                made_x, made_y = np.where(self.left[x] >= 0, self.rank[x], -1), np.where(self.left[y] >= 0, self.rank[y], -1)
                go = np.maximum(made_x, made_y) >= 0
                todo, x, y, made_x, made_y = todo[go], x[go], y[go], made_x[go], made_y[go]
                first = made_x > made_y             # of equal merges, the left one comes first
                x, y = np.where(first, self.right[x], x), np.where(first, y, self.left[y])
                join = self._joins(x, y)
                good = np.where(first, join >= made_x, join > made_y)
                fits[todo[~good]] = False
                todo, x, y = todo[good], x[good], y[good]
            out[new] = fits[back]
            self.seen[slot[new]], self.fits[slot[new]] = keys[new], out[new]
        return out

    def compose(self, data: np.ndarray, offsets: np.ndarray) -> Lattice:
        """The lattice of inputs that stand one behind the other in ``data``."""
        sizes = np.diff(offsets)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        stop = offsets[1:][owner]
        begins = np.flatnonzero((data & 0xC0) != 0x80)
        hashed, known = Hasher(data), np.zeros(len(data), bool)
        width = np.diff(np.append(begins, len(data)))
        source, length, piece = [], [], []
        at, room, wide = begins, stop[begins] - begins, width
        for size in self.lengths.tolist():
            fits = room >= size
            at, room, wide = at[fits], room[fits], wide[fits]
            key = hashed(at, at + size)
            some = np.flatnonzero(self.maybe[key >> np.uint64(44)])
            key = key[some]
            found = np.minimum(np.searchsorted(self.hashes, key), len(self.hashes) - 1)
            same = self.hashes[found] == key
            some = some[same]
            source.append(at[some]), piece.append(self.ids[found[same]])
            length.append(np.full(len(some), size))
            known[at[some[wide[some] == size]]] = True
        lone = ~known[begins]
        source.append(begins[lone]), length.append(width[lone])
        piece.append(np.full(lone.sum(), self.unknown, np.int32))
        source, length, piece = map(np.concatenate, (source, length, piece))
        # Where no arc passes over a place, all paths meet: what lies on its two sides can be searched at once.
        over = np.cumsum(np.bincount(source + 1, minlength=len(data) + 1) - np.bincount(source + length, minlength=len(data) + 1))
        cuts = np.flatnonzero(over[:len(data) + 1] == 0)
        first = np.searchsorted(cuts, offsets)
        sizes = np.diff(cuts)
        owner, offsets = np.repeat(np.arange(len(sizes)), sizes), cuts
        step = source + length - offsets[owner[source]]
        order = np.argsort(step.astype(np.uint16) if step.max(initial=0) < 1 << 16 else step, kind="stable")
        source, length, piece, step = source[order], length[order], piece[order], step[order]
        source = source + owner[source]             # one more place for each input before
        steps = np.searchsorted(step, np.arange(1, (step[-1] if len(step) else 0) + 2))
        starts = offsets[:-1] + np.arange(len(sizes))
        return Lattice(source, source + length, piece, steps, starts, starts + sizes, len(data) + len(sizes), first)

    def best_paths(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces on every input's shortest path, and the offsets of each input's.

        A character that the vocabulary lacks is given by the pieces of its bytes
        (or the unknown piece for each).
        """
        parts, at = [], 0
        for k in np.flatnonzero(np.diff(offsets) > LONG).tolist() if self.merges else []:
            parts.append(self._search(data[offsets[at]:offsets[k]], offsets[at:k + 1] - offsets[at]))
            parts.append(self._in_windows(data[offsets[k]:offsets[k + 1]]))
            at = k + 1
        parts.append(self._search(data[offsets[at]:], offsets[at:] - offsets[at]))
        sizes = np.concatenate([np.diff(ends) for _, ends in parts])
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([[0], np.cumsum(sizes)])

    def _in_windows(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The path of one long input for a byte-pair model, from windows that are searched side by side.

        Merging leaves just one sequence of pieces whose neighbours all fit, so
        windows that share a piece can be joined there.  Without one, the input
        is searched as a whole.
        """
        begins = np.flatnonzero((data & 0xC0) != 0x80)
        edges = np.append(begins, len(data))
        start = np.unique(edges[np.searchsorted(edges, np.arange(0, len(data), STEP))])
        start = start[start < len(data)]
        stop = edges[np.searchsorted(edges, np.minimum(np.append(start[1:], len(data)) + OVERLAP, len(data)))]
        width = stop - start
        ends = np.concatenate([[0], np.cumsum(width)])
        ids, bounds = self._search(data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], width)], ends)
        kept, places = [], []
        for k, begin in enumerate(start.tolist()):
            own = ids[bounds[k]:bounds[k + 1]]
            size = np.maximum(self.sizes[own], 1)
            place = begin + np.cumsum(size) - size
            if k:
                shared = np.intersect1d(places[-1] * (self.size + 1) + kept[-1], place * (self.size + 1) + own)
                if not len(shared):
                    return self._search(data, np.array([0, len(data)]))
                joint = shared[len(shared) // 2] // (self.size + 1)
                kept[-1], places[-1] = kept[-1][places[-1] < joint], places[-1][places[-1] < joint]
                own, place = own[place >= joint], place[place >= joint]
            kept.append(own), places.append(place)
        path = np.concatenate(kept)
        return path, np.array([0, len(path)])

    def _search(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        net = self.compose(data, offsets)
        cost, arc = np.full(net.places, np.inf), np.full(net.places, -1)
        cost[net.starts] = 0
        last = np.full(net.places, -1)
        for a, b in zip(net.steps, net.steps[1:]):
            source, target, piece = net.source[a:b], net.target[a:b], net.piece[a:b]
            total = cost[source] + self.weights[piece]
            if self.merges:
                inner = np.flatnonzero((last[source] >= 0) & np.isfinite(total))
                total[inner[~self.follows(last[source[inner]], piece[inner])]] = np.inf
            np.minimum.at(cost, target, total)
            win = np.flatnonzero((total == cost[target]) & np.isfinite(total))
            arc[target[win]], last[target[win]] = a + win, piece[win]
        at, live = net.ends.copy(), np.flatnonzero(net.ends > net.starts)
        owners, pieces, places, widths = [], [], [], []
        while len(live):
            used = arc[at[live]]
            owners.append(live), pieces.append(net.piece[used])
            places.append(net.source[used] - live), widths.append(at[live] - net.source[used])
            at[live] = net.source[used]
            live = live[at[live] > net.starts[live]]
        if not owners:
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        owners, pieces, places, widths = (np.concatenate(x[::-1]) for x in (owners, pieces, places, widths))
        order = np.argsort(owners, kind="stable")
        owners, pieces, places = owners[order], pieces[order], places[order]
        copies = np.where(pieces == self.unknown, widths[order], 1)
        lone = np.repeat(pieces == self.unknown, copies)
        offset = np.arange(len(lone)) - np.repeat(np.cumsum(copies) - copies, copies)
        owners, pieces = np.repeat(owners, copies), np.repeat(pieces, copies)
        pieces[lone] = self.bytes[data[(np.repeat(places, copies) + offset)[lone]]]
        counts = np.bincount(owners, minlength=len(net.starts))
        return pieces, np.concatenate([[0], np.cumsum(counts)])[net.first]

    def likelihood(self, data: np.ndarray, offsets: np.ndarray, scores: np.ndarray,
                   expect: np.ndarray | None = None):
        """The log of each input's probability, summed over all its segmentations.

        ``scores`` has the log probability of each piece, and last that of a byte
        of an unknown character.  With ``expect``, a weight for each input, the
        pieces' expected counts are returned as well.
        """
        net = self.compose(data, offsets)
        weight = scores[net.piece] * np.where(net.piece == self.unknown, net.target - net.source, 1)
        ahead = np.full(net.places, -np.inf)
        ahead[net.starts] = 0
        total = np.zeros(net.places)
        for a, b in zip(net.steps, net.steps[1:]):
            target, value = net.target[a:b], ahead[net.source[a:b]] + weight[a:b]
            np.maximum.at(ahead, target, value)
            top = ahead[target]
            np.add.at(total, target, np.exp(value - top))
            ahead[target] = top + np.log(total[target])
        result = ahead[net.ends]
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(net.first))
        whole = np.bincount(owner, result, len(offsets) - 1)
        if expect is None:
            return whole
        expect = expect[owner]
        back = np.full(net.places, -np.inf)
        back[net.ends] = 0
        for a, b in zip(net.steps[-2::-1], net.steps[:0:-1]):
            source = net.source[a:b]                # no two arcs of a step leave the same place
            back[source] = np.logaddexp(back[source], weight[a:b] + back[net.target[a:b]])
        owner = np.searchsorted(net.starts, net.source, side="right") - 1
        share = np.exp(ahead[net.source] + weight + back[net.target] - result[owner]) * expect[owner]
        return whole, np.bincount(net.piece, share, self.size + 1)

