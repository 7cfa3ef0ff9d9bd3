"""Document quality from lines labelled good or bad by a conditional random field.

A line is described by the make-up of its characters and words and by that of
the lines beside it.  The field labels all lines of a document together, and
the document's quality is the mean of its lines' probabilities of being good,
weighted by their length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sheetwise.llm.batches import Hasher, add_columns, utf8_bytes
from sheetwise.llm.chain import Chain
from sheetwise.llm.labelled import labelled_sample

#: Levels that each measure of a line is rounded to.
LEVELS = 8
#: Documents of either class that the field is fitted on.
SAMPLE_PER_CLASS = 3000

_KINDS = np.zeros(256, np.uint8)            # 0: ASCII marks other than the common ones below
_KINDS[np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)] = 1
_KINDS[np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)] = 2
_KINDS[np.frombuffer(b"0123456789", np.uint8)] = 3
_KINDS[np.frombuffer(b" \t\n\v\f\r", np.uint8)] = 4
_KINDS[np.frombuffer(b".,;:'\"()-", np.uint8)] = 5
_KINDS[128:] = 6                            # parts of other letters and signs


def _levels(share: np.ndarray) -> np.ndarray:
    """0 for none, then steps that are fine near 0 and near 1."""
    return np.where(share <= 0, 0, np.searchsorted([0.02, 0.08, 0.2, 0.4, 0.7, 0.95], share) + 1)


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature ids (lines x features), whether a line opens a document, and line lengths.

    Every text has one line at least, so an empty one is judged as an empty line.
    """
    data, ends = utf8_bytes(texts)
    opens = np.concatenate([ends[:-1], np.flatnonzero(data == 10) + 1])
    order = np.argsort(opens, kind="stable")
    starts, first = opens[order], (order < len(ends) - 1)
    stops = np.append(starts[1:], len(data))
    length = stops - starts

    kinds = _KINDS[data]
    def count(mask):
        sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(mask, out=sums[1:])
        return (sums[stops] - sums[starts]).astype(np.float64)

    solid = np.maximum(count(kinds != 4), 1)
    # Words, their repeats in a row, and how many of a line's words are new in it.
    space = np.concatenate([[True], kinds == 4, [True]])
    heads = np.zeros(len(data) + 1, bool)
    heads[ends[:-1]] = True
    begin = np.flatnonzero((space[:-2] | heads[:-1]) & ~space[1:-1])
    finish = np.minimum(np.flatnonzero((space[2:] | heads[1:]) & ~space[1:-1]) + 1, len(data))
    words = Hasher(data)(begin, finish)
    line = np.searchsorted(starts, begin, side="right") - 1
    n_words = np.bincount(line, minlength=len(starts)).astype(np.float64)
    again = np.bincount(line[1:][(words[1:] == words[:-1]) & (line[1:] == line[:-1])], minlength=len(starts))
    mixed = words ^ (line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(mixed, kind="stable")
    mixed = mixed[order]
    fresh = order[np.append(True, mixed[1:] != mixed[:-1])[:len(mixed)]]
    new = np.bincount(line[fresh], minlength=len(starts))
    some = np.maximum(n_words, 1)
    measures = [
        _levels(count(kinds == 0) / solid),
        _levels(count(kinds == 2) / solid),
        _levels(count(kinds == 3) / solid),
        _levels(count(kinds == 5) / solid),
        _levels(count(data == 124) / some),
        _levels(again / some),
        _levels(1 - new / some),
        np.minimum(np.log2(n_words + 1), LEVELS - 1).astype(np.int64),
        np.clip(solid / some - 1, 0, 14).astype(np.int64) // 2,
    ]
    own = np.stack(measures, axis=1)
    # A neighbour outside the document counts as a level of its own.
    before, after = np.full_like(own, LEVELS), np.full_like(own, LEVELS)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first], after[np.append(first[1:], True)] = LEVELS, LEVELS
    ids = np.concatenate([own, before, after], axis=1) + np.arange(3 * own.shape[1]) * (LEVELS + 1)
    return ids.astype(np.int32), first, length


FEATURES = 3 * 9 * (LEVELS + 1)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Chain:
    """Fit the field on a sample of labelled documents; each line takes its document's label.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad).
    Only line features reach the driver, of ``2 * per_class`` documents.
    """
    def features():
        def compute(texts):
            ids, first, length = line_features(texts)
            cuts = np.append(np.flatnonzero(first), len(first))
            return [pa.array([ids[a:b].astype(np.int16).tobytes() for a, b in zip(cuts, cuts[1:])])]
        return compute

    sample = labelled_sample(docs, labels, "quality", per_class)
    rows = add_columns(sample, "text", "lines binary", features, keep=["doc_id", "label"])
    rows = sorted((r.doc_id, bytes(r.lines), r.label) for r in rows.toLocalIterator())
    parts = [np.frombuffer(lines, np.int16).reshape(-1, FEATURES // (LEVELS + 1)) for _, lines, _ in rows]
    if not parts:
        return Chain(np.zeros(FEATURES))
    sizes = np.array([len(p) for p in parts])
    first = np.zeros(sizes.sum(), bool)
    first[np.cumsum(sizes) - sizes] = True
    return Chain.fit(np.concatenate(parts).astype(np.int32), first,
                     np.repeat([label for *_, label in rows], sizes), FEATURES)


def score_quality(docs: DataFrame, model: Chain, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``bad_lines`` (count) to every row.

    Null and empty texts are scored as one empty line; a line's weight is its
    length in bytes plus one.  An untrained model gives 0.5 everywhere.
    """
    def scorer():
        def compute(texts):
            ids, first, length = line_features(texts)
            good = model.marginals(ids, first)
            cuts = np.flatnonzero(first)
            if not len(cuts):
                return [np.zeros(0), np.zeros(0, np.int64)]
            weight = length + 1.0
            score = np.add.reduceat(good * weight, cuts) / np.add.reduceat(weight, cuts)
            return [np.clip(score, 0, 1), np.add.reduceat((good < 0.5).astype(np.int64), cuts)]
        return compute

    return add_columns(docs, text, "score double, bad_lines bigint", scorer, keep)
