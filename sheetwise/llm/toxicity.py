"""Toxic spans tagged word by word with a conditional random field.

The field's evidence for a word is the word itself, its first letters (which
reach unseen endings of a known stem) and the words beside it.  Its marginal
probabilities give the spans' offsets and, taken together, the document's score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sheetwise.llm.batches import Hasher, add_columns, utf8_bytes
from sheetwise.llm.chain import Chain
from sheetwise.llm.labelled import labelled_sample

#: Slots of the weight table that hashed features share.
SLOTS = 1 << 18
#: Documents of either class that the field is fitted on.
SAMPLE_PER_CLASS = 1500
#: What a feature's clean documents weigh against its toxic ones, and the least
#: balance at which it can explain why a document is toxic.
CLEAN_WEIGHT, LEAST_BALANCE = 20, 3

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
_PREFIXES = (4, 5, 6)


def word_features(texts: pa.Array):
    """Feature ids (words x 4), whether a word opens a document, its row, and its byte range.

    Words are runs of letters in lower case.  Feature 0 is the whole word, the
    others are its first 4, 5 and 6 bytes; slot 0 stands for none.
    """
    data, ends = utf8_bytes(texts)
    data = _LOWER[data]
    letter = np.concatenate([[False], _LETTER[data], [False]])
    heads = np.zeros(len(data) + 1, bool)
    heads[ends] = True
    begin = np.flatnonzero(letter[1:-1] & (~letter[:-2] | heads[:-1]))
    finish = np.flatnonzero(letter[1:-1] & (~letter[2:] | heads[1:])) + 1
    row = np.searchsorted(ends, begin, side="right") - 1
    hashed = Hasher(data)
    ids = np.zeros((len(begin), 1 + len(_PREFIXES)), np.int32)
    for k, size in enumerate((None, *_PREFIXES)):
        stop = finish if size is None else np.minimum(begin + size, finish)
        slot = (hashed(begin, stop) + np.uint64(k * 0x51ED27)) % np.uint64(SLOTS - 1) + np.uint64(1)
        ids[:, k] = slot if size is None else np.where(finish - begin >= size, slot, 0)
    first = np.append(True, row[1:] != row[:-1])[:len(row)]
    return ids, first, row, begin, finish, ends


def label_words(ids: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Word labels from document labels: the words that explain the toxic documents.

    ``doc`` numbers each word's document from 0, and ``toxic`` has the documents'
    labels.  A feature's balance is the number of toxic documents it occurs in,
    less ``CLEAN_WEIGHT`` for each clean one.  The feature of highest balance
    explains a toxic document, and every word of a toxic document that has an
    explaining feature is labelled 1.
    """
    pairs = np.unique((doc[:, None].astype(np.int64) * SLOTS + ids).ravel())
    pairs = pairs[pairs % SLOTS > 0]
    of, slot = pairs // SLOTS, pairs % SLOTS
    balance = (np.bincount(slot[toxic[of] == 1], minlength=SLOTS)
               - CLEAN_WEIGHT * np.bincount(slot[toxic[of] == 0], minlength=SLOTS))
    balance[0] = 0
    best = np.zeros(len(toxic), np.int64)
    np.maximum.at(best, of, balance[slot])
    explains = np.zeros(SLOTS, bool)
    explains[slot[(toxic[of] == 1) & (balance[slot] == best[of]) & (best[of] >= LEAST_BALANCE)]] = True
    return (explains[ids].any(axis=1) & (toxic[doc] == 1)).astype(np.int64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Chain:
    """Fit the field on the words of a sample of labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (1 toxic, 0 not).
    The feature ids of ``2 * per_class`` documents' words reach the driver.
    """
    def features():
        def compute(texts):
            ids, first, row, *_ = word_features(texts)
            cuts = np.searchsorted(row, np.arange(len(texts) + 1))
            return [pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())]
        return compute

    sample = labelled_sample(docs, labels, "toxic", per_class)
    rows = add_columns(sample, "text", "words binary", features, keep=["doc_id", "label"])
    rows = sorted((r.doc_id, bytes(r.words), r.label) for r in rows.toLocalIterator())
    parts = [np.frombuffer(words, np.int32).reshape(-1, 1 + len(_PREFIXES)) for _, words, _ in rows]
    if not sum(map(len, parts)):
        return Chain(np.zeros(SLOTS, np.float32), start=np.array([0.0, -30.0]), step=np.array([[0.0, -30.0]] * 2))
    return fit_words(parts, np.array([label for *_, label in rows]))


def fit_words(parts: list[np.ndarray], toxic: np.ndarray) -> Chain:
    """Fit on one feature array for each document."""
    ids, doc = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    words = label_words(ids, doc, toxic)
    first = np.append(True, doc[1:] != doc[:-1])
    model = Chain.fit(ids, first, words, SLOTS, rounds=30, rate=0.5, ridge=1e-7)
    model.weights = model.weights.astype(np.float32)
    return model


def score_toxicity(docs: DataFrame, model: Chain, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` and ``toxic_spans`` (start and end in code points) to every row.

    The score is the probability that a word at least is toxic, with words taken
    as independent given their marginals.  A text without words, null included,
    scores 0.  Neighbouring toxic words form one span.
    """
    def scorer():
        def compute(texts):
            ids, first, row, begin, finish, ends = word_features(texts)
            p = model.marginals(ids, first)
            score = -np.expm1(np.bincount(row, np.log1p(-np.minimum(p, 1 - 1e-12)), len(texts)))
            spans: list[list] = [[] for _ in range(len(texts))]
            hits = np.flatnonzero(p >= 0.5)
            if len(hits):
                data, _ = utf8_bytes(texts)
                points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                last = -2
                for i in hits.tolist():
                    start, end = points[[begin[i], finish[i]]] - points[ends[row[i]]]
                    if last == i - 1 and not first[i]:
                        spans[row[i]][-1]["end"] = int(end)
                    else:
                        spans[row[i]].append({"start": int(start), "end": int(end)})
                    last = i
            return [np.clip(score, 0, 1), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
        return compute

    return add_columns(docs, text, "score double, toxic_spans array<struct<start:int,end:int>>", scorer, keep)
