import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetwise.llm.language_model import fit_pieces, first_scores, score_documents
from sheetwise.llm.pieces import Pieces

TEXTS = ["The cat sat on the mat", "the dog\tsat\non THE log", "", None, "a cat and a dog", "ünseen wörds 北", "the " * 400, "zebra"]
TRAINED = {0, 1, 2, 4, 6}


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def all_paths(word, texts, scores, size):
    """The word's probability, summed over its segmentations one by one."""
    total = 0.0 if word else 1.0
    for end in range(1, len(word) + 1):
        if word[:end] in texts:
            total += math.exp(scores[texts[word[:end]]]) * all_paths(word[end:], texts, scores, size)
    return total


def test_likelihood_sums_over_all_segmentations(model):
    pieces = Pieces(model)
    alive = {pieces.texts[i]: int(i) for i in pieces.ids}
    words, scores = [b" the", b" catalogue", b"ing", b" a"], first_scores(pieces)
    data = np.frombuffer(b"".join(words), np.uint8)
    got = pieces.likelihood(data, np.cumsum([0, *map(len, words)]), scores)
    assert got == pytest.approx([math.log(all_paths(w, alive, scores, pieces.size)) for w in words])


@pytest.mark.parametrize("frequent", [1, 100_000])         # every word joined, and every word looked up
def test_base_scores_equal_plain_counts(documents, model, frequent):
    rows = score_documents(documents(enumerate(TEXTS)), model, F.col("doc_id").isin(*TRAINED), frequent=frequent).collect()
    words = [(t or "").lower().split() for t in TEXTS]
    counts = Counter(w for i in TRAINED for w in words[i] + ["<end>"])
    tokens, kinds = sum(counts.values()), len(counts)
    assert len(rows) == len(TEXTS)
    for r in rows:
        own = words[r.doc_id] + ["<end>"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), tokens)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (tokens + kinds + 1)) for w in own))
        assert -1e6 < r.score < 0


def test_probabilities_sum_to_one(spark, model):
    words = spark.createDataFrame([(bytearray(b"cat"), 3, 3), (bytearray(b"dog"), 0, 2)], "word binary, trained long, seen long")
    scores, end = fit_pieces(words, model, 2)
    scores[-1] += math.log(256)
    assert np.exp(scores).sum() + math.exp(end) == pytest.approx(1)
