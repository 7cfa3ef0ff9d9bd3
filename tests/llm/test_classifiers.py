"""Made-up documents: plain ones, junk ones, and ones with invented rude words."""

from itertools import product

import numpy as np
import pytest

from sheetwise.llm.chain import Chain
from sheetwise.llm.quality import fit_quality, score_quality
from sheetwise.llm.toxicity import fit_toxicity, score_toxicity

WORDS = "the river runs past an old mill where people bake bread and talk about rain".split()
ODD = [(9001, ""), (9002, None), (9003, "\n\n \n"), (9004, "word " * 30000)]


def plain(rng, n=60):
    words = rng.choice(WORDS, n)
    return ".\n".join(" ".join(words[i:i + 12]) for i in range(0, n, 12))


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    model = Chain(rng.normal(size=9), rng.normal(size=(2, 2)), rng.normal(size=2))
    ids, first = rng.integers(0, 9, (10, 3)), np.isin(np.arange(10), [0, 4, 5])
    want = np.zeros(10)
    for a, b in ((0, 4), (4, 5), (5, 10)):
        total = 0
        for labels in product((0, 1), repeat=b - a):
            score = model.start[labels[0]] + sum(y * model.weights[ids[a + k]].sum() for k, y in enumerate(labels))
            weight = np.exp(score + sum(model.step[x, y] for x, y in zip(labels, labels[1:])))
            total += weight
            want[a:b] += weight * np.array(labels)
        want[a:b] /= total
    assert model.marginals(ids, first) == pytest.approx(want)
    longer = np.tile(ids, (900, 1)), np.tile(first, 900)          # many lanes
    assert model.marginals(*longer) == pytest.approx(np.tile(want, 900))


def test_quality_on_held_out_documents(spark, documents):
    rng = np.random.default_rng(4)
    texts = [(i, plain(rng) if i % 3 else plain(rng).replace(" ", " ### ").upper()) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    docs = documents(texts + ODD)
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels, per_class=60)).collect()}
    assert len(scores) == 304 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))


def test_toxicity_on_held_out_documents(spark, documents):
    rng = np.random.default_rng(6)
    def text(i):
        words = plain(rng).split(" ")
        if i % 3 == 0:
            words[7] = str(rng.choice(["Grumblor", "snarkwit,", "grumbloring"]))
        return " ".join(words)
    texts = [(i, text(i)) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    docs = documents(texts + ODD)
    rows = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, labels, per_class=60)).collect()}
    assert all((rows[i].score >= 0.5) == (i % 3 == 0) for i in range(200, 300))
    assert rows[9001].score == rows[9002].score == 0 and rows[9004].score < 0.5
    for i in range(201, 300, 3):
        (span,) = rows[i].toxic_spans
        assert dict(texts)[i][span.start:span.end].lower() in ("grumblor", "snarkwit", "grumbloring")


def test_nothing_to_learn_from(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = documents([(1, "a b"), (2, None)])
    assert [r.score for r in score_quality(docs, fit_quality(docs, none)).collect()] == pytest.approx([0.5, 0.5])
    assert [r.score for r in score_toxicity(docs, fit_toxicity(docs, none)).collect()] == pytest.approx([0, 0], abs=1e-6)
