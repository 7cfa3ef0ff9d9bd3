"""Spelling variants against brute force over all pairs of words (the words are made up)."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sheetwise.llm.spelling import find_words, follow, group_spellings, near_words


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def expected(words, length, count, times):
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if len(w) >= length and c >= count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= times * n[w] else None
    def root(w):
        while form[w] is not None:
            w = form[w]
        return w
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.fixture
def words():
    dice = random.Random(3)
    base = ["".join(dice.choices("abéÿo", k=dice.randint(2, 9))) for _ in range(60)]
    made = [w for i, w in enumerate(base) for _ in range(1 + i * i // 40)]
    for w in list(made):
        for _ in range(dice.randint(0, 2)):
            k, new = dice.randrange(len(w)), dice.choice("abéÿo÷")
            w = dice.choice([w[:k] + w[k + 1:], w[:k] + new + w[k:], w[:k] + new + w[k + 1:]])
            made.append(w)
            if not w:
                break
    return made + ["", None, None, "b" * 5000, "b" * 5001, "b" * 5001] * 2 + ["日本語日本語", "日本語日本"] * 2


@pytest.mark.parametrize("length,count,times", [(1, 1, 2), (3, 2, 3), (0, 1, 5)])
def test_groups_equal_brute_force(spark, words, length, count, times):
    rows = spark.createDataFrame([(w, 7) for w in words], "word string, n int").repartition(5)
    got = group_spellings(rows, length, count, times).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == expected(words, length, count, times)


def test_words_are_runs_of_letters(documents):
    rows = find_words(documents([(1, "Ça VA-t’il ÉTÉ x2y\n"), (2, None), (3, ""), (4, "1 2")])).collect()
    assert [tuple(r) for r in rows] == [(1, w) for w in ("Ça", "va", "t", "il", "ÉtÉ", "x", "y")]


def test_long_chains_lead_to_their_end(spark):
    links = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(21)], "word string, form string")
    assert {r.root for r in follow(links).collect()} == {"w21"}


def test_no_words(spark):
    none = spark.createDataFrame([], "word string")
    assert group_spellings(none).count() == 0
    assert near_words(none.groupBy("word").agg(F.count("*").alias("n"))).count() == 0
