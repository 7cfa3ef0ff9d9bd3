"""Licence scans against brute force and on altered notices (the texts are made up from public notices)."""

import random
import re

import pytest

from sheetwise.llm.licences import NAMES, NOTICES, Index, Template, document_frequencies, find_licences, words_of

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def places(text, phrase):
    words, own = WORD.findall((text or "").lower()), phrase.lower().split()
    return [i for i in range(len(words)) if words[i:i + len(own)] == own]


def test_names_equal_brute_force(spark, documents):
    dice = random.Random(5)
    parts = ["MIT", "License", "license", "Apache", "general", "Public", "GPL", "é", "mit-license", "x"]
    rows = [(i, dice.choice([" ", "\n", ", "]).join(dice.choices(parts, k=dice.randint(0, 60)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "MIT License " * 30_000), (903, "license"), (904, "mit"), (903, "license")]
    texts = dict(rows)
    got = find_licences(documents(rows), keep=["doc_id"]).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.n_words == len(WORD.findall((texts[row.doc_id] or "").lower()))
        for k, name in enumerate(NAMES):
            assert [m.start for m in row.licences if m.template == k] == places(texts[row.doc_id], name.text)


@pytest.mark.parametrize("template", [t for t in NOTICES if t.phrases])
def test_reformatted_notices_are_found(template):
    index = Index(NAMES + NOTICES, {})
    body = template.text.replace(" ", "\n * ").upper()
    for text in (template.text, f"Copyright (c) 2001 Some One. {body} and so on", f"{template.text} {template.text}"):
        found = [f for f in index.find(words_of(text)) if (NAMES + NOTICES)[f[0]] == template]
        assert len(found) == 1 + (text == f"{template.text} {template.text}")
        assert all(share == 1 for *_, share in found)


def test_a_notice_needs_its_key_phrases():
    index = Index(NOTICES, {})
    text = NOTICES[0].text
    assert [f[3] for f in index.find(words_of(text.replace("merge, publish, ", "")))] == [pytest.approx(1 - 2 / len(words_of(text)))]
    assert index.find(words_of(text.replace("free of charge", "for a fee"))) == []


def test_rarest_words_are_indexed(documents):
    docs = documents([(1, "mit dem Zug"), (2, "mit MIT"), (3, "license"), (4, None)])
    counts = document_frequencies(docs, {b"mit", b"license", b"x"})
    assert counts == {b"mit": 2, b"license": 1}
    assert list(Index((Template("mit", "MIT License"),), counts).postings) == [b"license"]


def test_clashing_columns_and_no_rows(documents):
    docs = documents([(1, "the MIT License")]).withColumnRenamed("score", "licences")
    assert find_licences(docs).columns == ["doc_id", "text", "n_words", "licences"]
    assert find_licences(docs.limit(0)).count() == 0
