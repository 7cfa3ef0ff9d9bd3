import random
import re
import resource

import pyarrow as pa

from sheetwise.llm.decontamination import _scanner, find_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute(text, items):
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for item, body in items:
        own = WORD.findall(lower(body))
        for i in range(max(1, len(own) - 9) if own else 0):
            window = own[i:i + 10]
            for j in range(len(words) - len(window) + 1):
                if words[j:j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found)


# Items and documents are made up for the test.
LONG = "One, two; three four FIVE six seven eight nine ten eleven twelve élan"
ITEMS = [(1, LONG), (10, "Short üne"), (2, ""), (3, None), (None, "nobody's item"), (10, "Short üne"), (4, "--")]
TEXTS = ["zero one two three four five six seven eight nine ten! eleven twelve ÉLAN twelve élan", LONG * 2,
         "so short üne short-üne, shortüne", "nobody s item", "", None, "...", "one two three four five six seven eight nine",
         "x " * 5000 + LONG]


def test_equals_brute_force_in_one_block_and_in_many(spark, documents):
    docs, items = documents(enumerate(TEXTS)), spark.createDataFrame(ITEMS, "item_id bigint, text string")
    want = {i: brute(t, ITEMS) for i, t in enumerate(TEXTS)}
    for limit in (1 << 20, 40):
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_leaks(docs, items, automaton_bytes=limit).collect()}
        assert got == want


def test_shared_stretches_of_random_texts(spark, documents):
    dice = random.Random(6)
    some = lambda size: " ".join(dice.choices("abc", [6, 2, 1], k=size))
    items = [(k, some(dice.randint(1, 40))) for k in range(30)]
    texts = {i: some(20) + " " + dice.choice(items)[1] + " " + some(200) for i in range(60)}
    rows = find_leaks(documents(texts.items()), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == {i: brute(t, items) for i, t in texts.items()}


def test_a_large_benchmark_stays_small():
    dice = random.Random(7)
    words = ["".join(dice.choices("abcdefghij", k=6)) for _ in range(50_000)]
    items = [(str(k), " ".join(dice.choices(words, k=200))) for k in range(700)]        # 1 MB
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    scan = _scanner(items, 10)
    assert scan(pa.array([items[3][1]]))[1].to_pylist() == [["3"]]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 100_000     # kilobytes


def test_hits_point_into_the_original_text(spark, documents):
    items = spark.createDataFrame([(5, "Grüße an alle")], "item_id bigint, text string")
    text = "ö — GRüßE, an\nalle!"
    row = find_leaks(documents([(1, text)]), items).first()
    assert [text[h.start:h.end] for h in row.hits] == ["GRüßE", "an", "alle"]


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert find_leaks(documents([(1, "a b")]), none).first().n_hit == 0
    assert find_leaks(documents([]), none).count() == 0
