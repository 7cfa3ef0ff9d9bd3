from itertools import combinations

import numpy as np
import xxhash

from sheetwise.llm.simhash import connect, drop_near_duplicates, fingerprint, link_cells, grid_keys, near_duplicates, with_least

WORDS = "alder birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew".split()


def plain_fingerprint(text, size=4):
    """Bit by bit, straight from the definition."""
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
             .replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows):
    prints = {i: plain_fingerprint(t) for i, t in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                root[a] = root[b] = min(root[a], root[b])
    return {i: (prints[i], root[i]) for i in prints}


def made_up_rows():
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(WORDS, 120)) for _ in range(6)]
    texts = ["", None, "   ", "Oak", "oak", "elm oak", "Ünder oak\tthe\nELM tree", base[0], base[0].upper()]
    for text in base:
        words = text.split()
        for k in range(8):
            words[int(rng.integers(120))] = str(rng.choice(WORDS))
            texts.append(" ".join(words))
    return list(enumerate(texts, start=10))


def test_fingerprints_and_components_equal_brute_force(documents):
    rows = made_up_rows()
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(documents(rows)).collect()}
    assert got == plain_components(rows)
    assert len({c for _, c in got.values()}) < len(rows) - 20


def test_every_near_pair_shares_a_cell():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**63, 500, np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << rng.integers(0, 64, 500, np.uint64)
    assert (grid_keys(a.view(np.int64), 4) == grid_keys(b.view(np.int64), 4)).any(axis=1).all()


def test_cells_stay_small():
    """Unrelated fingerprints hardly ever meet, so comparisons grow with the fingerprints and not with their square."""
    keys = grid_keys(np.random.default_rng(2).integers(0, 2**63, 50_000, np.uint64).view(np.int64), 4).ravel()
    assert len(np.unique(keys)) > 0.999 * len(keys)


def test_the_least_of_a_large_group(spark):
    rows = spark.range(5000).selectExpr("if(id < 4000, 1, id) as a", "5000 - id as b")
    got = {(r.a, r.m) for r in with_least(rows, "a", "b", "m").collect()}
    assert got == {(1, 1001)} | {(i, 5000 - i) for i in range(4000, 5000)}


def test_a_large_cell_is_linked_by_a_star():
    prints = np.array([0, *(1 << k for k in range(40)), 2**63 + 2**62 + 2**61 + 2**60 + 2**59 + 2**58], np.uint64)
    leaf, root = link_cells(np.zeros(len(prints), np.int64), prints, 4)
    assert len(leaf) == 40 and set(root.tolist()) == {0}


def test_connect_follows_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.root for r in connect(links).collect()}
    assert got == {**dict.fromkeys(range(1, 31), 0), 101: 100}


def test_one_row_of_each_component_stays(documents):
    rows = [(3, "a b c d e"), (1, "A b c d e"), (1, "A b c d e"), (None, "unlike all others here"), (None, "x"), (7, None)]
    docs = documents(rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "unlike all others here"), (0, "x"), (1, "A b c d e"), (7, "")]


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0
