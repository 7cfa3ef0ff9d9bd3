"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is embedded as 32 counts of set bits, one for each segment of two
bits.  The Manhattan distance of two embeddings never exceeds the number of
bits in which the fingerprints differ.  Within distance ``d``, at most ``d`` of
the eight bytes, and so of the eight groups of four counts, can differ.  The grid
cells over every choice of ``8 - d`` groups bring all near pairs together, also
when each cell is split by the bytes behind its counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.llm.batches import add_columns, utf8_bytes

SHINGLE_WORDS = 4
MAX_BITS = 4
#: The seed of Spark's own xxhash64.
SEED = 42

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint as an unsigned number; 0 if it has no words.

    A bit is set if it is set in more than half of the shingles' hashes,
    repeats included.  A text of fewer words than ``size`` is one shingle.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= size:
        return digest(line, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())],
                      "<u8")
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                     size: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (64 bits as a signed number) to every row; null counts as empty."""
    def maker():
        def compute(texts: pa.Array) -> list:
            data, ends = utf8_bytes(texts)
            raw = data.tobytes()
            return [np.array([fingerprint(raw[a:b], size) for a, b in zip(ends.tolist(), ends[1:].tolist())],
                             np.uint64).view(np.int64)]
        return compute
    return add_columns(docs, text, "fingerprint bigint", maker, keep)


# A byte's four counts of 0 to 2 as one number in base 3, and the distances between such numbers.
_COUNTS = np.array([[(b >> s & 1) + (b >> s + 1 & 1) for s in (0, 2, 4, 6)] for b in range(256)])
_CELL = _COUNTS @ [1, 3, 9, 27]
_VALUES = np.stack([np.arange(81) // p % 3 for p in (1, 3, 9, 27)], axis=1)
_APART = np.abs(_VALUES[:, None] - _VALUES[None]).sum(axis=2)


def _cells(prints: np.ndarray) -> np.ndarray:
    return _CELL[prints.view(np.uint8).reshape(-1, 8)]


def grid_keys(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Each fingerprint's grid cells, one for every choice of unchanged groups.

    Equal bytes have equal counts, so the chosen bytes name both the cell and
    the part of it.  Cells of equal counts alone would fill up with the square
    of the number of documents.
    """
    parts = prints.view(np.uint8).reshape(-1, 8).astype(np.uint64)
    choices = list(combinations(range(8), max(0, 8 - max_bits)))
    keys = np.zeros((len(prints), len(choices)), np.uint64)
    for k, groups in enumerate(choices):
        for g in groups:
            keys[:, k] = keys[:, k] * np.uint64(256) + parts[:, g]
        keys[:, k] = keys[:, k] * np.uint64(len(choices)) + np.uint64(k)
    return keys.view(np.int64)


def link_cells(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a cell, reduced to a star for each connected set.

    ``keys`` is sorted.  Rows are compared with the next, the one after it, and
    so on while the cell lasts; pairs already connected in the cell are skipped.
    """
    root, at, cells = np.arange(len(keys)), np.arange(len(keys)), _cells(prints)
    for shift in range(1, len(keys)):
        at = at[at + shift < len(keys)]
        at = at[keys[at] == keys[at + shift]]
        if not len(at):
            break
        a = at[root[at] != root[at + shift]]
        b = a + shift
        near = _APART[cells[a], cells[b]].sum(axis=1) <= max_bits
        a, b = a[near], b[near]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        a, b = a[near], b[near]
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while not np.array_equal(root, up := root[root]):
                root = up
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
    leaf = np.flatnonzero(root != np.arange(len(root)))
    return prints[leaf], prints[root[leaf]]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has distinct values in ``fingerprint``.  Every near pair is
    connected through the links, though not each has a link of its own.
    """
    pair = pa.schema([("cell", pa.int64()), ("fingerprint", pa.int64())])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            keys = grid_keys(values.astype(np.int64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(values, keys.shape[1]))], schema=pair)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = prints = np.zeros(0, np.int64)
        def found(keys, prints):
            a, b = link_cells(keys, prints.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
        for batch in batches:
            keys = np.concatenate([keys, batch["cell"].to_numpy()])
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy()])
            if len(keys):
                whole = np.searchsorted(keys, keys[-1])     # the last cell may go on in the next batch
                yield found(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        yield found(keys, prints)

    return (prints.select("fingerprint").mapInArrow(spread, "cell bigint, fingerprint bigint")
            .repartition("cell").sortWithinPartitions("cell", "fingerprint")
            .mapInArrow(link, "a bigint, b bigint").distinct())


#: Tasks that the rows of one key are spread over.
SPREAD = 64


def with_least(rows: DataFrame, key: str, value: str, least: str) -> DataFrame:
    """Add ``least``, the smallest ``value`` of all rows with the row's ``key``.

    A key's rows are dealt to parts and only the parts' results meet, so a key
    that a large share of all rows has doesn't end up in one task.
    """
    parts = rows.withColumn("_part", F.pmod(F.xxhash64(value), F.lit(SPREAD)))
    found = (parts.groupBy(key, "_part").agg(F.min(value).alias(least))
             .groupBy(key).agg(F.min(least).alias(least), F.collect_list("_part").alias("_part"))
             .withColumn("_part", F.explode("_part")))
    return parts.join(found, [key, "_part"]).drop("_part")


def connect(links: DataFrame) -> DataFrame:
    """(node, root) for the nodes of ``links`` (a, b) that aren't roots: their component's smallest nodes.

    Each round hangs the neighbours of a node on the smallest of them, first
    for the larger ones and then for the smaller ones, until every component is a
    star.  The number of rounds grows with the logarithm of a component's size.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (with_least(both, "a", "b", "m").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        small = with_least(large, "a", "b", "m")
        edges = (small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(small.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, row_key, fingerprint, component_id, representative) of every row.

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits,
    and ``component_id`` is the smallest id reachable.  ``row_key`` is a hash of
    id and text, and ``representative`` the (no_id, doc_id, row_key) of the row
    that stands for the component; rows without an id can do so only among
    themselves.  Copies meet as one fingerprint, so their number costs nothing.
    """
    keyed = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("_text"), _row_key(docs, text, doc_id).alias("row_key"))
    prints = add_fingerprints(keyed, "_text", ["doc_id", "row_key"], size).checkpoint()
    best = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    nodes = prints.groupBy("fingerprint").agg(F.min(best).alias("best"))
    roots = connect(near_links(nodes, max_bits)).withColumnRenamed("node", "fingerprint")
    named = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")).checkpoint()
    names = with_least(named, "root", "best", "representative").select("fingerprint", "representative")
    return prints.join(names, "fingerprint").select(
        "doc_id", "row_key", "fingerprint", F.col("representative.doc_id").alias("component_id"), "representative")


def _row_key(docs: DataFrame, text: str, doc_id: str):
    return F.xxhash64(docs[doc_id].isNull(), docs[doc_id], docs[text])


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that stand for their component, one for each."""
    kept = (near_duplicates(docs, text, doc_id, **options)
            .select(F.col("representative.row_key").alias("_row")).distinct())
    return (docs.withColumn("_row", _row_key(docs, text, doc_id)).join(kept, "_row")
            .dropDuplicates(["_row", doc_id]).select(*docs.columns))
