"""Passages of benchmark items found in documents with one Aho-Corasick automaton.

Texts are reduced to lower-case words between single spaces.  The automaton
holds each item cut into blocks of five words, one of which lies whole in any ten
words of it.  A document is scanned once for all blocks.  What it shares with the
item around a block is then measured, and mapped back to the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.llm.batches import WORD_BYTES, add_columns, utf8_bytes

WINDOW_WORDS = 10
#: Bytes of benchmark text in one automaton, which has at most one node (some 60 bytes)
#: for each; more text takes further passes.
AUTOMATON_BYTES = 4 << 20

def _scanner(items: list[tuple[str | None, str | None]], size: int):
    """A function from texts to each one's word count, items found and hit words' bounds."""
    names = [item for item, _ in items]
    bodies = [(text or "").encode().translate(WORD_BYTES).split() for _, text in items]
    owners: dict[bytes, list[tuple[int, int]]] = {}
    for k, words in enumerate(bodies):
        block = (size + 1) // 2 if len(words) >= size else max(1, len(words))
        for start in range(0, len(words) - block + 1, block):
            owners.setdefault(b" %s " % b" ".join(words[start:start + block]), []).append((k, start))
    automaton = ahocorasick.Automaton()
    for block, places in owners.items():
        automaton.add_word(block.decode("latin-1"), (block.count(b" ") - 1, places))
    if owners:
        automaton.make_automaton()

    def shared(words: list[bytes], hits: list[tuple[int, int, list]]) -> Iterator[tuple[int, int, int]]:
        """(item, start, end) of the stretches that words share with an item, each long enough to count."""
        done: dict[tuple[int, int], int] = {}
        for start, length, places in hits:
            for k, place in places:
                if done.get((k, start - place), 0) > start:
                    continue                    # this block lies in a stretch that was measured already
                own, a, b, i, j = bodies[k], start, start + length, place, place + length
                while a and i and words[a - 1] == own[i - 1]:
                    a, i = a - 1, i - 1
                while b < len(words) and j < len(own) and words[b] == own[j]:
                    b, j = b + 1, j + 1
                done[k, start - place] = b
                if b - a >= min(size, len(own)):
                    yield k, a, b

    def scan(texts: pa.Array) -> list:
        data, ends = utf8_bytes(texts)
        raw = data.tobytes()
        n_words, found, spans = [], [], []
        for a, b in zip(ends.tolist(), ends[1:].tolist()):
            folded = raw[a:b].translate(WORD_BYTES)
            words = folded.split()
            line = f" {b' '.join(words).decode('latin-1')} "
            n_words.append(len(words))
            hits = list(automaton.iter(line)) if owners else []
            if not hits:
                found.append([]), spans.append([])
                continue
            gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
            hit = np.zeros(len(words), bool)
            ids: set = set()
            ends_at = np.searchsorted(gaps, [at for at, _ in hits]).tolist()
            for k, start, end in shared(words, [(last - length, length, places)
                                                for last, (_, (length, places)) in zip(ends_at, hits)]):
                hit[start:end] = True
                ids.add(names[k])
            solid = np.frombuffer(b" " + folded + b" ", np.uint8) != 32
            turns = np.diff(solid.astype(np.int8))
            points = np.concatenate([[0], np.cumsum((data[a:b] & 0xC0) != 0x80)])
            starts, stops = points[np.flatnonzero(turns == 1)[hit]], points[np.flatnonzero(turns == -1)[hit]]
            found.append(sorted(i for i in ids if i is not None))
            spans.append([{"start": i, "end": j} for i, j in zip(starts.tolist(), stops.tolist())])
        return [pa.array(n_words, pa.int64()), pa.array(found, pa.list_(pa.string())),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
    return scan


FIELDS = "n_words bigint, _found array<string>, _hits array<struct<start:int,end:int>>"
ADDED = ("n_words", "n_hit", "items", "hits")


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None,
               size: int = WINDOW_WORDS, automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Add what each row shares with the benchmark's ``item_id, text`` rows.

    ``n_words`` counts the text's words and ``n_hit`` those inside a window that
    occurs; ``hits`` has the latter's bounds in code points, and ``items`` the
    ids of the items concerned, sorted as strings.  A null text has no words;
    an item without an id is looked for but not named.

    A benchmark beyond ``automaton_bytes`` is cut into blocks by hash.  Each
    block is one pass over the documents, and a word hit in any pass is hit.
    """
    texts = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // automaton_bytes))
    names = [c for c in (docs.columns if keep is None else keep) if c not in ADDED]
    rows = docs.select(*names, docs[text].alias("_scan"))
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = [tuple(r) for r in part.toLocalIterator()]
        earlier = block > 0
        carried = names + ["_scan"] * (block + 1 < blocks) + ["items", "hits"] * earlier
        rows = add_columns(rows, "_scan", FIELDS, lambda items=items: _scanner(items, size), carried)
        rows = (rows.withColumn("items", F.array_union("items", "_found") if earlier else F.col("_found"))
                .withColumn("hits", F.array_union("hits", "_hits") if earlier else F.col("_hits"))
                .drop("_found", "_hits"))
        if block + 1 < blocks:
            rows = rows.checkpoint()
    return rows.select(*names, "n_words", F.size("hits").cast("bigint").alias("n_hit"),
                       F.array_sort("items").alias("items"), F.array_sort("hits").alias("hits"))
