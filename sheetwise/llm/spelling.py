"""Spelling variants: words one edit apart, found through a reduced alphabet.

Letters are hashed to a few symbols.  An edit of a word is at most one edit of
its reduced form, and reduced forms have few neighbours, so all of them can be
listed.  Words whose reduced forms are neighbours are then compared as written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwise.llm.batches import add_columns, utf8_bytes

#: Letters are A to Z and the accented ones of Latin-1; only A to Z change case.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = "0123456"
#: Letter positions whose neighbours leave a task together.
BLOCK = 1 << 15

_ALPHABET = LOWER + "".join(map(chr, range(0xC0, 0x100)))
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, len(SYMBOLS), np.uint64)


def find_words(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row for each run of letters in each text, lower-cased in ``word``; null texts have none."""
    runs = F.regexp_extract_all(docs[text], F.lit(LETTERS), F.lit(0))
    return (docs.select(*(docs[c] for c in keep), F.explode(runs).alias("word"))
            .withColumn("word", F.translate("word", UPPER, LOWER)))


def reduced(word: str) -> Column:
    """The word with each letter replaced by its symbol; other characters count as the first symbol."""
    symbols = "".join(SYMBOLS[ord(c) % len(SYMBOLS)] for c in _ALPHABET)
    return F.regexp_replace(F.translate(word, _ALPHABET, symbols), f"[^{SYMBOLS}]", SYMBOLS[0])


class _Codes:
    """64-bit codes of the words in ``data`` and of any change to them, in constant time each.

    A word's code is a polynomial over its symbols' values.  Different words can
    share one, which costs a comparison but loses nothing.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.symbols, self.offsets = data - ord(SYMBOLS[0]), offsets
        n = len(data) + 1
        self.up, self.down = (np.full(n, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        for powers in (self.up, self.down):
            powers[0] = 1
            np.cumprod(powers, out=powers)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_VALUES[self.symbols] * self.up[:-1], out=self.sums[1:])

    def words(self) -> np.ndarray:
        start = self.offsets[:-1]
        return (self.sums[self.offsets[1:]] - self.sums[start]) * self.down[start]

    def neighbours(self, block: int = BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(word's number, code) of every word and of all words one edit from it, each once."""
        yield np.arange(len(self.offsets) - 1), self.words()
        owners = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets) + 1)
        for k in range(0, len(owners), block):
            owner = owners[k:k + block]
            at = np.arange(k, k + len(owner)) - owner           # one more place for the end of each word before
            start, end = self.offsets[owner], self.offsets[owner + 1]
            before, after = self.sums[at] - self.sums[start], self.sums[end] - self.sums[at]
            last = np.where(at > start, self.symbols[at - 1], -1)
            symbol = self.symbols[np.minimum(at, len(self.symbols) - 1)].astype(int)
            inner = np.flatnonzero(at < end)
            # Of equal letters in a row only the first is dropped; no letter is added behind its like.
            drop = inner[symbol[inner] != last[inner]]
            where, codes = [drop], [before[drop] + (self.sums[end[drop]] - self.sums[at[drop] + 1]) * self.down[1]]
            for new, value in enumerate(_VALUES):
                put = np.flatnonzero(last != new)
                where.append(put), codes.append(before[put] + value * self.up[at[put]] + after[put] * self.up[1])
                swap = inner[symbol[inner] != new]
                where.append(swap)
                codes.append(before[swap] + after[swap] + (value - _VALUES[symbol[swap]]) * self.up[at[swap]])
            where = np.concatenate(where)
            yield owner[where], np.concatenate(codes) * self.down[start[where]]


def _near_codes(words: DataFrame) -> DataFrame:
    """(code, near) for the distinct reduced words in ``reduced``: each one's code and its neighbourhood's."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _Codes(*utf8_bytes(batch["reduced"]))
            own = codes.words().view(np.int64)
            for owner, near in codes.neighbours():
                yield pa.RecordBatch.from_arrays([pa.array(own[owner]), pa.array(near.view(np.int64))], ["code", "near"])
    return words.select("reduced").distinct().mapInArrow(spread, "code bigint, near bigint")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all pairs of ``words`` (word, n) that differ by exactly one edit.

    An edit inserts, deletes or replaces one code point.  Each pair stands in
    both directions.
    """
    coded = add_columns(words.withColumn("reduced", reduced("word")), "reduced", "code bigint",
                        lambda: lambda texts: [_Codes(*utf8_bytes(texts)).words().view(np.int64)]).checkpoint()
    other = coded.select(F.col("word").alias("near_word"), F.col("n").alias("near_n"), F.col("code").alias("near"))
    return (_near_codes(coded).join(other, "near").join(coded, "code")
            .where((F.col("word") != F.col("near_word")) & (F.levenshtein("word", "near_word", 1) == 1))
            .select("word", "n", F.col("near_word").alias("near"), "near_n").distinct())


def follow(links: DataFrame) -> DataFrame:
    """(word, root): where the ``links`` (word, form) lead from each word; they must hold no cycle.

    Each round doubles the links that are followed at once.
    """
    state = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = state.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        state = (state.join(onward, "root", "left")
                 .select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint())
        if state.where("_moved").isEmpty():
            return state.drop("_moved")
        state = state.drop("_moved")


def group_spellings(words: DataFrame, least_length: int = 6, least_count: int = 5, dominance: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n): each frequent word, how often it occurs and what it is a variant of.

    ``words`` has a row for each occurrence in ``word``.  Words of fewer code
    points than ``least_length`` or fewer occurrences than ``least_count``, and
    null, are left out.  ``form`` is the most frequent of the ``n_near`` words one
    edit away (ties: the first in code-point order), if it is at least
    ``dominance`` times as frequent, else null; ``root`` is where the forms lead.
    Very long words are compared like others.
    """
    if dominance < 2:
        raise ValueError("a form must be more frequent than its variants")
    counted = (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
               .where(F.col("n") >= least_count).checkpoint())
    best = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    named = counted.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    close = F.col("form_n") >= F.col("n") * dominance
    named = named.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                         F.when(close, F.col("best.near")).alias("form"), F.when(close, F.col("form_n")).alias("form_n")).checkpoint()
    return (named.join(follow(named.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
