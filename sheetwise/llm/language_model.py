"""Document log probabilities from a lattice of subword pieces.

The pieces are those of an existing vocabulary.  Their probabilities start from
the vocabulary's own order and are set to the counts expected in the training
documents, with every segmentation of every word weighted by its probability.
A text's probability is the product over its words of the sum over all their
segmentations, and of an end.  A plain word model's score is given beside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwise.llm.batches import Hasher, add_columns, slices, strings_of, utf8_bytes
from sheetwise.llm.pieces import Pieces
from sheetwise.llm.tokenization import _binary

#: A word with one in this many tokens, or more, is looked up in a table on every
#: executor; there can be no more such words than this.  The others are joined.
FREQUENT = 100_000
BATCH_BYTES, BATCH_WORDS = 8 << 20, 1 << 13
#: Added to each piece's expected count.
SMOOTHING = 0.1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes, and each word's start, end and text."""
    data, ends = utf8_bytes(texts)
    data = _LOWER[data]
    solid = np.concatenate([[False], ~_SPACE[data], [False]])
    heads = np.zeros(len(data) + 1, bool)
    heads[ends] = True
    begin = np.flatnonzero(solid[1:-1] & (~solid[:-2] | heads[:-1]))
    finish = np.flatnonzero(solid[1:-1] & (~solid[2:] | heads[1:])) + 1
    return data, begin, finish, np.searchsorted(ends, begin, side="right") - 1


def count_words(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """(word, trained, seen): how often each word occurs in training texts and in all."""
    schema = "word binary, trained bigint, seen bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", BATCH_BYTES)):
            data, begin, finish, row = _words(batch["text"])
            # A word's bytes and those up to the next word's start are cut apart again by taking every other range.
            cuts = np.append(np.stack([begin, finish], axis=1).ravel(), len(data))
            words = strings_of(data[cuts[0]:], cuts - cuts[0]).take(pa.array(np.arange(0, 2 * len(begin), 2))).dictionary_encode()
            codes, n = words.indices.to_numpy(), len(words.dictionary)
            taught = pc.fill_null(batch["training"], False).to_numpy(zero_copy_only=False)[row]
            yield pa.RecordBatch.from_arrays(
                [words.dictionary.cast(pa.binary()), pa.array(np.bincount(codes[taught], minlength=n)),
                 pa.array(np.bincount(codes, minlength=n))], ["word", "trained", "seen"])

    return (docs.select(docs[text].alias("text"), training.alias("training")).mapInArrow(run, schema)
            .groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen")))


def _spaced(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words with the space that opens them in the vocabulary."""
    return _binary(pc.binary_join_element_wise(pa.scalar(b" ", pa.large_binary()), words.cast(pa.large_binary()),
                                               pa.scalar(b"", pa.large_binary())))


def first_scores(pieces: Pieces) -> np.ndarray:
    """Log probabilities by Zipf's law from the vocabulary's order, before any counts."""
    share = 1 / (np.arange(pieces.size + 1) + 10.0)
    return np.log(share / share.sum())


def fit_pieces(words: DataFrame, model: bytes, documents: int) -> tuple[np.ndarray, float]:
    """Log probabilities of the pieces and of an end, from the counts expected in ``words``.

    Each task returns one count for each piece it met, so what reaches the
    driver is bounded by the vocabulary.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        scores, total = first_scores(pieces), np.zeros(pieces.size + 1)
        for batch in batches:
            for k in range(0, len(batch), BATCH_WORDS):
                part = batch.slice(k, BATCH_WORDS)
                data, ends = _spaced(part["word"])
                total += pieces.likelihood(data, ends, scores, part["trained"].to_numpy().astype(float))[1]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["piece", "count"])

    rows = (words.where("trained > 0").select("word", "trained").mapInArrow(run, "piece bigint, count double")
            .groupBy("piece").agg(F.sum("count")).collect())
    counts = np.full(Pieces(model).size + 1, SMOOTHING)
    for piece, count in rows:
        counts[piece] += count
    whole = counts.sum() + documents + SMOOTHING
    scores = np.log(counts / whole)
    scores[-1] -= np.log(256)                       # an unknown character's bytes are equally likely
    return scores, float(np.log((documents + SMOOTHING) / whole))


def score_documents(docs: DataFrame, model: bytes, training: Column, text: str = "text",
                    keep: list[str] | None = None, frequent: int = FREQUENT) -> DataFrame:
    """Add ``n_tokens, n_known, train_tokens, base_score, score`` to every row.

    Tokens are a text's lower-case words and one end; null texts count as
    empty.  ``n_known`` counts those that occur in training.  ``base_score`` is
    the log10 probability under add-one word counts, ``score`` that under the
    pieces.  ``model`` is the content of a SentencePiece model file.
    """
    flagged = docs.withColumn("_training", F.coalesce(training, F.lit(False)))
    words = count_words(flagged, F.col("_training"), text).checkpoint()
    documents = flagged.where("_training").count()
    sums = words.agg(F.sum("trained"), F.count(F.when(F.col("trained") > 0, 1)), F.sum("seen")).first()
    tokens, kinds, seen = (sums[0] or 0) + documents, sums[1] + (documents > 0), sums[2] or 0
    scores, end = fit_pieces(words, model, documents)
    rarest = float(np.log10(tokens + kinds + 1))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            for k in range(0, len(batch), BATCH_WORDS):
                part = batch.slice(k, BATCH_WORDS)
                data, ends = _spaced(part["word"])
                count = part["trained"].to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(Hasher(data)(ends[:-1] + 1, ends[1:]).view(np.int64)), pa.array((count > 0).astype(np.int32)),
                     pa.array(np.log10(count + 1.0) - rarest), pa.array(pieces.likelihood(data, ends, scores) / np.log(10)),
                     part["seen"]], ["word", "known", "base", "rated", "seen"])

    rated = words.mapInArrow(rate, "word bigint, known int, base double, rated double, seen bigint").checkpoint()
    table = rated.where(F.col("seen") * frequent >= seen).toPandas().sort_values("word")
    common = [table[c].to_numpy() for c in ("word", "known", "base", "rated")]

    def look_up():
        def compute(texts: pa.Array) -> list:
            data, begin, finish, row = _words(texts)
            hashes, n = Hasher(data)(begin, finish).view(np.int64), len(texts)
            at = np.minimum(np.searchsorted(common[0], hashes), max(0, len(common[0]) - 1))
            found = common[0][at] == hashes if len(common[0]) else np.zeros(len(hashes), bool)
            sums = [np.bincount(row[found], values[at[found]], n) for values in common[1:]]
            rest = np.concatenate([[0], np.cumsum(np.bincount(row[~found], minlength=n))]).astype(np.int32)
            return [np.bincount(row, minlength=n) + 1, *sums,
                    pa.ListArray.from_arrays(pa.array(rest), pa.array(hashes[~found]))]
        return compute

    names = [c for c in (docs.columns if keep is None else keep)
             if c not in ("n_tokens", "n_known", "train_tokens", "base_score", "score")]
    read = add_columns(flagged.withColumn("_row", F.monotonically_increasing_id()), text,
                       "n_tokens bigint, _known double, _base double, _rated double, _rare array<bigint>", look_up,
                       [*names, "_row"]).checkpoint()
    # No word left here has more than one in ``frequent`` tokens, so no key of this join is hot.
    rare = (read.select("_row", F.explode("_rare").alias("word")).join(rated.hint("shuffle_hash"), "word")
            .groupBy("_row").agg(F.sum("known").alias("k"), F.sum("base").alias("b"), F.sum("rated").alias("r")))
    zero = F.lit(0.0)
    return read.join(rare, "_row", "left").select(
        *names, "n_tokens", (F.col("_known") + F.coalesce("k", F.lit(0)) + int(documents > 0)).cast("bigint").alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("_base") + F.coalesce("b", zero) + float(np.log10(documents + 1)) - rarest).alias("base_score"),
        (F.col("_rated") + F.coalesce("r", zero) + end / float(np.log(10))).alias("score"))
