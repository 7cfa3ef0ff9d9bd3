"""SentencePiece encoding and decoding of text columns.

Texts fall apart into words, which no piece of the vocabulary reaches beyond.
Each distinct word of a batch is composed with the vocabulary's transducer
once, and the texts are put together from the words' shortest paths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sheetwise.llm.batches import add_columns, strings_of, utf8_bytes
from sheetwise.llm.pieces import SPACE, Pieces, piece_texts, read_model

#: Tokens that are turned into text at once.
DECODED_TOKENS = 1 << 20
#: Bytes of text whose words are looked up together, and words searched side by side.
BATCH_BYTES, BATCH_WORDS = 4 << 20, 1 << 13


def normalize(texts: pa.Array, pieces: Pieces) -> pa.Array:
    """Texts as the vocabulary sees them: characters mapped, its space sign a space, and one before every text."""
    given = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pc.replace_substring(pieces.normaliser(given), SPACE, " ")
    if pieces.squeeze:
        texts = pc.utf8_trim(pc.replace_substring_regex(texts, " {2,}", " "), " ")
    if pieces.prefix:
        some = pc.not_equal(texts if pieces.squeeze else given, "")
        texts = pc.if_else(some, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())), texts)
    return texts


def encode_batch(texts: pa.Array, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts and each text's offsets in them."""
    data, ends = utf8_bytes(normalize(texts, pieces))
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    space, line = data == 32, data == 10
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    cut[ends] = True
    cuts = np.flatnonzero(cut)
    words = strings_of(data, cuts).dictionary_encode()
    codes, (unique, bounds) = words.indices.to_numpy(), _binary(words.dictionary)
    parts, sizes = [], []
    for k in range(0, len(bounds) - 1, BATCH_WORDS):
        some = bounds[k:k + BATCH_WORDS + 1]
        ids, offsets = pieces.best_paths(unique[some[0]:some[-1]], some - some[0])
        parts.append(ids), sizes.append(np.diff(offsets))
    ids, size = np.concatenate(parts), np.concatenate(sizes)
    start, count = (np.cumsum(size) - size)[codes], size[codes]
    total = np.concatenate([[0], np.cumsum(count)])
    place = np.arange(total[-1]) + np.repeat(start - total[:-1], count)
    ids, offsets = ids[place], total[np.searchsorted(cuts, ends)]
    if pieces.fallback:
        return ids, offsets
    # Characters in a row that no piece covers are one unknown piece.
    again = np.append(False, (ids[1:] == pieces.unk) & (ids[:-1] == pieces.unk))
    again[offsets[:-1][np.diff(offsets) > 0]] = False
    return ids[~again], offsets - np.concatenate([[0], np.cumsum(again)])[offsets]


def _binary(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = array.buffers()
    ends = np.frombuffer(offsets, np.int64)[array.offset:array.offset + len(array) + 1]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def encode(docs: DataFrame, model: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``tokens``: the ids of every text's pieces; null and empty texts have none.

    ``model`` is the content of a SentencePiece model file.  The ids are those of
    SentencePiece itself for unigram and byte-pair models alike, also of those
    that map characters first.  Texts of any length are encoded whole.
    """
    def encoder():
        pieces = Pieces(model)

        def compute(texts: pa.Array) -> list:
            ids, offsets = encode_batch(texts, pieces)
            return [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))]
        return compute

    return add_columns(docs, text, "tokens array<int>", encoder, keep, BATCH_BYTES)


def decode(rows: DataFrame, model: bytes, tokens: str = "tokens", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``: the text of every row's token ids (null: empty).

    Bytes that don't make up characters become replacement signs; ids that
    have no text, control signs included, are passed over.
    """
    names = [c for c in (rows.columns if keep is None else keep) if c != "decoded"]
    given = rows.select(*(rows[c] for c in names), rows[tokens].alias("_tokens"))
    schema = T.StructType([f for f in given.schema.fields if f.name != "_tokens"] + [T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proto = read_model(model)
        table, prefix = pa.array(piece_texts(proto), pa.large_binary()), proto.normalizer_spec.add_dummy_prefix
        for whole in batches:
            sizes = pc.fill_null(pc.list_value_length(whole["_tokens"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            part = np.cumsum(sizes + 1) // DECODED_TOKENS
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for start, end in zip(cuts, cuts[1:]):
                batch = whole.slice(start, end - start)
                decoded = _texts(batch["_tokens"].flatten(), sizes[start:end], table, prefix)
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), decoded], [*names, "decoded"])

    return given.mapInArrow(run, schema)


def _texts(ids: pa.Array, sizes: np.ndarray, table: pa.Array, prefix: bool) -> pa.Array:
    """The texts of lists of ids that stand one behind the other."""
    known = pc.if_else(pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(table))), ids, None)
    data, ends = _binary(table.take(known).fill_null(b""))
    bounds = ends[np.concatenate([[0], np.cumsum(sizes)])]
    if prefix:
        opens = bounds[:-1][np.diff(bounds) > 0]
        opens = opens[data[opens] == 32]
        data = np.delete(data, opens)
        bounds = bounds - np.searchsorted(opens, bounds)
    joined = strings_of(data, bounds)
    try:
        return joined.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode(errors="replace") for t in joined.to_pylist()], pa.string())
