import os
import time

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from sheetwise.llm.pieces import Pieces
from sheetwise.llm.tokenization import decode, encode, encode_batch

TEXTS = ["Hello  world\nnew   line.", "", None, " a ", "     ", "tab\there\r\n\n\nx", "Ünïcödé — 北京 😀😀 \u0001", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
         "<s> </s> <0x41> <unk>", "x" * 3000 + " " * 70 + "yz", "1234567890 3.14159, (e.g.) it's", "ſtraße İstanbul"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def random_texts():
    rng = np.random.default_rng(8)
    signs = list("abcdeinorst  \n.,ÄéжП1240-'") + [" the", "ing", "tion", "  ", "😀"]
    return ["".join(rng.choice(signs, 80)) for _ in range(400)]


def test_ids_equal_sentencepiece_for_a_byte_pair_model(model):
    texts = TEXTS + random_texts()
    ids, offsets = encode_batch(pa.array(texts), Pieces(model))
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert ids[a:b].tolist() == own.encode(text or ""), text


def test_paths_cost_what_sentencepiece_finds_for_a_unigram_model(model):
    """The same pieces under a unigram model with made-up log probabilities."""
    proto = model_pb2.ModelProto()
    proto.ParseFromString(model)
    proto.trainer_spec.model_type = 1
    for rank, piece in enumerate(proto.pieces):
        piece.score = -float(np.log(rank + 10)) - 0.001 * (rank % 7)
    own = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = TEXTS + random_texts()
    ids, offsets = encode_batch(pa.array(texts), Pieces(proto.SerializeToString()))
    cost = lambda tokens: sum(own.get_score(int(t)) for t in tokens if not own.is_byte(int(t)))
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert cost(ids[a:b]) == pytest.approx(cost(own.encode(text or "")), abs=1e-3), text


MAPPED = ["ＡＢＣ ①½ ﬁne e\u0301a\u0308o\u0327\u0301 \u00a0\u00a0x\u3000y ", "①" * 500 + "½\u0301", "\u0001\u0002", "\ttab\r\nline ", "ﾊﾟ ㌔ ™ … \u200b z", "\u00a0"]


@pytest.mark.parametrize("squeeze,fallback", [(True, True), (True, False), (False, True)])
@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_ids_equal_sentencepiece_for_a_model_that_maps_characters(model, rule, squeeze, fallback):
    spec = model_pb2.ModelProto()
    spec.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
    proto = model_pb2.ModelProto()
    proto.ParseFromString(model)
    proto.normalizer_spec.precompiled_charsmap = spec.normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = squeeze
    if not fallback:
        proto.trainer_spec.byte_fallback = False
        for piece in proto.pieces:
            if piece.type == 6:
                piece.type = 5          # unused
    texts = TEXTS + MAPPED + random_texts()
    ids, offsets = encode_batch(pa.array(texts), Pieces(proto.SerializeToString()))
    own = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert ids[a:b].tolist() == own.encode(text or ""), text


def test_long_texts_without_spaces(model):
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(list(signs), size)) for signs, size in
             [("etaoinshrdlu", 320_000), ("ab", 5000), ("的一是不了人我在有他这中大来上", 60_000), ("aéß", 9000), ("x", 20_000)]]
    pieces = Pieces(model)
    start = time.perf_counter()
    first = encode_batch(pa.array(texts[:1]), pieces)[0]
    assert time.perf_counter() - start < 5
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert first.tolist() == own.encode(texts[0])
    ids, offsets = encode_batch(pa.array(texts), pieces)
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert ids[a:b].tolist() == own.encode(text)


def test_decoding_gives_the_text_back(documents, model):
    docs = documents(enumerate(TEXTS))
    rows = decode(encode(docs, model), model).collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert all(r.text == TEXTS[r.doc_id] and r.score == "kept" for r in rows)


def test_odd_tokens_decode(spark, model):
    rows = spark.createDataFrame([(1, [3 + 0xC3, 99999, -1, 1]), (2, None), (3, [])], "id int, tokens array<int>")
    assert {r.id: r.decoded for r in decode(rows, model).collect()} == {1: "�", 2: "", 3: ""}
