"""SentencePiece encoding against the model's own encoder and an exhaustive search, and exact decoding."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from shelfwise.llm.queries import tokenizer_model
from shelfwise.llm.sentencepiece_codec import PieceModel, decode_documents, encode_documents

SCHEMA = "doc_id long, text string, token_ids string"


@pytest.fixture(scope="module")
def codec():
    return PieceModel(tokenizer_model())


@pytest.fixture(scope="module")
def unigram():
    """The same pieces, with their scores read as those of a unigram model."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(tokenizer_model())
    proto.trainer_spec.model_type = 1
    return PieceModel(proto.SerializeToString())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=tokenizer_model())


@settings(max_examples=1000, deadline=None)
@given(st.text(st.sampled_from("aaathhee  insro,.\n\tSI019é日🙂"), max_size=40))
def test_same_ids_as_the_models_own_encoder(codec, library, text):
    assert codec.encode([text], {})[0] == library.encode(text)


def test_same_ids_on_documents(spark, sf001, library):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = encode_documents(docs, tokenizer_model()).collect()
    assert len(rows) == len(texts)
    assert [r.id for r in rows if (r.token_ids or []) != library.encode(texts[r.id])] == []


def _best_score(codec, scores, text):
    """The largest sum of scores over all ways to cut the whole text into pieces."""
    best = [0.0]
    for end in range(1, len(text) + 1):
        ways = [best[start] + scores[text[start:end]] for start in range(max(0, end - 20), end) if text[start:end] in scores]
        best.append(max([*ways, best[end - 1] + codec.unknown]))
    return best[-1]


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("theandou ing,.\n\tSI019é▁日🙂"), max_size=60))
def test_best_pieces_and_round_trip(unigram, text):
    codec = unigram
    ids = codec.encode([text], {})[0]
    assert codec.decode(ids) == text
    if text:
        scores = {x: s for x, s in codec.endings.items() if s > float("-inf")}
        by_id = {k: scores[x] for x, k in codec.ids.items()}
        unknown = sum(c not in scores for c in text)
        total = sum(by_id[k] for k in ids if k in by_id) + unknown * codec.unknown
        assert total == pytest.approx(_best_score(codec, scores, " " + text))


def test_encodes_each_part_once_in_trie_order(codec):
    words = [" the", " then", " thence", " other", " " + "x" * 3000, ""]
    together = dict(codec.encode_words(words))
    assert together == {w: dict(codec.encode_words([w]))[w] for w in words}


def test_documents(spark):
    texts = [None, "", " ", "  two  spaces ", "\x00\x7f", "a" * 50_000, "word " * 20_000, "▁mark", "same", "same"]
    df = spark.createDataFrame([(k, x, "clash") for k, x in enumerate(texts)] + [(None, "no id", "")], SCHEMA)
    encoded = encode_documents(df, tokenizer_model())
    rows = encoded.collect()
    assert len(rows) == 11 and all(r.lossless for r in rows)
    assert {r.id: r.text for r in decode_documents(encoded, tokenizer_model()).collect()} == dict(enumerate(texts)) | {None: "no id"}
    assert encode_documents(df.limit(0), tokenizer_model()).collect() == []


def test_models_that_change_texts_are_refused():
    proto = sentencepiece_model_pb2.ModelProto.FromString(tokenizer_model())
    proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        PieceModel(proto.SerializeToString())
