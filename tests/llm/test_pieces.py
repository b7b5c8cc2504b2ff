import itertools
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from linkloom.llm.pieces import decode_ids, encode_texts, load_model
from linkloom.llm.queries import piece_model_path
from linkloom.llm.viterbi import StreamingViterbi
from tests.helpers import table
from tests.llm.corpus import (
    collect_and_check,
    make_documents_df,
    edge_case_rows,
    generate_text,
)

TEXTS = st.lists(
    st.text(max_size=30) | st.text("aeinst  ▁-=.\n\ré", max_size=150), min_size=1
)


def write_modified_model(output_dir: Path, *modifiers) -> str:
    model = model_format.ModelProto.FromString(Path(piece_model_path()).read_bytes())
    for modify in modifiers:
        modify(model)
    (output_dir / "changed.model").write_bytes(model.SerializeToString())
    return str(output_dir / "changed.model")


def as_unigram(model):
    """Convert the model to a unigram model with synthetic scores.

    The scores sum without rounding error, so equally scored paths tie exactly.
    """
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.normalizer_spec.remove_extra_whitespaces = True
    for piece_id, piece in enumerate(model.pieces):
        piece.score = -1 - piece_id % 13 / 4


def with_nfkc(model):
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    rules = model_format.ModelProto.FromString(rules).normalizer_spec
    model.normalizer_spec.precompiled_charsmap = rules.precompiled_charsmap


def without_bytes(model):
    model.trainer_spec.byte_fallback = False
    non_byte_pieces = [piece for piece in model.pieces if piece.type != piece.BYTE]
    model.ClearField("pieces")
    model.pieces.extend(non_byte_pieces)


# User-defined pieces that overlap, are prefixes of one another or contain whitespace.
FIXED_PIECES = ["<mask>", "<mask><b>", "<b>", "><m", "\n\n", "\n\n\n", "▁=▁", "e▁e"]


def with_fixed_pieces(model):
    for piece in FIXED_PIECES:
        model.pieces.add(piece=piece, type=model.SentencePiece.USER_DEFINED)


MODELS = {
    "bpe": [],
    "unigram": [as_unigram],
    "bpe without bytes": [without_bytes],
    "normalising unigram without bytes": [as_unigram, with_nfkc, without_bytes],
}


@pytest.fixture(scope="module", params=MODELS)
def codecs(request, tmp_path_factory):
    path = write_modified_model(
        tmp_path_factory.mktemp("model"), *MODELS[request.param]
    )
    return *load_model(path), SentencePieceProcessor(model_file=path)


@given(TEXTS)
@settings(deadline=None, max_examples=300)
def test_token_ids_match_sentencepiece(codecs, texts):
    encode, _, reference = codecs
    assert encode(pa.array(texts)).to_pylist() == reference.encode(texts, num_threads=1)


@pytest.mark.parametrize("merges", [True, False])
def test_streaming_viterbi_emits_pieces_incrementally(merges):
    viterbi = StreamingViterbi(
        {"a": -5.0, "b": -5.0, "c": -5.0, "ab": -1.0, "abc": -2.0}, merges
    )
    piece_stream = viterbi.split(itertools.cycle("abcab"))
    assert list(itertools.islice(piece_stream, 1000)) == ["abc", "ab"] * 500


def test_dataframe_encode_decode_round_trip(spark):
    rows = [
        *enumerate(["  two  spaces ", "﻿mark", generate_text(1, 300, "es")]),
        *edge_case_rows(),
    ]
    reference = SentencePieceProcessor(model_file=piece_model_path())
    encoded_df = encode_texts(make_documents_df(spark, rows, "ids"), piece_model_path())
    decoded_df = decode_ids(
        encoded_df.withColumnRenamed("text", "original"), piece_model_path()
    )
    for row in collect_and_check(decoded_df, rows):
        assert row["text"] == (row["original"] or "") and row["round_trip"]
        assert row["ids"] == reference.encode(row["text"])
        assert row["n_tokens"] == len(row["ids"])


def test_normalising_model_without_byte_fallback_runs_on_executors(spark, tmp_path):
    path = write_modified_model(tmp_path, with_nfkc, without_bytes)
    rows = [*enumerate(["plain", "ﬁne Ｗide", "a 𓀀𓀁", "𓀀𓀁 b"]), *edge_case_rows()]
    reference = SentencePieceProcessor(model_file=path)
    for row in collect_and_check(
        encode_texts(make_documents_df(spark, rows), path), rows
    ):
        text = row["text"] or ""
        assert row["ids"] == reference.encode(text)
        assert row["round_trip"] == (reference.decode(row["ids"]) == text)


@pytest.mark.parametrize("changes", [[], [with_nfkc]], ids=["plain", "normalising"])
def test_user_defined_pieces_are_not_split(spark, tmp_path, changes):
    path = write_modified_model(tmp_path, with_fixed_pieces, *changes)
    rng = random.Random(0)
    fragments = [*FIXED_PIECES, *" =e<>\n", "mask", "the", "ﬁ"]
    rows = [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(2000)]
    reference = SentencePieceProcessor(model_file=path)
    for row in collect_and_check(
        encode_texts(make_documents_df(spark, rows), path), rows
    ):
        assert row["ids"] == reference.encode(row["text"])
        assert row["round_trip"] == (reference.decode(row["ids"]) == row["text"])


def test_decode_handles_null_special_and_invalid_ids(spark):
    reference = SentencePieceProcessor(model_file=piece_model_path())
    hello_ids = reference.encode("Hello there")
    lead_byte_id = reference.piece_to_id("<0xC3>")
    id_lists = [None, [], [1, *hello_ids, 2], [lead_byte_id], [None, -1, 10**6]]
    ids_df = table(spark, "ids ARRAY<INT>", [(ids,) for ids in id_lists])
    texts = [row.text for row in decode_ids(ids_df, piece_model_path()).collect()]
    assert texts == ["", "", "Hello there", "�", reference.decode([0, 0, 0])]


def test_literal_whitespace_marker_decodes_to_space():
    encode, decode = load_model(piece_model_path())
    assert decode(encode(pa.array(["a▁b"]))).to_pylist() == ["a b"]


def test_load_model_rejects_unsupported_model(tmp_path):
    with pytest.raises(ValueError, match="not a plain"):
        load_model(write_modified_model(tmp_path, as_unigram, with_fixed_pieces))
