"""Check token ids, byte spans and decoding against the SentencePiece library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.building import make_df
from tests.comparing import rows
from tests.llm.corpus import make_documents_df, make_edge_case_documents
from tickmood.llm.arrays import Ragged
from tickmood.llm.piece_model import PieceModel
from tickmood.llm.sentence_pieces import decode_pieces, encode_pieces
from tickmood.llm.tokens import tokenizer_file

MODEL = "piece_bpe_32k.model"
FRAGMENTS = [*"aeZ7.é漢😀ﬁ㍿ｶﾞ①¨▁   \n\t\x00\x01 ​　̣́각", "the", " ing"]


def encode_protobuf_field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    length_bytes = [len(payload) >> shift & 127 | 128 for shift in range(0, 28, 7)]
    return bytes([field_number << 3 | 2, *length_bytes, 0]) + payload


def make_model_variant(name):
    """Return the serialized public model, with settings overridden by appending protobuf fields."""
    case_folding = encode_protobuf_field(
        3, SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_normalizer_spec()
    )
    leading_space, no_leading_space = (
        encode_protobuf_field(3, bytes([24, flag])) for flag in (1, 0)
    )
    remove_extra_spaces, keep_extra_spaces = (
        encode_protobuf_field(3, bytes([32, flag])) for flag in (1, 0)
    )
    escape_spaces = encode_protobuf_field(3, bytes([40, 1]))
    no_byte_fallback = encode_protobuf_field(2, bytes([0x98, 2, 0]))
    user_symbol = encode_protobuf_field(
        1, encode_protobuf_field(1, "Z①".encode()) + bytes([24, 4])
    )
    model = Path(tokenizer_file(MODEL)).read_bytes()
    return {
        "as it is": model,
        "folding": model
        + case_folding
        + escape_spaces
        + leading_space
        + keep_extra_spaces,
        "folding and tidy": model
        + case_folding
        + escape_spaces
        + leading_space
        + remove_extra_spaces
        + user_symbol,
        "bare": model
        + case_folding
        + escape_spaces
        + no_leading_space
        + remove_extra_spaces,
        "with unknown pieces": model.replace(
            b"\x15\0\0\0\0\x18\x06", b"\x15\0\0\0\0\x18\x05"
        )
        + no_byte_fallback,
    }[name]


def reference_pieces(processor, text):
    encoded = processor.encode_as_offset_mapping((text or "").encode())
    return (
        list(encoded["ids"]),
        [begin for begin, _ in encoded["offsets"]],
        [end for _, end in encoded["offsets"]],
    )


@pytest.mark.parametrize(
    "name", ["as it is", "folding", "folding and tidy", "bare", "with unknown pieces"]
)
def test_ids_and_byte_spans_match_sentencepiece(name):
    processor = SentencePieceProcessor(model_proto=make_model_variant(name))
    model = PieceModel(make_model_variant(name))

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        columns = [
            column.as_lists().to_pylist()
            for column in model.encode(Ragged.of_bytes(pa.array(texts)))
        ]
        assert list(zip(*columns)) == [
            reference_pieces(processor, text) for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize(
    "docs", [make_edge_case_documents(), []], ids=["odd rows", "no rows"]
)
def test_every_row_is_encoded_and_decoded(docs):
    processor = SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    pieces = [(doc_id, *reference_pieces(processor, text)) for doc_id, text in docs]
    expected = [(*row, processor.decode(row[1]) if row[1] else "") for row in pieces]
    actual = rows(
        encode_pieces(make_documents_df(docs), tokenizer_file(MODEL), with_decoded=True)
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_decodes_stored_ids_without_source_text():
    ids = SentencePieceProcessor(model_file=tokenizer_file(MODEL)).encode("Grüße 😀")
    stored_df = make_df(
        "id int, ids array<int>, decoded int",
        (1, ids, 0),
        (2, None, 0),
        (3, [], 0),
        (4, [None, *ids], 0),
    )
    decoded_df = decode_pieces(stored_df, tokenizer_file(MODEL))
    assert rows(decoded_df, "id", "decoded") == [
        (1, "Grüße 😀"),
        (2, ""),
        (3, ""),
        (4, "Grüße 😀"),
    ]
