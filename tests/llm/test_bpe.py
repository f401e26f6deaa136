"""Test the BPE transducer against tiktoken and the streaming decoder against Python's UTF-8 codec."""

import os
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from appgauge.llm.bpe import Vocabulary, decode, encode
from appgauge.llm.queries import VOCABULARY_FILE, token_round_trips
from appgauge.llm.transducer import Transducer, Utf8Decoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    read_rows,
    with_conflicting_columns,
)
from tests.support import values

# Synthetic sequences of every kind of UTF-8 lead and continuation byte. Order is arbitrary, so most are malformed.
UTF8_PARTS = st.lists(
    st.sampled_from(b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xf5")
).map(bytes)


def read_vocabulary(filename):
    return Vocabulary(Path(os.environ["TOKENIZER_DIR"], filename).read_bytes())


def build_tiktoken_encoder(ranks, pattern):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_sample_matches_tiktoken_and_round_trips(spark, sample_dir):
    vocabulary = read_vocabulary(VOCABULARY_FILE)
    reference_encode = build_tiktoken_encoder(vocabulary.ranks(), vocabulary.pattern)
    expected = []
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        token_ids = reference_encode(text)
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert values(token_round_trips(spark, sample_dir)) == sort_rows(expected)


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.tiktoken"])
def test_round_trips_edge_cases_and_non_latin_scripts(spark, name):
    vocabulary = read_vocabulary(name)
    texts = [
        "It's  they'LL　 x \n\n  1234567 <|endoftext|>",
        "Привет, мир! مرحبا 안녕 नमस्ते 👩‍👩‍👧",
        "-=" * 999,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 20)]
    reference_encode = build_tiktoken_encoder(vocabulary.ranks(), vocabulary.pattern)
    decoded_df = decode(
        encode(with_conflicting_columns(create_documents_df(spark, rows)), vocabulary),
        vocabulary,
    )
    expected = sort_rows(
        (doc_id, text or "", reference_encode(text or "")) for doc_id, text in rows
    )
    assert values(decoded_df, "doc_id", "decoded_text", "token_ids") == expected


def test_pretokenization_matches_tiktoken_for_every_code_point(spark):
    vocabulary = read_vocabulary(VOCABULARY_FILE)
    # A contraction is a separate pre-token after a letter, digit or whitespace, but not after punctuation or a symbol.
    probes = [
        f"{chr(code_point)}'s"
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    rows = [
        (start, "".join(probes[start : start + 4096]))
        for start in range(0, len(probes), 4096)
    ]
    reference_encode = build_tiktoken_encoder(vocabulary.ranks(), vocabulary.pattern)
    encoded = encode(create_documents_df(spark, rows), vocabulary).toArrow().to_pylist()
    assert len(encoded) == len(rows)
    assert [
        row["doc_id"]
        for row in encoded
        if row["token_ids"] != reference_encode(row["text"])
    ] == []


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=30),
    st.lists(st.text("abc", min_size=6, max_size=30), min_size=1, max_size=3),
    st.sampled_from([1, 40]),
)
def test_transducer_matches_tiktoken_for_arbitrary_merge_ranks(
    merged_tokens, pieces, num_copies
):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([b]) for b in range(256)), *map(str.encode, merged_tokens)]
        )
    }
    transducer = Transducer(ranks, most_arcs=10)
    reference_encode = build_tiktoken_encoder(ranks, ".+")
    for batch in (pieces * num_copies, [piece[::-1] for piece in pieces]):
        assert transducer.encode(
            pa.array(batch, pa.large_binary())
        ).to_pylist() == list(map(reference_encode, batch))


def test_lookahead_is_bounded_for_long_inputs():
    transducer = Transducer(read_vocabulary(VOCABULARY_FILE).ranks())
    transducer.encode(
        pa.array(
            [b"a" * 9000, b"ha" * 9000, b"." * 9000, b"internationali" * 900],
            pa.large_binary(),
        )
    )
    assert transducer.lookahead < 64


def test_unknown_ids_and_truncated_utf8_decode_to_replacement_character(spark):
    vocabulary = read_vocabulary(VOCABULARY_FILE)
    a_id, lead_byte_id = (vocabulary.ranks()[token] for token in (b"a", b"\xe6"))
    tokens_df = spark.createDataFrame(
        [(1, None), (2, [a_id, None, -1, 10**6, a_id, lead_byte_id])],
        "n int, token_ids array<int>",
    )
    assert values(decode(tokens_df, vocabulary), "decoded_text") == [("",), ("a���a�",)]


@given(st.lists(UTF8_PARTS))
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = Utf8Decoder()
    assert "".join([*map(decoder.feed, chunks), decoder.finish()]) == b"".join(
        chunks
    ).decode(errors="replace")


def test_decoder_emits_character_on_final_byte():
    decoder = Utf8Decoder()
    assert [decoder.feed(bytes([byte])) for byte in "aé🙂".encode()] == [
        "a",
        "",
        "é",
        "",
        "",
        "",
        "🙂",
    ]
