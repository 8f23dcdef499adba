import hashlib
import os
import struct

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from barledger.llm.bpe import decode_tokens, encode_texts, load_tokenizer
from barledger.llm.queries import load_default_tokenizer, token_digests
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_table,
    to_sorted_tuples,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)

TEXT_FRAGMENTS = [
    "  ",
    "'s",
    "'S",
    "12",
    *" \n\taé.,😀\u00a0\u3000\x1c\x85\u088f\U00011de0",
]
ROWS = [
    (1, "It's  a test\n\n  of 1234 things… <|endoftext|> <|endoftext|>x"),
    *[(2, None), (3, ""), (4, " "), (5, "a" * 50_000), (6, generate_text(1, 400_000))],
    *[(7, "twice"), (7, "twice"), (None, "no id")],
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_default_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join)
        | st.text()
    )
)
def test_encode_matches_reference_tokenizer(tokenizer, library, texts):
    actual = tokenizer.encode(pa.array(texts, pa.string()))
    assert actual.to_pylist() == [
        packed(reference_token_ids(library, text)) for text in texts
    ]


def test_pre_tokenization_matches_reference_across_unicode(tokenizer, library):
    code_points = range(0x40000)  # The Unicode planes that contain letters.
    characters = [chr(code) for code in code_points if not 0xD800 <= code < 0xE000]
    for start in range(0, len(characters), 256):
        text = "a".join(characters[start : start + 256])
        expected = [
            text[slice(*span)]
            for _, span in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert tokenizer.split(text) == expected


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(94, 255) | st.integers(0, 50_300)))
def test_decode_matches_reference_tokenizer(tokenizer, library, ids):
    expected = library.decode(ids, skip_special_tokens=False)
    assert tokenizer.decode(pa.array([packed(ids)])).to_pylist() == [expected]


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    encoded = encode_texts(documents(spark, ROWS), tokenizer)
    expected_ids = [
        (doc_id, reference_token_ids(library, text)) for doc_id, text in ROWS
    ]
    assert to_sorted_tuples(encoded) == sorted(
        ((doc_id, packed(ids), len(ids)) for doc_id, ids in expected_ids), key=repr
    )
    expected_texts = sorted(((doc_id, text or "") for doc_id, text in ROWS), key=repr)
    assert to_sorted_tuples(decode_tokens(encoded, tokenizer)) == expected_texts


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert encode_texts(documents(spark, []), tokenizer).count() == 0


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_token_digests_match_reference_tokenizer(spark, sample_dir, library):
    expected = []
    for doc in read_sample_table(sample_dir, "documents"):
        ids = reference_token_ids(library, doc["text"])
        digests = (
            hashlib.sha256(payload).hexdigest()
            for payload in (packed(ids), doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert to_sorted_tuples(token_digests(spark, sample_dir)) == sorted(
        expected, key=repr
    )
