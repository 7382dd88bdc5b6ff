import random
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillwork.llm.byte_pairs import ID_TYPE, decode, encode, merge_encoded_chunks
from rillwork.llm.vocabularies import BytePairVocabulary, resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    generate_mixed_texts,
    generate_prose,
    create_text_df,
)
from tests.support import create_df, collect_sorted_rows

CHARACTERS = "ab 1.'\n\té😀\u00a0\u2003\u0085\x1c"
FRAGMENTS = [*CHARACTERS, "  ", "'s", "'ll", " the", "<|endoftext|>", "<|"]


def serialize_token_ids(vocabulary, ids: list[int]) -> bytes:
    return np.array(ids, vocabulary.id_type).tobytes()


def test_encode_matches_reference_tokenizer_and_round_trips(
    spark, byte_pairs, tokenizer
):
    rows = [
        *enumerate(generate_mixed_texts() * 2),
        (None, "no id"),
        (0, "same id"),
        (0, "same id"),
    ]
    encoded_df = encode(create_text_df(spark, rows), byte_pairs, chunk_bytes=64)
    result = collect_sorted_rows(
        decode(encoded_df, byte_pairs), "text", "ids", "n_tokens"
    )
    assert [text for text, _, _ in result] == sorted(text or "" for _, text in rows)
    for text, ids, n_tokens in result:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert (np.frombuffer(ids, ID_TYPE).tolist(), n_tokens) == (
            expected,
            len(expected),
        )


def test_shared_passage_tokens_are_reused_at_any_offset(spark, byte_pairs):
    rng = random.Random(0)
    passage = generate_prose(rng, 3000)
    texts = [f"{generate_prose(rng, size)} {passage}" for size in (3, 50)] + [
        generate_prose(rng, 3000)
    ]
    result = collect_sorted_rows(
        encode(documents(spark, texts), byte_pairs), "doc_id", "n_reused", "n_tokens"
    )
    assert [n_reused > 0.7 * n_tokens for _, n_reused, n_tokens in result[:2]] == [
        True,
        True,
    ]
    assert result[2][1] == 0


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5)
)
def test_merge_matches_reference_for_any_chunk_boundaries(
    byte_pairs, tokenizer, chunks
):
    offsets = np.cumsum([0, *(len(chunk.encode()) for chunk in chunks)]).tolist()
    encoded_chunks = [
        (offset, serialize_token_ids(byte_pairs, byte_pairs.encode(c)))
        for offset, c in zip(offsets, chunks)
    ]
    text = "".join(chunks)
    ids, _ = merge_encoded_chunks(byte_pairs, text.encode(), encoded_chunks)
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_merge_reencodes_boundary_until_tokens_match(byte_pairs):
    head = "one two three four"
    tail = " five six seven eight nine"
    per_char_ids = [token_id for char in head for token_id in byte_pairs.encode(char)]
    encoded_chunks = [
        (0, serialize_token_ids(byte_pairs, per_char_ids + byte_pairs.encode(tail)))
    ]
    ids, n_reused = merge_encoded_chunks(
        byte_pairs, (head + tail).encode(), encoded_chunks
    )
    assert (ids.tolist(), n_reused) == (byte_pairs.encode(head + tail), 3)


def test_chunk_is_not_reused_on_hash_collision(byte_pairs):
    encoded_chunks = [
        (0, serialize_token_ids(byte_pairs, byte_pairs.encode("a b c d e f g")))
    ]
    ids, n_reused = merge_encoded_chunks(byte_pairs, b"a b c x e f g", encoded_chunks)
    assert (ids.tolist(), n_reused) == (byte_pairs.encode("a b c x e f g"), 0)


def test_encode_matches_reference_for_unicode_and_long_runs(byte_pairs, tokenizer):
    code_points = [
        cp for cp in range(0, sys.maxunicode, 23) if not 0xD800 <= cp < 0xE000
    ]
    for text in (
        "a".join(map(chr, code_points)),
        " " * 1_100_000 + "a",
        "ab" * 100_000,
    ):
        assert (
            byte_pairs.encode(text)
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_decode_matches_reference_for_arbitrary_ids(spark, byte_pairs, tokenizer):
    ids = [*range(0, 50257, 7), 50256, 127, 200]
    encoded_df = create_df(
        spark, [(np.array(ids, ID_TYPE).tobytes(),), (None,)], "ids binary"
    )
    expected = tokenizer.decode(ids, skip_special_tokens=False)
    assert collect_sorted_rows(decode(encoded_df, byte_pairs), "text") == [
        ("",),
        (expected,),
    ]


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="not a plain"):
        BytePairVocabulary(resolve_tokenizer_path("word_bpe_49k.json"))
