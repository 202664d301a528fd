import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from barspark.llm.bpe import BytePairEncoder
from barspark.llm.queries import token_round_trip
from barspark.llm.ragged import string_bytes
from barspark.llm.tokenization import (
    DEFAULT_VOCABULARY,
    decode_tokens,
    encode_texts,
    load_tokenizer,
)
from tests.llm.support import collect_by_doc_id, documents, read_sample_rows, table

TEXT_FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    " ",
    "  ",
    "\n",
    " ",
    "\x1c",
    "1",
    "é",
    "<|endoftext|>",
    "<|",
    "!",
    "a",
    "日本",
    "😀",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library_ids():
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda texts: [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_matches_reference_tokenizer_and_round_trips(
    tokenizer, library_ids, texts
):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == library_ids(texts)
    assert tokenizer.decode(ids).to_pylist() == texts


def test_encodes_very_long_words_and_repeated_bytes(tokenizer, library_ids):
    texts = [char * length for char in "a=0 " for length in range(1, 200)]
    texts.append("".join(random.Random(1).choices("abcdef", k=30_000)))
    assert tokenizer.encode(pa.array(texts)).to_pylist() == library_ids(texts)


@pytest.mark.parametrize("seed", range(20))
def test_encoder_matches_naive_bpe_on_random_merge_tables(seed):
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices([97, 98, *range(256, len(tokens))], k=2)
        if (
            tokens[left] + tokens[right] not in tokens
            and len(tokens[left] + tokens[right]) < 7
        ):
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])

    def apply_merges(word):
        for left, right, merged_id in merges:
            for i in range(len(word)):
                if word[i : i + 2] == [left, right]:
                    word[i : i + 2] = [merged_id]
        return word

    words = [
        bytes(rng.choices(b"ab", k=rng.choice([1, 2, 3, 5, 8, 13, 150])))
        for _ in range(200)
    ]
    ids, offsets = BytePairEncoder(tokens, np.array(merges)).encode(
        *string_bytes(pa.array(words))
    )
    assert [word_ids.tolist() for word_ids in np.split(ids, offsets[1:-1])] == [
        apply_merges(list(word)) for word in words
    ]


def test_skips_merging_when_candidate_tokenization_is_correct(tokenizer, monkeypatch):
    merged_lengths = []
    monkeypatch.setattr(
        BytePairEncoder,
        "_merge_in_lockstep",
        lambda _, __, starts, lengths: merged_lengths.extend(lengths),
    )
    tokenizer.encode(pa.array(["The quick brown fox jumps over the lazy dog."]))
    assert merged_lengths == []


def test_null_text_encodes_as_empty_and_decoding_tolerates_invalid_ids(
    spark, tokenizer
):
    encoded_df = encode_texts(documents(spark, ["a<|endoftext|>", None, ""]), tokenizer)
    assert collect_by_doc_id(encoded_df, "token_ids") == [[64, 50256], [], []]
    partial_utf8_id = 127
    rows = enumerate([[64, 50256], None, [None, -1, 64, 10**6], [partial_utf8_id, 64]])
    decoded_df = decode_tokens(
        table(spark, "doc_id BIGINT, token_ids ARRAY<INT>", rows), tokenizer
    )
    assert collect_by_doc_id(decoded_df, "text") == ["a<|endoftext|>", "", "a", "�a"]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip_report_matches_reference_tokenizer_on_sample(
    spark, sample_dir, library_ids
):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = [row["text"] for row in read_sample_rows(sample_dir)]
    encodings = zip(texts, library_ids(texts))
    expected = [
        (len(ids), digest(",".join(map(str, ids))), digest(text))
        for text, ids in encodings
    ]
    assert (
        collect_by_doc_id(
            token_round_trip(spark, sample_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
