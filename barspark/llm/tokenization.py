"""Byte-level BPE encoding and decoding of text columns. Neither requires a shuffle."""

import json
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barspark.llm.batches import (
    SLICE_BYTES,
    passthrough_struct,
    map_texts,
    result_schema,
    expand_passthrough_columns,
)
from barspark.llm.bpe import BytePairEncoder
from barspark.llm.ragged import (
    binary_array,
    iter_bounded_slices,
    list_array,
    list_values,
    string_bytes,
)
from barspark.llm.words import pretokenize_byte_level, build_character_class_table

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Vocabulary files store these bytes as their Latin-1 characters. The rest map, in order, to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Tokenizer:
    """A byte-level BPE tokenizer built from a definition in the ``tokenizers`` library's JSON format."""

    def __init__(self, definition: dict) -> None:
        _validate_byte_level_bpe(definition)
        vocab = definition["model"]["vocab"]
        added_tokens = {
            token["content"].encode(): token["id"]
            for token in definition.get("added_tokens", [])
        }
        non_printable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        unicode_to_byte = dict(enumerate(non_printable_bytes, 0x100))
        id_to_token = {
            token_id: text.translate(unicode_to_byte).encode("latin-1")
            for text, token_id in vocab.items()
        }
        id_to_token |= {token_id: text for text, token_id in added_tokens.items()}
        tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in definition["model"]["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int64,
        )

        self._encoder = BytePairEncoder(tokens, merges.reshape(-1, 3))
        self._classes = build_character_class_table()
        self._added = added_tokens
        self._spellings = pa.array([*tokens, b""], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids for each text. Each distinct word is encoded only once."""
        words, word_offsets = pretokenize_byte_level(
            texts, self._classes, list(self._added)
        )
        words = words.dictionary_encode()
        tokens, offsets = self._encoder.encode(*string_bytes(words.dictionary))
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], pa.list_(pa.int32())
        )
        added_encodings = added_ids.take(
            pc.index_in(words.dictionary, pa.array(list(self._added), pa.binary()))
        )
        encodings = pc.coalesce(
            added_encodings, list_array(tokens.astype(np.int32), offsets)
        )
        tokens, offsets = list_values(encodings.take(words.indices))
        return list_array(tokens, offsets[word_offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Return the text for each list of token ids."""
        ids, offsets = list_values(id_lists)
        unk_id = len(self._spellings) - 1
        data, token_offsets = string_bytes(
            self._spellings.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        texts = binary_array(data, token_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a vocabulary file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

    Only the calling process reads the file. The vocabulary (a few megabytes) is then serialised with the tasks.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return Tokenizer(json.loads(Path(path).read_bytes()))


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    keep: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns and each text's ``token_ids``, plus the ``decoded`` text if ``round_trip`` is set.

    No special tokens, truncation or padding are applied. An added token, such as an end-of-text marker,
    is encoded as its own id wherever it appears. Null or empty texts produce no ids; see the package
    docstring for other edge cases.
    """

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids = tokenizer.encode(texts)
        return (
            {"token_ids": ids, "decoded": tokenizer.decode(ids)}
            if round_trip
            else {"token_ids": ids}
        )

    return map_texts(
        docs,
        encode_batch,
        {"token_ids": "array<int>"} | ({"decoded": "string"} if round_trip else {}),
        keep,
    )


def decode_tokens(
    df: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the ``text`` decoded from ``token_ids``.

    Null and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_bounded_slices(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield pa.record_batch(
                    {
                        "carried": batch["carried"][chunk],
                        "text": tokenizer.decode(batch["ids"][chunk]),
                    }
                )

    outputs = {"text": "string"}
    df = df.selectExpr(
        f"{passthrough_struct(keep, outputs)} AS carried",
        "array_compact(token_ids) AS ids",
    )
    return expand_passthrough_columns(
        df.mapInArrow(decode_batches, result_schema(df, outputs))
    )


def _validate_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    unsupported_options = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, dropout, affixes or stripping"
        )
