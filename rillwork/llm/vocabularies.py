"""Public tokenizers. Their files are read on the driver and serialized with the tasks."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

from rillwork.llm.batches import spread, values
from rillwork.llm.words import TokenizedTexts, lengths_to_offsets, to_utf8_buffers

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

# Pre-tokenization pattern that byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_LONG_RUN_LENGTH = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{_LONG_RUN_LENGTH}}}")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return a tokenizer file's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


class BytePairVocabulary:
    """A byte-level BPE vocabulary loaded from a ``tokenizers`` file.

    Token ids match that library's output without added special tokens, truncation or padding.
    Merging is delegated to tiktoken, which is five times as fast.
    """

    def __init__(self, path: Path | str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        if not _is_standard_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        escaped_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = {0x100 + rank: byte for rank, byte in enumerate(escaped_bytes)}
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in self._special
        }
        self.size = max([*self._ranks.values(), *self._special.values()]) + 1
        self.id_type = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def encode(self, text: str) -> list[int]:
        # tiktoken's regex engine overflows its stack on a very long run of whitespace.
        if len(text) >= _LONG_RUN_LENGTH and _LONG_WHITESPACE_PATTERN.search(text):
            return self._tokenizer.encode(text, add_special_tokens=False).ids
        return self._merger.encode(text, allowed_special="all", disallowed_special=())

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode token ids into byte offsets and concatenated token bytes."""
        return to_utf8_buffers(self._spellings.take(ids))

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_pairs",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._special,
        )

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spellings(self) -> pa.Array:
        id_to_bytes = {token_id: token for token, token_id in self._ranks.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        return pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size)],
            pa.large_binary(),
        )


class SentencePieceVocabulary:
    """A SentencePiece model with byte fallback for out-of-vocabulary characters."""

    def __init__(self, path: Path | str):
        self._definition = Path(path).read_bytes()

    def encode(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and each text's offsets into them."""
        unique_words = values(words.vocabulary).tolist()
        encoded = (
            self._model.encode(unique_words, num_threads=1) if unique_words else []
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int64)
        offsets = lengths_to_offsets([len(pieces) for pieces in encoded])
        lengths = np.diff(offsets)[words.codes]
        return (
            ids[spread(offsets[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """Boolean mask of the token ids that represent a raw byte or an unknown character."""
        model = self._model
        return np.array(
            [model.is_byte(n) or model.is_unknown(n) for n in range(len(model))]
        )

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._definition)


def load_byte_pair_vocabulary(directory: str | None = None) -> BytePairVocabulary:
    return BytePairVocabulary(resolve_tokenizer_path(BYTE_PAIR_FILE, directory))


def load_sentencepiece_vocabulary(
    directory: str | None = None,
) -> SentencePieceVocabulary:
    return SentencePieceVocabulary(
        resolve_tokenizer_path(SENTENCEPIECE_FILE, directory)
    )


def _is_standard_bpe(config: dict) -> bool:
    """Check whether a tokenizer only applies standard pre-tokenization and merges in id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model["merges"]
    ]
    unsupported_options = [
        config["normalizer"],
        model.get("dropout"),
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
        merge_ids != sorted(set(merge_ids)),
        *(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        ),
        *(re.search(r"\s", token["content"]) for token in config["added_tokens"]),
    ]
    return not any(unsupported_options)
