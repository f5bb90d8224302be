"""Batch-encode texts to token IDs using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from functools import lru_cache
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from voltledger.llm.arrays import RaggedArray, flatten_bytes
from voltledger.llm.words import NOT_SPACE, byte_class, extract_words, in_class

TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 32
_LETTER = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb"[!#$%&*,.:;?]")
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")

# With these steps, tokens never span whitespace or a letter-to-punctuation boundary, and words of
# Latin letters are normalized and byte-encoded one character at a time.
_PER_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _supports_per_word_encoding(definition: str) -> bool:
    config = json.loads(definition)
    steps = (config["normalizer"] or {}).get("normalizers", [])
    steps += (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    added = (token["content"] for token in config["added_tokens"])
    return steps == _PER_WORD_STEPS and all(
        re.fullmatch(r"<\|\w+\|>", token) for token in added
    )


def _pack_token_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes texts without special tokens, caching IDs per word if the tokenizer allows it."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._remembered: dict[bytes, bytes] = {}
        self._spelling: dict[int, str] | None = None
        if _supports_per_word_encoding(definition):
            normalize = self._tokenizer.normalizer.normalize_str
            pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
            letters = filter(_PLAIN_WORD.match, map(chr, range(256)))
            self._spelling = {
                ord(char): pre_tokenize(normalize(char))[0][0] for char in letters
            }

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token IDs of each text. Null texts produce no tokens."""
        data, offsets = flatten_bytes(texts)
        if self._spelling is None:
            packed_ids = [
                self._text_ids(data[start:stop]) for start, stop in pairwise(offsets)
            ]
            indices = np.arange(len(texts))
            text_offsets = np.arange(len(texts) + 1)
        else:
            breaks = (
                np.flatnonzero(
                    in_class(data, _LETTER)[:-1] & in_class(data, _PUNCTUATION)[1:]
                )
                + 1
            )
            words = extract_words(data, offsets, NOT_SPACE, breaks)
            get_cached = self._remembered.get
            packed_ids = [
                get_cached(word) or self._word_ids(word) for word in words.distinct()
            ]
            indices, text_offsets = words.codes, words.offsets
        ids, byte_offsets = flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(indices)
        )
        return RaggedArray(
            np.frombuffer(ids, TOKEN_DTYPE),
            byte_offsets[text_offsets] // TOKEN_DTYPE.itemsize,
        )

    def _text_ids(self, text: bytes) -> bytes:
        encoded = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return _pack_token_ids(encoded.ids)

    def _word_ids(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if _PLAIN_WORD.fullmatch(text):
            ids = _pack_token_ids(
                [token.id for token in self._merge(text.translate(self._spelling))]
            )
        else:
            ids = self._text_ids(word)
        if (
            len(self._remembered) < _MAX_CACHED_WORDS
            and len(word) <= _MAX_CACHED_WORD_LENGTH
        ):
            self._remembered[word] = ids
        return ids


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return this Python worker's shared encoder, so later tasks reuse its word cache."""
    return Encoder(definition)
