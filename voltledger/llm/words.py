"""Split a chunk of texts into words without allocating a Python object per word."""

import re
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

from voltledger.llm.arrays import binary_column, flatten_bytes, lengths_to_offsets, runs


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching the pattern to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


def in_class(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a ``byte_class``."""
    return np.frombuffer(data.translate(table), bool)


# All non-ASCII bytes count as word bytes, so multi-byte characters are never split.
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
ALPHABETIC = byte_class(rb"[A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """Words of a chunk of texts in order, dictionary-encoded as ``codes`` into ``vocabulary``.

    Text ``t`` contains words ``offsets[t]`` to ``offsets[t + 1]``. ``starts`` and ``stops`` are
    each word's byte offsets in the concatenated texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def distinct(self) -> list[bytes]:
        """Return the vocabulary as a list. Converting via NumPy is much faster than via Arrow."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        vocab_hashes = map(xxhash.xxh3_64_intdigest, self.distinct())
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]

    def numbers(self, word_to_id: dict[bytes, int], unknown_id: int) -> np.ndarray:
        """Return every word's ID from ``word_to_id``, or ``unknown_id`` if it is missing."""
        vocab_ids = map(word_to_id.get, self.distinct(), repeat(unknown_id))
        return np.fromiter(vocab_ids, np.int32, len(self.vocabulary))[self.codes]


def extract_words(
    data: bytes,
    offsets: np.ndarray,
    word_bytes: bytes,
    breaks: np.ndarray | None = None,
) -> Words:
    """Extract maximal runs of ``word_bytes`` from each text, also splitting at ``breaks``."""
    is_word = in_class(data, word_bytes)
    starts, stops = runs(
        is_word, offsets if breaks is None else np.concatenate([offsets, breaks])
    )
    word_data = np.frombuffer(data, np.uint8)[is_word]
    encoded = binary_column(
        word_data, lengths_to_offsets(stops - starts)
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, offsets)
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), word_offsets, starts, stops
    )


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
    """Split texts into words, lowercasing ASCII letters only. Null texts produce no words."""
    data, offsets = flatten_bytes(texts)
    return extract_words(data.lower(), offsets, word_bytes)
