"""Language identification using error-correcting output codes.

Every language has a codeword (Dietterich and Bakiri, 1995). Each bit splits the languages into two
classes, which a naive Bayes classifier on hashed byte n-grams distinguishes. Loss-weighted decoding
(Escalera et al., 2010) picks the codeword with the lowest loss, weighting each classifier by its
accuracy on that language's training texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    greatest,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)

from voltledger.llm.arrays import segment_sums, flatten_bytes, mix_hashes
from voltledger.llm.tasks import Columns, add_computed_columns, sum_counters
from voltledger.llm.words import ALPHABETIC, Words, split_words
from voltledger.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_EXAMPLES = 5000
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
_ORDERS = (1, 2, 3, 4, 5)
_UNIFORM_SHARE = 0.01
_COMMON_BUCKET_SHARE = 1e-4
_MAX_EXHAUSTIVE_LANGUAGES = 6
_CODEBOOK_TRIALS = 200


def build_codebook(n_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: exhaustive if few, else random and well separated."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2, 2 ** (n_languages - 1)))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_codes = np.tile(np.arange(n_languages)[:, None] % 2 * 2 - 1, n_bits)
    rng = np.random.default_rng(0)
    pair_indices = np.triu_indices(n_languages, 1)
    candidates = (rng.permuted(balanced_codes, axis=0) for _ in range(_CODEBOOK_TRIALS))
    return min(candidates, key=lambda codes: (codes @ codes.T)[pair_indices].max())


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), ALPHABETIC)


def _char_ngram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the space-padded vocabulary's n-gram buckets (one row per order) and word offsets."""
    data, offsets = flatten_bytes(words.vocabulary)
    padded = np.insert(np.frombuffer(data, np.uint8), offsets, ord(" ")).astype(
        np.uint64
    )
    size = len(padded) - 1
    padded = np.pad(padded, (0, max(_ORDERS)))
    hashes = np.zeros(size, np.uint64)
    in_word = np.ones(size, bool)
    bucket_rows = []
    for order in _ORDERS:
        byte = padded[order - 1 : order - 1 + size]
        hashes = mix_hashes(hashes + byte * in_word)
        bucket_rows.append(hashes >> np.uint64(64 - _BUCKET_BITS))
        in_word &= (byte != ord(" ")) | (order == 1)
    return np.array(bucket_rows).view(np.int64), offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model: ``codes`` and ``trust`` by language and bit, ``weights`` by bit and bucket.

    ``familiar`` marks the buckets that are common in at least one language. Words are weighted by
    their fraction of familiar bytes; otherwise hash collisions would classify an unknown script.
    """

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    familiar: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return log odds per text and classifier, normalized by the square root of text length."""
        words = _tokenize(texts)
        buckets, offsets = _char_ngram_buckets(words)
        known_bytes = (
            segment_sums(self.familiar[buckets[0]].astype(int), offsets) - 1
        ).clip(0)
        known_fraction = known_bytes / (np.diff(offsets) - 1)
        word_scores = (
            known_fraction * segment_sums(bit_weights[buckets].sum(axis=0), offsets)
            for bit_weights in self.weights
        )
        log_odds = [
            segment_sums(scores[words.codes], words.offsets) for scores in word_scores
        ]
        return (
            np.array(log_odds) / np.sqrt(len(_ORDERS) * np.diff(words.offsets).clip(1))
        ).T

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's nearest codeword index, softmax score and lead over the runner-up."""
        positive_loss, negative_loss = (
            np.logaddexp(0, -sign * margins) for sign in (1, -1)
        )
        losses = positive_loss @ (self.trust * (self.codes > 0)).T
        losses += negative_loss @ (self.trust * (self.codes < 0)).T
        exp_scores = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        ranked = np.pad(
            np.sort(exp_scores / exp_scores.sum(axis=1, keepdims=True)),
            ((0, 0), (1, 0)),
        )
        return losses.argmin(axis=1), ranked[:, -1], ranked[:, -1] - ranked[:, -2]


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}").eqNullSafe(True)


def _ngram_frequencies(examples: DataFrame, n_languages: int) -> np.ndarray:
    """Return the relative frequency of each n-gram bucket per language."""

    def count_ngrams(
        texts: pa.Array, labels: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for label in labels.unique():
            words = _tokenize(texts.filter(pc.equal(labels, label)))
            buckets, offsets = _char_ngram_buckets(words)
            occurrences = np.repeat(np.bincount(words.codes), np.diff(offsets))
            yield from (
                (label.as_py() * _BUCKETS + row, occurrences) for row in buckets
            )

    counts = sum_counters(examples, count_ngrams, n_languages * _BUCKETS).reshape(
        n_languages, -1
    )
    return counts / counts.sum(axis=1, keepdims=True).clip(1)


def _bit_weights(frequencies: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the log odds per bit and bucket, weighting the languages in each class equally."""
    positive_probs, negative_probs = (
        class_mask @ frequencies / class_mask.sum(axis=1, keepdims=True).clip(1)
        + _UNIFORM_SHARE / _BUCKETS
        for class_mask in (codes.T > 0, codes.T < 0)
    )
    return np.log(positive_probs / negative_probs).astype(np.float32)


def _bit_reliability(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return each bit's accuracy on each language, normalized to sum to 1 per language."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def count_correct(
        texts: pa.Array, labels: pa.Array
    ) -> Iterator[tuple[np.ndarray, int]]:
        label_ids = labels.to_numpy()
        codes = broadcast_model.value.codes
        text_indices, bit_indices = np.nonzero(
            broadcast_model.value.margins(texts) * codes[label_ids] > 0
        )
        yield label_ids[text_indices] * codes.shape[1] + bit_indices, 1

    correct_counts = (
        sum_counters(examples, count_correct, model.codes.size).reshape(
            model.codes.shape
        )
        + 1
    )
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def learn_languages(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    *,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit the classifiers on labelled rows whose text contains at least one letter.

    Up to roughly ``max_examples`` full texts per language are sampled by text hash and
    deduplicated. More than ``MAX_LANGUAGES`` labels raise ``ValueError``. If there are no usable
    rows, the model's only language is ``und``.
    """
    labelled = docs.select(text_column, label_column).toDF("text", "lang")
    labelled = labelled.where(isnotnull("lang") & _has_letter(col("text")))
    sample_hash = pmod(xxhash64("text"), 2**32) / 2**32
    # The smallest hash is always sampled, so every language gets at least one example.
    sample_rate = greatest(max_examples / count("*"), F.min(sample_hash))
    language_rates = sorted(
        labelled.groupBy("lang").agg(sample_rate).take(MAX_LANGUAGES + 1)
    )
    if len(language_rates) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} holds more than {MAX_LANGUAGES} languages")
    languages, sample_rates = zip(*(language_rates or [(UNDETERMINED, 1.0)]))
    codes = build_codebook(len(languages))
    label = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    sampled = labelled.where(sample_hash <= get(lit(list(sample_rates)), label))
    with scratch_scope():
        pairs = sampled.select(
            make_valid_utf8("text").alias("text"), label.alias("label")
        )
        examples = materialize(pairs.distinct())
        frequencies = _ngram_frequencies(examples, len(languages))
        weights = _bit_weights(frequencies, codes)
        is_common = frequencies.max(axis=0) > _COMMON_BUCKET_SHARE
        model = LanguageModel(
            languages, codes, weights, is_common, np.ones(codes.shape)
        )
        return replace(model, trust=_bit_reliability(examples, model))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_lead: float = 0.2,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous``, using only the full text.

    A text is ambiguous if its top score exceeds the runner-up by less than ``min_lead``; ties go to
    the first language by name. Null texts and texts with no letters are ``und``, score 0, and are
    ambiguous. Rows are scored independently, so duplicates get identical results. Other columns are
    preserved unless they share a name with an added column. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_language(texts: pa.Array) -> Columns:
        nearest, score, lead = broadcast_model.value.decode(
            broadcast_model.value.margins(texts)
        )
        has_letter = texts.is_valid().to_numpy(zero_copy_only=False)
        names = pa.array([*broadcast_model.value.languages, UNDETERMINED])
        predictions = names.take(np.where(has_letter, nearest, len(names) - 1))
        return predictions, score * has_letter, ~has_letter | (lead < min_lead)

    text = col(text_column)
    valid_text = when(_has_letter(text), make_valid_utf8(text))
    schema = "lang_pred string, score double, ambiguous boolean"
    return add_computed_columns(docs, [valid_text], predict_language, schema)
