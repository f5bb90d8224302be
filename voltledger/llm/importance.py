"""Quality-based data selection using importance resampling.

Xie et al., "Data Selection for Language Models via Importance Resampling", 2023. Target text and
raw text are each modelled as a bag of hashed n-grams. A document's weight is the ratio of its
probabilities under the two models. Taking the top documents by log weight plus Gumbel noise
samples without replacement in proportion to those weights.

In addition to token unigrams and bigrams, the features include each token's byte prefixes, so that
a rare inflection is scored by its stem, and the number of distinct tokens in each short window,
which distinguishes prose from repetitions of a few common words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, log, shiftrightunsigned, xxhash64

from voltledger.llm.arrays import (
    RaggedArray,
    row_change_mask,
    segment_sums,
    flatten_bytes,
    mix_hashes,
    parent_indices,
    concat_ranges,
)
from voltledger.llm.keys import assign_row_keys
from voltledger.llm.tasks import Columns, add_computed_columns, sum_counters
from voltledger.llm.words import ALPHANUMERIC, NOT_SPACE, Words, extract_words, in_class
from voltledger.operators.ordered import ordered_scan, rows_before
from voltledger.sources.scratch import materialize

MAX_EXAMPLES = 200_000

_STEM_BYTES = range(3, 9)
_DIVERSITY_WINDOW_TOKENS = 16

# Separate buckets per feature type stop the many bigrams from masking rare, informative words.
_UNIGRAM_BITS = 20
_BIGRAM_BITS = 18
_STEM_BITS = 20
_BIGRAM_OFFSET = 2**_UNIGRAM_BITS
_STEM_OFFSET = _BIGRAM_OFFSET + 2**_BIGRAM_BITS
_DIVERSITY_OFFSET = _STEM_OFFSET + 2**_STEM_BITS
_NUM_BUCKETS = _DIVERSITY_OFFSET + _DIVERSITY_WINDOW_TOKENS

_COMMON_BUCKETS = 200
_SMOOTHING = 0.5
_MIN_EVIDENCE = 8.0

# Pairs of equal-length arrays: the text index and the bucket of each feature occurrence.
Occurrences = Iterator[tuple[np.ndarray, np.ndarray]]


def _hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def _ngram_features(tokens: Words) -> Occurrences:
    rows = parent_indices(tokens.offsets)
    hashes = tokens.hashes()
    previous = np.where(row_change_mask(rows), np.uint64(1), np.roll(hashes, 1))
    yield rows, _hash_to_bucket(hashes, _UNIGRAM_BITS)
    yield rows, _BIGRAM_OFFSET + _hash_to_bucket(
        mix_hashes(previous) + hashes, _BIGRAM_BITS
    )


def _stem_features(tokens: Words) -> Occurrences:
    data, offsets = flatten_bytes(tokens.vocabulary)
    vocab_bytes = np.frombuffer(data + bytes(_STEM_BYTES.stop), np.uint8)
    rows = parent_indices(tokens.offsets)
    sizes = tokens.stops - tokens.starts
    hashes = np.zeros(len(tokens.vocabulary), np.uint64)
    for size in range(1, _STEM_BYTES.stop):
        hashes = mix_hashes(hashes + vocab_bytes[offsets[:-1] + size - 1])
        if size in _STEM_BYTES:
            eligible = np.flatnonzero(sizes >= size)
            yield rows[eligible], _STEM_OFFSET + _hash_to_bucket(hashes, _STEM_BITS)[
                tokens.codes[eligible]
            ]


def _diversity_features(tokens: Words) -> Occurrences:
    n_windows = np.diff(tokens.offsets) // _DIVERSITY_WINDOW_TOKENS
    codes = tokens.codes[
        concat_ranges(tokens.offsets[:-1], n_windows * _DIVERSITY_WINDOW_TOKENS)
    ]
    diversity = np.count_nonzero(
        np.diff(np.sort(codes.reshape(-1, _DIVERSITY_WINDOW_TOKENS))), axis=1
    )
    yield np.repeat(np.arange(len(n_windows)), n_windows), _DIVERSITY_OFFSET + diversity


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into alphanumeric runs and runs of punctuation or symbols."""
    data, offsets = flatten_bytes(texts)
    breaks = np.flatnonzero(row_change_mask(in_class(data, ALPHANUMERIC)))
    return extract_words(data.lower(), offsets, NOT_SPACE, breaks)


def _build_feature_bags(tokens: Words, saturation: int | None) -> RaggedArray:
    """Return each text's feature buckets, once per occurrence, capped at ``saturation`` if set."""
    features = (
        pair
        for extract in (_ngram_features, _stem_features, _diversity_features)
        for pair in extract(tokens)
    )
    flat_idx = np.sort(
        np.concatenate([rows * _NUM_BUCKETS + bucket for rows, bucket in features])
    )
    keep_mask = np.ones(len(flat_idx), bool)
    if saturation is not None:
        keep_mask[saturation:] = flat_idx[saturation:] != flat_idx[:-saturation]
    rows, bucket = np.divmod(flat_idx[keep_mask], _NUM_BUCKETS)
    return RaggedArray(bucket, np.searchsorted(rows, np.arange(len(tokens.offsets))))


def _bucket_counts(texts: DataFrame, saturation: int | None) -> np.ndarray:
    def count_features(chunk: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
        yield _build_feature_bags(_tokenize(chunk), saturation).values, 1

    return sum_counters(texts, count_features, _NUM_BUCKETS)


def log_ratios(target: np.ndarray, raw: np.ndarray, min_factor: float) -> np.ndarray:
    """Return the log ratio of each bucket's frequency in target text to that in raw text.

    Frequencies are normalised by the most common buckets, so length alone adds no weight. The
    target is a small sample, so its model backs off to the raw model unless a count differs by
    more than a factor of ``min_factor`` and the difference is statistically significant.
    """
    common = np.argsort(target)[-_COMMON_BUCKETS:]
    common = common[(target[common] > 0) & (raw[common] > 0)]
    expected = raw * (np.median(target[common] / raw[common]) if len(common) else 0)
    ratios = np.log((target + _SMOOTHING) / (expected + _SMOOTHING))
    evidence = (target + _SMOOTHING) * ratios - (target - expected)
    return np.where(
        (evidence > _MIN_EVIDENCE) & (abs(ratios) > np.log(min_factor)), ratios, 0.0
    )


def gumbel_noise(key: Column, seed: int) -> Column:
    """Return standard Gumbel noise from the key and seed alone, so retries are deterministic."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), key), 12) + 0.5) / 2.0**52
    return -log(-log(uniform))


def labelled_examples(
    docs: DataFrame, ids: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the documents for up to ``max_examples`` of ``ids``, a table of just the join key."""
    (join_key,) = ids.columns
    sample = ids.distinct().orderBy(xxhash64(join_key), join_key).limit(max_examples)
    return docs.join(broadcast(sample), join_key, "semi")


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    size: int,
    *,
    min_factor: float = 4.0,
    saturation: int | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``log_weight``, ``draw_no`` (1-based) and ``kept``.

    The first ``size`` draws are kept. The raw model is fitted on all of ``docs``, and the target
    model on all of ``target``, which needs only the text column. By default, every occurrence of a
    feature counts in both models and in ``log_weight``. ``saturation`` caps the count per text, so
    that prose is penalised less for using a word that spam repeats heavily.

    Null and empty texts have no tokens and a log weight of 0. If the target is empty, all log
    weights are 0. Texts without tokens are drawn last. Every row is sampled separately, even if its
    id is null or duplicated, and ties go to the lower id. Other columns are ignored, and an empty
    input returns no rows.
    """
    if saturation is not None and saturation < 1:
        raise ValueError(
            "saturation must be at least 1, or None to count every occurrence"
        )
    counts = (
        _bucket_counts(df.select(text_column), saturation) for df in (target, docs)
    )
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(*counts, min_factor))

    def score_texts(texts: pa.Array) -> Columns:
        tokens = _tokenize(texts)
        bags = _build_feature_bags(tokens, saturation)
        return np.diff(tokens.offsets), segment_sums(
            ratios.value[bags.values], bags.offsets
        )

    rows = assign_row_keys(docs, id_column, text_column).rows
    scored = add_computed_columns(
        rows, ["value"], score_texts, "n_tokens long, log_weight double"
    )
    weights = materialize(scored.select("key", "id", "n_tokens", "log_weight"))
    perturbed_weight = col("log_weight") + gumbel_noise(col("key"), seed)
    order = [col("n_tokens") == 0, -perturbed_weight, "key"]
    return ordered_scan(weights, [], order, earlier=rows_before()).select(
        col("id").alias(id_column),
        "n_tokens",
        "log_weight",
        (col("earlier") + 1).alias("draw_no"),
        (col("earlier") < size).alias("kept"),
    )
