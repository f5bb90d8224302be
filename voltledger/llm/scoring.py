"""Language-model scoring of documents with a word-level probabilistic suffix tree.

This is the ``suffix_tree`` model with the vocabulary and every level stored as DataFrames, so that
it scales with the corpus. Words seen fewer than ``min_count`` times share the symbol ``RARE``, whose
probability is divided among them according to their counts.

An n-gram is a pair of ids from the previous level: its prefix ``head`` (the context) and its suffix
``tail``. At each level, the n-grams in each block of documents are counted and assigned ids, and
each position keeps only the longest frequent n-gram ending there. That n-gram determines all the
shorter ones, so one final lookup gives the whole tree's contribution to a block's scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    pmod,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from voltledger.llm.arrays import (
    segment_sums,
    list_column,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)
from voltledger.llm.keys import shuffle_hash_join, assign_row_keys
from voltledger.llm.shards import (
    CELLS,
    Arrays,
    cogroup_cells,
    pack_partitions,
    look_up_weights,
    map_cells,
    assign_pair_ids,
    pack,
    shard_weights,
)
from voltledger.llm.suffix_tree import DISCOUNT, START
from voltledger.llm.tasks import Batches, Columns, map_batches
from voltledger.llm.words import split_words
from voltledger.session import create_local_df, shuffle_partitions
from voltledger.sources.scratch import materialize, release, materialize_with_cleanup

END = START + 1
RARE = START + 2
FIRST_WORD = START + 3

# Every block sends a cell to every shard, so both are as large as safely fits in a task's memory.
_BLOCK_TOKENS = 3 * 2**18
_SHARD_TOKENS = 3 * 2**19

# A block's weights use more disk than the block itself, so each pass scores a subset of the blocks.
_SCORING_PASSES = 2


@dataclass(frozen=True)
class TreeSettings:
    """Suffix tree hyperparameters.

    ``depth`` is the maximum context length in words, and ``penalty`` scales the threshold of the
    divergence test. Every n-gram seen at least ``min_count`` times is tested, at any corpus size.
    """

    depth: int = 3
    min_count: int = 4
    penalty: float = 1.0


@dataclass(frozen=True)
class _Vocabulary:
    """Per-word ``id`` and count ``n``, plus training totals of texts, tokens and distinct tokens."""

    counts: DataFrame
    texts: int
    tokens: int
    distinct: int

    @property
    def smoothed_total(self) -> int:
        """Total token count after add-one smoothing, including the unknown token."""
        return self.tokens + self.distinct + 1


class _Block(NamedTuple):
    """A batch of tokenized documents and their intermediate results.

    For each position, ``states`` holds the index in the distinct ``ids`` of the longest n-gram found
    so far that ends there. Ids increase from one level to the next.
    """

    states: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    held_out: np.ndarray
    n_known: np.ndarray
    base_scores: np.ndarray

    def moved_to(self, states: np.ndarray, ids: np.ndarray) -> Self:
        """Return a copy with the given states and ids, reindexed to drop unused ids."""
        is_used = np.zeros(len(ids), bool)
        is_used[states] = True
        return self._replace(states=(is_used.cumsum() - 1)[states], ids=ids[is_used])


def _new_id() -> Column:
    return monotonically_increasing_id() + FIRST_WORD


def _merge_chunks(chunks: list[tuple]) -> Columns:
    vocabularies, codes, *doc_metadata = zip(*chunks)
    lengths, keys, held_out = map(np.concatenate, doc_metadata)
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    starts = lengths_to_offsets([len(vocab) for vocab in vocabularies])
    indices = merged.indices.to_numpy()
    words = np.concatenate(
        [indices[start:][chunk_codes] for start, chunk_codes in zip(starts, codes)]
    )
    offsets = lengths_to_offsets(lengths + 2)
    states = np.full(offsets[-1], END)
    states[offsets[:-1]] = START
    states[concat_ranges(offsets[:-1] + 1, lengths)] = FIRST_WORD + words
    block = _Block(
        states, np.arange(0), offsets, keys, held_out, *np.zeros((2, len(keys)))
    )
    vocab_offsets = np.array([0, len(merged.dictionary)])
    counts = np.bincount(
        words[np.repeat(~held_out, lengths)], minlength=vocab_offsets[1]
    )
    vocab_columns = (
        list_column(values, vocab_offsets) for values in (merged.dictionary, counts)
    )
    return [pack(*block)], *vocab_columns, [np.count_nonzero(~held_out)], [len(states)]


def _tokenize_into_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize into blocks whose states index a local ``word`` list with training counts ``n``."""

    def tokenize_batches(batches: Batches) -> Iterator[Columns]:
        chunks, num_positions = [], 0
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["value"])
        ):
            words = split_words(chunk["value"])
            doc_metadata = (np.array(chunk[name]) for name in ("key", "held_out"))
            chunks.append(
                (words.vocabulary, words.codes, np.diff(words.offsets), *doc_metadata)
            )
            num_positions += len(words.codes) + 2 * len(chunk)
            if num_positions >= _BLOCK_TOKENS:
                yield _merge_chunks(chunks)
                chunks, num_positions = [], 0
        if chunks:
            yield _merge_chunks(chunks)
        # Release Arrow's memory: the worker is reused, and later tasks need it for NumPy.
        pa.default_memory_pool().release_unused()

    schema = "cell binary, word array<binary>, n array<long>, texts long, places long"
    blocks = map_batches(
        docs.select("value", "key", "held_out"), tokenize_batches, schema
    )
    return materialize(blocks.withColumn("part", monotonically_increasing_id()))


def _count_words(words: DataFrame, num_docs: int, min_count: int) -> _Vocabulary:
    totals = words.where(col("n") > 0).groupBy("word").agg(F.sum("n").alias("n"))
    symbol_id = when(col("n") >= min_count, _new_id()).otherwise(RARE)
    counts = materialize(totals.withColumn("id", symbol_id))
    num_distinct, total = counts.agg(count("*"), zeroifnull(F.sum("n"))).first()
    return _Vocabulary(
        counts, num_docs, total + num_docs, num_distinct + min(num_docs, 1)
    )


def _build_unigram_level(vocabulary: _Vocabulary) -> DataFrame:
    """Return each symbol's ``id``, count ``n`` and add-one smoothed probability ``chance``."""
    frequent = vocabulary.counts.where(col("id") != RARE).withColumn(
        "smoothed", col("n") + 1
    )
    frequent = frequent.drop("word")
    num_docs = vocabulary.texts
    num_distinct, total = frequent.agg(count("*"), zeroifnull(F.sum("n"))).first()
    rare_smoothed = vocabulary.smoothed_total - (num_docs + 1) - (total + num_distinct)
    special_tokens = [
        {"id": START, "n": num_docs, "smoothed": 0},
        {"id": END, "n": num_docs, "smoothed": num_docs + 1},
        {
            "id": RARE,
            "n": vocabulary.tokens - num_docs - total,
            "smoothed": rare_smoothed,
        },
    ]
    prob = (col("smoothed") / float(vocabulary.smoothed_total)).alias("chance")
    return frequent.union(
        create_local_df(frequent.sparkSession, special_tokens, frequent.schema)
    ).select("id", "n", prob)


def _encode_blocks(
    blocks: DataFrame, words: DataFrame, vocabulary: _Vocabulary
) -> DataFrame:
    """Map block states to vocabulary symbols, and compute ``n_known`` and the unigram scores."""
    num_docs = vocabulary.texts
    total = vocabulary.smoothed_total

    def encode_block(
        block_id: int, arrays: Arrays, lookups: list[Arrays]
    ) -> Iterator[tuple[int, bytes]]:
        block = _Block(*arrays)
        num_states = block.states.max() + 1
        symbols = np.minimum(np.arange(num_states), RARE)
        counts = np.zeros(num_states, np.int64)
        counts[END] = num_docs
        for indices, ids, totals in lookups:
            symbols[FIRST_WORD + indices], counts[FIRST_WORD + indices] = ids, totals
        log_probs = np.log10((counts + 1) / total)
        log_probs[START] = 0.0
        codes, ids = pd.factorize(symbols)
        encoded = block._replace(
            states=codes[block.states],
            ids=ids,
            n_known=segment_sums(np.sign(counts)[block.states], block.offsets),
            base_scores=segment_sums(log_probs[block.states], block.offsets),
        )
        yield block_id, pack(*encoded)

    # A word has at most one row per block, so frequent words need no salting.
    known_words = shuffle_hash_join(words.drop("n"), vocabulary.counts, "word", "inner")
    # Materialize the join to free its shuffle files before the next shuffle starts.
    known_words = materialize(known_words.select("part", "slot", "id", "n"))
    lookups = materialize(pack_partitions(known_words))
    release(known_words)
    return cogroup_cells(blocks, lookups, encode_block)


def _candidate_ngrams(first_id: int, arrays: Arrays) -> Arrays:
    """Find n-grams whose head and tail are both in the latest level, which starts at ``first_id``.

    Returns the heads, tails and training counts of the distinct n-grams, followed by the end
    position and n-gram index of each occurrence.
    """
    block = _Block(*arrays)
    states = block.states
    in_level = block.ids >= first_id
    ends = (
        np.flatnonzero(
            in_level[states[:-1]] & (in_level & (block.ids != START))[states[1:]]
        )
        + 1
    )
    codes, pairs = pd.factorize(states[ends - 1] * len(block.ids) + states[ends])
    is_training = np.repeat(block.held_out == 0, np.diff(block.offsets))[ends]
    heads, tails = (block.ids[indices] for indices in np.divmod(pairs, len(block.ids)))
    counts = np.bincount(codes[is_training], minlength=len(pairs))
    return [
        heads,
        tails,
        *(values.astype(np.int32) for values in (counts, ends, codes)),
    ]


def _descend(arrays: Arrays, strings: Arrays, ids: np.ndarray) -> _Block:
    """Advance each position's state to the frequent n-gram in ``strings`` ending there, if any."""
    block, (*_, ends, codes) = _Block(*arrays), strings
    is_frequent = (ids >= 0)[codes]
    block.states[ends[is_frequent]] = len(block.ids) + codes[is_frequent]
    return block.moved_to(block.states, np.append(block.ids, ids))


def _build_next_level(strings: DataFrame, last: DataFrame, price: float) -> DataFrame:
    """Add each n-gram's probability ``chance`` and, if its context is retained, its ``backoff``.

    ``weight`` is the log10 ratio of the probability to the backoff estimate. A context is retained
    if its count times its KL divergence from its parent exceeds ``price`` per explicit probability.
    """
    n, context_count, parent_prob, backoff = map(
        col, ("n", "seen", "inherited", "backoff")
    )
    strings = shuffle_hash_join(
        strings, last.select("id", "n").toDF("head", "seen"), "head"
    )
    strings = shuffle_hash_join(
        strings, last.select("id", "chance").toDF("tail", "inherited"), "tail"
    )
    strings = materialize(strings)
    gain = n * log(n / (context_count * parent_prob))
    discounted_prob = (n - DISCOUNT) / context_count
    is_significant = gain - (n - context_count * parent_prob) > price

    other_count = context_count - F.sum(n)
    other_parent_prob = greatest(1 - F.sum(parent_prob), lit(math.ulp(1.0)))
    divergence = F.sum(gain) + other_count * log(
        greatest(other_count, lit(1)) / context_count / other_parent_prob
    )
    backoff_factor = when(
        divergence > price * count("*"),
        (1 - F.sum(discounted_prob)) / other_parent_prob,
    )
    contexts = (
        strings.where(is_significant)
        .groupBy("head", "seen")
        .agg(backoff_factor.alias("backoff"))
    )

    backoff_prob = parent_prob * coalesce(backoff, lit(1.0))
    prob = when(is_significant & backoff.isNotNull(), discounted_prob).otherwise(
        backoff_prob
    )
    new_columns = {"chance": prob, "weight": log10(prob / backoff_prob)}
    level = shuffle_hash_join(strings, contexts.drop("seen"), "head").withColumns(
        new_columns
    )
    return level.drop("seen", "inherited")


def _cumulative_weights(levels: list[DataFrame]) -> DataFrame:
    """Sum ``weight`` over each n-gram and its suffixes, omitting ids that contribute nothing.

    Each contributes its own weight plus its log10 backoff as the context of the next symbol.
    """
    totals = []
    for level, next_level in zip(levels, [*levels[1:], None]):
        terms = [level.select("id", "weight").where(col("weight") != 0)]
        if next_level is not None:
            retained_contexts = next_level.where(isnotnull("backoff")).groupBy("head")
            terms.append(retained_contexts.agg(log10(F.max("backoff"))))
        if totals:
            tails = level.select("id", "tail")
            tail_weights = totals[-1].toDF("tail", "weight")
            terms.append(
                shuffle_hash_join(tails, tail_weights, "tail", "inner").drop("tail")
            )
        level_totals = (
            reduce(DataFrame.union, terms)
            .groupBy("id")
            .agg(F.sum("weight").alias("weight"))
        )
        totals.append(materialize(level_totals))
    return reduce(DataFrame.union, totals)


def _block_state_ids(arrays: Arrays) -> np.ndarray:
    return _Block(*arrays).ids


def _apply_weights(arrays: Arrays, weights: np.ndarray) -> Arrays:
    block = _Block(*arrays)
    scores = block.base_scores + segment_sums(weights[block.states], block.offsets)
    return [
        block.keys,
        np.diff(block.offsets) - 1,
        block.n_known,
        block.base_scores,
        scores,
    ]


def _results(_: int, scored: Arrays) -> Columns:
    return scored


def _score_blocks(blocks: DataFrame, weights: DataFrame, num_shards: int) -> DataFrame:
    """Return each document's scores by ``key``. Shuffle files are freed between passes."""
    schema = "key long, n_tokens long, n_known long, base_score double, score double"
    results = []
    for pass_idx in range(_SCORING_PASSES):
        pass_blocks = blocks.where(
            pmod(xxhash64("part"), lit(_SCORING_PASSES)) == pass_idx
        )
        scored = look_up_weights(
            pass_blocks, _block_state_ids, _apply_weights, num_shards, weights
        )
        results.append(materialize(map_cells(scored, _results, schema)))
    return reduce(DataFrame.union, results)


def _train_and_score(docs: DataFrame, settings: TreeSettings) -> DataFrame:
    tokenized = _tokenize_into_blocks(docs)
    num_docs, num_positions = tokenized.agg(
        *(zeroifnull(F.sum(name)) for name in ("texts", "places"))
    ).first()
    exploded = tokenized.select(
        "part", posexplode(arrays_zip("word", "n")).alias("slot", "entry")
    )
    words = exploded.select("part", "slot", "entry.word", "entry.n")
    vocabulary = _count_words(words, num_docs, settings.min_count)
    blocks = materialize_with_cleanup(
        partial(_encode_blocks, tokenized.select("part", "cell"), words, vocabulary)
    )
    levels = [
        materialize(_build_unigram_level(vocabulary).withColumn("weight", lit(0.0)))
    ]
    release(tokenized, vocabulary.counts)

    num_shards = max(
        shuffle_partitions(docs.sparkSession), math.ceil(num_positions / _SHARD_TOKENS)
    )
    threshold = settings.penalty * math.log(max(vocabulary.tokens + num_docs, 1))
    first_id = START
    last_id = levels[0].agg(F.max("id")).first()[0]
    for _ in range(settings.depth):
        find_candidates = partial(_candidate_ngrams, first_id)
        first_id = last_id + 1
        indexed = assign_pair_ids(
            blocks, find_candidates, _descend, num_shards, settings.min_count, first_id
        )
        release(blocks)
        blocks, ngrams = indexed
        if (last_id := ngrams.agg(F.max("id")).first()[0]) is None:
            break
        levels.append(
            materialize_with_cleanup(
                partial(_build_next_level, ngrams, levels[-1], threshold)
            )
        )
        release(ngrams)

    weights = materialize_with_cleanup(
        lambda: shard_weights(_cumulative_weights(levels), num_shards)
    )
    release(*levels)
    return shuffle_hash_join(
        docs.drop("value"), _score_blocks(blocks, weights, num_shards)
    ).select(
        "id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def score_texts(
    docs: DataFrame,
    held_out: Column,
    settings: TreeSettings = TreeSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score all rows.

    Returns each row's id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``. The scores are the text's log10 probability under
    the add-one unigram model and the suffix tree, respectively. Texts are split on ASCII whitespace,
    with A-Z lowercased and one end token appended.

    A null or empty text has only the end token. Without training rows, every token maps to the
    unknown token and all scores are 0. Each row is a separate document even if its id is null or
    duplicated. Other columns are ignored, and empty input returns no rows.
    """
    flagged = docs.select(id_column, text_column, held_out.eqNullSafe(True))
    keyed = assign_row_keys(flagged.toDF("id", "value", "held_out"), "id", "value")
    keyed_docs = keyed.rows.select("key", "id", "value", "row.held_out")
    return materialize_with_cleanup(
        lambda: _train_and_score(keyed_docs, settings)
    ).withColumnRenamed("id", id_column)
