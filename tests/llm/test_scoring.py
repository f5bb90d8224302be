"""Check that unigram base scores are exact and the suffix tree beats them on held-out text."""

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, repeat, when

from tests.comparing import assert_same_rows
from tests.llm import plain
from voltledger.llm import scoring
from voltledger.llm.scoring import END, FIRST_WORD, RARE, TreeSettings, score_texts
from voltledger.llm.shards import pack, unpack
from voltledger.llm.suffix_tree import START, SuffixTree
from voltledger.sources import scratch
from voltledger.sources.files import SharedPath


def test_counts_are_exact_and_context_improves_held_out_scores(documents, no_broadcast):
    docs = [*plain.build_duplicate_corpus(), (None, "ka lo"), (1, "ka"), (1, "ka")]
    rows = score_texts(documents(docs), col("doc_id") % 5 == 0).collect()
    expected = plain.unigram_scores(
        docs, lambda doc_id: doc_id is not None and doc_id % 5 == 0
    )
    assert_same_rows([row[:-1] for row in rows], expected)
    held_out = [row for row in rows if row.held_out and row.n_tokens < 1000]
    assert sum(row.score for row in held_out) > 0.7 * sum(
        row.base_score for row in held_out
    )
    assert all(row.score < 0 for row in rows)


def test_text_probabilities_sum_to_approximately_one(documents):
    train_docs = [
        (-n, text) for n, text in enumerate(["a b"] * 200 + ["b"] * 200 + ["rare"], 1)
    ]
    texts = (
        t
        for n in range(5)
        for t in itertools.product(["a", "b", "rare", "new"], repeat=n)
    )
    docs = documents([*train_docs, *enumerate(map(" ".join, texts))])
    rows = score_texts(docs, col("doc_id") >= 0, TreeSettings(depth=2)).collect()
    assert 0.99 < sum(10**row.score for row in rows if row.held_out) <= 1


@pytest.mark.parametrize("docs", [[], [(1, "a b"), (2, None)]])
def test_score_is_zero_without_training_rows(documents, docs):
    rows = score_texts(documents(docs), lit(True)).collect()
    assert_same_rows(
        rows, [(*row, 0.0) for row in plain.unigram_scores(docs, lambda _: True)]
    )


def test_learns_phrase_seen_five_times_in_millions_of_tokens(spark):
    text = when(col("id") < 6, "ka lo mi su").otherwise(repeat(lit("x "), 100_000))
    docs = spark.range(66).select(col("id").alias("doc_id"), text.alias("text"))
    phrase = score_texts(docs, col("doc_id") == 0).where("held_out").first()
    assert phrase.train_tokens > 6_000_000 and phrase.base_score < -25
    assert phrase.score > -2


def reference_context_gains(docs, is_held_out):
    """Return each document's score gain from context, using a single in-memory suffix tree."""
    train_texts = [text for doc_id, text in docs if not is_held_out(doc_id)]
    word_counts = Counter(
        word for text in train_texts for word in plain.extract_words(text)
    )
    vocab = dict(
        zip(
            (word for word in word_counts if word_counts[word] >= 4),
            itertools.count(FIRST_WORD),
        )
    )

    def encode(text):
        return np.array(
            [START, *(vocab.get(word, RARE) for word in plain.extract_words(text)), END]
        )

    train_tokens = np.concatenate([encode(text) for text in train_texts])
    smoothed = np.bincount(train_tokens) + 1
    smoothed[RARE] += len(word_counts) - len(vocab)
    tree = root = SuffixTree.root(
        np.bincount(train_tokens), smoothed / smoothed[END:].sum()
    )
    for _ in range(3):
        codes, counts = np.unique(tree.candidates(train_tokens), return_counts=True)
        tree = tree.grown(codes[counts >= 4], counts[counts >= 4], penalty=1.0)
    encoded = {doc_id: encode(text) for doc_id, text in docs}
    return {
        doc_id: sum(tree.log_chances(tokens) - root.log_chances(tokens))
        for doc_id, tokens in encoded.items()
    }


def test_distributed_scores_match_in_memory_tree_with_long_words(documents):
    docs = [
        *plain.build_duplicate_corpus(),
        *((1000 + n, f"{'long' * 30} ka") for n in range(10)),
    ]
    rows = score_texts(documents(docs).repartition(5), col("doc_id") % 5 == 0).collect()
    expected = reference_context_gains(docs, lambda doc_id: doc_id % 5 == 0)
    actual = {row.doc_id: row.score - row.base_score for row in rows}
    assert actual == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_corpus_copy_count_on_disk_does_not_grow_with_tree_depth(
    spark, documents, monkeypatch
):
    original_write = scratch._write
    copy_paths = []
    copy_counts = []

    def spy_write(df, owner):
        written_df = original_write(df, owner)
        if "cell" in written_df.columns:
            copy_paths.append(SharedPath(spark, written_df.inputFiles()[0]))
            copy_counts.append(sum(path.exists() for path in copy_paths))
        return written_df

    monkeypatch.setattr(scratch, "_write", spy_write)
    docs = documents([(n, "ka lo mi su") for n in range(-9, 9)])
    assert score_texts(docs, lit(False)).where("score > -1").count() == 18
    assert len(copy_counts) >= 5 and max(copy_counts) <= 3


def test_scores_in_batches_after_model_tables_are_deleted(
    spark, documents, monkeypatch
):
    original_write = scratch._write
    model_paths = []
    score_writes = []

    def spy_write(df, owner):
        written_df = original_write(df, owner)
        if "n" in written_df.columns:
            model_paths.append(SharedPath(spark, written_df.inputFiles()[0]))
        if "score" in written_df.columns:
            score_writes.append(
                (written_df.count(), sum(path.exists() for path in model_paths))
            )
        return written_df

    monkeypatch.setattr(scratch, "_write", spy_write)
    docs = documents([(n, "ka lo mi su") for n in range(24)]).repartition(8)
    assert score_texts(docs, lit(False)).where("score > -1").count() == 24
    row_counts, model_table_counts = zip(*score_writes)
    assert len(model_paths) >= 5 and not any(model_table_counts)
    assert sum(row_counts[:-1]) == 24 and max(row_counts[:-1]) < 24


def test_text_chunks_in_a_block_share_one_vocabulary(spark):
    text = repeat(concat(lit("shared own"), "id", lit(" ")), 100_000)
    df = spark.range(0, 6, 1, 1).select(text, "id", col("id") == 0)
    blocks = (
        scoring._tokenize_into_blocks(df.toDF("value", "key", "held_out"))
        .orderBy("part")
        .collect()
    )
    doc_word_counts = [(f"own{n}".encode(), 100_000 * (n > 0)) for n in range(6)]
    assert [sorted(zip(block.word, block.n)) for block in blocks] == [
        [*doc_word_counts[:4], (b"shared", 300_000)],
        [*doc_word_counts[4:], (b"shared", 200_000)],
    ]


def test_pack_unpack_round_trip_is_lossless():
    arrays = [
        np.array([-(2**63), -1, 2**63 - 1]),
        np.array([2**40, 1]),
        np.zeros(3, np.int64),
    ]
    arrays += [np.arange(0), np.array([-0.1, 1e300, 0.0]), np.arange(600)[::2]]
    actual = unpack(pack(*arrays))
    assert [(arr.dtype, list(arr)) for arr in actual] == [
        (arr.dtype, list(arr)) for arr in arrays
    ]
