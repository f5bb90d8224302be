"""Tests that importance resampling prefers target-like text and samples in proportion to weight."""

import math

import pytest
from pyspark.sql.functions import avg, col

from tests.builders import collect_rows
from tests.llm import plain
from voltledger.llm.importance import (
    gumbel_noise,
    importance_resample,
    labelled_examples,
)


def test_keeps_unseen_clean_text_and_rejects_low_quality_text(documents, frames):
    # Synthetic low-quality text: the same prose with symbols or offensive words as separators.
    separators = [" ", " ", " $$$ ", " dimwit "]
    docs = documents(
        (n, separators[n % 4].join(plain.generate_words(n, 120))) for n in range(400)
    )
    target_ids_df = frames.of(
        "doc_id long", [(n,) for n in range(200) if n % 4 < 2] * 2
    )
    assert labelled_examples(docs, target_ids_df, max_examples=7).count() == 7
    result_df = importance_resample(
        docs, labelled_examples(docs, target_ids_df), size=200
    )
    rows = collect_rows(result_df, "doc_id", "kept", "draw_no")
    assert all(is_kept == (doc_id % 4 < 2) for doc_id, is_kept, _ in rows)
    assert sorted(draw_no for _, _, draw_no in rows) == list(range(1, 401))
    repartitioned_df = importance_resample(
        docs.repartition(3), labelled_examples(docs, target_ids_df), size=200
    )
    assert sorted(
        collect_rows(repartitioned_df, "doc_id", "kept", "draw_no")
    ) == sorted(rows)


def get_sampled_ids(docs, target_ids, size):
    result_df = importance_resample(
        docs, docs.where(col("doc_id").isin(*target_ids)), size
    )
    return {
        doc_id
        for doc_id, is_kept in collect_rows(result_df, "doc_id", "kept")
        if is_kept
    }


def test_word_seen_once_is_scored_by_stem(documents):
    # Synthetic offensive stem with a different suffix in each document.
    offensive_words = {n: [f"dimwit{n}"] for n in range(200, 300)}
    docs = documents(
        (n, " ".join(plain.generate_words(n, 120) + offensive_words.get(n, [])))
        for n in range(300)
    )
    assert get_sampled_ids(docs, range(100), size=200) == set(range(200))


def test_rejects_repetitive_text_but_keeps_prose_with_same_words(documents):
    # Synthetic low-quality text: a single ordinary word repeated many times.
    repeated_words = {n: plain.generate_words(n, 1) * 2000 for n in range(200, 300)}
    docs = documents(
        (n, " ".join(repeated_words.get(n) or plain.generate_words(n, 120)))
        for n in range(300)
    )
    assert get_sampled_ids(docs, range(100), size=200) == set(range(200))


def test_log_weight_is_linear_in_term_frequency(documents):
    # Synthetic low-quality text: prose followed by an offensive word repeated 32, 64 or 96 times.
    clean_docs = [(n, " ".join(plain.generate_words(n, 128))) for n in range(100)]
    offensive_docs = [
        (-n, " ".join(plain.generate_words(0, 128) + ["dimwit"] * 32 * n))
        for n in (1, 2, 3)
    ]
    result_df = importance_resample(
        documents(clean_docs + offensive_docs), documents(clean_docs), size=100
    )
    log_weights = dict(collect_rows(result_df, "doc_id", "log_weight"))
    assert log_weights[-2] - log_weights[-1] < -32 * math.log(100)
    assert log_weights[-3] - log_weights[-2] == pytest.approx(
        log_weights[-2] - log_weights[-1]
    )


def test_gumbel_sampling_is_proportional_to_weight(spark):
    high_weight_score = gumbel_noise(2 * col("id"), 0) + math.log(3)
    low_weight_score = gumbel_noise(2 * col("id") + 1, 0)
    selection_rate = (
        spark.range(40_000)
        .agg(avg((high_weight_score > low_weight_score).cast("int")))
        .first()[0]
    )
    assert selection_rate == pytest.approx(0.75, abs=0.01)


def test_edge_case_rows_with_empty_target(documents):
    rows = [
        (1, None),
        (1, ""),
        (None, "a, b"),
        (2, "word " * 600_000),
        (3, "twin"),
        (3, "twin"),
    ]
    result_df = importance_resample(documents(rows), documents([]), size=4)
    actual = sorted(collect_rows(result_df, "n_tokens", "log_weight", "kept"))
    assert actual == [
        (n_tokens, 0.0, n_tokens > 0) for n_tokens in (0, 0, 1, 1, 3, 600_000)
    ]


def test_empty_input_returns_no_rows(documents):
    assert (
        importance_resample(documents([]), documents([(1, "a")]), size=3).collect()
        == []
    )
