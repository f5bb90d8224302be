"""Tests that the Jaccard similarity join on shingles exactly matches an all-pairs comparison."""

import pytest

from tests.builders import collect_rows
from tests.comparing import assert_same_rows
from tests.llm import plain
from voltledger.llm.jaccard import drop_near_duplicates, jaccard_join


@pytest.mark.parametrize(
    "width, threshold, slice_items", [(4, "0.85", 8), (2, "0.4", 1024)]
)
def test_join_matches_brute_force(
    documents, no_broadcast, width, threshold, slice_items
):
    docs = plain.build_duplicate_corpus()
    result_df = jaccard_join(
        documents(docs), width, float(threshold), slice_items=slice_items
    )
    assert_same_rows(result_df.collect(), plain.jaccard_join(docs, width, threshold))


@pytest.mark.parametrize("width, threshold", [(5, "0.8"), (4, "0.9")])
def test_deduplication_keeps_min_id_per_component_in_large_blocks(
    documents, width, threshold
):
    words = plain.generate_words("drift", 500)
    overlapping_docs = [
        (1000 + step, " ".join(words[4 * step :][:200])) for step in range(70)
    ]
    docs = plain.build_duplicate_corpus() + overlapping_docs
    deduplicated_df = drop_near_duplicates(
        documents(docs), width, float(threshold), slice_items=8
    )
    min_ids = {
        (component,)
        for _, _, component, _ in plain.jaccard_join(docs, width, threshold)
    }
    assert_same_rows(collect_rows(deduplicated_df, "doc_id"), list(min_ids))


def test_threshold_is_inclusive_and_clustering_is_transitive(documents):
    def make_text(n_words):
        return " ".join(f"w{index}" for index in range(n_words))

    docs = documents(
        [(9, make_text(17)), (7, make_text(20)), (8, make_text(23)), (1, make_text(28))]
    )
    actual = collect_rows(jaccard_join(docs, width=1, threshold=0.85))
    assert sorted(actual) == [
        (1, 28, 1, 0),
        (7, 20, 7, 2),
        (8, 23, 7, 1),
        (9, 17, 7, 1),
    ]


def test_null_and_duplicate_ids_are_treated_as_separate_rows(documents):
    docs = [
        (5, "a b"),
        (5, "a b"),
        (5, "c"),
        (None, "C"),
        (None, "d"),
        (2, None),
        (2, None),
    ]
    assert_same_rows(
        jaccard_join(documents(docs)).collect(), plain.jaccard_join(docs, 5, "0.8")
    )
    deduplicated_df = drop_near_duplicates(documents(docs))
    assert deduplicated_df.columns == documents(docs).columns
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id", "text"),
        [(5, "a b"), (5, "c"), *docs[4:]],
    )


def test_empty_input_returns_no_rows(documents):
    assert jaccard_join(documents([])).collect() == []
