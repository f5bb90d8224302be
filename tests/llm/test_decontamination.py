"""Tests that benchmark contamination detection matches a brute-force n-gram search."""

import pytest

from tests.builders import collect_rows
from tests.comparing import assert_same_rows
from tests.llm import plain
from voltledger.llm.decontamination import find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


@pytest.mark.parametrize("automaton_words", [10**6, 1000])
def test_contamination_matches_brute_force(documents, frames, automaton_words):
    long_item_words = plain.generate_words("long", 2500)
    passage = ", ".join(plain.generate_words("passage", 20))
    items = [
        (10, passage),
        (10, passage),
        (9, passage),
        (3, " ".join(long_item_words)),
        (4, "KA lo"),
    ]
    items += [(None, "one"), (6, None), (7, "?!"), (8, "echo " * 14)]
    docs = [
        *plain.build_duplicate_corpus(),
        *[(None, " ".join(long_item_words[990:1020]))] * 2,
    ]
    benchmark_df = frames.of(BENCHMARK_SCHEMA, items)
    result_df = find_contamination(
        documents(docs), benchmark_df, automaton_words=automaton_words
    )
    assert_same_rows(
        collect_rows(result_df, *RESULT_COLUMNS),
        plain.benchmark_overlap(docs, items, 13),
    )


def test_removes_matched_spans_and_flags_by_coverage_threshold(documents, frames):
    texts = [
        "é, A-b c d! e",
        "a b",
        "c d",
        "b c d" + " x" * 57,
        "b c d" + " x" * 58,
        None,
    ]
    result_df = find_contamination(
        documents(enumerate(texts)), frames.of(BENCHMARK_SCHEMA, [(1, "a b c d")]), 3
    )
    assert sorted(
        collect_rows(result_df, "doc_id", "spans", "clean_text", "contaminated")
    ) == [
        (0, [(4, 11)], "é, ! e", True),
        (1, [], "a b", False),
        (2, [], "c d", False),
        (3, [(0, 5)], " x" * 57, True),
        (4, [(0, 5)], " x" * 58, False),
        (5, [], None, False),
    ]


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a"), (2, None)], [])])
def test_empty_tables(documents, frames, docs, items):
    result_df = find_contamination(documents(docs), frames.of(BENCHMARK_SCHEMA, items))
    assert_same_rows(
        collect_rows(result_df, *RESULT_COLUMNS),
        plain.benchmark_overlap(docs, items, 13),
    )
