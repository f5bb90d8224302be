"""Check that substring deduplication removes exactly the bytes of repeated substrings."""

import pytest

from tests.builders import collect_rows
from tests.comparing import assert_same_rows
from tests.llm import plain
from voltledger.llm.repeats import remove_repeats


def outcome(df):
    rows = collect_rows(df, "doc_id", "n_bytes", "spans", "kept_bytes")
    return [
        (doc_id, n_bytes, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, n_bytes, spans, kept_bytes in rows
    ]


@pytest.mark.parametrize("width, shard_bytes", [(200, 2**14), (200, 600), (17, 300)])
def test_matches_reference_on_corpus_with_duplicates(
    documents, no_broadcast, width, shard_bytes
):
    docs = plain.build_duplicate_corpus()
    result = remove_repeats(documents(docs), width, shard_bytes=shard_bytes)
    assert_same_rows(outcome(result), plain.remove_repeats(docs, width))


def test_edge_cases_with_null_and_duplicate_ids(documents):
    docs = [
        (1, "<0123456789abcdef>"),
        (1, "[0123456789abcdef]"),
        (2, "(123456789abcdef)"),
        (3, "z" * 16),
        (None, "." + "y" * 17),
        (5, "ABCDEFGHIJKLMNOé"),
        (6, "ABCDEFGHIJKLMNOè"),
        (7, None),
        *[(8, "this row is delivered twice")] * 2,
    ]
    expected = ["<>", "[]", "(123456789abcdef)", "z" * 16, ".", "�", "�", "", "", ""]
    actual = collect_rows(remove_repeats(documents(docs), 16), "doc_id", "kept_text")
    assert_same_rows(
        actual, [(doc_id, text) for (doc_id, _), text in zip(docs, expected)]
    )


def test_empty_table_returns_no_rows(documents):
    assert remove_repeats(documents([])).collect() == []
