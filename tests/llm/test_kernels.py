"""The array algorithms that run inside tasks, against their plain definitions."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from voltledger.llm import arrays
from voltledger.llm.arrays import RaggedArray, flatten_bytes, lengths_to_offsets
from voltledger.llm.automaton import WindowAutomaton
from voltledger.llm.embeddings import hadamard_transform
from voltledger.llm.incidence import intersection_sizes
from voltledger.llm.language import build_codebook
from voltledger.llm.packing import WindowCapacityTree
from voltledger.llm.suffix_sort import suffix_arrays
from voltledger.llm.suffix_tree import START, SuffixTree
from voltledger.llm.words import split_words

no_deadline_settings = settings(deadline=None, max_examples=150)


def make_ragged_array(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    return RaggedArray(values, lengths_to_offsets(np.array([len(row) for row in rows])))


@no_deadline_settings
@given(st.lists(st.none() | st.text("aB é\n ", max_size=12), min_size=2))
def test_words_never_cross_texts(texts):
    words = split_words(pa.array(texts, pa.string())[1:])
    found = arrays.list_column(
        words.vocabulary.take(words.codes), words.offsets
    ).to_pylist()
    assert found == [plain.extract_words(text) for text in texts[1:]]


@no_deadline_settings
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 10))))
def test_ranges_may_overlap(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    expected = [
        any(start <= place < start + n for start, n in spans) for place in range(30)
    ]
    assert arrays.range_coverage_mask(30, starts, starts + lengths).tolist() == expected


def test_groups_that_span_batches_arrive_whole():
    keys = ([1, 1], [1, 2], [], [2, 3, 4])
    batches = [pa.record_batch({"k": pa.array(own, "int64")}) for own in keys]
    groups = [
        part.tolist()
        for rows, offsets in arrays.rebatch_by_group(batches, ["k"])
        for part in np.split(rows["k"].to_numpy(), offsets[1:-1])
    ]
    assert groups == [[1, 1, 1], [2, 2], [3], [4]]


@pytest.mark.parametrize("universe, size", [(5, 0), (30, 12), (5000, 40), (5000, 3000)])
def test_the_sparse_product_counts_shared_values(universe, size):
    random = np.random.default_rng(0)
    sets = [set(random.integers(universe, size=size).tolist()) for _ in range(50)]
    left, right = [set(), *sets[:20]], sets[15:]
    expected = [[len(own & other) for other in right] for own in left]
    assert (
        intersection_sizes(make_ragged_array(left), make_ragged_array(right)).tolist()
        == expected
    )


@no_deadline_settings
@given(
    st.lists(
        st.text("ab", max_size=60) | st.text("\0abÿ", max_size=60),
        min_size=1,
        max_size=6,
    )
)
def test_lyndon_grouping_sorts_every_texts_suffixes(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    expected = [
        place
        for start, stop in zip(offsets, offsets[1:])
        for _, place in sorted(
            (data[place:stop], place) for place in range(start, stop)
        )
    ]
    assert suffix_arrays(np.frombuffer(data, np.uint8), offsets).tolist() == expected


@no_deadline_settings
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=9), max_size=5),
    st.lists(st.integers(-1, 3), max_size=60),
    st.integers(1, 5),
)
def test_the_automaton_finds_every_window(items, words, width):
    automaton = WindowAutomaton(items, width)
    stream = words * 3
    found = {
        (end, *window)
        for end, state, length in zip(*automaton.scan(np.array(stream, np.int32)))
        for window in automaton.windows_at(state, length)
    }
    assert found == {
        (start + len(window) - 1, len(window), item)
        for item, own in enumerate(items)
        for window in plain.word_ngrams(own, width)
        for start in range(len(stream))
        if tuple(stream[start : start + len(window)]) == window
    }


@no_deadline_settings
@given(st.lists(st.integers(1, 16)))
def test_a_piece_goes_to_the_tightest_window(lengths):
    windows, used = WindowCapacityTree(16), {}
    for length in lengths:
        fullest = max((n for n in used.values() if n + length <= 16), default=0)
        window, offset = windows.place(length)
        assert offset == fullest == used.get(window, 0)
        used[window] = offset + length


def test_the_fast_transform_is_the_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


@pytest.mark.parametrize(
    "languages, distance", [(2, 1), (4, 4), (6, 16), (7, 10), (60, 15)]
)
def test_codewords_lie_far_apart(languages, distance):
    codes = build_codebook(languages)
    apart = (codes[:, None] != codes).sum(axis=2)[np.triu_indices(languages, 1)]
    assert apart.min() >= distance


def test_the_tree_keeps_only_contexts_that_matter_and_its_chances_add_up():
    """In this stream the symbols are independent, except that 1, 2 is always followed by 3."""
    stream = np.random.default_rng(0).integers(1, 30, 60_000)
    stream[2:][(stream[:-2] == 1) & (stream[1:-1] == 2)] = 3
    stream[0] = START
    counts = np.bincount(stream)
    tree = SuffixTree.root(counts, counts / counts[1:].sum())
    for _ in range(3):
        codes, counts = np.unique(tree.candidates(stream), return_counts=True)
        tree = tree.grown(codes[counts >= 4], counts[counts >= 4], penalty=1.0)

    def chances(*context):
        return [
            10 ** tree.log_chances(np.array([START, *context, n]))[-1]
            for n in range(1, 30)
        ]

    assert chances(1, 2)[2] > 0.95 and chances(7, 1, 2) == chances(1, 2)
    assert chances(5, 6) == chances(9)
    assert all(
        sum(chances(*c)) == pytest.approx(1)
        for c in [(), (2,), (1, 2), (4, 2), (1, 2, 3)]
    )
