"""Detect and remove benchmark contamination in training text.

The benchmark items' normalised words are indexed in a generalised suffix automaton, which scans
each document within its partition; documents are never shuffled. A large benchmark is split into
shards of bounded size, with one automaton and one pass over the documents per shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    floor,
    isnotnull,
    lit,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from voltledger.llm import arrays
from voltledger.llm.arrays import range_coverage_mask, flatten_bytes, runs
from voltledger.llm.automaton import UNKNOWN, WindowAutomaton
from voltledger.llm.tasks import Columns, add_computed_columns, map_texts
from voltledger.llm.words import ALPHANUMERIC, Words, extract_words, split_words
from voltledger.operators.ordered import ordered_scan, sum_before
from voltledger.sources.scratch import materialize

MAX_AUTOMATON_WORDS = 500_000

_SECTION_WINDOWS = 1000
_CONTAMINATION_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<start: long, stop: long>>, clean_text binary"
)


@dataclass(frozen=True)
class _Matcher:
    """The automaton for one benchmark shard, with its word-to-id mapping and item ids."""

    automaton: WindowAutomaton
    numbers: dict[bytes, int]
    item_ids: list[str | None]

    def match(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Return a mask of words covered by a matching window and the matched item ids per text."""
        stream = np.insert(
            words.numbers(self.numbers, UNKNOWN), words.offsets[:-1], UNKNOWN
        )
        ends, states, lengths = self.automaton.scan(stream)
        rows = np.searchsorted(words.offsets + np.arange(len(words.offsets)), ends) - 1

        @cache
        def resolve_match(state: int, length: int) -> tuple[int, set[str]]:
            sizes, items = zip(*self.automaton.windows_at(state, length))
            return max(sizes), {self.item_ids[item] for item in items} - {None}

        sizes = np.zeros_like(ends)
        ids_per_text = [set() for _ in words.offsets[1:]]
        for i, (row, *match) in enumerate(
            np.column_stack([rows, states, lengths]).tolist()
        ):
            sizes[i], matched_ids = resolve_match(*match)
            ids_per_text[row] |= matched_ids
        stops = ends - rows
        return range_coverage_mask(len(words.codes), stops - sizes, stops), ids_per_text


def _sections(items: DataFrame, width: int) -> DataFrame:
    """Split items into (``item``, ``words``) sections, which overlap so that no window is lost."""

    def split_items(texts: pa.Array, ids: pa.Array) -> Columns:
        words = split_words(texts, ALPHANUMERIC)
        n_words = np.diff(words.offsets)
        counts = -(
            -np.maximum(n_words - width + 1, np.minimum(n_words, 1)) // _SECTION_WINDOWS
        )
        item_idx = np.repeat(np.arange(len(texts)), counts)
        starts = _SECTION_WINDOWS * arrays.concat_ranges(np.zeros_like(counts), counts)
        lengths = np.minimum(_SECTION_WINDOWS + width - 1, n_words[item_idx] - starts)
        codes = words.codes[
            arrays.concat_ranges(words.offsets[item_idx] + starts, lengths)
        ]
        sections = arrays.list_column(
            words.vocabulary.take(codes), arrays.lengths_to_offsets(lengths)
        )
        return ids.take(item_idx), sections

    return map_texts(items, split_items, "item string, words array<binary>")


def _build_matchers(
    items: DataFrame, width: int, automaton_words: int
) -> Iterator[_Matcher]:
    """Yield one or more matchers, each indexing at most ``automaton_words`` plus one section."""
    # Long words use more memory, so every 64 bytes counts as an extra word.
    cost = aggregate(
        "words", lit(0), lambda n, word: n + 1 + shiftright(F.length(word), 6)
    )
    sections = materialize(_sections(items, width).withColumn("room", cost))
    total = sections.agg(zeroifnull(F.sum("room"))).first()[0]
    shards = [sections]
    if total > automaton_words:
        order = [xxhash64("item", "words")]
        with_offsets = materialize(
            ordered_scan(sections, [], order, before=sum_before("room"))
        )
        shard_id = floor(col("before") / automaton_words)
        shards = [
            with_offsets.where(shard_id == i)
            for i in range(-(-total // automaton_words))
        ]
    for shard in shards:
        table = shard.select("item", "words").toArrow()
        word_ids: dict[bytes, int] = {}
        encoded_items = [
            [word_ids.setdefault(word, len(word_ids)) for word in words]
            for words in table["words"].to_pylist()
        ]
        yield _Matcher(
            WindowAutomaton(encoded_items, width), word_ids, table["item"].to_pylist()
        )


def _apply_matcher(docs: DataFrame, matcher: _Matcher, text_column: str) -> DataFrame:
    """Merge one matcher's results into the existing ``spans`` and ``item_ids``."""
    broadcast_matcher = docs.sparkSession.sparkContext.broadcast(matcher)

    def find_windows(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> Columns:
        data, offsets = flatten_bytes(texts)
        words = extract_words(data.lower(), offsets, ALPHANUMERIC)
        is_hit, matched_ids = broadcast_matcher.value.match(words)
        is_hit |= arrays.span_mask(spans, offsets)[words.starts]
        starts, stops = runs(is_hit, words.offsets)
        removal_mask = range_coverage_mask(
            len(data), words.starts[starts], words.stops[stops - 1]
        )
        return (
            np.diff(words.offsets),
            np.diff(np.searchsorted(np.flatnonzero(is_hit), words.offsets)),
            [
                sorted(new.union(old))
                for new, old in zip(matched_ids, item_ids.to_pylist())
            ],
            *arrays.cut_out(data, offsets, removal_mask),
        )

    return add_computed_columns(
        docs, [text_column, "spans", "item_ids"], find_windows, _CONTAMINATION_SCHEMA
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    max_coverage: float = 0.05,
    *,
    text_column: str = "text",
    automaton_words: int = MAX_AUTOMATON_WORDS,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans``, ``clean_text`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A to Z lowercased. A word is a hit if it is part of a match on
    ``width`` consecutive words of an item, or on the whole of a shorter item. ``spans`` are the
    byte ranges of consecutive hits, and ``clean_text`` is the text without them. ``item_ids``
    lists the matched items, sorted as strings. A text is contaminated if it has hits and they
    cover at least the fraction ``max_coverage`` of its words.

    A null text has no words and stays null. Items without words match nothing, an item with a null
    id matches but is not listed, and a duplicate item is listed once. Rows are processed
    independently, so duplicate rows get identical results. Other columns are preserved unless an
    output column has the same name. An empty benchmark matches nothing, and an empty input returns
    no rows.
    """
    items = benchmark.select("text", col("item_id").cast("string"))
    empty_spans = array().cast("array<struct<start: long, stop: long>>")
    result = docs.withColumns(
        {"spans": empty_spans, "item_ids": array().cast("array<string>")}
    )
    for shard_idx, matcher in enumerate(_build_matchers(items, width, automaton_words)):
        previous = materialize(result.drop("clean_text")) if shard_idx else result
        result = _apply_matcher(previous, matcher, text_column)
    numerator, denominator = (
        Fraction(max_coverage).limit_denominator(10**6).as_integer_ratio()
    )
    hits = col("n_hit")
    return result.withColumns(
        {
            "clean_text": when(
                isnotnull(text_column), col("clean_text").cast("string")
            ),
            "contaminated": (hits > 0)
            & (hits * denominator >= col("n_words") * numerator),
        }
    )
