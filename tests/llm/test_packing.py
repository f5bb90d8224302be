"""Tests that packed sequences contain every token exactly once, with little padding."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import collect_rows
from tests.llm import plain
from voltledger.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from voltledger.llm.tokenizing import Encoder, tokenizer_file

WORD_BPE = "word_bpe_49k.json"

# Synthetic fragments that exercise the boundaries between tokenizer rules.
FRAGMENTS = [*"aJs1 .!'<|\n\x1c\x85 ̸́̌ΣİßéあÅ😀", "'ll", "the", "<|endoftext|>"]


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(tokenizer_file(name)).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
        )
    )
    def assert_same_token_ids(texts):
        actual = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in np.split(actual.values, actual.offsets[1:-1])
        ] == expected

    assert_same_token_ids()


def test_documents_round_trip_through_packed_sequences(documents):
    docs = plain.build_duplicate_corpus()
    path = tokenizer_file(WORD_BPE)
    packed_df = pack_pieces(
        tokenize_and_split(documents(docs), path, 1, 512), 512, shard_pieces=200
    )
    sequence_rows = assemble_sequences(packed_df, pad_id=70_000, capacity=512).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    restored = defaultdict(list)
    for chunk in sorted(packed_df.collect()):
        assert chunk.start == len(restored[chunk.doc_id])
        assert chunk.length == min(512, chunk.doc_tokens - chunk.start)
        restored[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    tokenizer = Tokenizer.from_file(path)
    assert restored == {
        doc_id: [*tokenizer.encode(text or "").ids, 1] for doc_id, text in docs
    }
    n_pad_tokens = sum(ids.count(70_000) for ids in sequences.values())
    assert n_pad_tokens + sum(map(len, restored.values())) == 512 * len(sequences)
    assert n_pad_tokens < 0.06 * 512 * len(sequences)


def test_best_fit_decreasing_matches_expected_layout(frames, with_clashes):
    chunks_df = with_clashes(
        frames.of("n long", [(n,) for n in (2, 7, 5, 3, 6, 10, 4, 3)])
    )
    packed_df = pack_pieces(chunks_df.withColumn("length", chunks_df["n"]), capacity=10)
    assert sorted(collect_rows(packed_df, "sequence_id", "offset", "length")) == [
        *[(0, 0, 10), (1, 0, 7), (1, 7, 3), (2, 0, 6), (2, 6, 4)],
        *[(3, 0, 5), (3, 5, 3), (3, 8, 2)],
    ]


@pytest.mark.parametrize("docs", [[], [(None, None), (4, ""), (4, "")]])
def test_handles_null_ids_duplicate_ids_and_empty_input(documents, docs):
    packed_df = pack_pieces(
        tokenize_and_split(documents(docs), tokenizer_file(WORD_BPE), 1)
    )
    assert sorted(collect_rows(packed_df, "offset", "length")) == [
        (n, 1) for n in range(len(docs))
    ]
