"""Check the named queries on the sample tables against brute-force results or ground truth."""

import html
import re
import zlib

import numpy as np
from tokenizers import Tokenizer

from tests.builders import collect_rows
from tests.comparing import assert_same_rows
from tests.llm import plain
from voltledger.llm import queries
from voltledger.llm.tokenizing import tokenizer_file


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_shingle_classes(spark, medium_dir, sample):
    expected = plain.jaccard_join(sample("documents", "doc_id", "text"), 4, "0.85")
    assert_same_rows(queries.shingle_classes(spark, medium_dir).collect(), expected)


def test_pseudonymized_documents(spark, medium_dir, sample):
    result = queries.pseudonymized_documents(spark, medium_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    masked = dict(collect_rows(result, "doc_id", "text"))
    for doc_id, text in sample("documents", "doc_id", "text"):
        pii = re.findall(r"\S+@\S+|\b4\d{15}\b|\(\d+\) \d+-\d+|(?:\d+\.){3}\d+", text)
        assert len(masked[doc_id]) == len(text) and not any(
            value in masked[doc_id] for value in pii
        )
        assert (
            pii
            or re.search("(?i)token =|password=|AKIA", text)
            or masked[doc_id] == text
        )


def test_repeated_bytes(spark, medium_dir, sample):
    deduplicated = plain.remove_repeats(sample("documents", "doc_id", "text"), 200)
    expected = [
        (doc_id, n, n - len(kept_bytes), len(spans), plain.sha256(kept_bytes))
        for doc_id, n, spans, kept_bytes in deduplicated
    ]
    assert_same_rows(queries.repeated_bytes(spark, medium_dir).collect(), expected)


def test_vector_classes(spark, medium_dir, sample):
    ids, vectors = zip(*sample("embeddings", "vec_id", "embedding"))
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    expected = [
        (vec_id, *fields)
        for vec_id, fields in zip(
            ids, plain.classes(ids, lambda a, b: is_similar[a, b])
        )
    ]
    actual = collect_rows(
        queries.vector_classes(spark, medium_dir), "vec_id", "component_id", "n_links"
    )
    assert_same_rows(actual, expected)


def test_quality_sample(spark, medium_dir, sample):
    is_kept = dict(
        collect_rows(queries.quality_sample(spark, medium_dir), "doc_id", "kept")
    )
    labels = sample("labels", "doc_id", "quality", "toxic")
    assert (
        np.mean(
            [
                is_kept[doc_id]
                for doc_id, quality, toxic in labels
                if quality and not toxic
            ]
        )
        > 0.95
    )
    assert (
        np.mean([is_kept[doc_id] for doc_id, quality, _ in labels if not quality]) < 0.1
    )
    assert np.mean([is_kept[doc_id] for doc_id, _, toxic in labels if toxic]) < 0.1


def test_packed_pieces(spark, medium_dir, sample):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = []
    for doc_id, text in sample("documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    rows = queries.packed_pieces(spark, medium_dir).collect()
    seq_lengths = {}
    assert_same_rows([row[:5] for row in rows], expected)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths.get(row.sequence_id, 0)
        seq_lengths[row.sequence_id] = row.offset + row.length
    assert (
        max(seq_lengths.values()) == 2048
        and np.mean(list(seq_lengths.values())) > 0.99 * 2048
    )


def test_text_scores(spark, medium_dir, sample):
    rows = queries.text_scores(spark, medium_dir).collect()
    baseline = plain.unigram_scores(
        sample("documents", "doc_id", "text"),
        lambda doc_id: assign_fold(doc_id, 7) == 2,
    )
    assert_same_rows([row[:6] for row in rows], baseline)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_benchmark_overlap(spark, medium_dir, sample):
    docs = sample("documents", "doc_id", "text")
    items = sample("benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(item_ids),
            plain.sha256(",".join(item_ids).encode()),
            contaminated,
        )
        for *counts, item_ids, contaminated in plain.benchmark_overlap(docs, items, 13)
    ]
    assert_same_rows(queries.benchmark_overlap(spark, medium_dir).collect(), expected)


def test_document_languages(spark, medium_dir, sample):
    labels = dict(sample("documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, medium_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_page_texts(spark, medium_dir, sample):
    expected = []
    for page_id, url, raw_html in sample("pages", "page_id", "url", "html"):
        parts = re.split(
            "<[^>]+>", re.search("(?s)<article>(.*)</article>", raw_html)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, medium_dir).collect(), expected)
