"""Check that each pipeline stage is applied. The documents and their PII are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from tests.builders import collect_rows
from tests.llm import plain
from voltledger.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = plain.generate_words("item", 30)
CARD_NUMBER = "4111 1111 1111 1111"


def text(seed, count):
    return " ".join(plain.generate_words(seed, count))


TEXTS = {
    1: text(1, 200),
    2: plain.replace_random_words(plain.generate_words(1, 200), 0, 1),
    3: None,
    4: "12 34",
    5: " ".join([*BENCHMARK_ITEM, text(5, 50)]),
    6: " ".join([text(6, 20_000), *BENCHMARK_ITEM[:13]]),
    7: f"{text(7, 40)} {CARD_NUMBER}",
    8: " ".join(plain.generate_words(8, 60, ("zy", "qua", "wh", "bj"))),
    9: "",
    None: text(10, 70),
}


@pytest.fixture(scope="module")
def corpus(frames, with_clashes):
    labels = {8: "other", 7: None}
    rows = [
        (doc_id, body, labels.get(doc_id, "main"), None, -1)
        for doc_id, body in TEXTS.items()
    ]
    return with_clashes(frames.of(DOCUMENTS_SCHEMA, [*rows, rows[0]]))


@pytest.fixture
def data_dir(frames, tmp_path):
    benchmark_df = frames.of(
        "item_id long, text string", [(1, " ".join(BENCHMARK_ITEM))]
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, corpus, data_dir):
    *filters, (_, pack) = corpus_pipeline.STAGES
    docs, ids_by_stage = corpus, {}
    for name, stage in filters:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == corpus.dtypes
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_rows(docs.orderBy("doc_id"), "doc_id")
        ]
    assert ids_by_stage == {
        "language_id": [None, 1, 1, 2, 5, 6, 7, 8],
        "near_duplicates": [None, 1, 5, 6, 7, 8],
        "decontamination": [None, 1, 6, 7, 8],
        "pii": [None, 1, 6, 7, 8],
    }
    final = {
        doc_id: rest
        for doc_id, *rest in collect_rows(docs, "doc_id", "text", "n_chars", "score")
    }
    assert final[1] == [TEXTS[1], -1, "extra"]
    assert final[6] == [text(6, 20_000) + " ", len(text(6, 20_000)) + 1, "extra"]
    assert CARD_NUMBER not in final[7][0] and len(final[7][0]) == len(TEXTS[7])

    sizes = (
        pack(spark, docs, data_dir)
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum(length("ids")))
    )
    assert [n_bytes == 4 * n_tokens for _, n_tokens, n_bytes in sizes.collect()] == [
        True
    ] * 5


def test_empty_corpus_returns_no_rows(spark, corpus, data_dir):
    corpus.limit(0).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
