"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the
full output of the previous stage. Every stage except the last preserves its input columns,
regardless of their names, and updates ``n_chars`` when the text changes. Empty input produces empty
output at every stage.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, when

from voltledger.llm.decontamination import find_contamination
from voltledger.llm.jaccard import drop_near_duplicates
from voltledger.llm.language import identify_languages, learn_languages
from voltledger.llm.packing import pack_pieces
from voltledger.llm.pseudonyms import pseudonymize
from voltledger.llm.settings import pseudonym_secret, read_table, training_pieces
from voltledger.sources.scratch import materialize_with_cleanup

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all columns in ``row`` to avoid collisions with operator columns."""
    return docs.select("text", struct("*").alias("row"))


def _unwrap_rows(wrapped_df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing ``text`` and updating ``n_chars`` if present."""
    row = col("row").withField("text", text)
    if n_chars_type := dict(wrapped_df.select("row.*").dtypes).get("n_chars"):
        is_unchanged = text.eqNullSafe(col("row.text"))
        length = when(is_unchanged, col("row.n_chars")).otherwise(
            F.length(text).cast(n_chars_type)
        )
        row = row.withField("n_chars", length)
    return wrapped_df.select(row.alias("row")).select("row.*")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language.

    The language model is trained on the documents' own labels. Unlabelled rows are classified like
    any other row. If no rows are labelled, every text containing a letter is kept.
    """
    predictions_df = identify_languages(_wrap_rows(docs), learn_languages(docs))
    return predictions_df.where(~col("ambiguous")).select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each near-duplicate cluster.

    Documents match when the Jaccard similarity of their five-word shingles is at least 0.8.
    Duplicate rows are kept once, except that texts without words never match and are all kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip benchmark passages from the rest. Null texts are kept."""
    contamination_df = find_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_rows(contamination_df.where(~col("contaminated")), col("clean_text"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. All rows are kept, and null texts remain null."""
    return _unwrap_rows(
        pseudonymize(_wrap_rows(docs), pseudonym_secret(spark)), col("text")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a packed sequence.

    A null text yields only the end-of-sequence token. Duplicate rows are packed separately.
    """
    return pack_pieces(training_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_copy),
    ("decontamination", remove_benchmark_text),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def _run_stages(
    stages: list[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, stage) = stages
    return materialize_with_cleanup(
        lambda: stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir)
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``.

    Each stage's output is written as Parquet to shared scratch space, read back by the next stage,
    and cleaned up once that stage has written its own output.
    """
    return _run_stages(STAGES, spark, sf_dir)
