"""Named queries that apply the corpus operators to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    avg,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from voltledger.llm.decontamination import find_contamination
from voltledger.llm.embeddings import near_duplicate_vectors
from voltledger.llm.extraction import extract_main_text
from voltledger.llm.importance import importance_resample, labelled_examples
from voltledger.llm.jaccard import jaccard_join
from voltledger.llm.language import identify_languages, learn_languages
from voltledger.llm.packing import pack_pieces
from voltledger.llm.pseudonyms import pseudonymize
from voltledger.llm.repeats import remove_repeats
from voltledger.llm.scoring import score_texts
from voltledger.llm.settings import pseudonym_secret, read_table, training_pieces


def _is_held_out(num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize each document and report the number and types of PII values replaced."""
    docs = read_table(spark, data_dir, "documents")
    return pseudonymize(docs, pseudonym_secret(spark)).select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_replaced"),
        array_join(array_sort(array_distinct("pseudonyms.kind")), ",").alias("kinds"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and summarize the result per document."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def vector_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance-resample documents, targeting those labelled high quality and non-toxic.

    The sampling fraction equals the fraction of labels that meet those criteria.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_target = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    fraction = labels.agg(coalesce(avg(is_target.cast("int")), lit(1.0))).first()[0]
    target = labelled_examples(docs, labels.where(is_target).select("doc_id"))
    return importance_resample(docs, target, int(fraction * docs.count() + 0.5))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    chunks = training_pieces(read_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a suffix tree trained on 6/7 of the corpus."""
    return score_texts(read_table(spark, data_dir, "documents"), _is_held_out(7))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 13-gram shared with a benchmark item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items, width=13, max_coverage=0.05).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of 3/4 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs.where(~_is_held_out(4)))
    return identify_languages(docs, model).select(
        "doc_id", _is_held_out(4).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
