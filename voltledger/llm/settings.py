"""Inputs and configuration shared by the named queries and the corpus pipeline."""

import logging

from pyspark.sql import DataFrame, SparkSession

from voltledger.llm.packing import tokenize_and_split
from voltledger.llm.tokenizing import tokenizer_file
from voltledger.sources.tables import table_path

SECRET_SETTING = "spark.voltledger.pseudonym.secret"
TOKENIZER, END_ID = "word_bpe_49k.json", 1

_DEMO_SECRET = "public, for trials only"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, or warn and use the public demo secret."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_SETTING
        )
    return secret or _DEMO_SECRET


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with ``TOKENIZER`` and split the ids into chunks that fit a sequence."""
    return tokenize_and_split(docs, tokenizer_file(TOKENIZER), END_ID)
