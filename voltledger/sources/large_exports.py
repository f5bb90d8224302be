"""Parallel parsing of JSON exports that are too large for a single task.

Whether a comma separates two records depends on all preceding text. Each chunk of a file is
therefore summarised independently first, and prefix sums over the summaries then give each chunk's
absolute nesting depth and one safe split point. Ge et al. describe this two-pass approach for CSV
in "Speculative Distributed CSV Data Parsing for Big Data Analytics", 2019.

A *split* is the text between two split points: a list of complete records. The *envelope* is the
text before the first split and after the last: a small export with the column descriptors and one
placeholder record in place of the splits. A file is valid JSON if and only if its envelope and all
its splits are.
"""

import math
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    lead,
    least,
    lit,
    nullifzero,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from voltledger.functions.columns import ColumnOrName
from voltledger.operators.joins import lookup_join
from voltledger.sources.byte_ranges import summarise_nesting, with_bytes
from voltledger.sources.exports import RECORD_COLUMNS, explode_records, parse_exports
from voltledger.sources.scratch import materialize

CHUNK_BYTES = 2 * 2**20

_CHUNKS_PER_TASK = 64
_RECORD_DEPTH = 2
_BEFORE_PIECE = '{"meta":{"view":{"columns":[]}},"data":['
_AFTER_PIECE = "]}"


def _preceding_sum(value: ColumnOrName) -> Column:
    """Sum ``value`` over the preceding chunks of the same file.

    The window partition stays small: about half a million narrow rows per terabyte.
    """
    window = (
        Window.partitionBy("uri")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(value).over(window))


def _resolve_chunk_nesting(chunks: DataFrame) -> DataFrame:
    """Select each chunk's summary by quote parity and convert ``lowest`` to an absolute depth."""
    return (
        summarise_nesting(chunks)
        .withColumn("case", get("cases", (_preceding_sum("quotes") % 2).cast("int")))
        .select("uri", "start", "quotes", "case.*")
        .withColumn("lowest", col("lowest") + _preceding_sum("rise"))
    )


def _find_unbalanced_files(nesting: DataFrame) -> DataFrame:
    """Return files with unbalanced quotes or brackets, which can be rejected without parsing."""
    is_unbalanced = (
        (F.sum("quotes") % 2 != 0) | (F.sum("rise") != 0) | (F.min("lowest") < 0)
    )
    return (
        nesting.groupBy("uri").agg(is_unbalanced.alias("is_broken")).where("is_broken")
    )


def _compute_array_splits(nesting: DataFrame) -> DataFrame:
    """Return ``start``, ``end`` and element counts for the splits of each file's longest array.

    Consecutive chunks that never drop below record depth, and contain no colon at that depth, lie
    within a single array of the top-level object.
    """
    min_depth = col("lowest")
    at_record_depth = min_depth == _RECORD_DEPTH
    ends_run = (min_depth < _RECORD_DEPTH) | (at_record_depth & col("has_colon"))
    run = struct(count("*").over(Window.partitionBy("uri", "run_no")), "run_no")
    file_window = Window.partitionBy("uri")
    return (
        nesting.withColumn("run_no", _preceding_sum(ends_run.cast("int")))
        .where(at_record_depth & ~ends_run & col("cut").isNotNull())
        .withColumn("run", run)
        .withColumn("longest_run", F.max("run").over(file_window))
        .where(col("run") == col("longest_run"))
        .select(
            "uri",
            (col("cut") + 1).alias("start"),
            lead("cut").over(file_window.orderBy("start")).alias("end"),
            col("commas").alias("elements"),
            _preceding_sum("commas").alias("earlier_elements"),
        )
        .where(col("end").isNotNull())
    )


def _parse_envelopes(files: DataFrame, splits: DataFrame) -> DataFrame:
    """Parse each file with its splits replaced by a placeholder record.

    ``gap`` is the placeholder's index among the records, or null if the splits are not records.
    """
    marker = uuid.uuid4().hex
    split_ranges = splits.groupBy("uri").agg(
        F.min("start").alias("head_end"),
        F.max("end").alias("tail_start"),
        F.sum("elements").alias("cut_out"),
    )
    bounds = files.join(split_ranges, "uri", "left").withColumns(
        {
            "head_start": lit(0),
            "head_end": coalesce("head_end", "length"),
            "tail_start": coalesce("tail_start", "length"),
        }
    )
    placeholder = when(col("cut_out").isNotNull(), f'["{marker}"]').otherwise("")
    body = concat(col("head").cast("string"), placeholder, col("tail").cast("string"))
    return (
        bounds.repartition(files.sparkSession.sparkContext.defaultParallelism)
        .transform(with_bytes, "head", "head_start", "head_end")
        .transform(with_bytes, "tail", "tail_start", "length")
        .select(*files.columns, "cut_out", body.alias("body"))
        .transform(parse_exports)
        .withColumn("gap", nullifzero(array_position("records", lit([marker]))) - 1)
    )


def _extract_envelope_records(envelopes: DataFrame) -> DataFrame:
    record_no = col("record_no")
    gap_index = col("gap")
    offset = when(record_no > gap_index, col("cut_out") - 1).otherwise(0)
    records = explode_records(envelopes).where(
        gap_index.isNull() | (record_no != gap_index)
    )
    return records.withColumn("record_no", record_no + offset)


def _parse_split_records(
    splits: DataFrame, envelopes: DataFrame, num_partitions: int
) -> DataFrame:
    """Parse the splits of every file whose envelope is valid JSON.

    Files with a missing section are included, since a split may still turn out to be invalid JSON.
    """
    valid = envelopes.where(~col("file_fault").eqNullSafe("not_json")).drop(
        "file_fault", "records"
    )
    body = concat(lit(_BEFORE_PIECE), col("body").cast("string"), lit(_AFTER_PIECE))
    double_comma_fault = when(size("records") == 0, "not_json")
    return (
        lookup_join(splits, valid.withColumnRenamed("layout", "file_layout"), ["uri"])
        .repartition(num_partitions)
        .transform(with_bytes, "body", "start", "end")
        .withColumn("body", body)
        .transform(parse_exports)
        .withColumn("layout", col("file_layout"))
        .withColumn("file_fault", coalesce("file_fault", double_comma_fault))
        .transform(explode_records)
        .withColumn(
            "record_no", col("gap") + col("earlier_elements") + col("record_no")
        )
    )


def large_export_records(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Parse files that have ``uri`` and ``length`` but no ``body``, as ``export_records`` would.

    A split's ``file_fault`` appears in a single dedicated row but invalidates the whole file. If a
    file has several faults, the last in alphabetical order takes precedence.
    """
    length = col("length")
    chunk_count = files.agg(zeroifnull(F.sum(ceil(length / chunk_bytes)))).first()[0]
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(chunk_count / _CHUNKS_PER_TASK))
    chunks = (
        files.withColumn(
            "start", explode(sequence(lit(0), length - 1, lit(chunk_bytes)))
        )
        .withColumn("end", least(col("start") + chunk_bytes, length))
        .repartition(num_partitions)
    )
    nesting = materialize(_resolve_chunk_nesting(chunks))
    splits = materialize(_compute_array_splits(nesting))
    invalid = _find_unbalanced_files(nesting)
    envelopes = materialize(
        _parse_envelopes(files.join(invalid, "uri", "anti"), splits)
    )
    columns = [*files.drop("uri", "length").columns, "file_fault", *RECORD_COLUMNS]
    split_rows = _parse_split_records(splits, envelopes, num_partitions)
    parsed = (
        _extract_envelope_records(envelopes)
        .select(columns)
        .union(split_rows.select(columns))
    )
    rejected = files.join(invalid, "uri", "semi").withColumn(
        "file_fault", lit("not_json")
    )
    return parsed.unionByName(rejected.drop("uri", "length"), allowMissingColumns=True)
