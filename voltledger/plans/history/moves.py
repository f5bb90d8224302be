"""Vehicle moves between counties and between ZIP codes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, least

from voltledger.functions.text import is_non_empty
from voltledger.operators.graph import page_rank
from voltledger.operators.ordered import ordered_scan, previous_row
from voltledger.plans.history.changes import VERSION, vehicle_versions
from voltledger.schema import KEY


def moves(registrations: DataFrame, feed: DataFrame, area_col: str) -> DataFrame:
    """Return one row of key, ``source`` and ``target`` for each change in ``area_col``.

    Both versions must have the same VIN prefix; otherwise, different vehicles that share a key
    would produce spurious moves.
    """
    versions = ordered_scan(
        vehicle_versions(registrations, feed, "vin_1_10", area_col),
        [KEY],
        VERSION,
        drop_copies=True,
        previous=previous_row("vin_1_10", area_col),
    )
    return (
        versions.where(col("previous.vin_1_10") == col("vin_1_10"))
        .select(
            KEY,
            col("previous")[area_col].alias("source"),
            col(area_col).alias("target"),
        )
        .where(
            is_non_empty("source")
            & is_non_empty("target")
            & (col("source") != col("target"))
        )
    )


def county_moves(registrations: DataFrame, feed: DataFrame) -> DataFrame:
    """Count moves per origin and destination county, both gross and net of reverse moves."""
    endpoints = ("from_county", "to_county")
    pair_total = F.sum("moves").over(
        Window.partitionBy(least(*endpoints), greatest(*endpoints))
    )
    return (
        moves(registrations, feed, "county")
        .toDF(KEY, *endpoints)
        .groupBy(*endpoints)
        .agg(count("*").alias("moves"), count_distinct(KEY).alias("vehicles"))
        .withColumn("net_moves", 2 * col("moves") - pair_total)
    )


def zip_move_rank(registrations: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the PageRank of each ZIP code, with edges weighted by move count."""
    edges = (
        moves(registrations, feed, "zip_code")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges).toDF("zip_code", "moves_in", "moves_out", "score")
