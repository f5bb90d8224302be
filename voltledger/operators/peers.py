"""Peer group statistics at several levels, for falling back from a narrow group to a broad one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, explode, lit, struct, when

from voltledger.operators.joins import lookup_join
from voltledger.operators.quantiles import exact_quantiles
from voltledger.sources.scratch import materialize


class PeerLevels:
    """Named grouping sets, from narrowest to broadest. A level without columns covers every row.

    Statistics for all levels share one table, keyed by ``level`` and ``cell`` (the grouping key).
    A row with a null in a level's columns has no peers at that level.
    """

    def __init__(self, **levels: Sequence[str]):
        self._levels = levels
        self.columns = list(
            dict.fromkeys(name for cols in levels.values() for name in cols)
        )

    def cell(self, prefix: str = "") -> Column:
        """Build a struct of all grouping columns, with nulls for those ``level`` does not use."""

        def null_if_unused(name: str) -> Column:
            matching_levels = [
                level for level, cols in self._levels.items() if name in cols
            ]
            return when(col("level").isin(matching_levels), col(prefix + name)).alias(
                name
            )

        return struct(*map(null_if_unused, self.columns))

    def counts(self, df: DataFrame, *value_cols: str) -> DataFrame:
        """Return ``level``, ``cell``, ``value_cols`` and ``count``; a cell may appear repeatedly.

        Matching rows are pre-aggregated before being exploded into one row per level.
        """
        non_null_levels = [
            when(concat(lit(""), *cols).isNotNull(), level)
            for level, cols in self._levels.items()
        ]
        return (
            df.groupBy(*self.columns, *value_cols)
            .count()
            .withColumn("level", explode(array(*non_null_levels)))
            .where(col("level").isNotNull())
            .select("level", self.cell().alias("cell"), *value_cols, "count")
        )

    def medians(self, df: DataFrame, value_col: str) -> DataFrame:
        """Compute the size ``n`` and exact ``median`` of every peer group."""
        medians = exact_quantiles(
            self.counts(df, value_col),
            ["level", "cell"],
            value_col,
            weight="count",
            median=0.5,
        )
        return medians.select("level", "cell", "n", col("median").cast("double"))

    def attach(self, df: DataFrame, stats: DataFrame) -> DataFrame:
        """Join each row to its peer group statistics at every level, for access through ``peers``.

        Levels are looked up per distinct combination of grouping values, so ``df`` is joined once.
        """
        stats, join_key = materialize(stats), struct(*self.columns)
        stats_struct = struct(*(name for name in stats.columns if name != "cell"))
        lookup = materialize(df.select(self.columns).distinct())
        for level, cols in self._levels.items():
            peers_col = f"_peers_{level}"
            level_stats = stats.where(col("level") == level).select(
                *(f"cell.{name}" for name in cols), stats_struct.alias(peers_col)
            )
            if cols:
                lookup = lookup_join(lookup, level_stats, cols, "left")
            else:
                lookup = lookup.withColumn(peers_col, level_stats.scalar())
        lookup = materialize(lookup.withColumn("_kind", join_key).drop(*self.columns))
        return lookup_join(df.withColumn("_kind", join_key), lookup, ["_kind"]).drop(
            "_kind"
        )

    def peers(self, *levels: str) -> list[Column]:
        """Return the attached statistics for ``levels`` (default: all); null for unknown groups."""
        return [col(f"_peers_{level}") for level in levels or self._levels]
