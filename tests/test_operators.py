"""Test the generic operators against built-in Spark or brute-force reference implementations."""

import math
import random
from collections import Counter
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tests.brute_force import haversine_km, min_mean_distance, exact_page_rank
from tests.builders import collect_rows
from tests.comparing import assert_same_rows, connect_duckdb
from voltledger.definitions import sql_definition
from voltledger.operators import median_point, ordered
from voltledger.operators.graph import connected_components, page_rank
from voltledger.operators.joins import lookup_join, salted_join
from voltledger.operators.kmeans import kmeans
from voltledger.operators.median_point import geometric_medians
from voltledger.operators.merge import collapse_changes, upsert
from voltledger.operators.numbering import number_positions, build_position_bitmap
from voltledger.operators.quantiles import exact_quantiles
from voltledger.operators.ranking import top_per_group
from voltledger.operators.similarity import most_similar
from voltledger.operators.spatial import nearest_centres, sum_within_radius
from voltledger.plans.history.queries import zip_move_rank
from voltledger.sizing import MAX_BROADCAST_BYTES, fits_broadcast
from voltledger.sources.scratch import materialize

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def skewed(frames, dice):
    """Return a DataFrame with nullable keys and values where about half the rows share a key."""
    rows = [
        (
            dice.choice(["hot", dice.choice([None, *"abcdefgh", str(n)])]),
            n * 10**9,
            value,
        )
        for n in dice.sample(range(-2000, 2000), 4000)
        for value in [dice.choice([None, dice.randrange(-50, 50)])]
    ]
    return frames.of("key string, place long, value long", rows)


def largest_partition_share(df):
    sizes = Counter(
        partition_id for (partition_id,) in collect_rows(df, spark_partition_id())
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("copies", [0, 2, 9000])
def test_ordered_scan_matches_window_functions(skewed, keys, copies):
    window = Window.partitionBy(*keys).orderBy("place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        (row_number().over(window) - 1),
        zeroifnull(F.sum("value").over(preceding_window)),
        F.max("value").over(preceding_window),
        lag(struct("value")).over(window),
        lead(struct("place", "value")).over(window),
        F.count("*").over(Window.partitionBy(*keys)),
    )
    repeat_count = when(col("place") == 0, copies).otherwise(min(copies, 1)) + 1
    actual_df = ordered.ordered_scan(
        skewed.withColumn("place", explode(array_repeat("place", repeat_count))),
        keys,
        ["place"],
        drop_copies=copies > 0,
        number=ordered.rows_before(),
        total=ordered.sum_before("value"),
        most=ordered.max_before("value"),
        previous=ordered.previous_row("value"),
        following=ordered.next_row("place", "value"),
        size=ordered.group_size(),
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("rows", [3000, 3_000_000])
def test_ordered_scan_balances_partitions_even_if_input_size_is_overestimated(
    spark, settings, rows
):
    with settings(NO_COALESCE_CONF):
        input_df = spark.range(3_000_000).where(col("id") < rows)
        scanned_df = ordered.ordered_scan(
            input_df, [], ["id"], number=ordered.rows_before()
        )
        counts_df = (
            scanned_df.where("number = id").groupBy(spark_partition_id()).count()
        )
        max_partition_rows, total_rows = counts_df.agg(
            F.max("count"), F.sum("count")
        ).first()
    assert total_rows == rows and max_partition_rows < 0.3 * rows


def test_ordered_scan_distributes_hot_key_across_partitions(skewed, settings):
    hot_df = skewed.where(col("key") == "hot")
    with settings(NO_COALESCE_CONF):
        scanned_df = ordered.ordered_scan(
            hot_df, ["key"], ["place"], number=ordered.rows_before()
        )
        assert largest_partition_share(scanned_df.where("number >= 0")) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(frames, skewed, how):
    lookup_df = frames.of(
        "key string, extra int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    actual_df = salted_join(skewed, lookup_df, ["key"], how, rows_per_salt=50)
    assert_same_rows(actual_df.collect(), skewed.join(lookup_df, "key", how).collect())


def test_salted_join_distributes_hot_key_across_partitions(frames, skewed, settings):
    lookup_df = frames.of("key string, extra int", [("hot", 1)])
    with settings(NO_COALESCE_CONF):
        assert (
            largest_partition_share(
                salted_join(skewed, lookup_df, ["key"], rows_per_salt=50)
            )
            < 0.3
        )


def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, frames, settings
):
    duplicates_df = spark.range(0, 4000, 1, 40).select(lit("hot").alias("key"))
    lookup_df = frames.of("key string, extra int", [("hot", 1)])
    with settings(NO_COALESCE_CONF):
        joined_df = salted_join(
            materialize(duplicates_df), lookup_df, ["key"], rows_per_salt=50
        )
        assert largest_partition_share(joined_df) <= 0.5


def test_lookup_join_prefilters_large_lookup_with_semi_join(spark, settings):
    small_df = materialize(spark.range(0, 20, 1, 1))
    lookup_df = materialize(spark.range(100_000))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joined_df = lookup_join(small_df, lookup_df, ["id"], "left")
        assert len(joined_df.collect()) == 20
    assert (
        "LeftSemi, BuildRight"
        in joined_df._jdf.queryExecution().executedPlan().toString()
    )


def test_salted_join_rejects_mismatched_join_key_types(frames, skewed):
    with pytest.raises(TypeError, match="same types"):
        salted_join(skewed, frames.of("value int", [(1,)]), ["value"])


def test_lookup_join_broadcasts_only_within_threshold(skewed, settings):
    def get_join_plan():
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        return joined_df._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in get_join_plan()
    with settings({"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "BroadcastHashJoin" not in get_join_plan()


def test_high_threshold_does_not_override_max_broadcast_bytes(spark, settings):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "4g"}):
        assert fits_broadcast(spark.range(MAX_BROADCAST_BYTES // 8))
        assert not fits_broadcast(spark.range(MAX_BROADCAST_BYTES // 8 + 1))


def test_number_positions_handles_gaps_duplicates_and_negatives(frames, dice, any_size):
    boundaries = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    positions = [
        (load, offset) for load in (2, -1) for offset in [*boundaries, *range(500, 700)]
    ]
    positions += [
        (dice.choice([-1, 2, 7]), dice.randrange(-900, 900)) for _ in range(1500)
    ]
    df = frames.of("load long, at long", positions)
    bitmap = build_position_bitmap(df, ["load"], "at")
    numbered_df = number_positions(
        df.where("at % 3 != 1").distinct(), bitmap, "load", "at"
    )
    assert_same_rows(
        collect_rows(numbered_df, "load", "at", "number"),
        [
            (*p, n)
            for n, p in enumerate(sorted(set(positions)), 1)
            if p[1] < 0 or p[1] % 3 != 1
        ],
    )


@pytest.mark.parametrize("stored_rows", [0, 60])
def test_upsert_matches_row_by_row_reference(frames, dice, any_size, stored_rows):
    def generate_key():
        return dice.choice(["hot", None, "", "1,1", str(dice.randrange(80))])

    existing = [(-1, offset, generate_key(), "old") for offset in range(stored_rows)]
    offsets = dice.sample(range(200), 200)
    incoming = [
        (n % 3, n, generate_key(), dice.choice([None, str(n)])) for n in offsets
    ]
    table, inserted = [list(row) for row in existing], []
    for *order, key, value in sorted(incoming):
        matches = [
            row for row in table + inserted if key is not None and row[-2] == key
        ]
        for row in matches:
            row[-1] = value
        inserted += [] if matches else [[*order, key, value]]

    schema = "load int, at int, key string, value string"
    order = ["load", "at"]
    changes = collapse_changes(
        frames.of(schema, incoming + incoming[:50]), "key", order
    )
    merged_df = upsert(frames.of(schema, existing), changes, "key", lasting=order)
    assert_same_rows(merged_df.collect(), table + inserted)


def test_quantiles_are_exact_across_value_buckets(frames, dice):
    groups = {
        None: [5],
        "pair": [-(10**12) + 1, 10**12 - 1],
        "wide": [dice.randrange(-(10**8), 10**8) for _ in range(301)],
        "repeated": [dice.choice([0, 100, 101, 999_999, 10**6]) for _ in range(200)],
    }
    rows = [
        (key, Decimal(cents) / 100)
        for key, values in groups.items()
        for cents in values
    ]
    df = frames.of(
        "key string, price decimal(12, 2)", [*rows, ("wide", None), ("none", None)]
    )
    fractions = {"least": 0.0, "low": 0.125, "median": 0.5, "high": 0.99, "most": 1.0}

    def compute_quantile(cents, fraction):
        position = Decimal(str(fraction)) * (len(cents) - 1)
        sorted_cents = sorted(cents)
        low = sorted_cents[math.floor(position)]
        high = sorted_cents[math.ceil(position)]
        return (low + (high - low) * (position % 1)) / 100

    def compute_stats(cents):
        quantiles = (
            compute_quantile(cents, fraction) for fraction in fractions.values()
        )
        return len(cents), Decimal(sum(cents)) / 100, *quantiles

    expected = [(key, *compute_stats(cents)) for key, cents in groups.items()]
    actual = collect_rows(exact_quantiles(df, ["key"], "price", **fractions))
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_top_per_group_is_unchanged_above_window_group_limit_threshold(
    skewed, settings
):
    expected = top_per_group(skewed, ["key"], [-col("place")], 30).collect()
    with settings({"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        assert_same_rows(
            top_per_group(skewed, ["key"], [-col("place")], 30).collect(), expected
        )


@pytest.mark.parametrize("batch_rows", ["2", "40", "10000"])
def test_connected_components_of_chain_star_and_cycle(
    frames, dice, settings, batch_rows
):
    chain = dice.sample(range(200), 200)
    edges = [*pairwise(chain), *((399, leaf) for leaf in range(300, 399)), (700, 700)]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500)]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in range(301, 400)
    ]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        components_df = connected_components(frames.of("source int, target int", edges))
    assert_same_rows(components_df.collect(), [*expected, (501, 500), (502, 500)])


@pytest.mark.parametrize("rows_per_salt", [3, 1000])
def test_page_rank_converges_to_exact_solution(frames, dice, rows_per_salt):
    weights = Counter((dice.randrange(12), dice.randrange(20)) for _ in range(60))
    weights.update([(20, 21), (21, 20), (0, 20)])
    edges_df = frames.of(
        "source int, target int, weight long", [(*e, n) for e, n in weights.items()]
    )
    ranks_df = page_rank(edges_df, rows_per_salt=rows_per_salt)
    assert_same_rows(ranks_df.collect(), exact_page_rank(weights))


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_zip_move_rank_matches_exact_page_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    move_counts = Counter(
        connect_duckdb(data_dir).sql(sql_definition("zip_moves")).fetchall()
    )
    assert_same_rows(
        zip_move_rank(spark, data_dir).collect(), exact_page_rank(move_counts)
    )


def test_kmeans_finds_separated_clusters_regardless_of_weight(frames, dice):
    origins = [(0, 0), (0, 100), (100, 0), (5000, 5000)]
    rows = [
        (x + dice.random(), y + dice.random(), 9)
        for x, y in origins[:3]
        for _ in range(1500)
    ]
    points_df = frames.of("x double, y double, n long", [*rows, (5000.5, 5000.5, 1)])
    feature_cols = [col("x"), col("y")]
    centres = kmeans(points_df, feature_cols, col("n"), 4, tolerance=0.0)
    assert sorted((int(x), int(y)) for x, y in centres) == origins
    assert (
        kmeans(points_df.repartition(5), feature_cols, col("n"), 4, tolerance=0.0)
        == centres
    )


def test_kmeans_separates_close_points_but_not_duplicates(frames):
    points_df = frames.of("x double", [(0.1,), (0.1,), (0.1000001,), (0.1000002,)])
    assert kmeans(points_df, [col("x")], lit(1), 5, 0.5) == [
        (0.1,),
        (0.1000001,),
        (0.1000002,),
    ]


def test_kmeans_selects_initialization_with_lowest_total_cost(frames, monkeypatch):
    # Both splits of a long rectangle are local optima, so iterating cannot fix bad initial centres.
    lengthwise = [(-1.0, -10.0), (1.0, -10.0)]
    crosswise = [(0.0, -20.0), (0.0, 0.0)]
    initializations = iter([lengthwise, crosswise])
    monkeypatch.setattr(
        "voltledger.operators.kmeans._seeding",
        lambda *_: next(initializations, lengthwise),
    )
    corners_df = frames.of(
        "x double, y double", [(x, y) for x in (-1.0, 1.0) for y in (-20.0, 0.0)]
    )
    assert kmeans(corners_df, [col("x"), col("y")], lit(1), 2, 1e-6) == crosswise


def test_geometric_medians_raises_if_not_converged(frames, monkeypatch):
    rows = [("a", 0.0, 0.0, 5), ("a", 1.0, 0.0, 1), ("a", 100.0, 100.0, 1)]
    points_df = frames.of("area string, x double, y double, weight long", rows)
    monkeypatch.setattr(median_point, "_MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        geometric_medians(points_df, "area")


def test_geometric_medians_match_brute_force_cost(frames, dice):
    cloud = [
        (dice.gauss(0, 3), dice.gauss(0, 9), dice.randrange(1, 9)) for _ in range(1500)
    ]
    groups = {
        "cloud": [*cloud, (4000.0, 0.0, 50)],
        "nearly at a point": [(0.0, 0.0, 140), (10.0, 0.0, 100), (0.0, 10.0, 100)],
        "at a point": [(0.0, 0.0, 142), (10.0, 0.0, 100), (0.0, 10.0, 100)],
        "line": [(float(x * x), 0.0, 1000 + x) for x in range(8)],
    }
    rows = [(key, *point) for key, points in groups.items() for point in points]
    medians_df = geometric_medians(
        frames.of("key string, x double, y double, weight long", rows), "key"
    )
    assert medians_df.count() == len(groups)
    for key, x, y in medians_df.collect():
        points = np.array(groups[key])
        mean_dist = np.average(
            np.hypot(points[:, 0] - x, points[:, 1] - y), weights=points[:, 2]
        )
        assert mean_dist <= min_mean_distance(points, points[:, 2]) * (1 + 1e-7), key


def test_most_similar_is_exact_across_blocks(frames, dice):
    vectors = {
        f"item {n:02}": Counter(
            dice.choices(range(n % 9, n % 9 + 4), k=dice.randrange(1, 30))
        )
        for n in range(70)
    }
    vectors["alone"] = Counter([99])

    def cosine(a, b):
        return (
            sum(a[f] * b[f] for f in a)
            / math.hypot(*a.values())
            / math.hypot(*b.values())
        )

    expected = []
    for item, vector in vectors.items():
        scores = [
            (other, cosine(vector, vectors[other]))
            for other in vectors
            if other != item
        ]
        scores.sort(key=lambda pair: (-round(pair[1], 9), pair[0]))
        expected += [
            (item, rank, *pair)
            for rank, pair in enumerate(scores[:3], 1)
            if pair[1] > 0
        ]

    rows = [
        (item, str(f), n) for item, vector in vectors.items() for f, n in vector.items()
    ]
    features_df = frames.of("item string, feature string, weight long", rows)
    assert_same_rows(most_similar(features_df, 3, block_size=8).collect(), expected)


def test_spatial_joins_handle_poles_and_antimeridian(frames, dice):
    def generate_points(count):
        regions = [(89.7, 0, 180), (10, 180, 0.4), (47, -122, 0.4), (0, 90, 0.4)]
        return [
            (
                lat + dice.uniform(-0.3, 0.3),
                (lon + dice.uniform(-jitter, jitter) + 180) % 360 - 180,
            )
            for lat, lon, jitter in dice.choices(regions, k=count)
        ]

    points, sites = [
        *generate_points(900),
        (-90.0, 0.0),
        (-47.0, 58.0),
    ], generate_points(60)
    points, sites = points + points[:30], sites + sites[:1]
    point_rows = [(point_id, *point) for point_id, point in enumerate(points)]
    points_df = frames.of("no int, latitude double, longitude double", point_rows)
    centres_df = frames.of(
        "site int, centre_latitude double, centre_longitude double",
        [(site_id, *site) for site_id, site in enumerate(sites)],
    )
    nearby = {
        site: [n for n, p in enumerate(points) if haversine_km(p, site) <= 20]
        for site in sites
    }
    for pairs_per_point in (0, 32):
        totals_df = sum_within_radius(
            points_df, centres_df, 20, pairs_per_point, n=lit(1), total=col("no")
        )
        expected = [(*site, len(ids), sum(ids)) for site, ids in nearby.items() if ids]
        assert_same_rows(totals_df.collect(), expected)

    def find_nearest_site(point):
        return min(
            (round(1000 * haversine_km(point, site)), n) for n, site in enumerate(sites)
        )

    expected = [(*point, *find_nearest_site(point)) for point in set(points)]
    assert_same_rows(nearest_centres(points_df, centres_df, "site").collect(), expected)
