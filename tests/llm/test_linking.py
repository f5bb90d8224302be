"""Tests that linking avoids an all-pairs comparison when every row shares one blocking key."""

from pyspark.sql.functions import lit

from voltledger.llm.linking import Similarity, link_rows


def test_comparison_count_scales_linearly_with_component_size(spark):
    n_rows = 6000
    slice_items = 32
    n_comparisons = spark.sparkContext.accumulator(0)

    def assign_single_block(items_df):
        return items_df.selectExpr("item", "size", "0L AS block", "true AS resides")

    def match_all_except_first(left, right):
        n_comparisons.add(len(left.values) * len(right.values))
        return (left.values[:, None] > 0) & (right.values > 0)

    similarity = Similarity(
        assign_single_block, match_all_except_first, lambda *_: lit(False)
    )
    input_df = spark.range(n_rows).selectExpr(
        "id AS key", "id AS digest", "array(id) AS payload"
    )
    components_df = link_rows(input_df, similarity, slice_items, count=False)
    assert dict(components_df.groupBy("component").count().collect()) == {
        0: 1,
        1: n_rows - 1,
    }
    assert n_rows < n_comparisons.value < 2 * n_rows * slice_items
