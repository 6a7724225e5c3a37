"""Tests for skew-resistant prefix sums."""

from collections import Counter

from pyspark.sql.functions import col

from cliplake.operators.ranking import with_prefix_sum
from tests.support import values


def test_prefix_sum_spans_range_partitions_for_hot_and_null_keys(spark):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN NULL ELSE id % 7 END AS key"
    )
    running_totals, expected = Counter(), []
    for row_id, key in values(df, "id", "key"):
        expected.append((row_id, running_totals[key]))
        running_totals[key] += row_id
    assert (
        values(
            with_prefix_sum(df, ["key"], ["id"], col("id"), "before"), "id", "before"
        )
        == expected
    )
