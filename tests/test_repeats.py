"""Tests for duplicate flagging: null keys, hot keys and the physical plan for a large feed."""

import pytest

from cliplake.operators.quality import flag_duplicates
from cliplake.session import materialize
from tests.support import values


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_flags_all_but_first_record_per_key_as_duplicates(
    spark, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    key = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id) END AS key"
    flagged_df = flag_duplicates(
        spark.range(600).selectExpr("id", "id div 300 AS run", key),
        ["run", "key"],
        ["id"],
    )
    assert flagged_df.columns == ["id", "run", "key", "is_repeat"]
    assert values(flagged_df, "id", "is_repeat") == [
        (i, i % 3 != 2 and i % 300 > 1) for i in range(600)
    ]


def test_large_feed_with_few_duplicates_is_not_shuffled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "50k")
    feed_df = materialize(
        spark.range(20_000).selectExpr("id", "md5(string(id % 19990)) AS key"), "feed"
    )
    flagged_df = flag_duplicates(feed_df, ["key"], ["id"])
    assert (
        "Exchange hashpartitioning"
        not in flagged_df._jdf.queryExecution().executedPlan().toString()
    )
    assert values(flagged_df.filter("is_repeat"), "id") == list(range(19_990, 20_000))
