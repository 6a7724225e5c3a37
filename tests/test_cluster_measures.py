"""Test that cluster metrics are computed without densifying the vectors sent to Python."""

import numpy as np
from cliplake.models.clusters import ClusterModel


def test_cluster_assignment_keeps_vectors_sparse(spark):
    df = spark.range(20).selectExpr(
        "string(id) AS video_id", "id AS x", "'w' || id AS nlp_text"
    )
    plan = (
        ClusterModel.fit(df, ["x"])
        .assign(df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    [udf_node] = [line for line in plan.splitlines() if "ArrowEvalPython" in line]
    assert ".indices" in udf_node and ".values" in udf_node
