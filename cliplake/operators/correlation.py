"""Pearson correlation matrices, overall or per group, computed in a single aggregation of co-moments.

Each task keeps one partial aggregate of counts, min/max values and central moments per group, which Spark then merges.
The result is exploded into one row per matrix cell only after aggregation.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    try_divide,
    when,
)

VARIABLES = (
    "duration_seconds",
    "title_length",
    "hashtag_count",
    "mention_count",
    "emoji_count",
    "has_question",
    "views_num",
    "engagement_rate_num",
)

# Correlations below this magnitude are treated as floating-point noise.
VARIANCE_TOLERANCE = 1e-9


def _compute_co_moments(
    df: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Compute per-group ``moments`` for each unordered pair of variables, over the rows where both are non-null.

    Only nullable variables need null masking, so most pairs share the same aggregate expressions.
    """
    numeric_df = df.select(*keys, *(col(name).cast("double") for name in variables))
    nullable_cols = {field.name for field in numeric_df.schema if field.nullable}

    def mask_if_other_null(name: str, other: str) -> str:
        return (
            f"if({other} IS NULL, NULL, {name})"
            if other in nullable_cols and other != name
            else name
        )

    def build_moments_sql(a: str, b: str) -> str:
        x = mask_if_other_null(a, b)
        y = mask_if_other_null(b, a)
        # Compare min and max to detect constant columns exactly; their computed variance can be slightly above zero.
        return f"""struct('{a}' AS a, '{b}' AS b, count({", ".join(sorted(nullable_cols & {a, b})) or 1}) AS pair_count,
            min({x}) < max({x}) AND min({y}) < max({y}) AS both_vary, sqrt(var_pop({x})) * sqrt(var_pop({y})) AS spread,
            {f"var_pop({a})" if a == b else f"covar_pop({a}, {b})"} AS covariance)"""

    moments_sql = ", ".join(
        build_moments_sql(a, b) for a, b in combinations_with_replacement(variables, 2)
    )
    return numeric_df.groupBy(*keys).agg(expr(f"array({moments_sql})").alias("moments"))


def compute_correlation_matrix(
    df: DataFrame, keys: Sequence[str] = (), variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Return ``pair_count`` and ``correlation`` for each group and ordered pair of variables.

    Each pair uses the rows where both variables are non-null. Undefined correlations are 0, including on the
    diagonal. Without ``keys``, the full matrix is returned even for empty input.
    """
    upper_triangle = _compute_co_moments(df, keys, variables).select(
        *keys, inline("moments")
    )
    pearson = try_divide("covariance", "spread")
    clamped_pearson = greatest(least(pearson, lit(1)), lit(-1))
    return upper_triangle.withColumn(
        "feature_a", explode(array_distinct(array("a", "b")))
    ).select(
        *keys,
        "feature_a",
        expr("if(feature_a = a, b, a)").alias("feature_b"),
        "pair_count",
        when(col("both_vary") & (F.abs(pearson) >= VARIANCE_TOLERANCE), clamped_pearson)
        .otherwise(0)
        .alias("correlation"),
    )
