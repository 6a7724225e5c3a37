"""Iterative algorithms on the hashtag graph. Intermediate state is checkpointed to shared storage."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from cliplake.operators.network import EDGE_KEYS
from cliplake.operators.skew import salted_join, compute_salt_counts, skew_aware_join
from cliplake.session import materialize

ITERATIONS_PER_CHECKPOINT = 4


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the node with the smallest seeded hash among itself and its neighbours."""

    def hash_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("lot"), col(endpoint).alias("node")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(hash_sort_key("a"), hash_sort_key("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        F.min("offer")["node"].alias("representative")
    )


def _relabel(
    df: DataFrame, column: str, representatives: DataFrame, spread_by: str
) -> DataFrame:
    joined = skew_aware_join(
        df,
        representatives.toDF(column, "merged_into"),
        column,
        "left",
        spread_by=[spread_by],
    )
    return joined.withColumn(column, coalesce("merged_into", column)).select(
        *df.columns
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``tag_id`` with the smallest id and the size of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Merging each node into its representative
    shrinks the graph by a constant fraction regardless of topology, so even a long chain takes few iterations.
    """
    remaining_edges = materialize(edges.select(*EDGE_KEYS).toDF("a", "b"), "edges")
    mappings = []
    for seed in count():
        mappings.append(_select_representatives(remaining_edges, seed))
        relabelled = _relabel(
            _relabel(remaining_edges, "a", mappings[-1], "b"), "b", mappings[-1], "a"
        )
        contracted_edges = relabelled.filter(col("a") != col("b")).select(
            least("a", "b"), greatest("a", "b")
        )
        remaining_edges = materialize(
            contracted_edges.toDF("a", "b").distinct(), "edges"
        )
        if remaining_edges.isEmpty():
            break

    roots = mappings.pop()
    while mappings:
        roots = _relabel(mappings.pop(), "representative", roots, "node")
    members = materialize(roots, "components")
    components = members.groupBy("representative").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    labelled = skew_aware_join(
        members, components, "representative", spread_by=["node"]
    )
    return labelled.select(
        col("node").alias("tag_id"), "community_id", "community_size"
    )


def _with_surrogate_key(df: DataFrame, key_column: str) -> DataFrame:
    """Add a numeric surrogate key, which is far cheaper to shuffle than a string id. Materialising keeps it stable."""
    return materialize(
        df.withColumn(key_column, monotonically_increasing_id()), key_column
    )


def compute_pagerank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``weighted_degree`` and weighted PageRank (``influence``) for each tag that co-occurs with another.

    The edge list is never built. Rank contributions are summed per video (a ``pool``), and each tag then sums the
    totals of its videos. That includes the tag's own contribution once per video, which is cancelled by a synthetic
    per-tag pool weighted by minus its video count. Each iteration therefore scales with links rather than tag pairs.
    """
    video_sizes = (
        links.groupBy("video_id")
        .agg(F.count("*").alias("size"))
        .filter(col("size") > 1)
    )
    multi_tag_links = skew_aware_join(
        links,
        _with_surrogate_key(video_sizes, "pool"),
        "video_id",
        spread_by=["tag_id"],
    )
    degrees = multi_tag_links.groupBy("tag_id").agg(
        F.sum(col("size") - 1).alias("degree"), F.count("*").alias("uses")
    )
    tags = _with_surrogate_key(degrees, "tag")
    keyed_links = skew_aware_join(
        multi_tag_links, tags, "tag_id", spread_by=["pool"], skewed_like=links
    )
    video_memberships = keyed_links.selectExpr("tag", "degree", "pool", "1 AS draws")
    memberships = materialize(
        video_memberships.union(tags.selectExpr("tag", "degree", "-1 - tag", "-uses")),
        "pools",
    )
    tag_salts = compute_salt_counts(memberships, "tag")
    pool_salts = compute_salt_counts(memberships, "pool")

    uniform_rank = 1 / max(tags.count(), 1)
    contribution_sum = F.sum(col("influence") / col("degree")).alias("held")
    updated_rank = (
        F.sum(col("held") * col("draws")) * damping + (1 - damping) * uniform_rank
    ).alias("influence")
    ranks = tags.select("tag", lit(uniform_rank).alias("influence"))
    for iteration in range(1, iterations + 1):
        contributions = salted_join(
            memberships, ranks, ["tag"], spread_by=["pool"], salts=tag_salts
        )
        pool_totals = contributions.groupBy("pool").agg(contribution_sum)
        incoming = salted_join(
            memberships, pool_totals, ["pool"], spread_by=["tag"], salts=pool_salts
        )
        ranks = incoming.groupBy("tag").agg(updated_rank)
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks, "ranks")
    return tags.join(ranks, "tag").select(
        "tag_id", col("degree").alias("weighted_degree"), "influence"
    )
