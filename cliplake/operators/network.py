"""The hashtag co-occurrence network. An edge connects two tags, and its weight is the number of videos they share.

A video with n tags contributes n(n-1)/2 edges, so the full edge list is never built. Each edge search prunes pairs
before generating them and still returns exact results. All of them take distinct links between known videos and
tags, which they scan several times, so pass a materialised DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cliplake.functions.text import null_as_empty
from cliplake.operators.ranking import top_overall, top_per_key
from cliplake.operators.skew import skew_aware_join
from cliplake.session import materialize

EDGE_KEYS = ("source_tag_id", "target_tag_id")

# To limit skew, a video's tags are hashed into blocks of about this size, and the block is part of the join key.
BLOCK_SIZE = 256

# Number of most frequent tags to search in the first pass, per requested edge.
CANDIDATE_TAGS_PER_EDGE = 4


def _top_edges_by_weight(
    edges: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    order = [desc("weight"), *EDGE_KEYS]
    return (
        top_per_key(edges, keys, order, limit)
        if keys
        else top_overall(edges, order, limit)
    )


def _first_pairs_per_video(
    bounded_links: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Return each video's first ``limit`` tag pairs in tag id order. The caller must bound the links per video."""
    tag_count, index = size("tags"), col("index")
    pairs_before = index * tag_count - (index * (index + 1) / 2).cast("int")
    targets = F.slice("tags", index + 2, greatest(limit - pairs_before, lit(0)))
    return (
        bounded_links.groupBy(*keys, "video_id")
        .agg(sort_array(collect_list("tag_id")).alias("tags"))
        .select(*keys, "tags", posexplode("tags").alias("index", "source_tag_id"))
        .select(*keys, "source_tag_id", explode(targets).alias("target_tag_id"))
    )


def find_repeated_edges(
    links: DataFrame, keys: Sequence[str] = (), max_use_ratio: int | None = None
) -> DataFrame:
    """Return all edges with ``weight`` of 2 or more per key. ``uses`` is the video count of the more frequent tag.

    Each tag's largest video by tag count (``aside``) is excluded from the self-join. Two tags that share two videos
    still co-occur in the smaller one, so no edge is lost, while single-use tags and the largest video overall
    generate no pairs. Only the smaller of a pair's two excluded videos can be missing from its weight, so one lookup
    join corrects the count. With ``max_use_ratio``, pairs whose video counts differ by a larger factor are skipped.
    """
    video_sizes = links.groupBy("video_id").agg(count("*").alias("size"))
    links_with_size = skew_aware_join(
        links, video_sizes, "video_id", spread_by=["tag_id"]
    )
    tag_stats = links_with_size.groupBy("tag_id", *keys).agg(
        count("*").alias("uses"), F.max(struct("size", "video_id")).alias("aside")
    )
    links_with_stats = skew_aware_join(
        links_with_size,
        tag_stats.filter(col("uses") > 1),
        ["tag_id", *keys],
        spread_by=["video_id"],
        skewed_like=links,
    )
    pruned_links = links_with_stats.filter(
        (col("size") > 1) & (col("video_id") != col("aside.video_id"))
    )

    endpoint = struct("aside", "tag_id", "uses")
    num_blocks = ceil(col("size") / BLOCK_SIZE)
    sources = pruned_links.select(
        *keys,
        "video_id",
        pmod(xxhash64("tag_id"), num_blocks).alias("block"),
        endpoint.alias("source"),
    )
    targets = pruned_links.select(
        "video_id",
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
        endpoint.alias("target"),
    )
    pairs = sources.join(targets, ["video_id", "block"]).filter(
        col("source.tag_id") < col("target.tag_id")
    )
    max_uses = greatest("source.uses", "target.uses")
    if max_use_ratio is not None:
        pairs = pairs.filter(
            max_uses <= least("source.uses", "target.uses") * max_use_ratio
        )
    pair_counts = pairs.groupBy(
        *keys,
        col("source.tag_id").alias("source_tag_id"),
        col("target.tag_id").alias("target_tag_id"),
        max_uses.alias("uses"),
        least("source", "target")["aside"]["video_id"].alias("video_id"),
        greatest("source", "target")["tag_id"].alias("tag_id"),
    ).count()
    return (
        pair_counts.join(
            links.select("video_id", "tag_id", lit(1).alias("shared")),
            ["video_id", "tag_id"],
            "left",
        )
        .select(
            *keys,
            *EDGE_KEYS,
            (col("count") + coalesce("shared", lit(0))).alias("weight"),
            "uses",
        )
        .filter(col("weight") > 1)
    )


def find_top_edges_per_key(
    links: DataFrame, keys: Sequence[str], limit: int = 50
) -> DataFrame:
    """Return the top ``limit`` edges by weight per key, with their ``rank_position``. Ties are broken by tag ids.

    ``keys`` must be video-level columns. An edge of weight 1 can qualify only if it is among the first ``limit``
    pairs of its only video.
    """
    first_tags = top_per_key(links, ["video_id"], ["tag_id"], limit + 1)
    unit_weight_edges = _first_pairs_per_video(first_tags, keys, limit).withColumn(
        "weight", lit(1)
    )
    candidates = (
        find_repeated_edges(links, keys).drop("uses").unionByName(unit_weight_edges)
    )
    return _top_edges_by_weight(
        candidates.groupBy(*keys, *EDGE_KEYS).agg(F.max("weight").alias("weight")),
        keys,
        limit,
    )


def find_top_edges(links: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top ``limit`` edges by weight overall, with their ``rank_position``. Ties are broken by tag ids.

    An edge's weight is bounded by the video count of each of its tags, so the most frequent tags are paired first.
    The resulting weights usually exceed every other tag's count. If not, the search expands to all tags that could
    still qualify.
    """
    num_top_tags = limit * CANDIDATE_TAGS_PER_EDGE
    tag_counts = links.groupBy("tag_id").count()
    top_tags = tag_counts.orderBy(desc("count"), "tag_id").take(num_top_tags)
    top_tag_links = links.filter(
        col("tag_id").isin([row["tag_id"] for row in top_tags])
    )
    weights = (
        _first_pairs_per_video(top_tag_links, (), num_top_tags**2)
        .groupBy(*EDGE_KEYS)
        .agg(count("*").alias("weight"))
    )
    top_edges = materialize(_top_edges_by_weight(weights, (), limit), "top-edges")

    cutoff_edge = top_edges.filter(col("rank_position") == limit).first()
    min_weight = cutoff_edge["weight"] if cutoff_edge else 1
    if len(top_tags) < num_top_tags or top_tags[-1]["count"] < min_weight:
        return top_edges
    candidate_tags = tag_counts.filter(col("count") >= min_weight).select("tag_id")
    return find_top_edges_per_key(
        skew_aware_join(links, candidate_tags, "tag_id", spread_by=["video_id"]),
        (),
        limit,
    )


def find_strong_edges(links: DataFrame, max_use_ratio: int = 5) -> DataFrame:
    """Return repeated edges whose weight is at least 1/``max_use_ratio`` of their more frequent tag's video count."""
    edges = find_repeated_edges(links, max_use_ratio=max_use_ratio)
    return edges.filter(col("weight") * max_use_ratio >= col("uses")).drop("uses")


def with_titles(edges: DataFrame, hashtags: DataFrame) -> DataFrame:
    """Add ``source_title`` and ``target_title``."""
    titled_edges = edges
    for id_column, title_column in zip(
        EDGE_KEYS, ("source_title", "target_title"), strict=True
    ):
        titles = hashtags.select("tag_id", "tag_title").toDF(id_column, title_column)
        titled_edges = skew_aware_join(
            titled_edges, titles, id_column, spread_by=edges.columns, skewed_like=edges
        )
    return titled_edges


def compute_node_degrees(
    titled_edges: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``degree`` and ``weighted_degree`` per endpoint title. Tags with the same title count as one node."""
    endpoints = titled_edges.withColumn(
        "title", explode(array("source_title", "target_title"))
    )
    return endpoints.groupBy(*keys, null_as_empty("title").alias("tag_title")).agg(
        count("*").alias("degree"), F.sum("weight").alias("weighted_degree")
    )
