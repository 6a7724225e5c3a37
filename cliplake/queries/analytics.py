"""Analytics queries for creators, hashtags and the hashtag co-occurrence network."""

from pyspark.sql import DataFrame, SparkSession

from cliplake.operators import (
    accounts,
    correlation,
    durations,
    features,
    graph,
    hashtags,
    keywords,
    network,
    trends,
)
from cliplake.plans import views
from cliplake.queries.common import open_tables, select_columns
from cliplake.session import materialize
from cliplake.sources.tables import Tables


def _load_videos_with_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.live_videos(open_tables(spark, data_dir), ["engagement_rate_num"])


def _load_correlation_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return views.live_videos(
        tables,
        features.HEADLINE_METRICS,
        videos=features.with_content_features(tables["videos"]),
    )


def _materialize_links(tables: Tables, *video_columns: str) -> DataFrame:
    return materialize(views.hashtag_links(tables, *video_columns), "links")


def creator_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum views, likes, comments and shares per creator and day. Forecasts use this time series as input."""
    return views.daily_totals(open_tables(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of caption features, duration, views and engagement over all live videos."""
    return correlation.compute_correlation_matrix(
        _load_correlation_inputs(spark, data_dir)
    )


def creator_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature correlation matrix of live videos per creator."""
    return correlation.compute_correlation_matrix(
        _load_correlation_inputs(spark, data_dir), ["influencer_id"]
    )


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most frequent keywords in the captions of each creator's live videos."""
    return keywords.extract_top_keywords(
        views.live_videos(open_tables(spark, data_dir)), "influencer_id"
    )


def best_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median duration of each creator's top quartile of videos by engagement rate."""
    return durations.compute_best_duration(
        _load_videos_with_engagement(spark, data_dir)
    )


def approx_best_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each creator's best video duration using bounded-size sketches."""
    return durations.estimate_best_duration(
        _load_videos_with_engagement(spark, data_dir)
    )


def competitor_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each user's own accounts against the competitors that the user tracks."""
    tables = open_tables(spark, data_dir)
    return accounts.build_competitor_benchmark(
        views.accounts(tables), views.live_videos(tables, features.HEADLINE_METRICS)
    )


def hashtag_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each video's latest views, units sold and revenue to its hashtags."""
    tables = open_tables(spark, data_dir)
    return hashtags.compute_hashtag_revenue(
        tables["hashtags"], tables["video_hashtags"], views.video_summary(tables)
    )


def hashtag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly view gain of each hashtag's live videos, with a weekly rank and a rising-trend flag."""
    tables = open_tables(spark, data_dir)
    weekly_gains = trends.compute_weekly_gains(tables["metric_snapshots"]).join(
        views.live_videos(tables), "video_id", "semi"
    )
    links = hashtags.join_links_to_tags(
        tables["video_hashtags"], tables["hashtags"].select("tag_id")
    )
    return trends.compute_hashtag_trends(
        links, weekly_gains, skewed_like=tables["video_hashtags"]
    )


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct creators using each hashtag, per month and overall."""
    links = views.hashtag_links(
        open_tables(spark, data_dir), "influencer_id", "published_at"
    )
    return hashtags.estimate_creator_reach(links)


def hashtag_edges(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return the hashtag pairs that co-occur in the most videos."""
    tables = open_tables(spark, data_dir)
    edges = network.with_titles(
        network.find_top_edges(_materialize_links(tables), limit), tables["hashtags"]
    )
    return select_columns(
        edges,
        "source_tag_id target_tag_id source_title target_title weight rank_position",
    )


def hashtag_nodes(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Compute the degree and weighted degree of each hashtag title in the network of top hashtag pairs."""
    return network.compute_node_degrees(hashtag_edges(spark, data_dir, limit))


def creator_hashtag_edges(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the hashtag pairs that co-occur most often in each creator's videos."""
    links = _materialize_links(open_tables(spark, data_dir), "influencer_id")
    return network.find_top_edges_per_key(links, ["influencer_id"], limit)


def creator_hashtag_nodes(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Compute the degree and weighted degree of each hashtag title in each creator's network of top pairs."""
    edges = materialize(creator_hashtag_edges(spark, data_dir, limit), "creator-edges")
    return network.compute_node_degrees(
        network.with_titles(edges, open_tables(spark, data_dir)["hashtags"]),
        ["influencer_id"],
    )


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashtags into topics by finding the connected components of the strong co-occurrence edges."""
    return graph.find_connected_components(
        network.find_strong_edges(_materialize_links(open_tables(spark, data_dir)))
    )


def hashtag_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted PageRank of every connected hashtag in the full co-occurrence network."""
    return graph.compute_pagerank(_materialize_links(open_tables(spark, data_dir)))
