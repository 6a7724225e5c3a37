"""DuckDB SQL equivalents of the queries in :mod:`cliplake.queries.recommendations` that need no trained model."""

from cliplake.queries.analytics_sql import BEST_DURATION, TOP_KEYWORDS
from cliplake.queries.common_sql import (
    ACCOUNTS,
    LIVE_VIDEOS,
    RATE_TYPE,
    RULE_STOP_WORDS,
    STOP_WORDS,
    WORD_PATTERN,
    extract_caption_tags,
    divide_half_up,
    rank_keywords,
)
from cliplake.queries.features_sql import TRACKED_FEATURES, VIDEO_HASHTAG_STATS
from cliplake.queries.warehouse_sql import HASHTAG_SUMMARY

_SCORED_HASHTAGS = f"""
SELECT *,
    greatest(0, least(1,
        4 * avg_engagement_rate + 0.25 * least(log10(greatest(total_views, 0) + 1) / 12, 1)
        + 0.25 * least(trending_score / 100, 1) + 0.15 * least(efficiency / 100, 1)
        + CASE competition_level WHEN 'low' THEN 0.18 WHEN 'medium' THEN 0.12 WHEN 'high' THEN 0.06 ELSE 0.02 END
    )) AS score,
    CASE WHEN efficiency > 0 THEN 'high_roi' WHEN is_rising = 1 OR trending_score > 0 THEN 'trending'
        ELSE 'niche_match' END AS recommendation_type
FROM (
    SELECT s.*, tag_title, coalesce(revenue_efficiency, 0) AS efficiency,
        coalesce(trending_score, 0)::DECIMAL(8,2) AS trending_score, coalesce(is_rising, 0) AS is_rising
    FROM hashtags JOIN ({HASHTAG_SUMMARY}) s USING (tag_id) LEFT JOIN hashtag_trend_history USING (tag_id)
    WHERE tag_title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tag_id ORDER BY snapshot_date DESC, history_id DESC) = 1)"""

SCORE_HASHTAGS = f"""
SELECT tag_id, trending_score, is_rising, score AS recommendation_score, recommendation_type
FROM ({_SCORED_HASHTAGS})"""

_CANDIDATES = f"""
SELECT *,
    (row_number() OVER (ORDER BY trending_score DESC, avg_engagement_rate DESC, total_views DESC, tag_id))::INT AS place
FROM ({_SCORED_HASHTAGS}) QUALIFY place <= 50"""

HASHTAG_CANDIDATES = f"""
SELECT tag_id, place AS rank_position, tag_title, trending_score, is_rising, avg_engagement_rate, total_views,
    competition_level
FROM ({_CANDIDATES})"""

RECOMMEND_HASHTAGS = f"""
SELECT user_id, influencer_id, rank_position, tag_id, score::DECIMAL(18,13)::{RATE_TYPE} AS recommendation_score,
    total_views // greatest(total_videos, 1) AS expected_reach,
    avg_engagement_rate::DECIMAL(18,13)::{RATE_TYPE} AS expected_engagement_rate, competition_level, recommendation_type,
    DATE '2026-06-07' AS valid_until
FROM ({ACCOUNTS}),
    (SELECT *, (row_number() OVER (ORDER BY round(score, 9) DESC, place))::INT AS rank_position FROM ({_CANDIDATES}))
WHERE rank_position <= 10 AND user_id IN (SELECT user_id FROM ({TRACKED_FEATURES}))"""

RANK_ACCOUNT_HASHTAGS = f"""
SELECT user_id, influencer_id,
    (row_number() OVER (PARTITION BY user_id, influencer_id ORDER BY rounded DESC, tag_id))::INT AS rank_position,
    tag_id, '#' || ltrim(tag_title, '#') AS hashtag, rounded AS recommendation_score,
    if(avg_views_per_video = 0, total_views, trunc(avg_views_per_video)::BIGINT) AS expected_reach
FROM ({ACCOUNTS})
JOIN (SELECT DISTINCT influencer_id, tag_id FROM ({LIVE_VIDEOS}) JOIN video_hashtags USING (video_id))
    USING (influencer_id)
JOIN (SELECT *, score::DECIMAL(18,13)::DECIMAL(7,6) AS rounded FROM ({_SCORED_HASHTAGS})) USING (tag_id)
QUALIFY rank_position <= 10"""

FALLBACK_HASHTAGS = f"""
WITH words AS (
    SELECT influencer_id, list(keyword ORDER BY rank_position) AS listed FROM ({TOP_KEYWORDS}) GROUP BY influencer_id),
captions AS (
    SELECT influencer_id, first({extract_caption_tags("title_full")} ORDER BY published_at DESC NULLS LAST, video_id) AS tags
    FROM ({LIVE_VIDEOS}) GROUP BY influencer_id),
lists AS (
    SELECT user_id, influencer_id, coalesce(listed, []) || coalesce(tags, []) AS own,
        if(len(own) > 0, own, ['daily', 'howto', 'ideas', 'story', 'tips']) AS items
    FROM ({ACCOUNTS}) LEFT JOIN words USING (influencer_id) LEFT JOIN captions USING (influencer_id)
    ANTI JOIN ({RANK_ACCOUNT_HASHTAGS}) USING (user_id, influencer_id))
SELECT user_id, influencer_id,
    (row_number() OVER (PARTITION BY user_id, influencer_id ORDER BY min(n)))::INT AS rank_position,
    '#' || item AS hashtag, greatest(0.3, 1 - 0.07 * rank_position)::DOUBLE AS recommendation_score
FROM (SELECT user_id, influencer_id, unnest(items) AS item, generate_subscripts(items, 1) AS n FROM lists)
GROUP BY user_id, influencer_id, item QUALIFY rank_position <= 10"""


def _slot_recommendations_sql(score_expr: str, confidence_times_n_expr: str) -> str:
    """Build the SQL that selects each account's top 5 posting slots.

    The expressions can reference ``v``, ``e`` and ``p``: the sums of views, engagement rates and viral
    probabilities over a slot's ``n`` videos.
    """
    return f"""
    SELECT user_id, influencer_id,
        (row_number() OVER (PARTITION BY user_id, influencer_id
            ORDER BY round({score_expr}, 9) DESC, day_of_week, hour_of_day))::INT AS rank_position,
        day_of_week, hour_of_day, n AS sample_size, {score_expr} AS slot_score, (v // n)::BIGINT AS expected_views,
        {divide_half_up("e", "n", 6, 4)} AS expected_engagement_rate,
        {divide_half_up(f"greatest(0, least(n, {confidence_times_n_expr}))", "n", 6, 4)} AS confidence_score
    FROM (
        SELECT user_id, t.influencer_id, dayofweek(published_at)::INT AS day_of_week,
            hour(published_at)::INT AS hour_of_day, count(*) AS n, sum(views_num) AS v,
            sum(engagement_rate_num)::DECIMAL(18,4) AS e, sum(viral_probability::DECIMAL(3,2))::DECIMAL(18,2) AS p
        FROM ({TRACKED_FEATURES}) t JOIN videos USING (video_id) WHERE published_at IS NOT NULL GROUP BY ALL)
    QUALIFY rank_position <= 5"""


RECOMMEND_SLOTS = _slot_recommendations_sql(
    "0.30 * log10(greatest(v / n, 0) + 1) + 45 * e / n + 0.20 * p / n + 0.05 * n",
    "n * (0.5 + least(n * 0.05, 0.25)) + least(e, 0.15 * n) + least(0.15 * p, 0.15 * n)",
)

RECOMMEND_SLOTS_RULES = _slot_recommendations_sql(
    "0.35 * log10(greatest(v / n, 0) + 1) + 55 * e / n + 0.10 * n",
    "n * (0.5 + least(n * 0.05, 0.30)) + e",
)


def _content_recommendations_sql(
    order_by: str, confidence_expr: str, high_priority_condition: str, stop_words: str
) -> str:
    """Build the SQL that recommends a topic and a format for each account.

    The expressions can reference ``p`` and ``e``, the top video's viral probability and engagement rate, and
    ``n``, the account's video count.
    """
    return f"""
    WITH tops AS (
        SELECT *, count(*) OVER account AS n, sum(e) OVER account AS rates
        FROM (SELECT *, viral_probability::DECIMAL(3,2) AS p, engagement_rate_num AS e FROM ({TRACKED_FEATURES}))
        WINDOW account AS (PARTITION BY user_id, influencer_id)
        QUALIFY row_number() OVER (PARTITION BY user_id, influencer_id ORDER BY {order_by}, video_id) = 1),
    evidence AS (
        SELECT t.*, published_at, suggested_duration, greatest(0, least(1, {confidence_expr})) AS c,
            {divide_half_up("rates", "n", 6, 4)} AS mean_rate, coalesce(listed, []) AS words,
            regexp_extract_all(coalesce(hashtag_text, ''), '{WORD_PATTERN}') AS tags
        FROM tops t JOIN ({BEST_DURATION}) USING (influencer_id)
        LEFT JOIN (
            SELECT influencer_id, list(keyword ORDER BY rank_position) AS listed
            FROM ({rank_keywords("influencer_id", stop_words)}) GROUP BY influencer_id) USING (influencer_id)
        JOIN videos USING (video_id) LEFT JOIN ({VIDEO_HASHTAG_STATS}) USING (video_id))
    SELECT user_id, influencer_id, if(is_topic, 'topic', 'format') AS content_type, video_id AS top_video_id,
        words[:if(is_topic, 8, 5)] AS suggested_keywords,
        list_transform(
            list_filter(tags, lambda tag, i: list_position(tags, tag) = i)[:if(is_topic, 8, 5)], lambda tag: '#' || tag
        ) AS suggested_hashtags,
        suggested_duration, coalesce(dayofweek(published_at), 0)::INT AS best_day,
        coalesce(hour(published_at), 0)::INT AS best_hour,
        if(is_topic, c, greatest(c - 0.05, 0))::{RATE_TYPE} AS confidence_score,
        if(is_topic, greatest(mean_rate, round(0.75 * e, 4)), mean_rate)::{RATE_TYPE} AS expected_engagement,
        if(is_topic AND ({high_priority_condition}), 'high', 'medium') AS priority_level
    FROM evidence, (VALUES (true), (false)) kinds (is_topic)"""


RECOMMEND_CONTENT = _content_recommendations_sql(
    "p DESC, e DESC, views_num DESC",
    "0.5 + least(n * 0.01, 0.2) + least(0.25 * p, 0.25) + least(2 * e, 0.2)",
    "p >= 0.7 OR engagement_tier IN ('high', 'viral')",
    STOP_WORDS,
)

RECOMMEND_CONTENT_RULES = _content_recommendations_sql(
    "e DESC, views_num DESC", "0.55 + n * 0.01 + 2 * e", "e >= 0.05", RULE_STOP_WORDS
)

DAILY_SCORING_RULES = f"""
SELECT *, DATE '2026-06-07' AS valid_until FROM (
    SELECT user_id, influencer_id, content_type AS kind, 1 AS rank_position, top_video_id AS item,
        confidence_score AS score
    FROM ({RECOMMEND_CONTENT_RULES})
    UNION ALL SELECT user_id, influencer_id, 'slot', rank_position, day_of_week || '-' || hour_of_day, confidence_score
    FROM ({RECOMMEND_SLOTS_RULES})
    UNION ALL SELECT user_id, influencer_id, 'hashtag', rank_position, tag_id, recommendation_score
    FROM ({RECOMMEND_HASHTAGS}))"""

SCORING_READINESS = f"""
SELECT *, n >= 1 AS passed FROM (
    SELECT 'feature_rows' AS check_name, count(*) AS n FROM ({LIVE_VIDEOS})
    UNION ALL SELECT 'fact_rows', count(*) FROM metric_snapshots
    UNION ALL SELECT 'active_accounts', count(*) FROM tracked_accounts WHERE is_active = 1
    UNION ALL SELECT 'current_recommendations', count(*) FROM ({DAILY_SCORING_RULES}))"""
