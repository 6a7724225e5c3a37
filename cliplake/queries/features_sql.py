"""DuckDB reference queries for :mod:`cliplake.queries.features`."""

from cliplake.queries.common_sql import (
    ACCOUNTS,
    LATEST_SNAPSHOT_PER_VIDEO,
    LIVE_VIDEOS,
    MONEY_TYPE,
    RATE_TYPE,
    caption_counts,
    divide_half_up,
    tier_case,
)
from cliplake.queries.warehouse_sql import HASHTAG_SUMMARY


def _coalesce_to_zero(data_type: str, *columns: str) -> str:
    return ", ".join(
        f"coalesce({column}, 0)::{data_type} AS {column}" for column in columns
    )


def _age_features(as_of: str) -> str:
    age_hours = f"(date_diff('microsecond', published_at, {as_of}) // 3600000000)"
    velocity = (
        f"if({age_hours} > 0, {divide_half_up('views_num', age_hours, 23, 4)}, 0)"
    )
    return f"{age_hours} AS hours_since_published, {velocity}::DECIMAL(23,4) AS view_velocity"


_RATE_TIER = tier_case("engagement_rate_num", "'low'", high=0.05, medium=0.02)
_LABEL_TIER = (
    f"if(views_num >= 1000000, 'viral', {_RATE_TIER}) AS label_engagement_tier"
)

VIDEO_HASHTAG_STATS = f"""
SELECT video_id, count(*) AS linked_hashtag_count,
    coalesce(string_agg(tag_title, ' ' ORDER BY total_views DESC, tag_id), '') AS hashtag_text,
    avg(total_views) AS avg_hashtag_views, avg(total_videos) AS avg_hashtag_video_count,
    avg(least(avg_engagement_rate, 1)) AS avg_hashtag_engagement_rate,
    avg(if(video_count_num IS NULL, 0.5,
        CASE competition_level WHEN 'low' THEN 0.25 WHEN 'medium' THEN 0.5 WHEN 'high' THEN 0.75 ELSE 1 END)
    ) AS avg_hashtag_competition_score
FROM (SELECT DISTINCT * FROM video_hashtags) JOIN hashtags USING (tag_id) JOIN ({HASHTAG_SUMMARY}) USING (tag_id)
GROUP BY video_id"""

VIDEO_PROFILE_FEATURES = f"""
SELECT video_id, coalesce(follower_count_num, 0) AS follower_count_num,
    CASE WHEN follower_count_num >= 1000000 THEN 5 WHEN follower_count_num >= 100000 THEN 4
        WHEN follower_count_num >= 10000 THEN 3 WHEN follower_count_num >= 1000 THEN 2
        WHEN follower_count_num > 0 THEN 1 ELSE 0 END AS follower_tier_encoded,
    duration_seconds,
    CASE WHEN duration_seconds < 15 THEN 0 WHEN duration_seconds < 30 THEN 1 WHEN duration_seconds < 60 THEN 2
        WHEN duration_seconds < 120 THEN 3 ELSE 4 END AS duration_bucket_encoded,
    is_ai_video, is_promote, is_latest, {caption_counts("title_full")},
    dayofweek(published_at)::INT AS published_day_of_week, hour(published_at)::INT AS published_hour,
    coalesce(dayname(published_at), 'Unknown') AS published_day_name
FROM ({LIVE_VIDEOS})"""

VIDEO_PERFORMANCE_FEATURES = f"""
SELECT * EXCLUDE (published_at), {_age_features("TIMESTAMP '2026-05-24'")}, (views_num >= 1000000)::INT AS label_is_viral,
    {_LABEL_TIER}
FROM (
    SELECT video_id, published_at, snapshot_at,
        {_coalesce_to_zero("BIGINT", "views_num", "likes_num", "comments_num", "shares_num")},
        {_coalesce_to_zero(RATE_TYPE, "likes_per_views_num", "engagement_rate_num", "interact_ratio_num")}
    FROM ({LIVE_VIDEOS}) LEFT JOIN ({LATEST_SNAPSHOT_PER_VIDEO}) USING (video_id))"""

COMMERCE_FEATURES = f"""
SELECT * EXCLUDE (views_num, is_promote),
    if(views_num > 0, {divide_half_up("gmv_usd", "views_num", 21, 8)}, 0)::DECIMAL(21,8) AS gmv_per_view,
    if(views_num > 0, least(sales_count / views_num, 1), 0) AS sales_conversion_rate,
    if(sales_count > 0, {divide_half_up("gmv_usd", "sales_count", 17, 4)}, 0)::DECIMAL(17,4) AS avg_order_value_usd,
    least(1, 0.5 * gmv_usd / 10000 + 0.3 * least(total_products_linked, 5) / 5 + 0.2 * is_promote)
        AS monetization_score,
    CASE WHEN gmv_usd >= 10000 THEN 4 WHEN gmv_usd >= 1000 THEN 3 WHEN gmv_usd >= 100 THEN 2 WHEN gmv_usd > 0 THEN 1
        ELSE 0 END AS revenue_tier_encoded
FROM (
    SELECT video_id, is_promote, {_coalesce_to_zero("BIGINT", "views_num", "sales_count")},
        {_coalesce_to_zero(MONEY_TYPE, "gmv_usd", "gmv_local")}, coalesce(list_unique(product_ids), 0)::INT AS total_products_linked
    FROM ({LIVE_VIDEOS}) LEFT JOIN ({LATEST_SNAPSHOT_PER_VIDEO}) USING (video_id))"""

_HASHTAG_MEANS = (
    "avg_hashtag_views",
    "avg_hashtag_video_count",
    "avg_hashtag_engagement_rate",
    "avg_hashtag_competition_score",
)

FEATURE_STORE = f"""
SELECT video_id, data_source, influencer_id, unique_id AS influencer_unique_id,
    display_name AS influencer_display_name, title_full, title_brief, title_brief AS nlp_text, p.follower_count_num,
    p.duration_seconds, title_length, hashtag_count, mention_count, emoji_count, has_question, published_day_of_week,
    published_hour, p.is_ai_video, p.is_promote, p.is_latest, duration_bucket_encoded, follower_tier_encoded,
    {_coalesce_to_zero("BIGINT", "linked_hashtag_count")}, {_coalesce_to_zero("DOUBLE", *_HASHTAG_MEANS)},
    coalesce(hashtag_text, '') AS hashtag_text, views_num, likes_num, comments_num, shares_num, likes_per_views_num,
    engagement_rate_num, interact_ratio_num, sales_count, sales_count AS total_sale_cnt_num, gmv_usd, gmv_local,
    gmv_usd AS total_gmv_amt_usd, gmv_per_view, sales_conversion_rate, avg_order_value_usd, hours_since_published,
    view_velocity, total_products_linked, monetization_score, revenue_tier_encoded, label_is_viral,
    label_engagement_tier, published_at, snapshot_at
FROM ({LIVE_VIDEOS}) JOIN ({VIDEO_PROFILE_FEATURES}) p USING (video_id)
JOIN ({VIDEO_PERFORMANCE_FEATURES}) USING (video_id) JOIN ({COMMERCE_FEATURES}) USING (video_id)
LEFT JOIN ({VIDEO_HASHTAG_STATS}) USING (video_id)"""

_MODEL_FEATURES = f"""
    follower_count_num duration_seconds title_length hashtag_count mention_count emoji_count has_question
    published_day_of_week published_hour linked_hashtag_count {" ".join(_HASHTAG_MEANS)} duration_bucket_encoded
    follower_tier_encoded is_ai_video is_promote is_latest total_products_linked monetization_score
    revenue_tier_encoded""".split()

MODEL_INPUTS = f"""
SELECT video_id, {_coalesce_to_zero("DOUBLE", *_MODEL_FEATURES)}, coalesce(nlp_text, '') AS nlp_text, label_is_viral,
    label_engagement_tier
FROM ({FEATURE_STORE})"""

TRACKED_FEATURES = f"""
SELECT user_id, video_id, influencer_id, tracking_type, views_num, engagement_rate_num,
    if(views_num >= 1000000, 0.75, 0.35)::DOUBLE AS viral_probability, label_engagement_tier AS engagement_tier
FROM ({ACCOUNTS}) JOIN videos USING (influencer_id) JOIN ({VIDEO_PERFORMANCE_FEATURES}) USING (video_id)"""

WEEKLY_FEATURE_BACKFILL = f"""
SELECT * EXCLUDE (published_at), {_age_features("as_of")}, {_LABEL_TIER}
FROM (
    SELECT as_of, v.video_id, published_at, snapshot_at, {_coalesce_to_zero("BIGINT", "views_num")},
        {_coalesce_to_zero(RATE_TYPE, "engagement_rate_num")}
    FROM generate_series(TIMESTAMP '2026-02-02', TIMESTAMP '2026-05-18', INTERVAL 7 DAY) mondays (as_of)
    JOIN ({LIVE_VIDEOS}) v ON published_at <= as_of
    LEFT JOIN metric_snapshots s ON s.video_id = v.video_id AND snapshot_at <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, v.video_id ORDER BY snapshot_at DESC, snapshot_id DESC) = 1)"""
