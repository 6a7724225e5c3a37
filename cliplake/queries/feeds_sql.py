"""DuckDB SQL equivalents of the queries in :mod:`cliplake.queries.feeds`."""

from cliplake.queries.common_sql import (
    caption_counts,
    extract_caption_tags,
    competition,
    count,
    detect_currency,
    parse_duration,
    parse_feed_timestamp,
    is_not_blank,
    parse_integer,
    parse_local_amount,
    rate,
    tier_case,
    trim,
    parse_usd,
)

NORMALIZE_VIDEO_METRICS = f"""
SELECT *, (0.3 * views_num + 0.25 * likes_num + 0.25 * shares_num + 0.2 * comments_num) / 100 AS viral_score,
    {tier_case("engagement_rate_num", "'low'", viral=0.15, high=0.10, medium=0.05)} AS engagement_tier
FROM (
    SELECT arrival_id, {count("coalesce(views_count, play_count)")} AS views_num, {count("digg_count")} AS likes_num,
        {count("comment_count")} AS comments_num, {count("share_count")} AS shares_num, {count("sales")} AS sales_count,
        {rate("engagement_rate")} AS engagement_rate_num, {rate("likes_per_views")} AS likes_per_views_num,
        {parse_usd("gmv")} AS gmv_usd
    FROM feed_videos)"""

NORMALIZE_VIDEOS = f"""
SELECT arrival_id, coalesce(video_id, '') AS video_id, {parse_integer("influencer_id")} AS influencer_id,
    coalesce(video_title, '') AS title_full, coalesce(video_title_brief, '') AS title_brief,
    coalesce(influencer_name, '') AS influencer_name, coalesce(influencer.unique_id, '') AS unique_id,
    coalesce(influencer.region.id, '') AS region_code, {count("influencer.follower_count")} AS follower_count_num,
    coalesce(influencer.sales_flag, 0) AS sales_flag, coalesce(is_ai_video, 0) AS is_ai_video,
    coalesce(is_promote::INT, 0) AS is_promote, coalesce(is_latest, 0) AS is_latest,
    coalesce(is_delete, 0) AS is_delete, {parse_duration("duration")} AS duration_seconds,
    {tier_case("duration_seconds", "'very_short'", long=60, medium=30, short=15)} AS duration_bucket,
    {parse_feed_timestamp("publish_time")} AS published_at, {parse_feed_timestamp("update_time")} AS updated_at
FROM feed_videos"""

CAPTION_FEATURES = f"""
SELECT arrival_id, {extract_caption_tags("video_title")} AS extracted_hashtags,
    {extract_caption_tags("video_title", "@")} AS extracted_mentions,
    hashtag_count, mention_count, title_length, has_question, emoji_count
FROM (SELECT *, {caption_counts("video_title")} FROM feed_videos)"""

NORMALIZE_HASHTAGS = f"""
SELECT *, if(video_count_num > 0, views_count_num / video_count_num, 0) AS avg_views_per_video,
    {competition("video_count_num")} AS competition_level
FROM (
    SELECT arrival_id, coalesce(tag_id, '') AS tag_id, coalesce(tag_title, '') AS tag_title,
        coalesce(tag_title_brief, '') AS tag_title_brief, coalesce(f.region.id, '') AS region_code,
        coalesce(f.region.name, '') AS region_name, {count("video_count")} AS video_count_num,
        {count("views_count")} AS views_count_num, {count("digg_count")} AS likes_count_num,
        {count("comment_count")} AS comments_count_num, {count("share_count")} AS shares_count_num,
        {count("favorite_count")} AS favorites_count_num
    FROM feed_hashtags f)"""

NORMALIZE_SELLING = f"""
SELECT *, len(product_ids)::INT AS products_count,
    {tier_case("total_gmv_amt_usd", "'no_sales'", top=100_000, high=10_000, medium=1_000, low=0.01)} AS revenue_tier
FROM (
    SELECT arrival_id, coalesce(video_id, '') AS video_id, {parse_integer("influencer_id")} AS influencer_id,
        coalesce(video_title, '') AS title_full, {parse_duration("duration")} AS duration_seconds,
        {parse_feed_timestamp("publish_time")} AS published_at, {count("views_count")} AS views_num,
        {count("digg_count")} AS likes_num, {count("comment_count")} AS comments_num,
        {count("share_count")} AS shares_num, {count("total_sale_cnt")} AS total_sale_cnt_num,
        {count("total_views_count")} AS total_views_count_num, {rate("interact_ratio")} AS interact_ratio_num,
        {parse_usd("total_gmv_amt_fz")} AS total_gmv_amt_usd, {parse_local_amount("total_gmv_amt")} AS total_gmv_amt_local,
        {detect_currency("total_gmv_amt")} AS total_gmv_amt_currency,
        coalesce(list_transform(video_products, lambda p: coalesce(p.product_id, '')), []) AS product_ids
    FROM feed_selling)"""

EXPLODE_PRODUCTS = f"""
SELECT arrival_id, "position", video_id, {trim("p.product_id")} AS product_id,
    coalesce(p.product_name, '') AS product_name, coalesce(p.category_name, '') AS category_name,
    {count("p.real_price")} AS real_price_num, {count("p.total_sale_cnt")} AS total_sale_cnt_num,
    {count("p.video_sale_cnt")} AS video_sale_cnt_num, {parse_usd("p.avg_price_fz")} AS avg_price_usd,
    {parse_usd("p.total_gmv_amt_fz")} AS total_gmv_amt_usd, {parse_usd("p.video_gmv_amt_fz")} AS video_gmv_amt_usd,
    {parse_local_amount("p.avg_price")} AS avg_price_local, {parse_local_amount("p.total_gmv_amt")} AS total_gmv_amt_local,
    {parse_local_amount("p.video_gmv_amt")} AS video_gmv_amt_local, {detect_currency("p.avg_price")} AS avg_price_currency
FROM (
    SELECT arrival_id, video_id, unnest(video_products) AS p, generate_subscripts(video_products, 1)::INT AS "position"
    FROM feed_selling)
WHERE {is_not_blank("video_id")} AND {is_not_blank("p.product_id")}"""

# Union of the library and shop video feeds, with all parsed columns.
STAGED_VIDEOS = f"""
SELECT 'library' AS data_source, run_at, v.*, m.* EXCLUDE (arrival_id), influencer.avatar_url AS avatar_url,
    coalesce(cover_url, '') AS cover_url, coalesce(video_url, '') AS video_url
FROM feed_videos JOIN ({NORMALIZE_VIDEOS}) v USING (arrival_id) JOIN ({NORMALIZE_VIDEO_METRICS}) m USING (arrival_id)
UNION ALL BY NAME
SELECT 'shop' AS data_source, run_at, s.*, video_title_brief AS title_brief, influencer_name,
    influencer.unique_id AS unique_id, influencer.avatar_url AS avatar_url, influencer.region.id AS region_code,
    {count("influencer.follower_count")} AS follower_count_num,
    coalesce(cover_url, '') AS cover_url, coalesce(video_url, '') AS video_url,
    0 AS sales_flag, 0 AS is_ai_video, 0 AS is_promote, 0 AS is_latest, 0 AS is_delete
FROM feed_selling JOIN ({NORMALIZE_SELLING}) s USING (arrival_id)"""

STAGE_BATCH = f"""
SELECT data_source, arrival_id, run_at, video_id, influencer_id, title_full, duration_seconds, published_at,
    views_num, likes_num, engagement_rate_num, interact_ratio_num, sales_count, total_sale_cnt_num, gmv_usd,
    total_gmv_amt_usd, total_gmv_amt_local, total_gmv_amt_currency
FROM ({STAGED_VIDEOS})"""

STAGED_HASHTAGS = f"SELECT run_at, h.* FROM feed_hashtags JOIN ({NORMALIZE_HASHTAGS}) h USING (arrival_id)"

VALIDATE_VIDEOS = f"""
SELECT data_source, arrival_id, run_at, list_filter(found, lambda e: e IS NOT NULL) AS errors,
    list_count(found) = 0 AS is_valid
FROM (
    SELECT *, [
        if(video_id = '', 'missing_video_id', NULL), if(title_full = '', 'missing_title', NULL),
        if(published_at IS NULL, 'missing_published_at', NULL), if(views_num < 0, 'negative_views', NULL),
        if(likes_num < 0, 'negative_likes', NULL), if(gmv_usd < 0, 'negative_gmv', NULL),
        if(duration_seconds < 0, 'negative_duration', NULL),
        if(video_id != '' AND row_number() OVER (PARTITION BY data_source, run_at, video_id ORDER BY arrival_id) > 1,
            'duplicate', NULL)] AS found
    FROM ({STAGED_VIDEOS}))"""

VALIDATE_HASHTAGS = f"""
SELECT arrival_id, run_at, list_filter(found, lambda e: e IS NOT NULL) AS errors, list_count(found) = 0 AS is_valid
FROM (
    SELECT *, [
        if(tag_id = '', 'missing_tag_id', NULL), if(tag_title = '', 'missing_tag_title', NULL),
        if(video_count_num < 0, 'negative_video_count', NULL), if(views_count_num < 0, 'negative_views_count', NULL),
        if(tag_id != '' AND row_number() OVER (PARTITION BY run_at, tag_id ORDER BY arrival_id) > 1, 'duplicate', NULL)
        ] AS found
    FROM ({STAGED_HASHTAGS}))"""

GATED_VIDEOS = f"""
SELECT *, validation_error IS NULL AS is_valid FROM (
    SELECT *, CASE
        WHEN NOT {is_not_blank("video_id")} THEN 'missing_video_id'
        WHEN row_number() OVER (PARTITION BY run_at, video_id ORDER BY data_source = 'shop', arrival_id) > 1
            THEN 'duplicate_in_batch'
        WHEN published_at IS NULL THEN 'missing_published_at'
        WHEN views_num < 0 THEN 'negative_views'
        WHEN gmv_usd < 0 OR total_gmv_amt_usd < 0 THEN 'negative_gmv' END AS validation_error
    FROM ({STAGED_VIDEOS}))"""

GATED_HASHTAGS = f"""
SELECT *, validation_error IS NULL AS is_valid FROM (
    SELECT *, CASE
        WHEN NOT {is_not_blank("tag_id")} THEN 'missing_tag_id'
        WHEN row_number() OVER (PARTITION BY run_at, tag_id ORDER BY arrival_id) > 1 THEN 'duplicate_in_batch'
        WHEN NOT {is_not_blank("tag_title")} THEN 'missing_tag_title' END AS validation_error
    FROM ({STAGED_HASHTAGS}))"""

GATE_VIDEOS = f"SELECT data_source, arrival_id, run_at, video_id, validation_error, is_valid FROM ({GATED_VIDEOS})"

GATE_HASHTAGS = f"SELECT arrival_id, run_at, tag_id, validation_error, is_valid FROM ({GATED_HASHTAGS})"


def _validation_report_sql(errors_expr: str, videos_sql: str, hashtags_sql: str) -> str:
    return f"""
    WITH judged AS (
        SELECT run_at, is_valid, {errors_expr} AS found FROM ({videos_sql})
        UNION ALL SELECT run_at, is_valid, {errors_expr} FROM ({hashtags_sql}))
    SELECT run_at, 'total' AS metric, count(*) AS value FROM judged GROUP BY run_at
    UNION ALL SELECT run_at, 'valid', count(*) FILTER (is_valid) FROM judged GROUP BY run_at
    UNION ALL SELECT run_at, 'invalid', count(*) FILTER (NOT is_valid) FROM judged GROUP BY run_at
    UNION ALL SELECT run_at, 'error:' || name, count(*)
        FROM (SELECT run_at, unnest(found) AS name FROM judged) WHERE name IS NOT NULL GROUP BY run_at, name"""


COLLECT_BATCH = _validation_report_sql("errors", VALIDATE_VIDEOS, VALIDATE_HASHTAGS)

GATE_REPORT = _validation_report_sql("[validation_error]", GATE_VIDEOS, GATE_HASHTAGS)
