"""DuckDB reference queries for :mod:`cliplake.queries.content`."""

from cliplake.queries.common_sql import (
    LIVE_VIDEOS,
    extract_caption_tags,
    classify_texts,
    classify_feed_records,
    rank_keywords,
    tag_name,
    trim,
)
from cliplake.queries.features_sql import (
    FEATURE_STORE,
    VIDEO_HASHTAG_STATS,
    VIDEO_PERFORMANCE_FEATURES,
)

_TEXTS = f"""
SELECT video_id AS id, title_full AS title, title_brief AS brief, hashtag_text AS tags, core_category, tagging_method
FROM ({LIVE_VIDEOS}) LEFT JOIN ({VIDEO_HASHTAG_STATS}) USING (video_id)"""

CLASSIFY_BY_LEXICON = f"SELECT id AS video_id, category, score, confidence_score FROM ({classify_texts(_TEXTS)})"

EVALUATE_CATEGORIES = f"""
WITH judged AS (SELECT core_category AS truth, category AS guess FROM ({classify_texts(_TEXTS)}) WHERE truth IS NOT NULL),
classes AS (
    SELECT *, if(predicted > 0, correct / predicted, 0) AS p, if(support > 0, correct / support, 0) AS r,
        if(p + r > 0, 2 * p * r / (p + r), 0) AS f
    FROM (
        SELECT category, count(*) FILTER (truth = category) AS support, count(*) FILTER (guess = category) AS predicted,
            count(*) FILTER (truth = guess) AS correct
        FROM (SELECT truth AS category FROM judged UNION SELECT guess FROM judged)
        JOIN judged ON category IN (truth, guess) GROUP BY category))
SELECT 'class' AS scope, category, support, predicted, correct, p AS precision_score, r AS recall_score, f AS f1_score
FROM classes
UNION ALL
SELECT 'weighted', 'all', sum(support)::BIGINT, sum(predicted)::BIGINT, sum(correct)::BIGINT,
    weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support)
FROM classes"""

TAG_NEW_VIDEOS = f"""
SELECT id AS video_id, category AS core_category, confidence_score, 'rule_based' AS tagging_method,
    'v1.0' AS model_version
FROM ({classify_texts(_TEXTS + " WHERE core_category IS NULL")})"""

_ALL_CAPTIONS = "SELECT video_id AS id, title_full AS title, title_brief AS brief, '' AS tags FROM videos"

RECLASSIFY_VIDEOS = f"""
SELECT category, count(id) AS video_count, 100 * count(id) / (SELECT count(*) FROM videos) AS percentage
FROM (SELECT DISTINCT category FROM category_lexicon)
LEFT JOIN ({classify_texts(_ALL_CAPTIONS, brief_weight=3.0)}) USING (category) GROUP BY category"""

_TAG_NAMES = f"""
SELECT arrival_id AS id, run_at, {tag_name("coalesce(tag_title, '')")} AS title, title AS brief, '' AS tags
FROM feed_hashtags"""

HASHTAG_CATEGORIES = f"""
WITH elected AS (
    SELECT run_at, lower(tag) AS title, category, count(*) AS votes
    FROM (
        SELECT run_at, arrival_id, category, unnest({extract_caption_tags("video_title")}) AS tag
        FROM ({classify_feed_records("feed_videos", hashtags=True)}))
    GROUP BY run_at, lower(tag), category
    QUALIFY row_number() OVER (PARTITION BY run_at, lower(tag) ORDER BY count(*) DESC, min(arrival_id)) = 1)
SELECT id AS arrival_id, title AS tag_name, coalesce(e.category, h.category) AS category, coalesce(votes, 0) AS votes,
    if(e.category IS NULL, 'lexicon', 'votes') AS method
FROM ({classify_texts(_TAG_NAMES)}) h LEFT JOIN elected e USING (run_at, title)"""

EXPORT_CATEGORY_DATASET = f"""
SELECT id AS video_id, {trim("concat(title, ' ', tags, ' ', brief)")} AS combined_text, core_category
FROM ({_TEXTS}) WHERE tagging_method = 'rule_based' AND core_category IS NOT NULL"""

CREATOR_DIGEST = f"""
SELECT influencer_id, list(video_id ORDER BY place) AS video_ids,
    string_agg(
        concat(coalesce(nullif(title_full, ''), title_brief), ' [', hashtag_text, '] ', views_num, ' views, rate ',
            engagement_rate_num, ', ', label_engagement_tier, '.'), ' ' ORDER BY place) AS digest
FROM (
    SELECT *, row_number() OVER (PARTITION BY influencer_id
        ORDER BY label_is_viral DESC, engagement_rate_num DESC, views_num DESC, video_id) AS place
    FROM ({FEATURE_STORE}))
WHERE place <= 5 GROUP BY influencer_id"""

PERIOD_SUMMARIES = f"""
SELECT * EXCLUDE (report), length(report) AS source_length,
    array_to_string(list_filter(
        list_transform(string_split(report, '.'), lambda piece: {trim("piece")}), lambda piece: piece != '')[:3], '. '
    ) || '.' AS summary
FROM (
    SELECT influencer_id, period, date_trunc(period[:-3], published_at)::DATE AS period_start, count(*) AS video_count,
        period || ' report for ' || any_value(influencer_display_name) || '.' || string_agg(
            concat(' Title: ', title_full, '. Caption: ', title_brief, '. Tags: ', hashtag_text, '. Views: ', views_num,
                '. Rate: ', engagement_rate_num, '.'), '' ORDER BY published_at, video_id) AS report
    FROM (SELECT *, unnest(['weekly', 'monthly']) AS period FROM ({FEATURE_STORE}) WHERE published_at IS NOT NULL)
    GROUP BY influencer_id, period, period_start)"""

# Category insights, excluding the free-text recommendations.
CATEGORY_METRICS = f"""
WITH measured AS (
    SELECT core_category, p.* FROM videos JOIN ({VIDEO_PERFORMANCE_FEATURES}) p USING (video_id)
    WHERE core_category IS NOT NULL),
totals AS (
    SELECT core_category, count(*) AS total_videos, sum(views_num)::BIGINT AS total_views,
        avg(engagement_rate_num) AS avg_engagement_rate,
        avg(0.3 * views_num + 0.25 * likes_num + 0.25 * shares_num + 0.2 * comments_num) / 100 AS viral_score
    FROM measured GROUP BY core_category),
tags AS (
    SELECT core_category, list(tag_title ORDER BY n DESC, tag_id)[:5] AS titles
    FROM (
        SELECT core_category, tag_id, tag_title, count(DISTINCT video_id) AS n
        FROM measured JOIN video_hashtags USING (video_id) JOIN hashtags USING (tag_id)
        WHERE tag_title IS NOT NULL GROUP BY ALL)
    GROUP BY core_category),
words AS (
    SELECT core_category, list(keyword ORDER BY rank_position)[:5] AS leading_words
    FROM ({rank_keywords("core_category")}) GROUP BY core_category)
SELECT core_category AS category, total_videos, total_views, avg_engagement_rate, viral_score,
    CASE WHEN avg_engagement_rate > 0.05 THEN 'high' WHEN avg_engagement_rate > 0.02 THEN 'medium' ELSE 'low' END
        AS engagement_band,
    CASE WHEN viral_score > 70 THEN 'high' WHEN viral_score > 40 THEN 'medium' ELSE 'low' END AS viral_band,
    coalesce(titles, []) AS top_hashtags, coalesce(leading_words, []) AS top_keywords
FROM totals LEFT JOIN tags USING (core_category) LEFT JOIN words USING (core_category)"""

CATEGORY_PAIR_METRICS = f"""
WITH figures AS ({CATEGORY_METRICS})
SELECT a.category AS category_a, b.category AS category_b,
    (a.avg_engagement_rate + b.avg_engagement_rate) / 2 AS avg_engagement_rate,
    (a.viral_score + b.viral_score) / 2 AS viral_score,
    list_sort(list_distinct(a.top_keywords[:3] || b.top_keywords[:3])) AS keywords,
    list_sort(list_distinct(a.top_hashtags[:3] || b.top_hashtags[:3])) AS hashtags
FROM figures a JOIN figures b ON a.category < b.category"""
