"""DuckDB reference queries for :mod:`cliplake.queries.analytics`. The network is built from all hashtag pairs."""

from cliplake.queries.common_sql import LIVE_VIDEOS, rank_keywords
from cliplake.queries.features_sql import FEATURE_STORE, TRACKED_FEATURES
from cliplake.queries.warehouse_sql import VIDEO_SUMMARY

CREATOR_DAILY_TOTALS = """
SELECT influencer_id, snapshot_at::DATE AS snap_date, sum(coalesce(views_num, 0))::BIGINT AS total_views,
    sum(coalesce(likes_num, 0))::BIGINT AS total_likes, sum(coalesce(comments_num, 0))::BIGINT AS total_comments,
    sum(coalesce(shares_num, 0))::BIGINT AS total_shares, count(*) AS snapshot_count,
    sum(if(place = 1, coalesce(views_num, 0), 0))::BIGINT AS closing_views
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY video_id, snapshot_at::DATE ORDER BY snapshot_at DESC, snapshot_id DESC) AS place
    FROM metric_snapshots)
JOIN videos USING (video_id) GROUP BY ALL"""

_VARIABLES = """duration_seconds title_length hashtag_count mention_count emoji_count has_question views_num
    engagement_rate_num""".split()


def _build_correlation_sql(select_prefix: str) -> str:
    return f"""
    WITH cells AS (
        SELECT video_id, influencer_id, unnest({_VARIABLES}) AS feature,
            unnest([{", ".join(f"{name}::DOUBLE" for name in _VARIABLES)}]) AS x
        FROM ({FEATURE_STORE}))
    SELECT {select_prefix} a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS pair_count,
        if(count(DISTINCT a.x + 0 * b.x) > 1 AND count(DISTINCT b.x + 0 * a.x) > 1 AND abs(corr(a.x, b.x)) >= 1e-9,
            corr(a.x, b.x), 0) AS correlation
    FROM cells a JOIN cells b USING (video_id, influencer_id) GROUP BY ALL"""


FEATURE_CORRELATION = _build_correlation_sql("")

CREATOR_FEATURE_CORRELATION = _build_correlation_sql("influencer_id,")

TOP_KEYWORDS = rank_keywords("influencer_id")

BEST_DURATION = f"""
SELECT influencer_id, count(*) AS video_count, any_value(cut) / 40000 AS rate_cut,
    count(*) FILTER (points >= cut) AS top_video_count,
    trunc(median(seconds) FILTER (points >= cut))::BIGINT AS suggested_duration
FROM (
    SELECT *, quantile_cont(points, 0.75) OVER (PARTITION BY influencer_id) AS cut
    FROM (
        SELECT influencer_id, (engagement_rate_num * 40000)::DOUBLE AS points, coalesce(duration_seconds, 0) AS seconds
        FROM ({FEATURE_STORE})))
GROUP BY influencer_id"""

COMPETITOR_BENCHMARK = f"""
WITH totals AS (
    SELECT user_id, influencer_id, tracking_type, count(*) AS n, sum(views_num) AS seen,
        sum(engagement_rate_num) AS rates
    FROM ({TRACKED_FEATURES}) GROUP BY ALL)
SELECT o.user_id, o.influencer_id, o.n AS video_count, o.seen / o.n AS avg_views, o.rates / o.n AS avg_engagement_rate,
    count(c.n) AS competitor_count, sum(c.seen) / sum(c.n) AS competitor_avg_views,
    sum(c.rates)::DOUBLE / sum(c.n) AS competitor_avg_engagement_rate,
    1 + count(*) FILTER (c.rates * o.n > o.rates * c.n) AS engagement_rank
FROM totals o LEFT JOIN totals c ON c.user_id = o.user_id AND c.tracking_type = 'competitor'
WHERE o.tracking_type = 'own' GROUP BY ALL"""

HASHTAG_REVENUE = f"""
SELECT *, if(total_views > 0, 1000 * total_gmv_usd::DOUBLE / total_views, 0) AS gmv_per_thousand_views
FROM (
    SELECT tag_id, count(s.video_id) AS linked_videos, count(*) FILTER (latest_gmv_usd > 0) AS selling_videos,
        coalesce(sum(latest_views), 0)::BIGINT AS total_views, coalesce(sum(latest_sales), 0)::BIGINT AS total_sales,
        coalesce(sum(latest_gmv_usd), 0)::DECIMAL(25,2) AS total_gmv_usd
    FROM hashtags LEFT JOIN (SELECT DISTINCT * FROM video_hashtags) l USING (tag_id)
    LEFT JOIN ({VIDEO_SUMMARY}) s ON s.video_id = l.video_id GROUP BY tag_id)"""

HASHTAG_LINKS = """
SELECT DISTINCT video_id, tag_id, influencer_id, published_at
FROM video_hashtags JOIN videos USING (video_id) SEMI JOIN hashtags USING (tag_id)"""

# Exact distinct counts, the baseline for the sketch-based reach estimates.
EXACT_HASHTAG_REACH = f"""
SELECT tag_id, period, count(*) AS video_count, count(DISTINCT influencer_id) AS creators
FROM (SELECT *, unnest(['all', strftime(published_at, '%Y-%m')]) AS period FROM ({HASHTAG_LINKS}))
WHERE period IS NOT NULL GROUP BY ALL"""

_PAIRS = f"""
SELECT influencer_id, a.tag_id AS source_tag_id, b.tag_id AS target_tag_id
FROM ({HASHTAG_LINKS}) a JOIN ({HASHTAG_LINKS}) b USING (video_id, influencer_id) WHERE a.tag_id < b.tag_id"""

_EDGES = f"SELECT source_tag_id, target_tag_id, count(*) AS weight FROM ({_PAIRS}) GROUP BY ALL"

_BIDIRECTIONAL_EDGES = f"""
SELECT unnest([source_tag_id, target_tag_id]) AS tag_id, unnest([target_tag_id, source_tag_id]) AS neighbour, weight
FROM ({_EDGES})"""

HASHTAG_EDGES = f"""
SELECT source_tag_id, target_tag_id, s.tag_title AS source_title, t.tag_title AS target_title, weight,
    (row_number() OVER (ORDER BY weight DESC, source_tag_id, target_tag_id))::INT AS rank_position
FROM ({_EDGES}) JOIN hashtags s ON s.tag_id = source_tag_id JOIN hashtags t ON t.tag_id = target_tag_id
QUALIFY rank_position <= 50"""

HASHTAG_NODES = f"""
SELECT coalesce(title, '') AS tag_title, count(*) AS degree, sum(weight)::BIGINT AS weighted_degree
FROM (SELECT unnest([source_title, target_title]) AS title, weight FROM ({HASHTAG_EDGES})) GROUP BY ALL"""

CREATOR_HASHTAG_EDGES = f"""
SELECT *, (row_number() OVER (
    PARTITION BY influencer_id ORDER BY weight DESC, source_tag_id, target_tag_id))::INT AS rank_position
FROM (SELECT *, count(*) AS weight FROM ({_PAIRS}) GROUP BY ALL) QUALIFY rank_position <= 50"""

CREATOR_HASHTAG_NODES = f"""
SELECT influencer_id, coalesce(tag_title, '') AS tag_title, count(*) AS degree, sum(weight)::BIGINT AS weighted_degree
FROM (SELECT *, unnest([source_tag_id, target_tag_id]) AS tag_id FROM ({CREATOR_HASHTAG_EDGES}))
JOIN hashtags USING (tag_id) GROUP BY ALL"""

HASHTAG_COMMUNITIES = f"""
WITH RECURSIVE uses AS (SELECT tag_id, count(*) AS n FROM ({HASHTAG_LINKS}) GROUP BY tag_id),
strong AS MATERIALIZED (
    SELECT e.* FROM ({_BIDIRECTIONAL_EDGES}) e JOIN uses a ON a.tag_id = e.tag_id JOIN uses b ON b.tag_id = neighbour
    WHERE weight >= 2 AND 5 * weight >= greatest(a.n, b.n)),
reach (tag_id, reached) AS (
    SELECT tag_id, tag_id FROM strong
    UNION SELECT r.tag_id, neighbour FROM reach r JOIN strong s ON s.tag_id = reached)
SELECT tag_id, min(reached) AS community_id, count(*) AS community_size FROM reach GROUP BY tag_id"""

HASHTAG_INFLUENCE = f"""
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT *, sum(weight) OVER (PARTITION BY tag_id) AS degree, count(DISTINCT tag_id) OVER () AS n
    FROM ({_BIDIRECTIONAL_EDGES})),
ranks (iteration, tag_id, influence) AS (
    SELECT DISTINCT 0, tag_id, 1 / n FROM edges
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15 / any_value(n) + 0.85 * sum(influence * weight / degree)
    FROM ranks JOIN edges USING (tag_id) WHERE iteration < 20 GROUP BY iteration, neighbour)
SELECT tag_id, sum(weight)::BIGINT AS weighted_degree, influence
FROM ranks JOIN edges USING (tag_id) WHERE iteration = 20 GROUP BY tag_id, influence"""

HASHTAG_TRENDS = f"""
WITH steps AS (
    SELECT video_id, date_trunc('week', snapshot_at)::DATE AS week_start,
        coalesce(views_num - lag(views_num) OVER (PARTITION BY video_id ORDER BY snapshot_at, snapshot_id), 0) AS step
    FROM metric_snapshots SEMI JOIN ({LIVE_VIDEOS}) USING (video_id) WHERE views_num IS NOT NULL),
weekly AS (
    SELECT tag_id, week_start, count(DISTINCT video_id) AS active_videos, sum(step)::BIGINT AS views_gained
    FROM steps JOIN (SELECT DISTINCT * FROM video_hashtags) USING (video_id) SEMI JOIN hashtags USING (tag_id)
    GROUP BY ALL)
SELECT w.*, coalesce(p.views_gained, 0) AS previous_gain,
    (w.views_gained > 0 AND w.views_gained > previous_gain)::INT AS is_rising,
    (row_number() OVER (PARTITION BY w.week_start ORDER BY w.views_gained DESC, w.tag_id))::INT AS rank_position
FROM weekly w LEFT JOIN weekly p ON p.tag_id = w.tag_id AND p.week_start = w.week_start - 7"""
