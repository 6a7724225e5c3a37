"""DuckDB SQL equivalents of the queries in :mod:`cliplake.queries.warehouse`."""

from typing import NamedTuple

from cliplake.queries.common_sql import (
    LATEST_SNAPSHOT_PER_VIDEO,
    MONEY_TYPE,
    extract_caption_tags,
    classify_feed_records,
    competition,
    parse_feed_timestamp,
    is_not_blank,
    summary_revenue_tier,
    tag_name,
    tier_case,
)
from cliplake.queries.feeds_sql import (
    EXPLODE_PRODUCTS,
    GATED_HASHTAGS,
    GATED_VIDEOS,
    STAGED_VIDEOS,
)

LOADED_VIDEOS = f"SELECT * FROM ({GATED_VIDEOS}) WHERE is_valid AND influencer_id > 0"
LOADED_HASHTAGS = f"SELECT * FROM ({GATED_HASHTAGS}) WHERE is_valid"
PRODUCT_ITEMS = f"SELECT run_at, p.* FROM ({EXPLODE_PRODUCTS}) p JOIN feed_selling USING (arrival_id)"

KNOWN_VIDEOS = f"""
SELECT video_id, min(run_at) AS known_from
FROM (
    SELECT video_id, TIMESTAMP '-infinity' AS run_at FROM videos
    UNION ALL SELECT video_id, run_at FROM ({LOADED_VIDEOS}))
GROUP BY video_id"""


class _UpsertQuery(NamedTuple):
    """SQL builder for an upsert, expressed as a union with stored rows ordered before source rows.

    Columns suffixed with ``!`` take the last value for each key; all other columns keep the first.
    """

    stored: str
    source: str
    keys: str
    order: str
    columns: str

    def _lined_up(self) -> str:
        return f"""SELECT false AS is_new, * FROM ({self.stored})
        UNION ALL BY NAME SELECT true AS is_new, * FROM ({self.source})"""

    def result(self) -> str:
        agg_funcs = {
            name.rstrip("!"): "last" if name.endswith("!") else "first"
            for name in self.columns.split()
        }
        agg_exprs = ", ".join(
            f"{func}({name} ORDER BY is_new, {self.order}) AS {name}"
            for name, func in agg_funcs.items()
        )
        change_type = "CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END"
        return f"SELECT {self.keys}, {agg_exprs}, {change_type} AS change FROM ({self._lined_up()}) GROUP BY {self.keys}"

    def changes(self, table: str, **derived_columns: str) -> str:
        """Build SQL that takes the last row per key and run and lists the columns changed since the previous one."""
        tracked_columns = {
            name[:-1]: name[:-1] for name in self.columns.split() if name.endswith("!")
        } | derived_columns
        diff_template = "if(({1}) IS DISTINCT FROM lag({1}) OVER runs, '{0}', NULL)"
        diff_exprs = (
            diff_template.format(*column) for column in tracked_columns.items()
        )
        row_key, sub_key, *_ = *self.keys.split(", "), "''"
        return f"""
        SELECT run_at, '{table}' AS table_name, {row_key}::VARCHAR AS row_key, {sub_key} AS sub_key,
            if(row_number() OVER runs = 1, 'inserted', 'updated') AS change,
            list_sort(list_filter([{", ".join(diff_exprs)}], lambda name: name IS NOT NULL)) AS differing
        FROM (
            FROM ({self._lined_up()})
            QUALIFY row_number() OVER (PARTITION BY {self.keys}, run_at ORDER BY ({self.order}) DESC) = 1)
        WINDOW runs AS (PARTITION BY {self.keys} ORDER BY run_at NULLS FIRST)"""


MERGE_REGIONS = f"""
SELECT lower(region_code) AS region_key, region_code,
    if({is_not_blank("region_name")}, region_name, region_code) AS region_name, run_at AS first_run_at
FROM ({LOADED_HASHTAGS}) WHERE {is_not_blank("region_code")}
QUALIFY row_number() OVER (PARTITION BY lower(region_code) ORDER BY run_at, arrival_id) = 1"""

_CREATOR_SOURCE = f"""
SELECT run_at, data_source, arrival_id, influencer_id, v.follower_count_num, v.sales_flag, region_key AS region_id,
    if({is_not_blank("v.unique_id")}, v.unique_id, 'unknown_' || influencer_id) AS unique_id,
    if({is_not_blank("influencer_name")}, influencer_name, 'Unknown') AS display_name,
    coalesce(
        last_value(if({is_not_blank("v.avatar_url")}, v.avatar_url, NULL) IGNORE NULLS)
            OVER (PARTITION BY influencer_id ORDER BY run_at, data_source, arrival_id),
        c.avatar_url) AS avatar_url
FROM ({LOADED_VIDEOS}) v LEFT JOIN creators c USING (influencer_id)
LEFT JOIN ({MERGE_REGIONS}) ON region_key = lower(v.region_code) AND first_run_at <= run_at"""

_CREATOR_UPSERT = _UpsertQuery(
    "SELECT * FROM creators",
    _CREATOR_SOURCE,
    "influencer_id",
    "run_at, data_source, arrival_id",
    "unique_id display_name! avatar_url! follower_count_num! sales_flag! region_id",
)

_FOLLOWER_TIER = tier_case(
    "follower_count_num",
    "NULL",
    mega=10**6,
    macro=10**5,
    mid=10**4,
    micro=10**3,
    nano=1,
)

MERGE_CREATORS = f"""
SELECT influencer_id, unique_id, display_name, avatar_url, follower_count_num, {_FOLLOWER_TIER} AS follower_tier,
    sales_flag, region_id, change
FROM ({_CREATOR_UPSERT.result()})"""

_VIDEO_UPSERT = _UpsertQuery(
    "SELECT * FROM videos",
    f"""SELECT * REPLACE (left(coalesce(nullif(title_brief, ''), title_full), 255) AS title_brief)
    FROM ({LOADED_VIDEOS})""",
    "video_id",
    "run_at",
    """data_source! title_full! title_brief! cover_url! video_url! influencer_id duration_seconds! is_ai_video!
    is_promote! is_latest! is_delete published_at""",
)

MERGE_VIDEOS = _VIDEO_UPSERT.result()

_HASHTAG_UPSERT = _UpsertQuery(
    "SELECT * FROM hashtags",
    f"""SELECT * REPLACE (left(coalesce(nullif(tag_title_brief, ''), tag_title), 100) AS tag_title_brief),
        if({is_not_blank("region_code")}, lower(region_code), NULL) AS region_id FROM ({LOADED_HASHTAGS})""",
    "tag_id",
    "run_at",
    """tag_title! tag_title_brief! region_id video_count_num! views_count_num! likes_count_num! comments_count_num
    shares_count_num favorites_count_num""",
)

_MEAN_VIEWS = (
    "if(video_count_num > 0, coalesce(views_count_num, 0) / video_count_num, 0)"
)

MERGE_HASHTAGS = f"""
SELECT * EXCLUDE (change), {_MEAN_VIEWS} AS avg_views_per_video,
    {competition("video_count_num")} AS competition_level, change
FROM ({_HASHTAG_UPSERT.result()})"""

_PRODUCT_UPSERT = _UpsertQuery(
    "SELECT '' AS product_id LIMIT 0",
    f"SELECT *, run_at AS last_fetched_at FROM ({PRODUCT_ITEMS})",
    "product_id",
    'run_at, arrival_id, "position"',
    """product_name! category_name real_price_num avg_price_local avg_price_currency avg_price_usd!
    total_sale_cnt_num! total_gmv_amt_local! total_gmv_amt_usd! last_fetched_at!""",
)

MERGE_PRODUCTS = f"SELECT * EXCLUDE (change) FROM ({_PRODUCT_UPSERT.result()})"

_VIDEO_PRODUCT_UPSERT = _UpsertQuery(
    """SELECT video_id, product_id, min(n)::INT AS position_in_video
    FROM (SELECT video_id, unnest(product_ids) AS product_id, generate_subscripts(product_ids, 1) AS n FROM videos)
    WHERE product_id IS NOT NULL GROUP BY video_id, product_id""",
    f"""SELECT *, "position" AS position_in_video FROM ({PRODUCT_ITEMS}) JOIN ({KNOWN_VIDEOS}) USING (video_id)
    WHERE known_from <= run_at""",
    "video_id, product_id",
    'run_at, arrival_id, "position"',
    "position_in_video video_sale_cnt_num! video_gmv_amt_usd! video_gmv_amt_local",
)

MERGE_VIDEO_PRODUCTS = _VIDEO_PRODUCT_UPSERT.result()


def _record_categories_sql(*, hashtags: bool, fallback: str = "NULL") -> str:
    return f"""
    SELECT 'library' AS data_source, arrival_id, category AS core_category, confidence_score
    FROM ({classify_feed_records("feed_videos", hashtags=hashtags, fallback=fallback)})
    UNION ALL SELECT 'shop', arrival_id, category, confidence_score
    FROM ({classify_feed_records("feed_selling", hashtags=False, fallback=fallback)})"""


_CATEGORY_UPSERT = _UpsertQuery(
    "SELECT video_id, core_category, tagging_method FROM videos WHERE core_category IS NOT NULL",
    f"""SELECT *, 'rule_based' AS tagging_method, 'v1.0' AS model_version
    FROM ({GATED_VIDEOS}) JOIN ({_record_categories_sql(hashtags=True)}) USING (data_source, arrival_id)
    JOIN ({KNOWN_VIDEOS}) USING (video_id) WHERE is_valid AND known_from <= run_at""",
    "video_id",
    "run_at",
    "core_category! confidence_score! tagging_method! model_version!",
)

MERGE_CATEGORIES = _CATEGORY_UPSERT.result()

_CHANGE_QUERIES = (
    _CREATOR_UPSERT.changes("creators", follower_tier=_FOLLOWER_TIER),
    _VIDEO_UPSERT.changes("videos"),
    _HASHTAG_UPSERT.changes(
        "hashtags",
        avg_views_per_video=_MEAN_VIEWS,
        competition_level=competition("video_count_num"),
    ),
    _PRODUCT_UPSERT.changes("products"),
    _VIDEO_PRODUCT_UPSERT.changes("video_products"),
    _CATEGORY_UPSERT.changes("categories"),
)

LOAD_CHANGES = f"""
SELECT * EXCLUDE (differing), if(change = 'inserted', [], differing) AS changed_columns
FROM ({" UNION ALL ".join(_CHANGE_QUERIES)}) WHERE run_at IS NOT NULL AND (change = 'inserted' OR len(differing) > 0)"""

APPEND_SNAPSHOTS = f"""
WITH staged AS (SELECT * FROM ({STAGED_VIDEOS}) WHERE {is_not_blank("video_id")}),
firsts AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (PARTITION BY run_at, video_id ORDER BY data_source, arrival_id) = 1),
shops AS (
    SELECT * FROM staged WHERE data_source = 'shop'
    QUALIFY row_number() OVER (PARTITION BY run_at, video_id ORDER BY arrival_id) = 1)
SELECT video_id, run_at AS snapshot_at, f.views_num, f.likes_num, f.comments_num, f.shares_num, f.engagement_rate_num,
    f.likes_per_views_num, s.interact_ratio_num, coalesce(s.total_sale_cnt_num, f.sales_count) AS sales_count,
    coalesce(s.total_gmv_amt_usd, f.gmv_usd) AS gmv_usd, coalesce(s.total_gmv_amt_local, 0)::{MONEY_TYPE} AS gmv_local,
    s.total_gmv_amt_currency AS gmv_local_currency
FROM firsts f LEFT JOIN shops s USING (run_at, video_id) JOIN ({KNOWN_VIDEOS}) USING (video_id)
WHERE known_from <= run_at"""

# Latest snapshot and snapshot count per video after all runs are loaded.
LATEST_AFTER_LOADING = f"""
SELECT *, count(*) OVER (PARTITION BY video_id) AS snapshot_count
FROM (SELECT * FROM metric_snapshots UNION ALL BY NAME SELECT * FROM ({APPEND_SNAPSHOTS}))
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY snapshot_at DESC, snapshot_id DESC NULLS FIRST) = 1"""

LINK_HASHTAGS = f"""
SELECT DISTINCT video_id, tag_id, lower(tag) AS tag_name
FROM (SELECT video_id, unnest({extract_caption_tags("title_full")}) AS tag FROM videos)
JOIN hashtags ON lower(tag) = {tag_name("tag_title")}
ANTI JOIN video_hashtags USING (video_id, tag_id)"""

LATEST_SNAPSHOTS = """
SELECT video_id, snapshot_id, snapshot_at, views_num, likes_num, comments_num, shares_num, engagement_rate_num,
    sales_count, gmv_usd
FROM metric_snapshots WHERE snapshot_at <= TIMESTAMP '2026-05-10'
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY snapshot_at DESC, snapshot_id DESC) = 1"""

VIDEO_SUMMARY_WITH_TIME = f"""
SELECT video_id, influencer_id, snapshot_at, views_num AS latest_views, likes_num AS latest_likes,
    sales_count AS latest_sales, gmv_usd AS latest_gmv_usd, gmv_local AS latest_gmv_local,
    gmv_local_currency AS latest_gmv_currency, {summary_revenue_tier("gmv_usd")} AS revenue_tier
FROM videos JOIN ({LATEST_SNAPSHOT_PER_VIDEO}) USING (video_id)"""

VIDEO_SUMMARY = f"SELECT * EXCLUDE (snapshot_at) FROM ({VIDEO_SUMMARY_WITH_TIME})"

HASHTAG_SUMMARY = f"""
SELECT tag_id, coalesce(video_count_num, 0) AS total_videos, coalesce(views_count_num, 0) AS total_views,
    coalesce(likes_count_num, 0) AS total_likes,
    if(total_videos > 0, total_views / total_videos, 0) AS avg_views_per_video,
    if(total_views > 0, least(
        (total_likes + coalesce(comments_count_num, 0) + coalesce(shares_count_num, 0)) / total_views, 99.9999), 0
    ) AS avg_engagement_rate,
    {competition("total_videos")} AS competition_level
FROM hashtags"""


def _upsert_counts_sql(table: str, key: str, source: str) -> str:
    return f"""
    SELECT run_at, count(*) FILTER (is_new) AS {table}_inserted, count(*) FILTER (NOT is_new) AS {table}_updated
    FROM (
        SELECT run_at,
            {key} NOT IN (SELECT {key} FROM {table}) AND run_at = min(run_at) OVER (PARTITION BY {key}) AS is_new
        FROM (SELECT DISTINCT run_at, {key} FROM ({source})))
    GROUP BY run_at"""


INGEST_WAREHOUSE = f"""
SELECT run_at, coalesce(COLUMNS(* EXCLUDE (run_at)), 0), 'SUCCESS' AS status
FROM (
    SELECT run_at, count(*) AS total_records_read, count(*) FILTER (is_valid) AS valid_records,
        count(*) FILTER (NOT is_valid) AS invalid_records
    FROM (SELECT run_at, is_valid FROM ({GATED_VIDEOS}) UNION ALL SELECT run_at, is_valid FROM ({GATED_HASHTAGS}))
    GROUP BY run_at)
LEFT JOIN ({_upsert_counts_sql("videos", "video_id", LOADED_VIDEOS)}) USING (run_at)
LEFT JOIN ({_upsert_counts_sql("hashtags", "tag_id", LOADED_HASHTAGS)}) USING (run_at)
LEFT JOIN ({_upsert_counts_sql("creators", "influencer_id", LOADED_VIDEOS)}) USING (run_at)
LEFT JOIN (
    SELECT snapshot_at AS run_at, count(*) AS snapshots_inserted FROM ({APPEND_SNAPSHOTS}) GROUP BY snapshot_at
) USING (run_at)"""

COLLECT_AND_LOAD = f"""
SELECT video_id, runs_loaded, core_category, views_num AS latest_views, likes_num AS latest_likes,
    sales_count AS latest_sales, gmv_usd AS latest_gmv_usd, {summary_revenue_tier("gmv_usd")} AS revenue_tier
FROM (SELECT video_id, count(*) AS runs_loaded FROM ({LOADED_VIDEOS}) GROUP BY video_id)
JOIN (
    SELECT video_id, last(core_category ORDER BY run_at) AS core_category
    FROM ({GATED_VIDEOS}) JOIN ({_record_categories_sql(hashtags=False, fallback="'lifestyle'")}) USING (data_source, arrival_id)
    WHERE is_valid GROUP BY video_id) USING (video_id)
JOIN ({LATEST_AFTER_LOADING}) USING (video_id)"""

BACKFILL_PERIODS = f"""
WITH slices AS (
    SELECT feed, (row_number() OVER (PARTITION BY feed ORDER BY opens))::INT AS slice_no, opens::DATE AS start_date,
        least((opens + step - INTERVAL 1 DAY)::DATE, last_day) AS end_date
    FROM (
        SELECT *, unnest(generate_series(first_day, last_day, step)) AS opens
        FROM (VALUES
            ('library', DATE '2026-01-01', DATE '2026-05-23', INTERVAL 5 DAY),
            ('selling', DATE '2025-12-01', DATE '2026-05-23', INTERVAL 1 MONTH),
            ('hashtags', DATE '2026-02-23', DATE '2026-05-24', INTERVAL 7 DAY)) s (feed, first_day, last_day, step))),
history AS (
    SELECT 'library' AS feed, ({parse_feed_timestamp("publish_time")})::DATE AS dated, video_id AS entity FROM feed_videos
    UNION ALL SELECT 'selling', ({parse_feed_timestamp("publish_time")})::DATE, video_id FROM feed_selling
    UNION ALL SELECT 'hashtags', snapshot_date, tag_id FROM hashtag_trend_history)
SELECT s.*, count(dated) AS records, count(DISTINCT entity) FILTER ({is_not_blank("entity")}) AS distinct_keys
FROM slices s LEFT JOIN history h ON h.feed = s.feed AND dated BETWEEN start_date AND end_date GROUP BY ALL"""

RECENT_PERIOD_VIDEOS = """
SELECT period, video_id, start_date, end_date, influencer_id, published_at
FROM videos JOIN (VALUES
    ('yesterday', DATE '2026-05-23', DATE '2026-05-23'),
    ('last_week', DATE '2026-05-11', DATE '2026-05-17'),
    ('last_month', DATE '2026-04-01', DATE '2026-04-30')) p (period, start_date, end_date)
ON published_at::DATE BETWEEN start_date AND end_date"""

PRODUCT_LEADERBOARD = f"""
WITH links AS (
    SELECT product_id, influencer_id, coalesce(video_sale_cnt_num, 0) AS units, coalesce(video_gmv_amt_usd, 0) AS usd
    FROM ({MERGE_VIDEO_PRODUCTS}) JOIN ({MERGE_VIDEOS}) USING (video_id)),
best AS (
    SELECT product_id, influencer_id AS top_influencer_id, sum(usd)::DECIMAL(25,2) AS top_creator_gmv_usd
    FROM links GROUP BY product_id, influencer_id
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sum(usd) DESC, influencer_id) = 1)
SELECT *, (row_number() OVER (PARTITION BY category_name ORDER BY video_gmv_usd DESC, product_id))::INT AS category_rank
FROM (
    SELECT product_id, product_name, category_name, count(usd) AS linked_videos,
        count(DISTINCT influencer_id) AS linked_creators, coalesce(sum(units), 0)::BIGINT AS video_sales,
        coalesce(sum(usd), 0)::DECIMAL(25,2) AS video_gmv_usd
    FROM ({MERGE_PRODUCTS}) LEFT JOIN links USING (product_id) GROUP BY ALL)
LEFT JOIN best USING (product_id)"""
