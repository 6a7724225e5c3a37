"""Explicit schemas for the feeds and warehouse tables. No reader in this library uses schema inference."""

ARRIVAL_COLUMNS = "arrival_id bigint, run_at timestamp_ntz"

_VIDEO_RECORD = """
    video_id string, influencer_id string, influencer_name string, video_title string, video_title_brief string,
    cover_url string, video_url string"""

LIBRARY_RECORD = f"""{_VIDEO_RECORD},
    influencer struct<
        unique_id string, avatar_url string, follower_count string, sales_flag int, region struct<id string>>,
    duration string, views_count string, digg_count string, comment_count string, share_count string,
    play_count string, engagement_rate string, likes_per_views string, sales string, gmv string,
    is_ai_video int, is_promote boolean, is_latest int, is_delete int, publish_time string, update_time string"""

PRODUCT_LIST = """array<struct<
    product_id string, product_name string, category_name string, cover_url string, real_price string,
    avg_price string, avg_price_fz string, total_sale_cnt string, total_gmv_amt string, total_gmv_amt_fz string,
    video_sale_cnt string, video_gmv_amt string, video_gmv_amt_fz string>>"""

SELLING_RECORD = f"""{_VIDEO_RECORD},
    influencer struct<
        unique_id string, avatar_url string, follower_count string, nick_name string, region struct<id string>>,
    duration string, views_count string, digg_count string, comment_count string, share_count string,
    interact_ratio string, publish_time string, total_sale_cnt string, total_gmv_amt string,
    total_gmv_amt_fz string, total_views_count string, total_digg_count string, total_comment_count string,
    total_share_count string, video_products {PRODUCT_LIST}"""

HASHTAG_RECORD = """
    tag_id string, tag_title string, tag_title_brief string, region struct<id string, name string>,
    video_count string, views_count string, digg_count string, comment_count string, share_count string,
    favorite_count string"""

FEED_RECORDS = {
    "library": LIBRARY_RECORD,
    "selling": SELLING_RECORD,
    "hashtags": HASHTAG_RECORD,
}
FEED_TABLES = {
    "library": "feed_videos",
    "selling": "feed_selling",
    "hashtags": "feed_hashtags",
}
FEED_SCHEMAS = {
    feed: f"{ARRIVAL_COLUMNS}, {record_schema}"
    for feed, record_schema in FEED_RECORDS.items()
}

SHEETS = "array<struct<name string, cells array<array<string>>>>"

AUDIT_LOG = """
    run_at timestamp_ntz, total_records_read bigint, valid_records bigint, invalid_records bigint,
    videos_inserted bigint, videos_updated bigint, hashtags_inserted bigint, hashtags_updated bigint,
    creators_inserted bigint, creators_updated bigint, snapshots_inserted bigint, status string,
    duration_seconds double, files_read bigint"""

CHANGE_LOG = """
    run_at timestamp_ntz, table_name string, row_key string, sub_key string, change string,
    changed_columns array<string>"""

INTAKE_LEDGER = """
    kind string, path string, landed_at timestamp_ntz, status string, records bigint, valid_records bigint,
    feed string, problem string, file string"""

TABLES = {
    **{FEED_TABLES[feed]: schema for feed, schema in FEED_SCHEMAS.items()},
    "landed_files": f"path string, landed_at timestamp_ntz, kind string, feed string, body string, sheets {SHEETS}",
    "handoff_workbooks": f"path string, landed_at timestamp_ntz, sheets {SHEETS}",
    "creators": """
        influencer_id bigint, unique_id string, display_name string, avatar_url string, follower_count_num bigint,
        sales_flag int, region_id string""",
    "videos": """
        video_id string, data_source string, title_full string, title_brief string, cover_url string,
        video_url string, influencer_id bigint, duration_seconds bigint, is_ai_video int, is_promote int,
        is_latest int, is_delete int, published_at timestamp_ntz, product_ids array<string>, core_category string,
        tagging_method string""",
    "metric_snapshots": """
        snapshot_id bigint, video_id string, snapshot_at timestamp_ntz, views_num bigint, likes_num bigint,
        comments_num bigint, shares_num bigint, likes_per_views_num decimal(6,4), engagement_rate_num decimal(6,4),
        interact_ratio_num decimal(6,4), sales_count bigint, gmv_usd decimal(15,2), gmv_local decimal(15,2),
        gmv_local_currency string""",
    "hashtags": """
        tag_id string, tag_title string, tag_title_brief string, region_id string, video_count_num bigint,
        views_count_num bigint, likes_count_num bigint, comments_count_num bigint, shares_count_num bigint,
        favorites_count_num bigint, revenue_efficiency decimal(10,2)""",
    "video_hashtags": "video_id string, tag_id string",
    "hashtag_trend_history": """
        history_id bigint, tag_id string, snapshot_date date, trending_score decimal(8,2), is_rising int""",
    "tracked_accounts": """
        tracking_id bigint, user_id bigint, influencer_id bigint, tracking_type string, nickname string,
        is_active int""",
    "category_lexicon": "keyword string, category string, priority int",
}
