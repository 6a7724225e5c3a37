"""DuckDB SQL equivalents of the queries in :mod:`cliplake.queries.landing`."""

from cliplake.queries.common_sql import MONEY_TYPE, RATE_TYPE, count, number, rate, trim

_ENVELOPE_PATHS = """['$', '$.data', '$.items', '$.results', '$.records', '$.list',
    '$.data.items', '$.data.list', '$.data.records', '$.data.data']"""

# One row per JSON file with its record array, or null if it has none.
JSON_FILES = f"""
SELECT *, list_filter(
    list_transform(if(kind = 'page', {_ENVELOPE_PATHS}, ['$']), lambda place: json_extract(document, place)),
    lambda member: json_type(member) = 'ARRAY')[1] AS listed
FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM landed_files WHERE kind != 'workbook')"""

JSON_ELEMENTS = f"""
SELECT path, landed_at, kind, feed, unnest(elements) AS e, generate_subscripts(elements, 1)::INT AS "position"
FROM (SELECT *, json_extract(listed, '$[*]') AS elements FROM ({JSON_FILES}))"""

FEED_RECORDS = f"""
SELECT kind, path, "position", feed,
    json_extract_string(e, if(feed = 'hashtags', 'tag_id', 'video_id')) AS entity_id,
    json_extract_string(e, if(feed = 'hashtags', 'tag_title', 'video_title')) AS title,
    {count("json_extract_string(e, 'views_count')")} AS views_num,
    CASE WHEN feed IN ('library', 'selling') THEN if(
        json_type(figure) IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        coalesce(TRY_CAST(figure::VARCHAR AS {RATE_TYPE}), 0), {rate("json_extract_string(figure, '$')")})
    END::{RATE_TYPE} AS rate
FROM (
    SELECT *, json_extract(e, if(feed = 'library', 'engagement_rate', 'interact_ratio')) AS figure
    FROM ({JSON_ELEMENTS}))"""

UNWRAP_RESPONSE_PAGES = (
    f"SELECT * EXCLUDE (kind, rate) FROM ({FEED_RECORDS}) WHERE kind = 'page'"
)

SKIPPED_FILES = f"""
SELECT path, kind, if(document IS NULL, 'unreadable', 'no_record_list') AS problem FROM ({JSON_FILES})
WHERE listed IS NULL AND kind IN ('dump', 'page', 'manifest')
UNION ALL SELECT path, kind, 'corrupt' FROM landed_files WHERE kind = 'workbook' AND sheets IS NULL"""

_SCORE_COLUMNS = ", ".join(
    f"TRY_CAST(json_extract_string(e, '$.metrics.{metric}_score') AS DOUBLE) AS {metric}_score"
    for metric in ("accuracy", "precision", "recall", "f1", "silhouette", "rouge")
)

REGISTER_MODELS = f"""
SELECT *, lead(deployed_at) OVER history AS deprecated_at, (lead(path) OVER history IS NULL)::INT AS is_active
FROM (
    SELECT path, "position", json_extract_string(e, 'model_name') AS model_name,
        json_extract_string(e, 'model_type') AS model_type, json_extract_string(e, 'version') AS version,
        {_SCORE_COLUMNS}, landed_at AS deployed_at
    FROM ({JSON_ELEMENTS}) WHERE kind = 'manifest')
WHERE model_name IS NOT NULL
WINDOW history AS (PARTITION BY model_name ORDER BY deployed_at, path, "position")"""


def sheet_rows(from_clause: str) -> str:
    return f"""
    SELECT path, sheet, list_transform(grid[1], lambda title: {trim("title")}) AS titles,
        generate_subscripts(grid[2:], 1)::INT AS row_no, unnest(grid[2:]) AS cells
    FROM (
        SELECT path, s.name AS sheet, s.cells AS grid
        FROM (SELECT path, unnest(sheets) AS s, generate_subscripts(sheets, 1) AS n FROM {from_clause})
        QUALIFY row_number() OVER (PARTITION BY path, s.name ORDER BY n) = 1)"""


SHEET_ROWS = sheet_rows("landed_files WHERE kind = 'workbook'")


def cell_value(column: str) -> str:
    cell_expr = f"cells[list_position(titles, '{column}')]"
    return f"if({cell_expr} IN ('', 'nan', 'NaT', 'None'), NULL, {cell_expr})"


def cast_cells(data_type: str, *columns: str) -> str:
    exprs = (
        (
            cell_value(column)
            if data_type == "VARCHAR"
            else number(trim(cell_value(column)))
        )
        for column in columns
    )
    return ", ".join(
        f"TRY_CAST({expr} AS {data_type}) AS {column}"
        for expr, column in zip(exprs, columns, strict=True)
    )


CONFORM_WORKBOOK_VIDEOS = f"""
SELECT path, if(sheet = 'video_library', 'library', 'shop') AS data_source, row_no,
    {cast_cells("VARCHAR", "video_id")}, {cast_cells("BIGINT", "influencer_id")},
    {cast_cells("VARCHAR", "title_full")},
    {cast_cells("BIGINT", "duration_seconds", "views_num", "likes_num")}, {cast_cells(RATE_TYPE, "engagement_rate_num")},
    {cast_cells(MONEY_TYPE, "total_gmv_amt_usd")}, if(lower({cell_value("is_promote")}) IN ('1', 'true'), 1, 0) AS is_promote,
    try_strptime({cell_value("published_at")}, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S']) AS published_at
FROM ({SHEET_ROWS}) WHERE sheet IN ('video_library', 'video_selling')"""

CONFORM_WORKBOOK_HASHTAGS = f"""
SELECT path, row_no, {cast_cells("VARCHAR", "tag_id", "tag_title", "tag_title_brief")},
    {cell_value("region_id")} AS region_code, {cast_cells("VARCHAR", "region_name")},
    {cast_cells("BIGINT", "video_count_num", "views_count_num", "likes_count_num")},
    {cast_cells("BIGINT", "comments_count_num", "shares_count_num", "favorites_count_num")}
FROM ({SHEET_ROWS}) WHERE sheet = 'hashtags'"""

_QUOTED_STRING_PATTERN = """(''[^'']*''|"[^"]*")"""

NORMALIZE_TAG_LISTS = rf"""
SELECT path, row_no, list_filter(list_transform(items, lambda tag: lower({trim("tag")})), lambda tag: tag != '') AS tags
FROM (
    SELECT *, CASE
        WHEN NOT starts_with(cell, '[') THEN string_split(cell, ',')
        WHEN regexp_full_match(cell, '\[\s*({_QUOTED_STRING_PATTERN}(\s*,\s*{_QUOTED_STRING_PATTERN})*)?\s*\]\s*')
            THEN list_transform(regexp_extract_all(cell, '{_QUOTED_STRING_PATTERN}'), lambda item: item[2:-2])
        ELSE [] END AS items
    FROM (SELECT *, {cell_value("extracted_hashtags")} AS cell FROM ({SHEET_ROWS}) WHERE sheet = 'video_library'))"""
