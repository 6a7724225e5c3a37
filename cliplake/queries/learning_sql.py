"""DuckDB SQL equivalents of the queries in :mod:`cliplake.queries.learning` that need no trained model."""

from cliplake.queries.analytics_sql import CREATOR_DAILY_TOTALS

# Daily totals unpivoted to one row per creator, day index and metric index.
_POINTS = f"""
SELECT influencer_id, snap_date, day_no, n, unnest([0, 1, 2, 3]) AS metric,
    greatest(unnest([total_views, total_likes, total_comments, total_shares]), 0)::DOUBLE AS x
FROM (
    SELECT *, row_number() OVER (PARTITION BY influencer_id ORDER BY snap_date) - 1 AS day_no,
        count(*) OVER (PARTITION BY influencer_id) AS n
    FROM ({CREATOR_DAILY_TOTALS}))"""


def _interpolate_sql(value_expr: str, num_days_expr: str) -> str:
    """Build SQL for linear interpolation as a weighted sum, weighting each day by its proximity to the step."""
    return f"""
    SELECT influencer_id, n, step::INT AS step, metric,
        sum({value_expr} * greatest(13 - abs(13 * day_no - step * ({num_days_expr} - 1)), 0) / 13) AS y
    FROM ({_POINTS}), range(14) steps (step) GROUP BY ALL"""


RESAMPLE_HISTORY = f"""
SELECT influencer_id, step::INT AS step, coalesce(sum(y) FILTER (metric = 0), 0) AS "views",
    coalesce(sum(y) FILTER (metric = 1), 0) AS likes, coalesce(sum(y) FILTER (metric = 2), 0) AS "comments",
    coalesce(sum(y) FILTER (metric = 3), 0) AS shares
FROM (SELECT influencer_id, unnest(range(14)) AS step FROM creators)
LEFT JOIN ({_interpolate_sql("x", "n")}) USING (influencer_id, step) GROUP BY ALL"""

TRAINING_WINDOWS = f"""
WITH windows AS (
    SELECT influencer_id, window_no::INT AS window_no, min(snap_date) FILTER (ahead >= 0) AS first_target_date,
        max(snap_date) AS last_target_date, list(ln(1 + x) ORDER BY day_no, metric) FILTER (ahead < 0) AS inputs,
        list(ln(1 + x) ORDER BY day_no, metric) FILTER (ahead >= 0) AS targets
    FROM (
        SELECT *, day_no - if(n >= 21, window_no + 14, n - 7) AS ahead
        FROM (SELECT *, unnest(range(greatest(n - 20, 1))) AS window_no FROM ({_POINTS}) WHERE n >= 14))
    WHERE ahead BETWEEN -14 AND 6 GROUP BY influencer_id, window_no),
stretched AS (
    SELECT influencer_id, list(y ORDER BY step, metric) AS points FROM ({_interpolate_sql("ln(1 + x)", "n - 7")})
    WHERE n < 21 GROUP BY influencer_id)
SELECT w.* REPLACE (coalesce(points, inputs) AS inputs) FROM windows w LEFT JOIN stretched USING (influencer_id)"""
