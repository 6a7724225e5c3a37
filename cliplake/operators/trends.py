"""Weekly view gains for videos and hashtags, computed only from the snapshot history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    trunc,
    unix_date,
)

from cliplake.operators.ranking import with_prefix_sum
from cliplake.operators.skew import skew_aware_join
from cliplake.operators.snapshots import RECENCY_ORDER
from cliplake.session import materialize


def compute_weekly_gains(history: DataFrame) -> DataFrame:
    """Return a ``gains`` array per video, with the ``week_start`` and ``gain`` of each week that has a view count.

    The gain is the week's last view count minus the last one before that week, or minus the video's first view count
    if there is no earlier week. Decreases give negative gains. The history is partially aggregated to two snapshots
    per video and week before the shuffle.
    """
    snapshot = struct(*RECENCY_ORDER, "views_num")
    week = trunc(col("snapshot_at").cast("date"), "week")
    weekly = history.filter(isnotnull("views_num")).groupBy(
        "video_id", week.alias("week_start")
    )
    weekly = weekly.agg(
        F.min(snapshot)["views_num"].alias("opening"),
        F.max(snapshot)["views_num"].alias("closing"),
    )
    baseline = coalesce(
        lag("closing").over(Window.partitionBy("video_id").orderBy("week_start")),
        "opening",
    )
    gains = weekly.withColumn("gain", col("closing").cast("decimal(19,0)") - baseline)
    return gains.groupBy("video_id").agg(
        collect_list(struct("week_start", "gain")).alias("gains")
    )


def compute_hashtag_trends(
    links: DataFrame, gains: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Return ``active_videos``, ``views_gained``, the week-over-week trend and the rank for each tag and week.

    ``links`` must be deduplicated. A video's full gain counts towards each of its tags. ``is_rising`` is set when the
    gain is positive and exceeds that of the previous calendar week. ``rank_position`` is 1 for the week's largest
    gain, with ties broken by ascending ``tag_id``.
    """
    joined = skew_aware_join(
        links, gains, "video_id", spread_by=["tag_id"], skewed_like=skewed_like
    )
    weekly = joined.select("tag_id", inline("gains")).groupBy("tag_id", "week_start")
    weekly = weekly.agg(
        count("*").alias("active_videos"),
        F.sum("gain").try_cast("bigint").alias("views_gained"),
    )

    prev_week = (
        Window.partitionBy("tag_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    with_previous = weekly.withColumn(
        "previous_gain", coalesce(F.max("views_gained").over(prev_week), lit(0))
    )
    is_rising = (col("views_gained") > greatest("previous_gain", lit(0))).cast("int")
    trends = with_previous.withColumns(
        {"is_rising": is_rising, "_cost": bitwise_not("views_gained")}
    )
    ranked = with_prefix_sum(
        materialize(trends, "weeks"),
        ["week_start"],
        ["_cost", "tag_id"],
        lit(1),
        "rank_position",
    )
    return ranked.withColumn(
        "rank_position", (col("rank_position") + 1).cast("int")
    ).drop("_cost")
