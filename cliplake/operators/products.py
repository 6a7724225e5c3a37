"""Rank products by video revenue and identify each product's top creator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from cliplake.functions.numbers import coalesce_decimal_zero, coalesce_zero
from cliplake.operators.ranking import with_prefix_sum
from cliplake.operators.skew import skew_aware_join
from cliplake.session import materialize

_TOTAL_TYPE = "decimal(25,2)"


def build_product_leaderboard(
    products_df: DataFrame, links_df: DataFrame, videos_df: DataFrame
) -> DataFrame:
    """Return each product with its linked video and creator counts, units sold, revenue, top creator and rank.

    ``category_rank`` is the 1-based revenue rank within ``category_name``. Ties are broken by the lowest product id,
    or the lowest creator id for creators. Unlinked products get zero totals and a null top creator. Links are
    pre-aggregated by creator and ranks use a prefix sum, to avoid skew from hot products or large categories.
    """
    sales_df = skew_aware_join(
        links_df,
        videos_df.select("video_id", "influencer_id"),
        "video_id",
        spread_by=["product_id"],
    )
    creator_totals_df = sales_df.groupBy("product_id", "influencer_id").agg(
        count("*").alias("videos"),
        F.sum(coalesce_zero("video_sale_cnt_num")).alias("units"),
        F.sum(coalesce_decimal_zero("video_gmv_amt_usd")).alias("revenue"),
    )
    product_totals_df = creator_totals_df.groupBy("product_id").agg(
        F.sum("videos").alias("linked_videos"),
        count("influencer_id").alias("linked_creators"),
        F.sum("units").alias("video_sales"),
        F.sum("revenue").cast(_TOTAL_TYPE).alias("video_gmv_usd"),
        F.min(struct(-col("revenue"), "influencer_id"))["influencer_id"].alias(
            "top_influencer_id"
        ),
        F.max("revenue").cast(_TOTAL_TYPE).alias("top_creator_gmv_usd"),
    )
    leaderboard_df = products_df.select(
        "product_id", "product_name", "category_name"
    ).join(product_totals_df, "product_id", "left")
    leaderboard_df = leaderboard_df.fillna(
        0, ["linked_videos", "linked_creators", "video_sales", "video_gmv_usd"]
    )
    leaderboard_df = materialize(
        leaderboard_df.withColumn("_cost", -col("video_gmv_usd")), "products"
    )
    ranked_df = with_prefix_sum(
        leaderboard_df,
        ["category_name"],
        ["_cost", "product_id"],
        lit(1),
        "category_rank",
    )
    return ranked_df.withColumn(
        "category_rank", (col("category_rank") + 1).cast("int")
    ).drop("_cost")
