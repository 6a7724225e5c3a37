"""Jobs that backfill and rebuild the video category table."""

from pyspark.sql import DataFrame

from cliplake.operators.categories import (
    Tagger,
    compute_category_distribution,
    to_category_rows,
)
from cliplake.operators.lexicon import BRIEF_FIRST_RULES, Lexicon
from cliplake.plans import views
from cliplake.plans.buckets import Buckets
from cliplake.plans.warehouse import DEFAULT_VERSION
from cliplake.sources.store import Transaction, TableStore

CATEGORIES_TABLE = "video_categories"


def add_missing_categories(
    change: Transaction, model: Tagger | None, version: str
) -> DataFrame:
    """Tag uncategorized live videos with the model, or the lexicon if there is none, and return the new tags."""
    tagged = (model or Lexicon(change["category_lexicon"])).tag(
        views.untagged_videos(change), "video_id"
    )
    if CATEGORIES_TABLE not in change:
        change.replace(CATEGORIES_TABLE, views.categories(change))
    tags = to_category_rows(tagged, version)
    return change.append(CATEGORIES_TABLE, tags).select(*tags.columns)


def tag_new_videos(
    warehouse: TableStore, model: Tagger | None = None, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Store a category for every uncategorized live video and return the new tags. Existing tags are unchanged."""
    with warehouse.change() as change:
        return add_missing_categories(change, model, version)


def reclassify_videos(
    warehouse: TableStore, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Retag all videos, including deleted ones, after a lexicon change, and return the category distribution.

    Existing tags for videos that are not in the warehouse are preserved.
    """
    with warehouse.change() as change:
        videos = change["videos"]
        keywords = change["category_lexicon"]
        tags = to_category_rows(
            Lexicon(keywords, BRIEF_FIRST_RULES).tag(videos, "video_id"), version
        )
        previous_tags = change[CATEGORIES_TABLE] if CATEGORIES_TABLE in change else None
        Buckets(change, CATEGORIES_TABLE).replace(tags)
        distribution = compute_category_distribution(change[CATEGORIES_TABLE], keywords)
        if previous_tags is not None:
            change.append(
                CATEGORIES_TABLE,
                previous_tags.join(videos, "video_id", "anti").select(*tags.columns),
            )
    return distribution
