"""Warehouse initialization, incremental merges into each table, and summary table refreshes."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, when

from cliplake import schemas
from cliplake.functions import times
from cliplake.operators import audit, hashtags, merges, normalize, quality, snapshots
from cliplake.operators.categories import to_category_rows
from cliplake.operators.staging import HASHTAG_COLUMNS, VIDEO_COLUMNS, conform_to_schema
from cliplake.operators.upsert import Merge, split_affected_rows
from cliplake.plans import views
from cliplake.plans.buckets import Buckets, prune_to_batch_keys
from cliplake.plans.changes import CHANGE_LOG_TABLE, ChangeLog
from cliplake.session import run_concurrently
from cliplake.sources.starter_lexicon import starter_lexicon
from cliplake.sources.store import Transaction, TableStore
from cliplake.sources.tables import TableFolder, create_empty_table

DEFAULT_VERSION = "v1.0"

# These tables must exist before a load. Other merge targets start empty or are seeded from ``videos``.
TARGET_TABLES = ("creators", "videos", "hashtags", "metric_snapshots", "audit_log")
EXTERNAL_TABLES = (
    "video_hashtags",
    "hashtag_trend_history",
    "tracked_accounts",
    "category_lexicon",
)

SUMMARY_SOURCES = {
    "video_summary": ("videos", "metric_snapshots"),
    "hashtag_summary": ("hashtags",),
}


def create_warehouse(
    store: TableStore, source_folder: TableFolder | None = None
) -> TableStore:
    """Create the tables that are missing from the store.

    Tables found in ``source_folder`` are read in place and never modified. The rest start empty, except for the
    category lexicon, which is seeded with the starter lexicon.
    """
    table_schemas = {**schemas.TABLES, "audit_log": schemas.AUDIT_LOG}
    with store.change() as change:
        for name in (
            name for name in (*TARGET_TABLES, *EXTERNAL_TABLES) if name not in change
        ):
            if source_folder is not None and name in source_folder:
                change.adopt(name, table_schemas[name], source_folder.location(name))
            elif name == "category_lexicon":
                change.replace(name, starter_lexicon(store.spark))
            else:
                change.adopt(name, table_schemas[name])
    return store


def import_table(warehouse: TableStore, name: str, df: DataFrame) -> None:
    """Overwrite a declared table with ``df``, matching columns by name and casting them to the table's schema."""
    with warehouse.change() as change:
        change.replace(
            name,
            conform_to_schema(
                df, dict(create_empty_table(change.spark, schemas.TABLES[name]).dtypes)
            ),
        )


class WarehouseLoader:
    """Merges rows from a set of runs into the warehouse tables within one transaction.

    Loads are idempotent: each table records the runs it has processed and skips their rows, so retries and replays
    are no-ops, even after newer runs. Regions must be merged before creators, and videos before product links,
    categories and snapshots.

    With ``sparse``, a null means "not reported" and does not overwrite the stored value. Rows without any text
    produce no category, and rows without views produce no snapshot.

    The number of new keys per run is collected in ``inserted`` during the write. If the warehouse has a change log,
    entries are buffered in ``log`` to be written after all merges finish.
    """

    def __init__(
        self, change: Transaction, runs: list[str], sparse: bool = False
    ) -> None:
        self.change = change
        self.runs = runs
        self.sparse = sparse
        self.log = ChangeLog(change)
        self.inserted: dict[str, dict[str, int]] = {
            entity: {} for entity in audit.ENTITIES
        }

    def regions(self, validated_hashtags: DataFrame) -> None:
        target_df = self.change["regions"] if "regions" in self.change else None
        if (pending_runs := self._claim("regions")) or target_df is None:
            self.change.replace(
                "regions",
                merges.merge_regions(
                    _filter_by_runs(validated_hashtags, pending_runs)
                ).into(target_df),
            )

    def hashtags(self, validated_hashtags: DataFrame) -> None:
        self._merge(
            "hashtags",
            validated_hashtags,
            partial(merges.merge_hashtags, sparse=self.sparse),
        )

    def videos(self, validated_videos: DataFrame) -> None:
        self._merge(
            "videos", validated_videos, partial(merges.merge_videos, sparse=self.sparse)
        )

    def products(self, product_videos: DataFrame) -> None:
        self._merge(
            "products",
            normalize.explode_product_items(product_videos),
            merges.merge_products,
        )

    def creators(self, validated_videos: DataFrame) -> None:
        regions = self._known(self.change["regions"], "region_key")
        self._merge(
            "creators",
            validated_videos,
            partial(merges.merge_creators, known_regions=regions, sparse=self.sparse),
        )

    def video_products(self, product_videos: DataFrame) -> None:
        seed_df = (
            None
            if "video_products" in self.change
            else merges.extract_product_links(self.change["videos"])
        )
        build_merge = partial(
            merges.merge_video_products, known_videos=self._known_videos(product_videos)
        )
        self._merge(
            "video_products",
            normalize.explode_product_items(product_videos),
            build_merge,
            seed_df,
        )

    def categories(
        self, validated_videos: DataFrame, version: str = DEFAULT_VERSION
    ) -> None:
        tagged = validated_videos.filter(col("is_valid") & isnotnull("category"))
        if self.sparse:
            tagged = tagged.dropna("all", subset=["title_full", "title_brief"])
        seed_df = (
            None if "video_categories" in self.change else views.categories(self.change)
        )
        build_merge = partial(
            merges.merge_categories, known_videos=self._known_videos(tagged)
        )
        self._merge(
            "video_categories",
            to_category_rows(tagged, version, "run_at"),
            build_merge,
            seed_df,
        )

    def snapshots(self, staged_snapshots: DataFrame) -> DataFrame:
        """Append snapshots of known videos to the date-partitioned history and return the appended rows."""
        pending_runs = self._claim("metric_snapshots")
        if not pending_runs:
            return staged_snapshots.limit(0)
        new_snapshots = staged_snapshots.filter(
            times.is_in_runs(col("snapshot_at"), pending_runs)
        )
        if self.sparse:
            new_snapshots = new_snapshots.filter(isnotnull("views_num"))
        return _append_history(
            self.change,
            merges.filter_to_known_videos(
                new_snapshots, self._known_videos(new_snapshots), "snapshot_at"
            ),
        )

    def merged(self, table: str) -> DataFrame:
        """Return a merged table whose ``change`` column reflects only these runs, even in buckets not rewritten."""
        change_type = when(
            times.is_in_runs(col("last_run_at"), self.runs), col("change")
        )
        return self.change[table].withColumn(
            "change", change_type.otherwise("unchanged")
        )

    def _known(self, df: DataFrame, key: str) -> DataFrame:
        """Return a table's keys, with ``known_from`` set only for keys first inserted by one of these runs."""
        known_from = when(
            times.is_in_runs(col("first_run_at"), self.runs), col("first_run_at")
        )
        return df.select(key, known_from.alias("known_from"))

    def _known_videos(self, batch: DataFrame) -> DataFrame:
        return self._known(
            prune_to_batch_keys(self.change, "videos", batch), "video_id"
        )

    def _claim(self, table: str) -> list[str]:
        """Mark the runs as processed for the table and return those that were not already processed."""
        processed_runs = set(self.change.mark(f"runs in {table}", []))
        self.change.set_mark(
            f"runs in {table}", sorted(processed_runs.union(self.runs))
        )
        return [run for run in self.runs if run not in processed_runs]

    def _merge(
        self,
        table: str,
        source_df: DataFrame,
        build_merge: Callable[[DataFrame], Merge],
        seed_df: DataFrame | None = None,
    ) -> None:
        """Upsert rows from pending runs. The table's schema and buckets are initialized even if none are pending."""
        is_bucketed = self.change.mark(
            f"runs in {table}"
        ) is not None and not self.change.folders(table, [None])
        has_merge_columns = (
            table in self.change
            and "last_run_at" in self.change.read_folders(table, []).columns
        )
        pending_runs = self._claim(table)
        if is_bucketed and not pending_runs:
            return
        merge = build_merge(_filter_by_runs(source_df, pending_runs))
        buckets = Buckets(
            self.change, table, merge.source if has_merge_columns else None, seed_df
        )
        if pending_runs and CHANGE_LOG_TABLE in self.change:
            buckets, merged = self.log.record(table, merge, buckets, pending_runs)
        else:
            merged = merge.into(buckets.read())
        audited_runs = pending_runs if table in self.inserted else []
        insert_counts = buckets.replace(
            merged,
            *(
                count_if(times.is_in_runs(col("first_run_at"), [run]))
                for run in audited_runs
            ),
        )
        if audited_runs:
            self.inserted[table] = dict(zip(audited_runs, insert_counts, strict=True))


def _filter_by_runs(df: DataFrame, runs: list[str]) -> DataFrame:
    return df.filter(times.is_in_runs(col("run_at"), runs))


def _append_history(change: Transaction, df: DataFrame) -> DataFrame:
    day = col("snapshot_at").cast("date")
    return change.append(
        "metric_snapshots",
        df.withColumn("day", day).hint("rebalance", "day").drop("day"),
        day,
    )


def optimize_layout(warehouse: TableStore) -> TableStore:
    """Bucket the imported tables, partition the history by date, and build the summaries.

    This is a one-time full rewrite. If it is skipped, the first load does the same for everything except the history.
    """
    with warehouse.change() as change:
        empty_df = change.spark.range(0)
        loader = WarehouseLoader(change, [])
        videos = quality.validate_staged_videos(
            conform_to_schema(empty_df, VIDEO_COLUMNS)
        ).limit(0)
        tags = quality.validate_staged_hashtags(
            conform_to_schema(empty_df, HASHTAG_COLUMNS)
        ).limit(0)

        def partition_history() -> None:
            if change.folders("metric_snapshots", [None]):
                unpartitioned = change.read("metric_snapshots", [None])
                change.drop_partitions("metric_snapshots", [None])
                _append_history(change, unpartitioned)
            refresh_latest_snapshots(change)

        independent_merges = {
            loader.regions: tags,
            loader.hashtags: tags,
            loader.videos: videos,
            loader.products: videos,
        }
        run_concurrently(
            change.spark,
            partition_history,
            *(partial(merge, df) for merge, df in independent_merges.items()),
        )
        dependent_merges = (
            partial(merge, videos)
            for merge in (loader.creators, loader.video_products, loader.categories)
        )
        summary_refreshes = (
            partial(refresh, change)
            for refresh in (refresh_video_summary, refresh_hashtag_summary)
        )
        run_concurrently(change.spark, *dependent_merges, *summary_refreshes)
    return warehouse


def refresh_latest_snapshots(change: Transaction) -> None:
    """Store each video's latest snapshot so that summaries, features and scoring avoid scanning the history.

    Only videos with new snapshots are recomputed. Other rows in the same buckets are copied unchanged.
    """
    candidates, unaffected, new_snapshots = (
        change["metric_snapshots"],
        None,
        views.uncompacted_history(change),
    )
    buckets = Buckets(change, "latest_snapshots", new_snapshots)
    if new_snapshots is not None:
        affected, unaffected = split_affected_rows(
            buckets.read(), new_snapshots, ["video_id"]
        )
        candidates = affected.unionByName(new_snapshots)
    metric_cols = [
        name
        for name in candidates.columns
        if name not in ("video_id", *snapshots.RECENCY_ORDER)
    ]
    latest = snapshots.latest_snapshots(candidates, metric_cols)
    buckets.replace(latest if unaffected is None else latest.unionByName(unaffected))
    change.set_mark(views.COMPACTED_HISTORY_MARKER, change.folders("metric_snapshots"))


def _get_latest_source_folders(
    change: Transaction, summary_table: str
) -> list[list[str]]:
    return [change.folders(name)[-1:] for name in SUMMARY_SOURCES[summary_table]]


def is_summary_current(change: Transaction, summary_table: str) -> bool:
    """Return whether the summary's source tables have had no writes since it was built."""
    return change.mark(f"sources of {summary_table}") == _get_latest_source_folders(
        change, summary_table
    )


def _store_summary(
    change: Transaction, summary_table: str, df: DataFrame, changed: DataFrame | None
) -> None:
    buckets = Buckets(change, summary_table, changed)
    if changed is not None:
        df = df.join(changed, buckets.key, "semi").unionByName(
            buckets.read().join(changed, buckets.key, "anti")
        )
    buckets.replace(df)
    change.set_mark(
        f"sources of {summary_table}", _get_latest_source_folders(change, summary_table)
    )


def refresh_video_summary(
    change: Transaction, changed: DataFrame | None = None
) -> None:
    """Rebuild the revenue summary, or refresh only the rows for the ``changed`` videos.

    If given, ``changed`` must include every video modified since the last refresh.
    """

    def read_affected_rows(table: str) -> DataFrame:
        return split_affected_rows(
            prune_to_batch_keys(change, table, changed), changed, ["video_id"]
        )[0]

    tables = (
        change
        if changed is None
        else {
            "videos": read_affected_rows("videos"),
            "metric_snapshots": read_affected_rows("latest_snapshots"),
        }
    )
    _store_summary(change, "video_summary", views.video_summary(tables), changed)


def refresh_hashtag_summary(
    change: Transaction, changed: DataFrame | None = None
) -> None:
    """Rebuild the hashtag summary, or refresh only the rows for the ``changed`` hashtags.

    If given, ``changed`` must include every hashtag modified since the last refresh.
    """
    tags = (
        change["hashtags"]
        if changed is None
        else prune_to_batch_keys(change, "hashtags", changed)
    )
    _store_summary(change, "hashtag_summary", hashtags.hashtag_summary(tags), changed)


def link_hashtags(warehouse: TableStore) -> DataFrame:
    """Backfill video-hashtag links that appear in captions but not in the link table, and return them."""
    with warehouse.change() as change:
        missing_links = hashtags.find_missing_links(
            change["videos"], change["hashtags"], change["video_hashtags"]
        )
        return change.append("video_hashtags", missing_links)
