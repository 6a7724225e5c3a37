"""Audit counts of the records read, rejected, inserted and updated by each load run."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    lit,
    try_element_at,
    when,
)

from cliplake.functions.times import run_id_column
from cliplake.operators.merges import filter_loadable_videos

ENTITIES = ("videos", "hashtags", "creators")


def compute_run_counts(
    videos: DataFrame,
    hashtags: DataFrame,
    insert_counts: dict[str, dict[str, int]],
    appended_snapshots: DataFrame,
) -> DataFrame:
    """Return one row of audit counts per run from the validated ``videos`` and ``hashtags``.

    ``insert_counts`` holds the number of new keys reported by the merges, by entity (see ``ENTITIES``) and run ID. Every
    other merged key counts as updated, whether or not a value changed. The merge target tables are not read.
    """

    def to_events(
        df: DataFrame, event: Column, timestamp_col: str = "run_at"
    ) -> DataFrame:
        return df.select(col(timestamp_col).alias("run_at"), event.alias("event"))

    def count_events(event: str) -> Column:
        return count_if(col("event") == event)

    validation_status = when(col("is_valid"), "valid").otherwise("invalid")
    loadable_videos = filter_loadable_videos(videos)
    merged_by_entity = {
        "videos": loadable_videos,
        "hashtags": hashtags.filter("is_valid"),
        "creators": loadable_videos.select("run_at", "influencer_id").distinct(),
    }
    source_files = (
        videos.select("run_at", "source_file")
        .union(hashtags.select("run_at", "source_file"))
        .dropna()
        .distinct()
    )
    event_dfs = [
        to_events(source_files, lit("file")),
        to_events(videos, validation_status),
        to_events(hashtags, validation_status),
        to_events(appended_snapshots, lit("snapshot"), "snapshot_at"),
    ]
    upsert_counts = []
    for entity in ENTITIES:
        event_dfs.append(to_events(merged_by_entity[entity], lit(entity)))
        inserts_by_run = create_map(
            *(lit(value) for entry in insert_counts[entity].items() for value in entry)
        )
        num_inserted = coalesce(
            try_element_at(
                inserts_by_run.cast("map<string, bigint>"), run_id_column("run_at")
            ),
            lit(0),
        )
        upsert_counts += [
            num_inserted.alias(f"{entity}_inserted"),
            (count_events(entity) - num_inserted).alias(f"{entity}_updated"),
        ]
    return (
        reduce(DataFrame.unionByName, event_dfs)
        .groupBy("run_at")
        .agg(
            (count_events("valid") + count_events("invalid")).alias(
                "total_records_read"
            ),
            count_events("valid").alias("valid_records"),
            count_events("invalid").alias("invalid_records"),
            *upsert_counts,
            count_events("snapshot").alias("snapshots_inserted"),
            count_events("file").alias("files_read"),
        )
    )
