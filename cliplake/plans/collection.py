"""Collection job: land raw feed records, parse and validate them, and write each run's batch for downstream loads.

A collection store contains the following tables, each partitioned by run:

- ``raw_<feed>``: the unmodified records as JSON Lines, so that a run can be reprocessed;
- ``library``, ``selling`` and ``hashtags``: all parsed records, valid or not, with their validation errors;
- ``validation_report``: counts aggregated across the three feeds.
"""

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cliplake import schemas
from cliplake.functions import times
from cliplake.operators import normalize, quality
from cliplake.operators.categories import Tagger, tag_hashtags, tag_records
from cliplake.session import run_concurrently
from cliplake.sources.store import JSON_LINES, Transaction, TableStore
from cliplake.sources.tables import Tables, create_empty_table

# Records by feed name: "library", "selling" and "hashtags".
Feeds = Mapping[str, DataFrame]

_NORMALIZERS = {
    "library": normalize.normalize_library,
    "selling": normalize.normalize_selling,
    "hashtags": normalize.normalize_hashtags,
}


def get_raw_feeds(tables: Tables) -> Feeds:
    return {feed: tables[name] for feed, name in schemas.FEED_TABLES.items()}


def count_records_per_run(*records: DataFrame) -> dict[str, int]:
    """Return record counts by run ID, oldest first. Safe to collect: there are only a few runs a day at any volume."""
    counts = (
        reduce(DataFrame.union, (df.select("run_at") for df in records))
        .groupBy("run_at")
        .count()
    )
    return dict(sorted(counts.select(times.run_id_column("run_at"), "count").collect()))


def list_runs(*records: DataFrame) -> list[str]:
    return list(count_records_per_run(*records))


def parse(feed: str, raw: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Normalise a feed's raw records, and classify video records if a tagger is given."""
    records = _NORMALIZERS[feed](raw)
    if tagger is None or feed == "hashtags":
        return records
    return tag_records(records, tagger)


def collect(
    store: TableStore,
    raw_feeds: Feeds,
    run_at: datetime | None = None,
    skip: Collection[str] = (),
    tagger: Tagger | None = None,
) -> list[str]:
    """Ingest the run at ``run_at``, or every run in ``raw_feeds``, and return the IDs of the runs written.

    Reprocessing a run overwrites only that run's partitions. Skipped feeds keep their existing data for the run.
    If a tagger is given, the output includes video and hashtag categories.
    """
    feeds = {feed: records for feed, records in raw_feeds.items() if feed not in skip}
    if run_at is not None:
        feeds = {
            feed: records.filter(col("run_at") == times.timestamp_lit(run_at))
            for feed, records in feeds.items()
        }
    with store.change() as change:
        return collect_into(change, feeds, tagger)


def collect_into(
    change: Transaction, raw_feeds: Feeds, tagger: Tagger | None = None
) -> list[str]:
    """Ingest all runs of the given feeds like :func:`collect`, but within an existing transaction."""
    if not raw_feeds:
        return []
    runs = list_runs(*raw_feeds.values())
    run_concurrently(
        change.spark,
        *(
            partial(_write_raw_feed, change, feed, df, runs)
            for feed, df in raw_feeds.items()
        ),
    )
    run_concurrently(
        change.spark,
        *(
            partial(_write_parsed_feed, change, feed, runs, tagger)
            for feed in raw_feeds
        ),
    )
    report = quality.validation_report(
        *(change.read(feed, runs) for feed in schemas.FEED_SCHEMAS if feed in change)
    )
    change.replace_partitions(
        "validation_report", report, times.run_id_column("run_at"), clear=runs
    )
    return runs


def read_parsed_feeds(store: TableStore, runs: Collection[str] | None = None) -> Feeds:
    """Read the parsed records of the given runs (default: all). Feeds that were never ingested are returned empty."""
    current = store.current()
    return {
        feed: (
            current.read(feed, runs)
            if feed in current
            else parse(feed, create_empty_table(store.spark, schema))
        )
        for feed, schema in schemas.FEED_SCHEMAS.items()
    }


def _write_raw_feed(
    change: Transaction, feed: str, records: DataFrame, runs: list[str]
) -> None:
    change.replace_partitions(
        f"raw_{feed}",
        records,
        times.run_id_column("run_at"),
        clear=runs,
        file_format=JSON_LINES,
    )


def _write_parsed_feed(
    change: Transaction, feed: str, runs: list[str], tagger: Tagger | None
) -> None:
    def read_and_parse(name: str) -> DataFrame:
        raw_table = f"raw_{name}"
        raw = (
            change.read(raw_table, runs)
            if raw_table in change
            else create_empty_table(change.spark, schemas.FEED_SCHEMAS[name])
        )
        return parse(name, raw, tagger)

    if feed == "hashtags":
        validated = quality.validate_hashtags(read_and_parse(feed))
        if tagger is not None:
            validated = tag_hashtags(validated, read_and_parse("library"), tagger)
    else:
        validated = quality.validate_videos(read_and_parse(feed))
    change.replace_partitions(
        feed, validated, times.run_id_column("run_at"), clear=runs
    )
