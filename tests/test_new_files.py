"""Tests that batch jobs read new files from a landing folder and skip files that are already loaded."""

import json
import os
from cliplake.sources import landed
from tests.support import values

SECONDS_PER_DAY = 86400


def write_file_with_mtime(path, content, mtime):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content)
    os.utime(path, (mtime, mtime))


def make_videos_json(*video_ids):
    return json.dumps(
        [
            {"video_id": str(video_id), "video_title": "a title"}
            for video_id in video_ids
        ]
    )


def count_scanned_files(df, column="content"):
    """Count the files selected by the physical plan's scans that read ``column``."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    matching_scans = (
        scan for scan in scans if column in list(scan.schema().fieldNames())
    )
    return sum(
        scan.selectedPartitions().totalNumberOfFiles() for scan in matching_scans
    )


def test_file_pruning_keeps_requested_files_with_few_slots_and_non_utc_time_zone(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(landed, "LANDING_SLOTS", 4)
    configure("spark.sql.session.timeZone", "America/New_York")
    for day in range(40):
        write_file_with_mtime(
            tmp_path / f"{day:02d}.json", "[]", day * 10 * SECONDS_PER_DAY
        )
    files_df = landed.list_files(spark, str(tmp_path), "*.json")
    requested_df = files_df.filter("path < '08' OR path > '38'")
    matched_paths = values(
        files_df.filter(landed.build_landed_at_filter(requested_df)), "path"
    )
    assert (
        set(values(requested_df, "path")) <= set(matched_paths)
        and len(matched_paths) < 40
    )
