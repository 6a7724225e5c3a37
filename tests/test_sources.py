"""Tests for reading JSON files and workbooks. All file contents, including the corrupt ones, are synthetic."""

import json
import os
import zipfile
from datetime import datetime
from decimal import Decimal
from unittest.mock import MagicMock

import pytest
from cliplake.queries import landing
from cliplake.sources import landed
from cliplake.sources.database import Database
from tests.support import LEXICON, table, values, write_tables


def write(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        content if isinstance(content, str) else json.dumps(content, indent=2),
        encoding="utf-8",
    )


def write_workbook(path, sheet_data, **parts):
    """Write a workbook from each sheet's ``sheetData`` XML and any extra parts, such as ``styles``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    sheets_xml = "".join(f'<sheet name="{name}" r:id="{name}"/>' for name in sheet_data)
    rels_xml = "".join(
        f'<Relationship Id="{name}" Target="worksheets/{name}.xml"/>'
        for name in sheet_data
    )
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="m" xmlns:r="r"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="p">{rels_xml}</Relationships>',
        )
        for name, rows in sheet_data.items():
            archive.writestr(
                f"xl/worksheets/{name}.xml",
                f"<worksheet><sheetData>{rows}</sheetData></worksheet>",
            )
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}.xml", xml)


def make_text_rows_xml(*rows):
    cell_template = '<c t="inlineStr"><is><t>{}</t></is></c>'
    return "".join(
        f"<row>{''.join(map(cell_template.format, row))}</row>" for row in rows
    )


def test_json_parsing_preserves_order_and_distinguishes_numbers_from_strings(
    spark, tmp_path, caplog
):
    folder = tmp_path / "odd name+50%"
    library_records = [
        {"video_id": "1", "views_count": 12345678.5, "engagement_rate": 5},
        {
            "video_id": "2",
            "views_count": "1.5K",
            "engagement_rate": "5",
            "is_promote": "maybe",
            "influencer": 3,
        },
        None,
        {"video_title": 'é\n"', "views_count": 1e30, "engagement_rate": 0.00005},
    ]
    write(folder / "feed=library" / "day 1" / "a+b.json", library_records)
    write(
        folder / "feed=hashtags" / "h.json",
        [{"tag_id": "007", "tag_title": "x", "views_count": True}],
    )
    for name, body in {
        "cut": '[{"video_id": ',
        "trailing": "[{}] and more",
        "object": "{}",
        "void": "",
    }.items():
        write(folder / f"{name}.json", body)

    parsed_df = landed.parse_json_arrays(landed.read_json_files(spark, str(folder)))
    records_df = landed.select_common_fields(landed.parse_feed_records(parsed_df))
    assert values(records_df, *records_df.columns) == [
        ("day 1/a+b.json", 1, "library", "1", None, 12345678, 5),
        ("day 1/a+b.json", 2, "library", "2", None, 1500, Decimal("0.05")),
        ("day 1/a+b.json", 3, "library", None, None, 0, 0),
        ("day 1/a+b.json", 4, "library", None, 'é\n"', 0, Decimal("0.0001")),
        ("h.json", 1, "hashtags", "007", "x", 0, None),
    ]
    assert landed.log_skipped_files(parsed_df, shown=2) == 4
    assert "cut.json (unreadable); object.json (no_record_list)" in caplog.text


def test_dump_exceeding_variant_size_limit_yields_all_records(spark):
    record_expr = """'{"video_id": "' || repeat('x', 1000000) || '"}'"""
    dump_df = spark.range(1, 2).selectExpr(
        f"'[' || repeat({record_expr} || ',', int(id) * 135) || '{{}}]' AS body"
    )
    assert landed.explode_elements(landed.parse_json_arrays(dump_df)).count() == 136


def test_duplicate_json_keys_keep_last_value_with_default_config(spark, configure):
    configure("spark.sql.variant.allowDuplicateKeys", "false")
    dump_df = table(
        spark,
        "landed_files",
        {"body": '[{"video_id": "a", "video_id": "b"}, {"video_id": "c"}]'},
    )
    assert values(
        landed.select_common_fields(
            landed.parse_feed_records(landed.parse_json_arrays(dump_df))
        ),
        "entity_id",
    ) == ["b", "c"]


def test_response_envelope_keys_follow_fixed_precedence(spark):
    expected = [{"video_id": "1"}]
    ignored = [{"video_id": "2"}]
    bodies = {
        "bare": expected,
        "order, not text": {"items": ignored, "data": expected},
        "top level first": {"data": {"items": ignored}, "list": expected},
        "looks like a list": {"data": json.dumps(ignored), "results": expected},
        "nested": {"data": {"data": ignored, "records": expected}},
        "empty list wins": {"data": [], "items": ignored},
        "no list": {"data": None},
    }
    pages_df = table(
        spark,
        "landed_files",
        *({"path": name, "body": json.dumps(body)} for name, body in bodies.items()),
    )
    parsed_df = landed.parse_response_pages(pages_df)
    actual = values(
        landed.select_common_fields(landed.parse_feed_records(parsed_df)),
        "path",
        "entity_id",
    )
    assert actual == [(name, "1") for name in sorted(list(bodies)[:5])]
    assert values(landed.get_skipped_files(parsed_df), "path", "problem") == [
        ("no list", "no_record_list")
    ]


def test_staged_workbooks_are_validated_in_file_sheet_row_order(spark, tmp_path):
    def make_workbook(path, hour, **rows_by_sheet):
        header = [
            "video_id",
            "title_full",
            "products_json",
            "extracted_hashtags",
            "tag_id",
            "published_at",
        ]
        cells_by_sheet = {
            name: [header, *([*row, "2026-05-01 10:00:00"] for row in rows)]
            for name, rows in rows_by_sheet.items()
        }
        sheets = [
            {"name": name, "cells": cells} for name, cells in cells_by_sheet.items()
        ]
        return {
            "path": f"workbooks/{path}.xlsx",
            "landed_at": datetime(2026, 5, 24, hour),
            "sheets": sheets,
        }

    products = '[{"product_id": " p "}, null, {"product_id": " "}, {"product_id": "p"}]'
    workbooks = [
        make_workbook(
            "batch_2",
            1,
            video_library=[["v", "joke", "", "['lesson'", ""]],
            hashtags=[["", "", "", "", "t"]],
        ),
        make_workbook(
            "batch_1",
            1,
            video_selling=[
                ["v", "joke", products, "lesson", ""],
                ["w", "café", products[:-1], "", ""],
            ],
        ),
        make_workbook(
            "batch_0", 2, video_selling=[["v", "joke", '{"product_id": "p"}', "", ""]]
        ),
        *(
            make_workbook(path, 1, video_library=[["x"] * 5])
            for path in ("processed/batch_3", "copy_of_batch_4", "batch_5/x")
        ),
    ]
    folder = write_tables(
        spark, tmp_path, handoff_workbooks=workbooks, category_lexicon=LEXICON
    )
    staged_df = landing.stage_workbooks(spark, folder)
    assert values(
        staged_df,
        "path",
        "sheet",
        "row_no",
        "core_category",
        "product_ids",
        "validation_error",
    ) == [
        ("workbooks/batch_0.xlsx", "video_selling", 1, "comedy", [], None),
        ("workbooks/batch_1.xlsx", "video_selling", 1, "comedy", ["p", "p"], None),
        ("workbooks/batch_1.xlsx", "video_selling", 2, "food", [], None),
        ("workbooks/batch_2.xlsx", "hashtags", 1, None, [], "missing_tag_title"),
        (
            "workbooks/batch_2.xlsx",
            "video_library",
            1,
            "education",
            [],
            "duplicate_in_batch",
        ),
    ]


@pytest.mark.parametrize(("bounds", "split"), [((1, 900), True), ((None, None), False)])
def test_jdbc_read_is_partitioned_unless_table_is_empty(bounds, split):
    mock_spark = MagicMock()
    mock_spark.read.load.return_value.first.return_value = bounds
    Database("jdbc:example", connections=4).read(mock_spark, "videos", "id")
    options = mock_spark.read.load.call_args.kwargs
    assert options["dbtable"] == "videos"
    assert (options.get("upperBound"), options.get("numPartitions")) == (
        (900, 4) if split else (None, None)
    )


def test_jdbc_reload_preserves_table_definition():
    mock_df = MagicMock()
    Database("jdbc:example").reload(mock_df, "video_summary")
    assert {
        "mode": "overwrite",
        "truncate": True,
    }.items() <= mock_df.write.save.call_args.kwargs.items()
