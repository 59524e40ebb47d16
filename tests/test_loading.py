"""Tests for ingesting files from disk. All content, including the malformed lines, is synthetic."""

import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from lotlake.feeds import EVENTS, HEADERS, SITES
from lotlake.reports import loads
from lotlake.reports.deliveries import landing_audit
from lotlake.sources.landing import LandingFolder
from lotlake.streaming.ingest import Loader
from tests.support import (
    assert_rows_equal,
    at,
    crash_once_after,
    write_landing_files,
    collect_sorted_rows,
    settings,
)

MONDAY = at("2025-01-06")
TUESDAY = at("2025-01-07")


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def loader(spark, layer, landing, tmp_path):
    return Loader(LandingFolder(spark, str(landing)), layer, str(tmp_path / "state"))


def read_raw_sites(loader, *columns):
    return loader.raw.read(SITES.raw_table).select(*columns)


def test_loads_only_visible_matching_files_and_audit_reports_status(loader, landing):
    skipped_files = [
        "DIM_SITE.csv",
        "dim_site.csv.tmp",
        "_state/dim_site.csv",
        "a/.staging/dim_site.csv",
    ]
    write_landing_files(
        landing,
        dict.fromkeys(
            ["day=1/a+b ü%/dim_site_2.csv", *skipped_files], "site_id\n1\n2,surplus\n"
        ),
    )
    write_landing_files(landing, {"dim_site.csv": "site_id,never_filled\n \n"})
    loader.load(SITES, MONDAY)

    assert_rows_equal(
        loads.rows_per_file(loader.raw, [SITES]),
        [("day=1/a+b ü%/dim_site_2.csv", MONDAY, "dim_site_raw", 2)],
    )
    assert [field.name for field in loader.stored_schema(SITES)] == ["site_id"]
    assert_rows_equal(
        landing_audit(loader.landing.present_lines()),
        [
            ("day=1/a+b ü%/dim_site_2.csv", "loadable", "dim_site_raw", 2, 1),
            ("dim_site.csv", "empty", "dim_site_raw", 0, 0),
            ("DIM_SITE.csv", "unmatched", None, 2, None),
            ("dim_site.csv.tmp", "unmatched", None, 2, None),
        ],
    )


def test_every_data_line_is_parsed_using_its_file_header(loader, landing):
    write_landing_files(
        landing,
        {
            "a/dim_site.csv": 'id,name\n1," A, ""B"" "\n\n2\n3,c,surplus\nid,name\n,""\n',
            "b/dim_site.csv": '\ufeffname,"id"\r\nZürich,4\r\nZürich,4',
        },
    )
    loader.load(SITES, MONDAY)
    first_file_rows = [
        ("1", ' A, "B" '),
        ("2", None),
        ("3", "c"),
        ("id", "name"),
        (None, None),
    ]
    assert_rows_equal(
        read_raw_sites(loader, "id", "name"),
        [*first_file_rows, ("4", "Zürich"), ("4", "Zürich")],
    )


def test_header_is_skipped_once_for_file_with_multiple_splits(spark, loader, landing):
    write_landing_files(
        landing,
        {
            "dim_site.csv": "site_id\n"
            + "".join(f"{site_id}\n" for site_id in range(2_000))
        },
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        loader.load(SITES, MONDAY)
    assert_rows_equal(
        read_raw_sites(loader, "site_id"), [(site_id,) for site_id in range(2_000)]
    )


def test_schema_inference_picks_narrowest_type_across_files(spark, loader, landing):
    csv_header = "whole,number,day,time,flag,mixed,empty"
    write_landing_files(
        landing,
        {
            "a/dim_site.csv": f"{csv_header}\n +1,1,2024-01-01,2024-01-01,TRUE,1,\n",
            "b/dim_site.csv": f"{csv_header}\n-2,{2**63},,2024-01-01T10:00:00Z,false,2024-01-01,\n",
        },
    )
    single_file_loader = replace(
        loader, landing=LandingFolder(spark, str(landing), files_per_batch=1)
    )
    schema = single_file_loader.infer_schema(SITES, MONDAY)
    assert [field.type for field in schema] == [
        "bigint",
        "double",
        "date",
        "timestamp",
        "boolean",
        "string",
        "string",
    ]
    assert [field.filled_rows for field in schema] == [2, 2, 1, 2, 2, 2, 0]

    write_landing_files(landing, {"c/dim_site.csv": "whole\nword\n"})
    assert loader.infer_schema(SITES, TUESDAY) == schema


@pytest.mark.parametrize("files_per_batch", [1, 1_000])
def test_schema_inference_uses_all_pending_files_regardless_of_batch_size(
    spark, loader, landing, files_per_batch
):
    loader = replace(
        loader, landing=LandingFolder(spark, str(landing), files_per_batch)
    )
    files_by_run_time = {
        MONDAY: {
            "2/dim_site.csv": "size,id\n10,1\n",
            "1/dim_site.csv": "id,size\nLOT-2,12.5\n",
        },
        TUESDAY: {
            "3/dim_site.csv": "id,opened\n3,2024-01-01\n",
            "4/dim_site.csv": "id,opened\n4,soon\n",
        },
    }
    for run_time, files in files_by_run_time.items():
        write_landing_files(landing, files)
        for minute, name in enumerate(files):
            os.utime(landing / name, (0, run_time.timestamp() + 60 * minute))
        loader.load_all(run_time, [SITES])

    schema = [
        (field.name, field.type, field.filled_rows)
        for field in loader.stored_schema(SITES)
    ]
    assert schema == [
        ("id", "string", 2),
        ("size", "double", 2),
        ("opened", "string", 2),
    ]
    expected = [
        ("1", 10.0, None),
        ("LOT-2", 12.5, None),
        ("3", None, "2024-01-01"),
        ("4", None, "soon"),
    ]
    assert_rows_equal(
        read_raw_sites(loader, "id", "size", "opened", "_rescued_data"),
        [(*row, None) for row in expected],
    )


def test_schema_evolution_adds_columns_and_rescues_type_mismatches(loader, landing):
    write_landing_files(landing, {"1/dim_site.csv": "site_id,size\n1,10\n"})
    loader.load(SITES, MONDAY)
    write_landing_files(
        landing, {"2/dim_site.csv": "size,Size,floor area,site_id\nlarge,XL,2.5, two\n"}
    )
    os.utime(landing / "2/dim_site.csv", (86_400, 86_400))
    loader.load(SITES, TUESDAY)
    loader.load(SITES, at("2025-01-08"))

    assert_rows_equal(
        read_raw_sites(
            loader,
            "site_id",
            "size",
            "Size_2",
            "floor_area",
            "_rescued_data",
            loads.rescued_columns(),
            "ingest_ts",
        ),
        [
            (1, 10, None, None, None, None, MONDAY),
            (
                None,
                None,
                "XL",
                2.5,
                '{"site_id":" two","size":"large"}',
                "site_id,size",
                TUESDAY,
            ),
        ],
    )
    history = collect_sorted_rows(
        loads.column_history(loader, [SITES]), "column_name", "added_at"
    )
    assert dict(history) == {
        "site_id": MONDAY,
        "size": MONDAY,
        "Size": TUESDAY,
        "floor area": TUESDAY,
    }


def test_declared_string_type_preserves_leading_zeros(loader, landing):
    loader.declare_schema(SITES, "site_id string")
    write_landing_files(landing, {"dim_site.csv": "site_id,code\n007,007\n"})
    loader.load(SITES, MONDAY)
    assert_rows_equal(read_raw_sites(loader, "site_id", "code"), [("007", 7)])
    with pytest.raises(ValueError, match="already has"):
        loader.declare_schema(SITES, "site_id bigint")


def test_crash_between_write_and_checkpoint_commit_does_not_duplicate_rows(
    loader, landing, tmp_path
):
    write_landing_files(landing, {"1/dim_site.csv": "site_id\n1\n1\n"})
    with crash_once_after(loader.raw, "append_load"), pytest.raises(
        StreamingQueryException, match="staged crash"
    ):
        loader.load(SITES, MONDAY)
    write_landing_files(landing, {"2/dim_site.csv": "site_id\n2\n"})
    loader.load(SITES, MONDAY)
    assert_rows_equal(read_raw_sites(loader, "site_id"), [(1,), (1,), (2,)])

    with pytest.raises(ValueError, match="restore its checkpoint"):
        replace(loader, state_dir=str(tmp_path / "lost")).load(SITES, TUESDAY)


def test_feed_failure_is_raised_after_other_feeds_load(loader, landing, tmp_path):
    write_landing_files(
        landing, {"dim_site.csv": "site_id\n1\n", "batch_header.csv": "batch_id\nB\n"}
    )
    write_landing_files(
        tmp_path, {f"state/schemas/{HEADERS.name}/000000.json": "not JSON"}
    )
    with pytest.raises(ExceptionGroup, match=f"^failed: {HEADERS.name}"):
        loader.load_all(MONDAY, [HEADERS, SITES, EVENTS])
    assert_rows_equal(read_raw_sites(loader, "site_id"), [(1,)])
    assert loader.raw.read(EVENTS.raw_table).isEmpty()
