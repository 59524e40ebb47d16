import csv
import io
import random
from datetime import date, datetime

import pytest

from lotlake.functions.csv_fields import is_blank, split_fields
from lotlake.functions.parsing import parse_as
from lotlake.functions.utc import utc_date, utc_month
from lotlake.operators.standardize import standardize
from tests.support import assert_rows_equal, at, create_df, settings

TIME_ZONES = ["UTC", "America/Los_Angeles"]

# The malformed values are synthetic.
PARSE_CASES = {
    "timestamp": {
        "2024-03-10": at("2024-03-10"),
        "2024-03-10 02:30:00": at("2024-03-10 02:30:00"),
        "  2024-03-10T02:30:00.5 ": at("2024-03-10 02:30:00.500"),
        "2024-03-10T02:30:00.1234567Z ": at("2024-03-10 02:30:00.123456"),
        "2024-03-10 02:30:00+05:30": at("2024-03-09 21:00:00"),
        "1969-12-31 23:59:59": at("1969-12-31 23:59:59"),
        **dict.fromkeys(
            [
                "2024-02-30",
                "2024-01-01 24:00:00",
                "31/10/2024 23:39",
                "2024",
                "10:00:00",
                "now",
                "",
            ]
        ),
    },
    "double": {
        "99.5": 99.5,
        " -99.5E0 ": -99.5,
        "+.5": 0.5,
        "5.": 5.0,
        **dict.fromkeys(
            [
                "12,5",
                "<0.05",
                "NaN",
                "Infinity",
                "1e999",
                "9" * 400,
                "1d",
                "0x10",
                "1\n",
                "",
            ]
        ),
    },
    "bigint": {
        " +007 ": 7,
        str(-(2**63)): -(2**63),
        **dict.fromkeys([str(2**63), "1.0", "1e3", "١٢"]),
    },
    "date": {
        " 2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(["2023-02-29", "2024-2-9", "2024-02-29 10:00:00"]),
    },
    "boolean": {"TRUE": True, " false ": False, **dict.fromkeys(["y", "1", "t"])},
    "smallint": {"12": 12, "70000": None},
}


@pytest.mark.parametrize(
    ("type_name", "zone"),
    [*((name, "UTC") for name in PARSE_CASES), ("timestamp", TIME_ZONES[1])],
)
def test_parse_as_parses_strings_strictly(spark, type_name, zone):
    expected = [*PARSE_CASES[type_name].items(), (None, None)]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        df = create_df(spark, "`the.text` string", [(text,) for text, _ in expected])
        assert_rows_equal(
            df.select("*", parse_as("the.text", type_name).alias("value")), expected
        )


@pytest.mark.parametrize(
    ("loaded_as", "value"),
    [
        ("date", date(2024, 7, 1)),
        ("timestamp_ntz", datetime(2024, 3, 10, 2, 30)),
        ("timestamp", at("2024-07-01")),
    ],
)
def test_standardize_treats_temporal_types_as_utc_regardless_of_session_time_zone(
    spark, loaded_as, value
):
    with settings(spark, {"spark.sql.session.timeZone": TIME_ZONES[1]}):
        standardized_df = standardize(
            create_df(spark, f"time {loaded_as}", [(value,)]), time="time"
        )
        assert_rows_equal(standardized_df, [(at(value.isoformat()),)])


def test_standardize_casts_in_place_and_skips_missing_optional_columns(spark):
    df = create_df(
        spark,
        "id bigint, time bigint, qty bigint, value string, note string",
        [(7, 2024, 3, "#ERR", " a ")],
    )
    standardized_df = standardize(
        df, text=["id"], time="time", numbers=["value", "absent", "qty"]
    )
    assert [dtype for _, dtype in standardized_df.dtypes] == [
        "string",
        "timestamp",
        "double",
        "double",
        "string",
    ]
    assert_rows_equal(standardized_df, [("7", None, 3.0, None, " a ")])


@pytest.mark.parametrize("zone", TIME_ZONES)
def test_utc_date_and_month_ignore_session_time_zone(spark, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        df = create_df(
            spark,
            "time timestamp",
            [(at("2024-03-01"),), (at("1969-12-31 23:59:59.5"),)],
        )
        expected = [
            (date(2024, 3, 1), date(2024, 3, 1)),
            (date(1969, 12, 31), date(1969, 12, 1)),
        ]
        assert_rows_equal(df.select(utc_date("time"), utc_month("time")), expected)


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a,"\\ µ', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    records.append(["long", 'say "hi", ' * 5_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = create_df(
        spark, "number int, line string", enumerate(buffer.getvalue().splitlines())
    )
    assert_rows_equal(
        lines_df.select("number", split_fields("line")), enumerate(records)
    )


def test_is_blank_matches_only_empty_or_whitespace_lines(spark):
    expected = [("", True), (" \t", True), (",", False), ('""', False)]
    lines_df = create_df(spark, "line string", [(line,) for line, _ in expected])
    assert_rows_equal(lines_df.select("line", is_blank("line")), expected)
