"""Test edge cases of the column expression helpers."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from grantlens.functions.dates import (
    parse_iso_date,
    shift_timestamp,
    time_bucket_start,
    to_utc_date,
)
from grantlens.functions.findings import privilege_level
from grantlens.functions.shares import format_coverage, meets_min_share
from tests.organisations import INVALID_DATES
from tests.support import as_tuples

pytestmark = pytest.mark.side_by_side


def evaluate(spark, column_name, values, expression):
    df = spark.range(1).select(F.explode(F.lit(values)).alias(column_name))
    return [value for (value,) in as_tuples(df.select(expression))]


def test_parse_iso_date_accepts_only_valid_dates_in_strict_format(spark):
    dates = [date(2024, 2, 29), date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    date_strings = [day.isoformat() for day in dates] + INVALID_DATES
    assert evaluate(spark, "text", date_strings, parse_iso_date("text")) == dates + [
        None
    ] * len(INVALID_DATES)


def test_dates_and_time_buckets_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, timezone.utc)
        for year in (1969, 2026)
    ]
    assert evaluate(spark, "at", timestamps, to_utc_date("at")) == [
        date(1969, 12, 31),
        date(2026, 12, 31),
    ]
    bucket_starts = evaluate(
        spark, "at", timestamps, time_bucket_start("at", timedelta(hours=1))
    )
    assert bucket_starts == [datetime(1969, 12, 31, 23), datetime(2026, 12, 31, 23)]


def test_shift_timestamp_ignores_dst_transition(spark):
    start = datetime(2026, 10, 25, tzinfo=timezone.utc)
    assert evaluate(
        spark, "at", [start], shift_timestamp("at", timedelta(days=14))
    ) == [datetime(2026, 11, 8)]


def test_privilege_level_is_suffix_after_last_separator(spark):
    levels = {
        "App - Test - Reader": "Reader",
        "Plain-name": "Plain-name",
        "A - ": "",
        "A - - B ": "B ",
    }
    assert evaluate(spark, "entitlement_name", list(levels), privilege_level()) == list(
        levels.values()
    )


def test_format_coverage_matches_python_formatting(spark):
    totals_df = spark.range(1).select(
        F.explode(F.lit([*range(1, 200), 400, 800, 2000])).alias("total")
    )
    coverage_df = totals_df.withColumn(
        "covered", F.explode(F.sequence(F.lit(0), "total"))
    )
    for total, covered, formatted in as_tuples(
        coverage_df.select("*", format_coverage("covered", "total"))
    ):
        assert (
            formatted == f"{covered} / {total} employees ({covered / total * 100:.1f}%)"
        )


def test_min_share_threshold_is_inclusive(spark):
    meets_threshold = evaluate(
        spark, "part", [6, 7, 8], meets_min_share("part", F.lit(100), 0.07)
    )
    assert meets_threshold == [False, True, True]
