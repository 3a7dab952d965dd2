"""Tests for audit rules, sort order and policy options, using a dataset small enough to verify by hand."""

from datetime import date

import pytest

from grantlens import Policy
from grantlens.plans import audits, reports, snapshots
from tests import organisations
from tests.support import as_tuples

pytestmark = pytest.mark.side_by_side


def collect_columns(df, *columns):
    return as_tuples(df.select(*columns))


def test_leaver_access_filters_on_status_only_and_sorts_null_dates_last(spark, tidy):
    assert collect_columns(
        audits.leaver_access(spark, tidy), "employee_id", "app_name", "leave_date"
    ) == [
        (11, "Ledger", date(2025, 6, 30)),
        (11, "Quotes", date(2025, 6, 30)),
        (12, "Quotes", None),
    ]


def test_dormant_access_includes_threshold_and_excludes_never_used(spark, tidy):
    assert collect_columns(
        audits.dormant_access(spark, tidy), "employee_id", "days_inactive"
    ) == [(11, 400), (1, 180)]


@pytest.mark.parametrize(
    ("policy", "employees"),
    [
        (Policy(dormant_days=179), [11, 1, 2]),
        (Policy(dormant_days=181), [11]),
        (Policy(as_of=date(2026, 9, 2)), [11, 1, 2]),
    ],
)
def test_dormant_access_respects_policy(spark, tidy, policy, employees):
    assert [
        row.employee_id for row in audits.dormant_access(spark, tidy, policy).collect()
    ] == employees


def test_application_is_unused_when_no_active_employee_has_access(spark, tidy):
    app_names = collect_columns(audits.unused_applications(spark, tidy), "app_name")
    assert app_names == [("Campaigns",), ("Quotes",), ("Archive",), ("Empty",)]


@pytest.mark.parametrize(
    ("exempt", "flagged"),
    [
        (("IT Ops",), ["CRM", "Campaigns"]),
        (("IT Ops", "Sales"), ["Campaigns"]),
        ((), ["Chat", "CRM", "Campaigns"]),
    ],
)
def test_mover_access_excludes_applications_with_exempt_owners(
    spark, tidy, exempt, flagged
):
    result_df = audits.mover_access(spark, tidy, Policy(exempt_owners=exempt))
    assert [row.app_name for row in result_df.collect()] == flagged


def test_applications_are_sorted_by_entitlement_count(spark, tidy):
    counts = collect_columns(
        audits.entitlements_per_application(spark, tidy), "app_id", "total_entitlements"
    )
    assert counts == [(4, 4), (1, 2), (2, 2), (3, 2), (5, 1), (6, 1), (7, 1), (8, 0)]


def test_risk_summary_returns_six_metrics_in_order(spark, tidy):
    assert collect_columns(
        reports.risk_summary(spark, tidy), "metric", "value", "risk_level"
    ) == [
        ("Total Employees", 20, "Info"),
        ("Active Employees", 16, "Info"),
        ("Leavers with Active Access", 2, "HIGH"),
        ("Dormant Access (180+ Days)", 2, "MEDIUM"),
        ("Unused Applications", 4, "LOW"),
        ("Mover Privilege Creep Issues", 2, "MEDIUM"),
    ]


def test_orphaned_assignments_count_in_metrics_but_not_in_audits(spark, tmp_path):
    tables = organisations.make_clean_tables()
    tables["access_assignments"] += [
        (99, 1, "2024-01-01", "2025-01-01"),
        (13, 99, "2024-01-01", None),
    ]
    input_dir = organisations.write(tmp_path, tables)
    assert [row.value for row in reports.risk_summary(spark, input_dir).collect()] == [
        20,
        16,
        3,
        3,
        4,
        2,
    ]
    assert audits.leaver_access(spark, input_dir).count() == 3
    assert audits.dormant_access(spark, input_dir).count() == 2


def test_dormancy_metric_reports_configured_threshold(spark, tidy):
    assert as_tuples(
        reports.metric_dormant_assignments(spark, tidy, Policy(dormant_days=100))
    ) == [
        (
            "Dormant Access (100+ Days)",
            3,
            "MEDIUM",
            "Access accounts unused in 100+ days",
        )
    ]


def test_ad_hoc_sql_runs_on_typed_views(spark, tidy):
    sql = "SELECT max(leave_date) FROM employees JOIN access_assignments USING (employee_id)"
    assert as_tuples(snapshots.sql_over_views(spark, tidy, sql)) == [
        (date(2025, 6, 30),)
    ]


@pytest.mark.parametrize(
    "options",
    [{"dormant_days": -1}, {"role_threshold": 70}, {"exempt_owners": "IT Ops"}],
)
def test_policy_rejects_invalid_options(options):
    with pytest.raises((ValueError, TypeError), match=next(iter(options))):
        Policy(**options)
