"""Tests for checks and history jobs on small tables with hand-computed expected results.

All test data is synthetic.
"""

from datetime import date, timedelta

import pytest

from grantlens.jobs import JOBS
from tests import organisations
from tests.organisations import QUARTER_START
from tests.support import assert_same_rows

pytestmark = pytest.mark.side_by_side

OLD, RECENT = "2024-01-01", "2026-08-31"


def timestamp_at(days):
    return QUARTER_START + timedelta(days=days)


def naive_timestamp_at(days):
    return timestamp_at(days).replace(tzinfo=None)


def make_employee(employee_id, department, status, name="Pat"):
    return employee_id, name, department, "Clerk", status, OLD, None


def order(change_id, employee_id, entitlement_id, change_type, days):
    return (
        change_id,
        employee_id,
        entitlement_id,
        change_type,
        timestamp_at(days),
        timestamp_at(days),
        None,
    )


# Employee 1 keeps one entitlement and is regranted another, 2 has moved to Legal, and 3 leaves on day 10.
INPUT_TABLES = {
    "employees": [
        make_employee(1, "Sales", "active"),
        make_employee(2, "Legal", "mover"),
        make_employee(3, "Sales", "active"),
    ],
    "applications": [
        (1, "CRM", "Sales", OLD, "active"),
        (2, "Deeds", "Legal", OLD, "active"),
    ],
    "entitlements": [
        (10, 1, "CRM - Editor"),
        (11, 1, "CRM - Approver"),
        (20, 2, "Deeds - Approver"),
    ],
    "access_assignments": [
        (1, 10, OLD, RECENT),
        (1, 11, OLD, "2025-01-01"),
        (2, 10, OLD, RECENT),
        (2, 20, OLD, RECENT),
        (3, 10, OLD, RECENT),
    ],
    "access_changes": [
        order(1, 1, 10, "grant", 1),
        order(2, 1, 11, "revoke", 2),
        order(3, 1, 11, "revoke", 3),
        order(4, 1, 11, "grant", 4.5),
        order(4, 1, 11, "grant", 4.5),
        order(5, 1, 11, "grant", 6),
        order(6, 3, 10, "revoke", 12),
        order(7, 2, 20, "revoke", 20),
        order(8, 2, 20, "grant", 34),
        order(9, 2, 10, "extend", 1),
    ],
    "employee_changes": [
        (1, *make_employee(3, "Sales", "leaver"), timestamp_at(10), timestamp_at(10)),
        (
            2,
            *make_employee(1, "Sales", "active", name="Renamed"),
            timestamp_at(5),
            timestamp_at(5),
        ),
    ],
    "usage_events": [
        (1, 1, 11, "success", timestamp_at(3), timestamp_at(3), None),
        (2, 1, 11, "success", timestamp_at(5), timestamp_at(5), None),
        (3, 3, 10, "denied", timestamp_at(13), timestamp_at(13), None),
    ],
    "review_decisions": [
        (1, 1, 11, 7, "revoke", timestamp_at(1), None),
        (2, 2, 10, 7, "keep", timestamp_at(1), None),
        (3, 3, 10, 7, "keep", timestamp_at(1), None),
    ],
    "conflicting_levels": [
        (1, "Editor", "Approver", None, None),
        (2, "Approver", "Editor", None, None),
        (3, "Editor", "Approver", 1, 2),
        (4, "Editor", "Editor", 1, None),
    ],
    "staged_employees": [
        make_employee(1, "Sales", "active", name="Renamed"),
        make_employee(2, "Legal", "mover"),
        make_employee(2, "Sales", "mover"),
        make_employee(None, None, "active"),
    ],
    "staged_applications": [
        (1, "CRM", "Sales", OLD, "active"),
        (1, "CRM", "Legal", OLD, "active"),
    ],
    "staged_entitlements": [
        (10, 1, "CRM - Editor"),
        (11, 1, "CRM - Approver"),
        (20, 2, "Deeds - Approver"),
    ],
    "staged_assignments": [
        (1, 10, OLD, RECENT),
        (1, 11, "2026-09-05", None),
        (2, 10, OLD, RECENT),
        (3, 10, OLD, RECENT),
        (1, 99, OLD, None),
    ],
}
EXPECTED_RESULTS = {
    "null_violations": [
        ("employees", "", "employee_id"),
        ("employees", "", "department"),
    ],
    "duplicate_keys": [("employees", "2", 2), ("applications", "1", 2)],
    "orphan_references": [
        ("entitlements", "20", "app_id", 2),
        ("access_assignments", "3:10", "employee_id", 3),
        ("access_assignments", "1:99", "entitlement_id", 99),
    ],
    "snapshot_diff": [
        ("employees", "1", "updated", ("name",)),
        ("employees", "2", "rejected", ()),
        ("employees", "3", "removed", ()),
        ("applications", "1", "rejected", ()),
        ("applications", "2", "removed", ()),
        ("access_assignments", "1:11", "updated", ("granted_date", "last_used_date")),
        ("access_assignments", "1:99", "added", ()),
        ("access_assignments", "2:20", "removed", ()),
    ],
    "finding_trend": [("dormant", 1, 11, "resolved"), ("mover", 2, 10, "persisting")],
    "access_history": [
        (1, 10, 1, None, None),
        (1, 11, 1, None, naive_timestamp_at(2)),
        (1, 11, 2, naive_timestamp_at(4.5), None),
        (2, 10, 1, None, None),
        (2, 20, 1, None, naive_timestamp_at(20)),
        (2, 20, 2, naive_timestamp_at(34), None),
        (3, 10, 1, None, naive_timestamp_at(12)),
    ],
    "access_as_of": [
        (1, 10, None, None),
        (1, 11, naive_timestamp_at(4.5), 4),
        (2, 10, None, None),
        (2, 20, naive_timestamp_at(34), 8),
    ],
    "regranted_access": [
        (2, 1, 11, naive_timestamp_at(2), 4, naive_timestamp_at(4.5), 60.0)
    ],
    "merge_access_changes": [
        (1, 10, date(2024, 1, 1), date(2026, 8, 31)),
        (1, 11, date(2026, 9, 5), None),
        (2, 10, date(2024, 1, 1), date(2026, 8, 31)),
        (2, 20, date(2026, 10, 5), None),
    ],
    "merge_employee_changes": [
        (1, "Renamed", "Sales", "Clerk", "active", date(2024, 1, 1), None, 2),
        (2, "Pat", "Legal", "Clerk", "mover", date(2024, 1, 1), None, None),
        (3, "Pat", "Sales", "Clerk", "leaver", date(2024, 1, 1), None, 1),
    ],
    "employee_history": [
        (1, 1, "Sales", "Clerk", "active", None, None),
        (2, 1, "Legal", "Clerk", "mover", None, None),
        (3, 1, "Sales", "Clerk", "active", None, naive_timestamp_at(10)),
        (3, 2, "Sales", "Clerk", "leaver", naive_timestamp_at(10), None),
    ],
    "feeds_to_report": [
        ("Total Employees", 3, 3),
        ("Active Employees", 2, 1),
        ("Leavers with Active Access", 0, 0),
        ("Dormant Access (180+ Days)", 1, 0),
        ("Unused Applications", 1, 1),
        ("Mover Privilege Creep Issues", 1, 1),
    ],
    "remediate_snapshot": [
        ("access_assignments", "1:11", "dormant"),
        ("access_assignments", "2:10", "mover"),
        ("access_assignments", "2:20", "unused_application"),
        ("entitlements", "20", "unused_application"),
        ("applications", "2", "unused_application"),
    ],
    "separation_of_duties": [(1, 1, ("Editor",), ("Approver",))],
    "conflicting_access": [(1, 1, 1, (10,), (11,)), (2, 3, None, (10,), (20,))],
    "decision_scorecard": [(7, 3, 2, 2, 1, 0.5)],
    "access_reconciliation": [
        (2, 20, "missing", 8),
        (3, 10, "revoke_failed", 6),
        (1, 99, "unapproved", None),
    ],
    "review_follow_up": [
        (1, 11, 1, naive_timestamp_at(1), naive_timestamp_at(2), True)
    ],
    "usage_without_access": [(1, 1, 11, naive_timestamp_at(3), naive_timestamp_at(3))],
    "offboarding_lag": [
        (3, naive_timestamp_at(10), 1, 1, naive_timestamp_at(12), 48.0)
    ],
    "daily_leaver_backfill": [
        (timestamp_at(day).date(), day >= 10, day in (10, 11), day in (10, 11))
        for day in range(91)
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return organisations.write(tmp_path_factory.mktemp("worked"), INPUT_TABLES)


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, folder, job):
    assert_same_rows(JOBS[job](spark, folder), EXPECTED_RESULTS[job])


def test_previous_department_access_requires_department_change(spark, tmp_path):
    transfers = {
        "employee_changes": [
            (1, *make_employee(1, "Legal", "active"), timestamp_at(1), timestamp_at(1))
        ]
    }
    result_df = JOBS["previous_department_access"](
        spark, organisations.write(tmp_path, INPUT_TABLES | transfers)
    )
    assert_same_rows(
        result_df, [(1, 10, 1, "Legal", "Sales"), (1, 11, 1, "Legal", "Sales")]
    )


def test_misspelled_department_maps_to_canonical_spelling(spark, tmp_path):
    misspellings = {
        "employees": [
            *INPUT_TABLES["employees"],
            make_employee(4, " sales", "active"),
            make_employee(5, "Sale", "active"),
        ]
    }
    result_df = JOBS["department_misspellings"](
        spark, organisations.write(tmp_path, INPUT_TABLES | misspellings)
    )
    assert_same_rows(result_df, [(" sales", "Sales", 1, 0)])
