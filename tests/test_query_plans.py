"""Check physical plans for the pushdown, pruning and shuffle behaviour needed at scale."""

import re

import pytest

from grantlens import read_snapshot
from grantlens.jobs import JOBS
from grantlens.operators.roles.profiles import build_active_profiles
from grantlens.plans import audits, reports, snapshots
from tests.support import get_physical_plan

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with auto-broadcast disabled so that, as at scale, only the catalogue is broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_status_filter_is_pushed_down_and_columns_are_pruned(large, tidy):
    plan = get_physical_plan(audits.leaver_access(large, tidy))
    assert "EqualTo(status,leaver)" in plan
    assert "job_title" not in plan and "onboarded_date" not in plan


def test_dormancy_filter_is_pushed_down_for_typed_dates(large, tidy, tmp_path):
    snapshots.write_tables(large, tidy, str(tmp_path))
    plan = get_physical_plan(audits.dormant_access(large, str(tmp_path)))
    assert "LessThanOrEqual(last_used_date,2026-03-05)" in plan


def test_dormancy_filter_is_pushed_down_for_string_dates(large, tidy):
    assert "LessThanOrEqual(last_used_date,2026-03-05)" in get_physical_plan(
        audits.dormant_access(large, tidy)
    )


@pytest.mark.parametrize("job", ["leaver_access", "dormant_access", "mover_access"])
def test_global_sort_samples_shuffle_output_instead_of_source_tables(large, tidy, job):
    assert get_plan_operators(JOBS[job](large, tidy))[-5:-2] == [
        "Exchange",
        "Exchange",
        "Sort",
    ]


def test_risk_summary_scans_assignments_once(large, tidy):
    plan = get_physical_plan(reports.risk_summary(large, tidy))
    assert (
        plan.count("ReadSchema: struct<employee_id:bigint,entitlement_id:bigint") == 1
    )


def test_active_profiles_shuffle_each_large_table_once(large, tidy):
    assert (
        get_plan_operators(build_active_profiles(read_snapshot(large, tidy))).count(
            "Exchange"
        )
        == 2
    )


@pytest.mark.parametrize(
    "job",
    [
        "leaver_access",
        "dormant_access",
        "mover_access",
        "risk_summary",
        "audit_blind_spots",
        "findings_by_privilege_level",
        "riskiest_employees",
        "redundant_access",
        "entitlement_coverage",
        "access_profiles",
    ],
)
def test_audits_avoid_python_udfs_cross_joins_and_skewed_entitlement_shuffles(
    large, tidy, job
):
    plan = get_physical_plan(JOBS[job](large, tidy))
    assert not re.search(
        r"Python|Pandas|Cartesian|NestedLoop|hashpartitioning\(entitlement_id", plan
    )
