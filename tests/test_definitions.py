"""Check each job's output against its reference SQL definition, where one exists."""

import pytest

from grantlens.jobs import JOBS
from tests import organisations
from tests.support import DEFINITIONS, assert_matches_definition

pytestmark = pytest.mark.side_by_side

# Jobs that switch execution strategy when a table is too large to broadcast.
SIZE_DEPENDENT = [
    "access_history",
    "business_roles",
    "daily_leaver_backfill",
    "employee_history",
    "entitlement_pair_rules",
    "finding_trend",
    "load_snapshot",
    "merge_access_changes",
    "offboarding_lag",
    "orphan_references",
    "peer_outlier_access",
    "review_follow_up",
    "risk_summary",
    "riskiest_employees",
    "stream_grant_first_use",
    "stream_grant_screening",
    "usage_without_access",
]
# Jobs that switch execution strategy when a key is skewed.
SKEW_DEPENDENT = [
    "access_history",
    "audit_blind_spots",
    "employee_history",
    "load_snapshot",
    "merge_access_changes",
    "offboarding_lag",
    "orphan_references",
    "risk_summary",
    "stream_grant_first_use",
    "stream_leaver_use_alerts",
    "usage_without_access",
]


@pytest.mark.parametrize("job", DEFINITIONS)
@pytest.mark.parametrize("tables", ["odd rows", "sample", "empty"])
def test_job_matches_definition(spark, folders, tables, job):
    # Temp views are session-scoped, so each dataset needs its own session.
    session = spark.newSession() if job == "sql_over_views" else spark
    assert_matches_definition(job, JOBS[job](session, folders[tables]), folders[tables])


@pytest.mark.parametrize("job", SIZE_DEPENDENT)
def test_job_matches_definition_without_broadcast(shuffling_spark, awkward, job):
    assert_matches_definition(job, JOBS[job](shuffling_spark, awkward), awkward)


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    return organisations.write(
        tmp_path_factory.mktemp("lopsided"), organisations.make_skewed_tables()
    )


@pytest.mark.parametrize("job", SKEW_DEPENDENT)
def test_job_matches_definition_on_skewed_data(shuffling_spark, lopsided, job):
    assert_matches_definition(job, JOBS[job](shuffling_spark, lopsided), lopsided)
