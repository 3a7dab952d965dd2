"""Test the department role rules on a dataset small enough to verify by hand."""

import pytest

from grantlens import Policy
from grantlens.plans import roles
from tests.support import as_tuples

pytestmark = pytest.mark.side_by_side


def test_business_roles_are_sorted_and_allow_zero_coverage(spark, tidy):
    assert as_tuples(roles.business_roles(spark, tidy)) == [
        (
            "Finance",
            "Finance Business Role",
            "Chat - User, Ledger - User",
            "6 / 10 employees (60.0%)",
        ),
        (
            "Legal",
            "Legal Business Role",
            "Deeds - Admin, Deeds - Editor, Deeds - Reader, Deeds - User",
            "0 / 4 employees (0.0%)",
        ),
    ]


def test_coverage_deduplicates_names_and_includes_employees_without_access(spark, tidy):
    finance_df = (
        roles.entitlement_coverage(spark, tidy)
        .filter("department = 'Finance'")
        .drop("department")
    )
    assert sorted(as_tuples(finance_df)) == [
        ("Chat - User", 8, 10, 0.8, True),
        ("Ledger - Admin", 6, 10, 0.6, False),
        ("Ledger - User", 7, 10, 0.7, True),
    ]


def test_role_membership_matches_any_entitlement_with_same_name(spark, tidy):
    assert sorted(as_tuples(roles.role_members(spark, tidy))) == [
        ("Finance", n) for n in range(2, 8)
    ]


def test_lower_threshold_yields_larger_roles_for_more_departments(spark, tidy):
    sizes_df = roles.role_definitions(spark, tidy, Policy(role_threshold=0.5)).select(
        "department", "role_size"
    )
    assert dict(as_tuples(sizes_df)) == {"Finance": 3, "Legal": 4, "Sales": 2}


def test_role_gaps_select_most_common_entitlement_among_peers(spark, tidy):
    gaps_df = (
        roles.role_gaps(spark, tidy)
        .filter("employee_id = 10")
        .select("entitlement_name", "entitlement_id")
    )
    assert dict(as_tuples(gaps_df)) == {"Chat - User": 4, "Ledger - User": 1}
