"""Test the mining algorithms against brute-force references and on worst-case inputs."""

import random
from collections import defaultdict

import pytest

from grantlens import Policy, read_snapshot
from grantlens.operators.mining import regrouping
from grantlens.plans import mining
from tests import brute_force, organisations
from tests.support import (
    as_tuples,
    assert_matches_definition,
    assert_same_rows,
    get_sample_tables_dir,
)

pytestmark = pytest.mark.side_by_side

SEARCHES = [
    "frequent_entitlement_sets",
    "jointly_held_roles",
    "greedy_role_cover",
    "refined_role_groups",
    "access_profile_families",
]


@pytest.fixture(scope="module")
def mingled(tmp_path_factory):
    """Write a snapshot with access independent of department, so groups take several iterations to converge."""
    rng = random.Random(3)
    employees = [
        (
            f"Unit {rng.randrange(25)}",
            [name for name in range(9) if rng.random() < 0.55],
        )
        for _ in range(120)
    ]
    return organisations.write(
        tmp_path_factory.mktemp("mingled"),
        organisations.make_snapshot_from_profiles(employees),
    )


@pytest.fixture(scope="module")
def settings(spark, shuffling_spark, awkward, mingled, empty):
    return {
        "odd rows": (spark, awkward),
        "mingled": (spark, mingled),
        "sample": (spark, get_sample_tables_dir("sf0.001")),
        "no broadcast": (shuffling_spark, awkward),
        "empty": (spark, empty),
    }


def assert_matches_brute_force(spark, input_dir, job):
    expected = getattr(brute_force, job)(brute_force.read_active_people(input_dir))
    assert_same_rows(getattr(mining, job)(spark, input_dir), expected)


@pytest.mark.parametrize(
    "setting", ["odd rows", "mingled", "sample", "no broadcast", "empty"]
)
@pytest.mark.parametrize("search", SEARCHES)
def test_mining_matches_brute_force(settings, search, setting):
    assert_matches_brute_force(*settings[setting], search)


@pytest.mark.parametrize("search", SEARCHES)
def test_mining_handles_many_shared_entitlements(spark, tmp_path, search):
    team = [("Operations", [*range(120), 200 + member % 2]) for member in range(12)]
    outlier = [("Board", list(range(60, 260)))]
    input_dir = organisations.write(
        tmp_path, organisations.make_snapshot_from_profiles(team + outlier)
    )
    assert_matches_brute_force(spark, input_dir, search)


@pytest.mark.parametrize(
    "search", ["greedy_role_cover", "refined_role_groups", "access_profile_families"]
)
def test_mining_handles_account_with_entire_large_catalogue(spark, tmp_path, search):
    employees = [("Sales", [1, 2, 3 + member % 9]) for member in range(60)] + [
        ("Robots", list(range(40_000)))
    ]
    input_dir = organisations.write(
        tmp_path, organisations.make_snapshot_from_profiles(employees)
    )
    assert_matches_brute_force(spark, input_dir, search)


def test_role_refinement_is_independent_of_block_size(spark, awkward):
    expected = brute_force.refined_role_groups(brute_force.read_active_people(awkward))
    actual_df = regrouping.refined_role_groups(
        read_snapshot(spark, awkward), Policy(), 10, block_bytes=600
    )
    assert_same_rows(actual_df, expected)


def test_finds_all_deeply_nested_itemsets(spark, tmp_path):
    employees = [("Sales", list(range(size))) for size in range(1, 90)]
    input_dir = organisations.write(
        tmp_path, organisations.make_snapshot_from_profiles(employees)
    )
    actual_df = mining.frequent_entitlement_sets(spark, input_dir).select(
        "set_size", "holders"
    )
    assert_same_rows(actual_df, [(size, 90 - size) for size in range(2, 86)])


def test_role_hierarchy_handles_long_chain_with_shorter_branch(spark, tmp_path):
    profiles = [list(range(size)) for size in range(1, 41)] + [
        [0, 100],
        [*range(40), 100],
    ]
    input_dir = organisations.write(
        tmp_path,
        organisations.make_snapshot_from_profiles(
            [("Sales", profile) for profile in profiles * 2]
        ),
    )
    chain = [
        (size, 2, (size - 1,) * (size > 1), (f"Suite - {size - 1:04d}",), size - 1)
        for size in range(1, 41)
    ]
    expected = [*chain, (41, 2, (1,), ("Suite - 0100",), 1), (42, 2, (40, 41), (), 40)]
    assert_same_rows(mining.role_hierarchy(spark, input_dir), expected)


@pytest.mark.parametrize("setting", ["mingled", "no broadcast"])
def test_densely_overlapping_roles_inherit_only_from_direct_parents(
    settings, tmp_path, setting
):
    rng = random.Random(5)
    profiles = [[name for name in range(8) if rng.random() < 0.5] for _ in range(120)]
    input_dir = organisations.write(
        tmp_path,
        organisations.make_snapshot_from_profiles(
            [("Sales", profile) for profile in profiles * 2]
        ),
    )
    session, _ = settings[setting]
    assert_matches_definition(
        "role_hierarchy", mining.role_hierarchy(session, input_dir), input_dir
    )


def test_role_hierarchy_handles_duplicates_null_ids_and_null_names(spark, tmp_path):
    tables = organisations.make_snapshot_from_profiles(
        [("Sales", profile) for profile in [[1], [1, 2], [1, 2, 3], []] * 2]
    )
    tables["entitlements"][1] = (2, 1, None)
    tables["employees"] += [tables["employees"][0], (None, *tables["employees"][0][1:])]
    tables["access_assignments"] += [
        *tables["access_assignments"],
        (None, 1, None, None),
        (1, None, None, None),
    ]
    expected = [
        (1, 2, (), ("Suite - 0001",), 0),
        (2, 2, (1,), (), 1),
        (3, 2, (2,), ("Suite - 0003",), 2),
    ]
    assert_same_rows(
        mining.role_hierarchy(spark, organisations.write(tmp_path, tables)), expected
    )


def test_minimal_role_set_finds_large_role_with_low_support(spark, tmp_path):
    employees = [("Lab", [1, *range(100, 140)])] * 8 + [
        ("Sales", list(range(1, 11)))
    ] * 20_000
    roles_df = mining.minimal_role_set(
        spark,
        organisations.write(
            tmp_path, organisations.make_snapshot_from_profiles(employees)
        ),
    )
    assert (
        roles_df.filter("size(entitlement_names) >= 40 AND role_id IS NOT NULL").count()
        == 8
    )
    assert roles_df.filter("role_id IS NULL").isEmpty()


def test_role_refinement_stops_at_max_passes_with_last_pass_distances(spark, mingled):
    employees = brute_force.read_active_people(mingled)
    expected = brute_force.refined_role_groups(employees, max_passes=1)
    assert set(expected) != set(brute_force.refined_role_groups(employees))
    assert_same_rows(mining.refined_role_groups(spark, mingled, max_passes=1), expected)


def test_finds_association_rule_supported_by_largest_profiles(spark, tmp_path):
    small_profiles = [("Sales", [1])] * 3
    large_profiles = [
        ("Sales", [1, 2, *range(100 * size, 100 * size + size)]) for size in range(1, 8)
    ]
    input_dir = organisations.write(
        tmp_path,
        organisations.make_snapshot_from_profiles(small_profiles + large_profiles),
    )
    rules_df = mining.entitlement_pair_rules(spark, input_dir)
    assert ("Suite - 0001", "Suite - 0002", 7, 0.7, 1.0) in as_tuples(rules_df)
    assert_matches_definition("entitlement_pair_rules", rules_df, input_dir)


@pytest.mark.parametrize("tables", ["odd rows", "sample", "empty"])
def test_approx_nearest_peer_is_within_tolerance_of_exact(spark, folders, tables):
    employees = brute_force.read_active_people(folders[tables])
    profiles = {
        employee.employee_id: employee.names for employee in employees if employee.names
    }

    def jaccard_similarity(left_id, right_id):
        return len(profiles[left_id] & profiles[right_id]) / len(
            profiles[left_id] | profiles[right_id]
        )

    rows = as_tuples(mining.approx_nearest_peer(spark, folders[tables]))
    assert sorted(row[0] for row in rows) == sorted(profiles)
    within_tolerance = []
    for employee_id, peer_id, similarity in rows:
        max_similarity = max(
            jaccard_similarity(employee_id, other)
            for other in profiles
            if other != employee_id
        )
        assert peer_id != employee_id
        assert similarity == (
            None if peer_id is None else jaccard_similarity(employee_id, peer_id)
        )
        assert (peer_id is None) == (max_similarity == 0)
        if max_similarity == 1:
            assert similarity == 1
        elif max_similarity >= 0.5:
            within_tolerance.append(similarity >= max_similarity - 0.1)
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


@pytest.mark.parametrize("tables", ["odd rows", "sample", "empty"])
def test_minimal_role_set_reproduces_access_exactly(spark, folders, tables):
    employees = brute_force.read_active_people(folders[tables])
    rows = as_tuples(mining.minimal_role_set(spark, folders[tables]))
    granted_names, roles = defaultdict(set), {}
    for employee_id, role_id, names in rows:
        granted_names[employee_id] |= set(names)
        assert role_id is None or roles.setdefault(role_id, names) == names
    assert granted_names == {
        employee.employee_id: employee.names for employee in employees if employee.names
    }
    assert len({row[:2] for row in rows}) == len(rows)
    if tables == "sample":
        grant_count = sum(len(employee.names) for employee in employees)
        assert (
            sum(len(names) for _, role_id, names in rows if role_id is None)
            < 0.2 * grant_count
        )
        assert len(roles) < 0.2 * len({employee.names for employee in employees})
        assert len(rows) < 0.5 * grant_count
