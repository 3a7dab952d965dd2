"""Check that sketches and samples stay within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest

from grantlens.operators.usage import sketches
from grantlens.plans import audits, usage
from grantlens.sources.tables import read_published
from tests import organisations
from tests.organisations import QUARTER_START
from tests.support import as_tuples, assert_matches_definition, run_sql

pytestmark = pytest.mark.side_by_side

USES_SQL = """
    SELECT app_id, employee_id, make_timestamp(epoch_us(event_time))::DATE
    FROM usage_events JOIN entitlements USING (entitlement_id) JOIN applications USING (app_id)
    WHERE outcome = 'success' AND employee_id IS NOT NULL
"""
AGES_SQL = r"""
    SELECT department, employee_id, entitlement_id, DATE '2026-09-01' - CASE
        WHEN last_used_date SIMILAR TO '[1-9]\d{3}-\d\d-\d\d' THEN try_cast(last_used_date AS DATE) END
    FROM access_assignments JOIN employees USING (employee_id)
"""


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write applications whose users exceed sketch capacity, with overlaps above and below the thresholds."""
    users_by_app = {
        1: range(0, 30_000),
        2: range(10_000, 40_000),
        3: range(27_000, 57_000),
        4: range(15_000),
    }
    usage_pairs = [
        (user, app) for app, users in users_by_app.items() for user in users
    ] + [(7, 1)] * 105
    tables = {
        "applications": [
            (app, "App", "IT Ops", "2024-01-01", "active") for app in users_by_app
        ],
        "entitlements": [(app, app, "App - Member") for app in users_by_app],
        "usage_events": [
            (i, *pair, "success", QUARTER_START, QUARTER_START, None)
            for i, pair in enumerate(usage_pairs)
        ],
    }
    return organisations.write(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(scope="module")
def logs(folders, crowded):
    return {**folders, "crowded": crowded}


@pytest.mark.parametrize("tables", ["odd rows", "sample", "crowded", "empty"])
def test_estimates_distinct_users_by_month_and_date_range(
    spark, tmp_path, logs, tables
):
    input_dir = logs[tables]
    start, end = date(2026, 9, 1), date(2026, 9, 15)
    exact_users = defaultdict(set)
    for app, user, day in as_tuples(
        run_sql(input_dir, f"{USES_SQL} AND event_time IS NOT NULL")
    ):
        for period in (
            "all",
            f"{day:%Y-%m}",
            *(["range"] if start <= day <= end else []),
        ):
            exact_users[app, period].add(user)

    rows = as_tuples(usage.approx_application_users(spark, input_dir, str(tmp_path)))
    daily_df = read_published(spark, str(tmp_path), "daily_users")
    rows += [
        (app, "range", count)
        for app, count in as_tuples(
            sketches.estimate_users_between(daily_df, start, end)
        )
    ]
    assert sorted(row[:2] for row in rows) == sorted(exact_users)
    for app, period, count in rows:
        assert count == pytest.approx(len(exact_users[app, period]), rel=0.05, abs=1)


@pytest.mark.parametrize("tables", ["odd rows", "sample", "crowded", "empty"])
def test_overlap_includes_high_and_excludes_low_jaccard_pairs(spark, logs, tables):
    input_dir = logs[tables]
    users_by_app = defaultdict(set)
    for app, user, _ in as_tuples(run_sql(input_dir, USES_SQL)):
        users_by_app[app].add(user)
    exact_jaccard = {
        (app_a, app_b): shared_count
        / (len(users_by_app[app_a]) + len(users_by_app[app_b]) - shared_count)
        for app_a, app_b in combinations(sorted(users_by_app), 2)
        if (shared_count := len(users_by_app[app_a] & users_by_app[app_b]))
    }
    rows = as_tuples(usage.approx_application_overlap(spark, input_dir))
    approx_jaccard = {row[:2]: row[2] for row in rows}
    assert len(approx_jaccard) == len(rows)
    assert {pair for pair, overlap in exact_jaccard.items() if overlap >= 0.5} <= set(
        approx_jaccard
    )
    for pair, overlap in approx_jaccard.items():
        assert exact_jaccard[pair] >= 0.3 and overlap == pytest.approx(
            exact_jaccard[pair], abs=0.05
        )


def test_detects_heavy_hitter_just_above_threshold(spark, crowded):
    heavy_hitters_df = usage.approx_heavy_access(spark, crowded)
    assert as_tuples(heavy_hitters_df) == [(7, 1, 106)]
    assert_matches_definition("approx_heavy_access", heavy_hitters_df, crowded)


@pytest.mark.parametrize("tables", ["odd rows", "sample", "empty"])
def test_quantiles_are_observed_values_within_rank_error(spark, folders, tables):
    input_dir = folders[tables]
    ages = defaultdict(list)
    for department, _, _, age in as_tuples(run_sql(input_dir, AGES_SQL)):
        if age is not None:
            ages[department].append(age)
    rows = as_tuples(audits.approx_inactivity_quantiles(spark, input_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (name, len(values)) for name, values in ages.items()
    )
    for department, count, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in ages[department]
            assert (
                sum(age < value for age in ages[department]) / count
                <= probability + 0.005
            )
            assert (
                sum(age <= value for age in ages[department]) / count
                >= probability - 0.005
            )


@pytest.mark.parametrize("tables", ["odd rows", "sample", "empty"])
def test_stratified_sample_has_expected_size_weight_and_dormancy_rate(
    spark, folders, tables
):
    input_dir = folders[tables]
    population = defaultdict(dict)
    for department, employee_id, entitlement_id, age in as_tuples(
        run_sql(input_dir, AGES_SQL)
    ):
        population[department][employee_id, entitlement_id] = (age or 0) >= 180
    rows = as_tuples(audits.audit_sample(spark, input_dir))
    assert len(set(rows)) == len(rows)
    assert Counter(row[2] for row in rows) == {
        name: min(200, len(stratum)) for name, stratum in population.items()
    }
    for department, dormant_flags in population.items():
        sample = [row for row in rows if row[2] == department]
        assert {row[3] for row in sample} == {len(dormant_flags) / len(sample)}
        sample_dormancy_rate = sum(dormant_flags[row[:2]] for row in sample) / len(
            sample
        )
        assert sample_dormancy_rate == pytest.approx(
            sum(dormant_flags.values()) / len(dormant_flags), abs=0.1
        )


def test_sample_depends_on_seed_but_not_row_order(spark, awkward, tmp_path):
    tables = organisations.make_edge_case_tables()
    reversed_dir = organisations.write(
        tmp_path, {name: rows[::-1] for name, rows in tables.items()}
    )

    def draw_sample(input_dir, seed):
        return set(
            as_tuples(
                audits.audit_sample(spark, input_dir, per_department=10, seed=seed)
            )
        )

    assert (
        draw_sample(awkward, 1)
        == draw_sample(reversed_dir, 1)
        != draw_sample(awkward, 2)
    )
