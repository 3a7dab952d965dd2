"""Check that the models outperform simple baselines on held-out employees without data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from grantlens import Snapshot, read_snapshot
from grantlens.jobs import JOBS
from grantlens.operators.models import origin, recommendations
from grantlens.operators.models.features import build_assignment_features
from grantlens.plans import models
from grantlens.policy import CURRENT_REVIEW_POLICY
from grantlens.sources.tables import read_published
from tests import brute_force, organisations
from tests.support import as_tuples, run_sql, get_sample_tables_dir

pytestmark = pytest.mark.side_by_side

MODELS = [
    "revocation_model",
    "future_use_model",
    "mover_origin_model",
    "entitlement_recommendations",
    "access_clusters",
    "access_anomaly_scores",
]
LABEL_QUERIES = {
    "revocation_model": """
        SELECT employee_id, entitlement_id,
            arg_max((decision = 'revoke')::INTEGER, (decided_at, review_id))
                FILTER (decision IN ('keep', 'revoke') AND decided_at IS NOT NULL)
        FROM access_assignments LEFT JOIN review_decisions USING (employee_id, entitlement_id)
        GROUP BY ALL
    """,
    "future_use_model": """
        SELECT employee_id, entitlement_id, least(1, count(*) FILTER (
            outcome = 'success' AND make_timestamp(epoch_us(event_time))::DATE
                BETWEEN DATE '2026-09-01' AND DATE '2026-11-30'))
        FROM access_assignments LEFT JOIN usage_events USING (employee_id, entitlement_id)
        GROUP BY ALL
    """,
}


def to_pandas(df):
    return df.toArrow().to_pandas()


def read_quality_metrics(spark, output_dir):
    return tuple(read_published(spark, str(output_dir), "quality").first())


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    rank_sum = scores.rank(na_option="top")[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


@pytest.mark.parametrize("job", MODELS)
def test_empty_input_returns_empty_result(spark, empty, job):
    assert JOBS[job](spark, empty).isEmpty()


@pytest.mark.parametrize("job", LABEL_QUERIES)
def test_classifier_beats_baseline_reports_metrics_and_reloads(spark, tmp_path, job):
    input_dir = get_sample_tables_dir("sf0.01")
    output_dir = str(tmp_path)
    scored_pdf = to_pandas(JOBS[job](spark, input_dir, output_dir))
    scored_pdf = scored_pdf.rename(columns={scored_pdf.columns[-1]: "score"})
    scored_pdf = scored_pdf.merge(
        pd.read_parquet(f"{input_dir}/access_assignments.parquet")
    )
    labelled_pdf = scored_pdf.dropna(subset="label")
    test_pdf = labelled_pdf[labelled_pdf.held_out]
    roc_auc = compute_roc_auc(test_pdf.label, test_pdf.score)
    brier_score = ((test_pdf.score - test_pdf.label) ** 2).mean()
    baseline_brier_score = (
        (labelled_pdf[~labelled_pdf.held_out].label.mean() - test_pdf.label) ** 2
    ).mean()
    recency = pd.to_datetime(
        test_pdf.last_used_date, format="%Y-%m-%d", errors="coerce"
    )
    assert roc_auc >= max(0.75, compute_roc_auc(test_pdf.label, recency))
    assert brier_score <= 0.85 * baseline_brier_score

    expected = (
        len(labelled_pdf) - len(test_pdf),
        len(test_pdf),
        roc_auc,
        brier_score,
        baseline_brier_score,
    )
    assert read_quality_metrics(spark, output_dir) == pytest.approx(expected, abs=1e-3)
    rescored_pdf = scored_pdf.merge(
        to_pandas(
            models.score_assignments(
                spark, input_dir, output_dir, CURRENT_REVIEW_POLICY
            )
        )
    )
    assert len(rescored_pdf) == len(scored_pdf) and np.allclose(
        rescored_pdf.probability, rescored_pdf.score
    )


@pytest.mark.parametrize("job", LABEL_QUERIES)
def test_labels_match_sql_and_holdout_labels_do_not_leak(spark, awkward, tmp_path, job):
    tables = organisations.make_edge_case_tables()
    for feed in ("review_decisions", "usage_events"):
        tables[feed] = [row for row in tables[feed] if row[1] is None or row[1] % 5]
    no_holdout_dir = organisations.write(tmp_path, tables)
    rows = sorted(as_tuples(JOBS[job](spark, awkward)))
    expected = sorted(as_tuples(run_sql(awkward, LABEL_QUERIES[job])))
    assert [row[:4] for row in rows] == [(*row, row[0] % 5 == 0) for row in expected]
    assert all(0 <= row[4] <= 1 for row in rows)
    no_holdout_rows = sorted(as_tuples(JOBS[job](spark, no_holdout_dir)))
    assert [row[4] for row in no_holdout_rows] == pytest.approx(
        [row[4] for row in rows], abs=1e-9
    )


def test_builds_assignment_holder_and_peer_features(spark, tidy):
    features_df = build_assignment_features(
        read_snapshot(spark, tidy), CURRENT_REVIEW_POLICY
    )
    assignment_df = features_df.where("employee_id = 11 AND entitlement_id = 1").drop(
        "employee_id", "entitlement_id"
    )
    assert {
        name: value for name, value in assignment_df.first().asDict().items() if value
    } == pytest.approx(
        {
            "leaver_finding": 1,
            "dormant_finding": 1,
            "own_application": 1,
            "idleness": np.log1p(400),
            "idleness_curve": (np.log1p(400) - 3.5) ** 2,
            "grant_age": np.log1p(974),
            "holder_breadth": np.log(2),
            "holder_idleness": np.log1p([400, 1]).mean(),
            "department_share": 9 / 12,
            "rarity": -np.log(9 / 12),
            "colleagues_idleness": np.log1p([180, 179, 400, 1, 1, 1, 1, 1]).mean(),
        }
    )


def test_revoke_probability_defaults_to_half_without_review_decisions(spark, tmp_path):
    input_dir = organisations.write(
        tmp_path, {**organisations.make_clean_tables(), "review_decisions": []}
    )
    assert (
        to_pandas(models.revocation_model(spark, input_dir)).revoke_probability.tolist()
        == [0.5] * 44
    )


def test_predicts_department_from_access(spark, tmp_path):
    predictions_pdf = to_pandas(
        models.mover_origin_model(spark, get_sample_tables_dir("sf0.01"), str(tmp_path))
    )
    test_pdf = predictions_pdf[
        predictions_pdf.held_out & (predictions_pdf.status == "active")
    ]
    accuracy = (test_pdf.predicted_department == test_pdf.department).mean()
    assert accuracy >= 0.9
    assert read_quality_metrics(spark, tmp_path) == pytest.approx(
        (len(test_pdf), accuracy)
    )


def test_origin_is_predicted_only_for_movers_and_excludes_current_department(
    spark, awkward
):
    rows = as_tuples(models.mover_origin_model(spark, awkward))
    sql = "SELECT employee_id FROM employees SEMI JOIN access_assignments USING (employee_id)"
    current_employees = as_tuples(
        run_sql(awkward, f"{sql} WHERE status IN ('active', 'mover')")
    )
    assert sorted(row[:1] for row in rows) == sorted(current_employees)
    train_departments = {
        department for _, _, department, held_out, _, _ in rows if not held_out
    }
    for employee_id, status, department, held_out, predicted, predicted_origin in rows:
        assert (
            held_out == (status == "mover" or employee_id % 5 == 0)
            and predicted in train_departments
        )
        if status == "mover":
            assert predicted_origin in train_departments - {
                department
            } and predicted in (department, predicted_origin)
        else:
            assert predicted_origin is None


def test_rare_entitlement_predicts_department_at_high_cardinality(spark):
    employees = [(i, "Robots", "active") for i in (1, 2, 3)] + [
        (4, "Lab", "active"),
        (5, "Lab", "active"),
    ]
    employees_df = spark.createDataFrame(
        employees, "employee_id bigint, department string, status string"
    )
    bulk_grants_df = spark.range(3 * 2**18).selectExpr(
        "1 + id % 3 AS employee_id", "id div 3 AS entitlement_id"
    )
    snapshot = Snapshot.of(
        employees_df,
        None,
        None,
        bulk_grants_df.union(spark.range(4, 6).selectExpr("id", "-1")),
    )
    assert (
        origin.predict_mover_origins(snapshot)
        .where("employee_id = 5")
        .first()
        .predicted_department
        == "Lab"
    )


def test_use_after_leaving_counts_only_events_after_termination_date(spark, tmp_path):
    tables = organisations.make_snapshot_from_profiles([("Sales", [1])] * 20)
    for employee_id, end_date in {
        1: "2026-12-31",
        2: "2026-09-01",
        3: None,
        4: "2026-08-31",
    }.items():
        tables["employees"][employee_id - 1] = (
            employee_id,
            "Gone",
            "Sales",
            "Clerk",
            "leaver",
            "2024-01-01",
            end_date,
        )
    ts = organisations.QUARTER_START
    tables["usage_events"] = [(i, i, 1, "success", ts, ts, None) for i in range(1, 21)]
    scores_df = models.access_anomaly_scores(
        spark, organisations.write(tmp_path, tables)
    )
    flagged_df = scores_df.where("use_after_leaving > 0").select(
        "employee_id", "main_signal"
    )
    assert as_tuples(flagged_df) == [(4, "use_after_leaving")]


def test_mover_origin_is_null_when_trained_only_on_current_department(spark, tmp_path):
    tables = organisations.make_snapshot_from_profiles([("Sales", [1]), ("Sales", [2])])
    tables["employees"][1] = (
        2,
        "Employee 2",
        "Sales",
        "Clerk",
        "mover",
        "2024-01-01",
        None,
    )
    rows = as_tuples(
        models.mover_origin_model(spark, organisations.write(tmp_path, tables))
    )
    assert (2, "mover", "Sales", True, "Sales", None) in rows


@pytest.mark.parametrize("tables", ["odd rows", "sample"])
def test_recommendations_are_eligible_and_beat_popularity_baseline(
    spark, folders, tmp_path, tables
):
    input_dir = folders[tables]
    sql = """
        SELECT employee_id, list_sort(list(entitlement_id))
        FROM access_assignments JOIN employees USING (employee_id) JOIN entitlements USING (entitlement_id)
        WHERE status = 'active' GROUP BY ALL
    """
    profiles = dict(as_tuples(run_sql(input_dir, sql)))
    holdout = {
        user: ids[user // 5 % len(ids)]
        for user, ids in profiles.items()
        if user % 5 == 0 and len(ids) > 1
    }
    train_profiles = {
        user: set(ids) - {holdout.get(user)} for user, ids in profiles.items()
    }
    holder_counts = Counter(
        entitlement for ids in train_profiles.values() for entitlement in ids
    )
    popularity_ranking = sorted(
        holder_counts,
        key=lambda entitlement: (-holder_counts[entitlement], entitlement),
    )

    rows = as_tuples(
        models.entitlement_recommendations(spark, input_dir, str(tmp_path))
    )
    recommendations_by_user = defaultdict(list)
    for user, *recommendation in sorted(rows):
        recommendations_by_user[user].append(recommendation)
    assert set(recommendations_by_user) <= set(train_profiles)
    hits = baseline_hits = 0
    for user, ids in train_profiles.items():
        eligible = [
            entitlement for entitlement in popularity_ranking if entitlement not in ids
        ]
        ranks, recommended, scores = (
            [row[i] for row in recommendations_by_user[user]] for i in range(3)
        )
        assert ranks == list(range(1, min(5, len(eligible)) + 1))
        assert len(set(recommended) & set(eligible)) == len(
            recommended
        ) and scores == sorted(scores, reverse=True)
        hits += holdout.get(user) in recommended
        baseline_hits += holdout.get(user) in eligible[:5]
    assert read_quality_metrics(spark, tmp_path) == (
        len(holdout),
        hits,
        hits / len(holdout),
    )
    if tables == "sample":
        assert hits >= baseline_hits + 0.2 * len(holdout)


def test_recommendations_match_exact_top_k_by_smoothed_share(spark, awkward):
    profiles_df = recommendations.build_holdout_profiles(read_snapshot(spark, awkward))
    employees = [
        brute_force.Person(*row) for row in as_tuples(profiles_df.drop("hidden"))
    ]

    def score(employee, entitlement):
        share = sum(entitlement in other.names for other in employees) / len(employees)
        for depth in (2, 3):
            peers = [
                other for other in employees if other[1:depth] == employee[1:depth]
            ]
            share = (
                sum(entitlement in other.names for other in peers) + 10 * share
            ) / (len(peers) + 10)
        return share

    rows = sorted(as_tuples(recommendations.recommend(profiles_df, 3)))
    candidates = {
        entitlement for employee in employees for entitlement in employee.names
    }
    for employee in employees:
        scores = {
            entitlement: score(employee, entitlement)
            for entitlement in candidates - set(employee.names)
        }
        top_scores = pytest.approx(sorted(scores.values(), reverse=True)[:3])
        assert [row[3] for row in rows if row[0] == employee.employee_id] == top_scores
        assert [
            scores[row[2]] for row in rows if row[0] == employee.employee_id
        ] == top_scores


@pytest.mark.parametrize("tables", ["odd rows", "sample"])
def test_cluster_inertia_is_within_tolerance_of_department_baseline(
    spark, folders, tmp_path, tables
):
    input_dir = folders[tables]
    employees = [
        employee
        for employee in brute_force.read_active_people(input_dir)
        if employee.names
    ]

    def squared_distances(groups):
        for members in groups.values():
            holder_counts = Counter(
                name for employee in members for name in employee.names
            )
            for employee in members:
                residuals = (
                    (name in employee.names) - count / len(members)
                    for name, count in holder_counts.items()
                )
                yield employee.employee_id, sum(residual**2 for residual in residuals)

    rows = as_tuples(models.access_clusters(spark, input_dir, str(tmp_path)))
    cluster_by_employee = {
        employee_id: cluster_id for employee_id, cluster_id, _ in rows
    }
    clusters = brute_force.group_people(
        employees, lambda employee: cluster_by_employee[employee.employee_id]
    )
    assert set(clusters) <= set(range(30))
    for profile_group in brute_force.group_people(
        employees, lambda employee: employee.names
    ).values():
        assert (
            len(
                {
                    cluster_by_employee[employee.employee_id]
                    for employee in profile_group
                }
            )
            == 1
        )
    assert {
        employee_id: distance for employee_id, _, distance in rows
    } == pytest.approx(dict(squared_distances(clusters)))
    baseline_distances = dict(
        squared_distances(
            brute_force.group_people(employees, lambda employee: employee.department)
        )
    )
    assert sum(row[2] for row in rows) <= 1.1 * sum(baseline_distances.values())
    assert sorted(as_tuples(read_published(spark, str(tmp_path), "roles"))) == sorted(
        (cluster_id, len(members), tuple(sorted(brute_force.role_of(members))))
        for cluster_id, members in clusters.items()
    )


@pytest.mark.parametrize("profiles", [[[1]], [[1, 2], [1, 2], [2, 3], [3]]])
def test_each_profile_gets_own_cluster_when_fewer_profiles_than_clusters(
    spark, tmp_path, profiles
):
    employees = [("Sales", profile) for profile in profiles]
    input_dir = organisations.write(
        tmp_path, organisations.make_snapshot_from_profiles(employees)
    )
    assert to_pandas(models.access_clusters(spark, input_dir)).distance.tolist() == [
        0
    ] * len(profiles)


def test_service_accounts_rank_in_top_percentile_of_anomaly_scores(spark):
    input_dir = get_sample_tables_dir("sf0.01")
    scores_pdf = to_pandas(models.access_anomaly_scores(spark, input_dir))
    service_accounts = run_sql(
        input_dir,
        "SELECT employee_id FROM employees WHERE job_title = 'Service Account'",
    )
    top_percentile_pdf = scores_pdf.nlargest(len(scores_pdf) // 100, "anomaly_score")
    assert set(service_accounts["employee_id"].to_pylist()) <= set(
        top_percentile_pdf.employee_id
    )


def test_anomaly_scores_cover_all_employees_and_flag_broad_access(spark, awkward):
    scores_pdf = to_pandas(models.access_anomaly_scores(spark, awkward)).set_index(
        "employee_id"
    )
    assert sorted(scores_pdf.index) == sorted(
        row[0] for row in organisations.make_edge_case_tables()["employees"]
    )
    assert (scores_pdf.anomaly_score >= 0).all()
    assert (
        scores_pdf.broad_access.idxmax() == 7
        and 7 in scores_pdf.anomaly_score.nlargest(5).index
    )
