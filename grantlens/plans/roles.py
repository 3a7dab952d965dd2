"""Jobs that mine a role for each department and plan its rollout."""

from pyspark.sql import DataFrame, SparkSession

from grantlens.operators.roles import adoption, department, variants
from grantlens.policy import CURRENT_REVIEW_POLICY, Policy
from grantlens.sources.snapshot import read_snapshot


def business_roles(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """Propose one baseline role per department and count the employees it fully covers."""
    return department.business_roles(read_snapshot(spark, input_dir), policy)


def active_access(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return active employees' assignments, the input to role mining."""
    return department.get_active_access(read_snapshot(spark, input_dir))


def department_headcount(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the active employees in each department."""
    return department.count_department_employees(read_snapshot(spark, input_dir))


def entitlement_holders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the active holders of each entitlement name in each department."""
    return department.count_entitlement_holders(read_snapshot(spark, input_dir))


def entitlement_coverage(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """Compute each entitlement name's coverage per department and whether it meets the role threshold."""
    return department.entitlement_coverage(read_snapshot(spark, input_dir), policy)


def role_entitlements(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """List the entitlement names in each department's role, with their coverage."""
    return department.get_role_entitlements(read_snapshot(spark, input_dir), policy)


def role_definitions(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """Return each proposed role's name, entitlements and size."""
    return department.build_role_definitions(read_snapshot(spark, input_dir), policy)


def role_members(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """List employees who hold every entitlement in their department's role and can be migrated immediately."""
    return department.find_role_members(read_snapshot(spark, input_dir), policy)


def role_gaps(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """List the grants each active employee is missing from their department's role."""
    return adoption.find_role_gaps(read_snapshot(spark, input_dir), policy)


def role_exceptions(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """Return the direct grants each active employee would retain outside their role."""
    return adoption.find_role_exceptions(read_snapshot(spark, input_dir), policy)


def mover_transition_plan(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """List the entitlements to grant and revoke for each mover."""
    return adoption.build_mover_transition_plan(read_snapshot(spark, input_dir), policy)


def role_threshold_sweep(
    spark: SparkSession,
    input_dir: str,
    percentages: tuple[int, ...] = (50, 60, 70, 80, 90, 100),
) -> DataFrame:
    """Compare the roles mined at different coverage thresholds to help choose a threshold."""
    return variants.sweep_role_thresholds(read_snapshot(spark, input_dir), percentages)


def layered_roles(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """Mine a company-wide base role with additional layers per department and job title."""
    return variants.build_layered_roles(read_snapshot(spark, input_dir), policy)


def roles_without_dormant_access(
    spark: SparkSession, input_dir: str, policy: Policy = CURRENT_REVIEW_POLICY
) -> DataFrame:
    """Check which role entitlements qualify only because of dormant access."""
    return variants.evaluate_roles_without_dormant_access(
        read_snapshot(spark, input_dir), policy
    )
