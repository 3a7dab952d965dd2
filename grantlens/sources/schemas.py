"""Input table schemas, keys and constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from grantlens.functions.dates import parse_iso_date


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of an input table.

    Source systems deliver dates as strings, some of them malformed. A table is *raw* while its dates
    are still strings, and *typed* once they are parsed.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    parents: Mapping[str, "Table"] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [column for column in self.columns if column not in self.optional]

    @property
    def dates(self) -> list[str]:
        """The names of the date columns."""
        return [column for column, dtype in self.columns.items() if dtype == "date"]

    @property
    def raw_columns(self) -> dict[str, str]:
        """The source column types, with dates as strings."""
        return {**self.columns, **dict.fromkeys(self.dates, "string")}

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Parse the date columns of a raw DataFrame. Malformed dates become null."""
        return (
            raw_df.withColumns(
                {column: parse_iso_date(column) for column in self.dates}
            )
            if self.dates
            else raw_df
        )


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in columns.items())


EMPLOYEES = Table(
    "employees",
    {
        "employee_id": "bigint",
        "name": "string",
        "department": "string",
        "job_title": "string",
        "status": "string",
        "hire_date": "date",
        "leave_date": "date",
    },
    key=("employee_id",),
    optional=("leave_date",),
)
APPLICATIONS = Table(
    "applications",
    {
        "app_id": "bigint",
        "app_name": "string",
        "owner_department": "string",
        "onboarded_date": "date",
        "status": "string",
    },
    key=("app_id",),
)
ENTITLEMENTS = Table(
    "entitlements",
    {"entitlement_id": "bigint", "app_id": "bigint", "entitlement_name": "string"},
    key=("entitlement_id",),
    parents={"app_id": APPLICATIONS},
)
ASSIGNMENTS = Table(
    "access_assignments",
    {
        "employee_id": "bigint",
        "entitlement_id": "bigint",
        "granted_date": "date",
        "last_used_date": "date",
    },
    key=("employee_id", "entitlement_id"),
    optional=("last_used_date",),
    parents={"employee_id": EMPLOYEES, "entitlement_id": ENTITLEMENTS},
)
SNAPSHOT_TABLES = (EMPLOYEES, APPLICATIONS, ENTITLEMENTS, ASSIGNMENTS)

# The composite key that identifies an employee-entitlement pair across tables.
ASSIGNMENT_KEY = list(ASSIGNMENTS.key)

# Dataset names of the four snapshot tables in an unvalidated extract.
EXTRACT_NAMES = {
    EMPLOYEES: "staged_employees",
    APPLICATIONS: "staged_applications",
    ENTITLEMENTS: "staged_entitlements",
    ASSIGNMENTS: "staged_assignments",
}

# Feeds have at-least-once, out-of-order delivery. Rows with the same key are duplicates.
USAGE_EVENTS = Table(
    "usage_events",
    {
        "event_id": "bigint",
        "employee_id": "bigint",
        "entitlement_id": "bigint",
        "outcome": "string",
        "event_time": "timestamp",
        "received_at": "timestamp",
        "user_agent": "string",
    },
    key=("event_id",),
    optional=("outcome", "user_agent"),
)
ACCESS_CHANGES = Table(
    "access_changes",
    {
        "change_id": "bigint",
        "employee_id": "bigint",
        "entitlement_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp",
        "received_at": "timestamp",
        "reason": "string",
    },
    key=("change_id",),
    optional=("reason",),
)
EMPLOYEE_CHANGES = Table(
    "employee_changes",
    {
        "change_id": "bigint",
        **EMPLOYEES.columns,
        "changed_at": "timestamp",
        "received_at": "timestamp",
    },
    key=("change_id",),
    optional=("leave_date",),
)
REVIEW_DECISIONS = Table(
    "review_decisions",
    {
        "review_id": "bigint",
        "employee_id": "bigint",
        "entitlement_id": "bigint",
        "reviewer_id": "bigint",
        "decision": "string",
        "decided_at": "timestamp",
        "remark": "string",
    },
    key=("review_id",),
    optional=("reviewer_id", "remark"),
)

# Segregation-of-duties rules: access levels that must not be held together. A null `app_id` matches any
# application, and a null `other_app_id` means the application in which the first level is held.
CONFLICTING_LEVELS = Table(
    "conflicting_levels",
    {
        "rule_id": "bigint",
        "level": "string",
        "other_level": "string",
        "app_id": "bigint",
        "other_app_id": "bigint",
    },
    key=("rule_id",),
    optional=("app_id", "other_app_id"),
)
