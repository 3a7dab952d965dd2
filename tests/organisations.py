"""Test data builders for small organisations. All names, ids and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from grantlens.sources import schemas

Tables = dict[str, list[tuple]]

_FEEDS = (
    schemas.USAGE_EVENTS,
    schemas.ACCESS_CHANGES,
    schemas.EMPLOYEE_CHANGES,
    schemas.REVIEW_DECISIONS,
)
TABLES = {
    **{
        table.name: table
        for table in (*schemas.SNAPSHOT_TABLES, *_FEEDS, schemas.CONFLICTING_LEVELS)
    },
    **{name: table for table, name in schemas.EXTRACT_NAMES.items()},
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

QUARTER_START = datetime(2026, 9, 1, tzinfo=timezone.utc)
EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "null",
    "  padded  ",
    "comma, separated",
    'said "later"',
    '""',
    "back\\slash\\",
    "\\N",
    "two\nlines",
    "carriage\rreturn",
    "both\r\nkinds\r\n",
    "tab\tand\0nul",
    "#not a comment",
    "\ufeffmarked",
    "Ёлка ケ 𠀋 🙂",
    "long" * 3000,
]
INVALID_DATES = [
    "",
    "n/a",
    "0000-00-00",
    "0000-01-01",
    "14/03/2025",
    "2025-4-7",
    "2026-02-30",
    "2025-02-29",
    "2025-13-01",
    "2026",
    " 2025-01-14",
    "2025-01-14\n",
    "2025-01-14 08:15:00",
    "２０２５-01-14",
]


def write(output_dir: Path, tables: Tables) -> str:
    """Write each table to a single Parquet file and return the directory path."""
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the table's raw schema, with dates as strings."""
    columns = TABLES[table_name].raw_columns
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema), path
    )


def make_snapshot_from_profiles(profiles: list[tuple[str, list[int]]]) -> Tables:
    """Build a snapshot with one active clerk per (department, entitlement ids) pair, numbered from 1."""
    all_entitlement_ids = sorted(
        {
            entitlement_id
            for _, entitlement_ids in profiles
            for entitlement_id in entitlement_ids
        }
    )
    return {
        "employees": [
            (
                employee_id,
                f"Employee {employee_id}",
                department,
                "Clerk",
                "active",
                "2024-01-01",
                None,
            )
            for employee_id, (department, _) in enumerate(profiles, start=1)
        ],
        "applications": [(1, "Suite", "IT Ops", "2024-01-01", "active")],
        "entitlements": [
            (entitlement_id, 1, f"Suite - {entitlement_id:04d}")
            for entitlement_id in all_entitlement_ids
        ],
        "access_assignments": [
            (employee_id, entitlement_id, "2024-01-01", "2026-08-31")
            for employee_id, (_, entitlement_ids) in enumerate(profiles, start=1)
            for entitlement_id in entitlement_ids
        ],
    }


def make_clean_tables() -> Tables:
    """Build a snapshot of twenty employees and eight applications that covers each audit rule."""
    employees = {
        **dict.fromkeys(range(1, 11), ("Finance", "active", None)),
        11: ("Finance", "leaver", "2025-06-30"),
        12: ("Sales", "leaver", None),
        13: ("Sales", "leaver", "2025-01-15"),
        14: ("Finance", "mover", None),
        **dict.fromkeys((15, 16), ("Sales", "active", None)),
        **dict.fromkeys(range(17, 21), ("Legal", "active", None)),
    }
    applications = {
        1: ("Ledger", "Finance", "active"),
        2: ("Chat", "IT Ops", "active"),
        3: ("CRM", "Sales", "active"),
        4: ("Deeds", "Legal", "retired"),
        5: ("Campaigns", "Marketing", "active"),
        6: ("Quotes", "Sales", "active"),
        7: ("Archive", "Legal", "retired"),
        8: ("Empty", "IT Ops", "active"),
    }
    entitlements = {
        1: (1, "User", [1, 2, 3, 4, 5, 6, 7, 11, 14]),
        2: (1, "Admin", [1, 2, 3, 4, 5, 6, 14]),
        3: (2, "User", [2, 3, 4, 5, 14]),
        4: (2, "User", [5, 6, 7, 8, 9]),
        5: (3, "User", [14, 15]),
        6: (3, "Admin", [16]),
        7: (4, "User", [18, 19, 20]),
        8: (4, "Admin", [17, 19, 20]),
        9: (4, "Reader", [17, 18, 20]),
        10: (4, "Editor", [17, 18, 19]),
        11: (5, "User", [14]),
        12: (6, "User", [11, 12]),
        13: (7, "User", []),
    }
    last_used = {
        (1, 1): "2026-03-05",
        (2, 1): "2026-03-06",
        (3, 1): None,
        (11, 1): "2025-07-28",
    }
    return {
        "employees": [
            (
                employee_id,
                f"Employee {employee_id}",
                department,
                "Analyst",
                status,
                "2024-01-01",
                leave_date,
            )
            for employee_id, (department, status, leave_date) in employees.items()
        ],
        "applications": [
            (app_id, name, owner, "2024-01-01", status)
            for app_id, (name, owner, status) in applications.items()
        ],
        "entitlements": [
            (entitlement_id, app_id, f"{applications[app_id][0]} - {level}")
            for entitlement_id, (app_id, level, _) in entitlements.items()
        ],
        "access_assignments": [
            (
                employee_id,
                entitlement_id,
                "2024-01-01",
                last_used.get((employee_id, entitlement_id), "2026-08-31"),
            )
            for entitlement_id, (_, _, employee_ids) in entitlements.items()
            for employee_id in employee_ids
        ],
    }


def make_edge_case_tables(seed: int = 0) -> Tables:
    """Generate all tables from low-cardinality values so ties, duplicates and boundary cases are common."""
    generator = _EdgeCaseGenerator(seed)
    snapshot = generator.snapshot()
    extract = {
        name: generator.damaged(snapshot[table.name])
        for table, name in schemas.EXTRACT_NAMES.items()
    }
    return {
        **snapshot,
        **extract,
        **generator.feeds(snapshot["access_assignments"]),
        "conflicting_levels": generator.rules(),
    }


def make_skewed_tables(num_rows: int = 9000) -> Tables:
    """Generate the edge-case tables with enough extra rows for one account to make it a hot key."""
    tables = make_edge_case_tables()
    rng = random.Random(0)
    employee_id, entitlement_id = tables["access_assignments"][0][:2]
    for row_id in range(10_000, 10_000 + num_rows):
        used_at, changed_at = (
            QUARTER_START + timedelta(minutes=rng.randrange(num_rows)) for _ in range(2)
        )
        record = (
            "Busy",
            "Claims",
            "Clerk",
            rng.choice(["active", "leaver"]),
            "2024-01-01",
            None,
        )
        change_type = rng.choice(["grant", "revoke"])
        tables["usage_events"].append(
            (row_id, employee_id, entitlement_id, "success", used_at, used_at, None)
        )
        tables["access_changes"].append(
            (
                row_id,
                employee_id,
                entitlement_id,
                change_type,
                changed_at,
                changed_at,
                None,
            )
        )
        tables["employee_changes"].append(
            (row_id, employee_id, *record, changed_at, changed_at)
        )
        tables["access_assignments"].append(
            (employee_id, row_id, "2024-01-01", "2025-01-01")
        )
        tables["staged_assignments"].append(
            (employee_id, entitlement_id, "2024-01-01", f"day {row_id % 50}")
        )
    return tables


class _EdgeCaseGenerator(random.Random):
    PEOPLE = [-10, -7, 0, *range(1, 86), 2**32 + 4, 2**53 + 3, 2**63 - 3]
    ENTITLEMENTS = [-3, *range(1, 26), 2**40, 2**63 - 1]
    LARGE_DEPARTMENTS = ["Claims", "IT Ops", "Études", "R/D, =%"]
    SMALL_DEPARTMENTS = [
        "claims",
        "Claims ",
        "it ops",
        "E\u0301tudes",
        "",
        "NULL",
        "𠀋" * 120,
        "Ａ",
    ]
    STATUSES = (
        ["active"] * 14 + ["leaver"] * 3 + ["mover"] * 3 + ["LEAVER", "active ", ""]
    )
    LEVELS = [
        "Member",
        "Member",
        "Administrator",
        "Test - Approver",
        " - ",
        "𠀋",
        "Ａ",
        "a\nb ",
    ]

    def snapshot(self) -> Tables:
        employees = [self.employee(employee_id) for employee_id in self.PEOPLE]
        statuses = ["active"] * 4 + ["retired", "Retired"]
        applications = [
            (
                app_id,
                self.choice(EDGE_CASE_TEXTS),
                self.department(),
                self.day(),
                self.choice(statuses),
            )
            for app_id in range(1, 15)
        ]
        applications.append((15, "Ownerless", "No Staff", "2020-01-01", "active"))
        entitlements = [
            (
                entitlement_id,
                app_id,
                (
                    f"App {app_id % 7} - {self.choice(self.LEVELS)}"
                    if entitlement_id > 2
                    else ""
                ),
            )
            for entitlement_id in self.ENTITLEMENTS
            for app_id in [self.choice([*range(1, 11), 15, 99])]
        ]
        common_entitlements = {
            name: self.sample(self.ENTITLEMENTS, 5) + [3, 4]
            for name in self.LARGE_DEPARTMENTS
        }
        assignees = [(row[0], row[2]) for row in employees if self.random() > 0.06] + [
            (999, "Claims")
        ]
        assignments = [
            (employee_id, entitlement_id, self.day(), self.maybe(self.day(), 0.15))
            for employee_id, department in assignees
            for entitlement_id in [*self.ENTITLEMENTS, 777]
            if self.random()
            < (
                0.86
                if entitlement_id in common_entitlements.get(department, [3])
                or employee_id == 7
                else 0.05
            )
        ]
        return {
            "employees": employees,
            "applications": applications,
            "entitlements": entitlements,
            "access_assignments": assignments,
        }

    def feeds(self, assignments: list[tuple]) -> Tables:
        assignment_keys = [row[:2] for row in self.sample(assignments, 120)]
        assignment_keys += [
            (self.choice([*self.PEOPLE, 500, 501]), self.choice(self.ENTITLEMENTS))
            for _ in range(60)
        ]
        assignment_keys += [assignment_keys[0]] * 60 + [
            (assignment_keys[0][0], 777)
        ] * 20

        def make_key() -> tuple:
            return tuple(self.maybe(value) for value in self.choice(assignment_keys))

        def make_timestamps() -> tuple:
            event_time = self.instant()
            return self.maybe(event_time), event_time + timedelta(
                seconds=self.choice([-5, 2, 3600, 3601, 900_000])
            )

        def make_note() -> str | None:
            return self.maybe(self.choice(EDGE_CASE_TEXTS[:-1]), 0.5)

        def make_employee() -> tuple:
            record = self.employee(
                self.choice([*self.PEOPLE[::2], 500, 501, 501, 3, 3, 3, 3])
            )
            status = self.choice(["active", "active", "mover", "leaver", "Leaver"])
            return tuple(
                self.maybe(value, 0.02) for value in (*record[:4], status, *record[5:])
            )

        def make_decision() -> tuple:
            decisions = ["keep"] * 5 + ["revoke"] * 5 + ["Revoke", "defer", None]
            return self.maybe(self.randrange(4)), self.choice(decisions)

        outcomes = ["success"] * 10 + ["denied"] * 6 + ["SUCCESS", "timeout", None]
        change_types = ["grant"] * 8 + ["revoke"] * 8 + ["GRANT", "extend", None]
        return {
            "usage_events": self.feed(
                1500,
                lambda: (
                    *make_key(),
                    self.choice(outcomes),
                    *make_timestamps(),
                    make_note(),
                ),
            ),
            "access_changes": self.feed(
                500,
                lambda: (
                    *make_key(),
                    self.choice(change_types),
                    *make_timestamps(),
                    make_note(),
                ),
            ),
            "employee_changes": self.feed(
                140, lambda: (*make_employee(), *make_timestamps())
            ),
            "review_decisions": self.feed(
                250,
                lambda: (
                    *make_key(),
                    *make_decision(),
                    make_timestamps()[0],
                    make_note(),
                ),
            ),
        }

    def rules(self) -> list[tuple]:
        levels = ["Member", "Member", "Administrator", "Approver", "", "member", None]
        app_ids = [None, None, *range(1, 6)]
        return [
            (rule_id, *self.choices(levels, k=2), *self.choices(app_ids, k=2))
            for rule_id in range(300)
        ]

    def feed(self, count: int, make_values) -> list[tuple]:
        rows = [(row_id, *make_values()) for row_id in range(count)]
        rows += self.choices(rows, k=count // 5)
        self.shuffle(rows)
        return rows

    def damaged(self, rows: list[tuple]) -> list[tuple]:
        sampled_rows = [row for row in rows if self.random() > 0.08]
        conflicting_rows = [
            row[:2] + self.choice(rows)[2:]
            for row in self.choices(sampled_rows, k=len(sampled_rows) // 5)
        ]
        rows_with_nulls = [
            tuple(self.maybe(value, 0.03) for value in row)
            for row in sampled_rows + conflicting_rows
        ]
        return (
            rows_with_nulls
            + self.choices(rows_with_nulls, k=len(rows_with_nulls) // 5)
            + [(None,) * len(rows[0])] * 2
        )

    def employee(self, employee_id: int) -> tuple:
        title = self.choice(["Clerk", "Clerk", "Planner", ""])
        status = self.choice(self.STATUSES)
        leave_date = self.maybe(self.day(), 0.3)
        return (
            employee_id,
            self.choice(EDGE_CASE_TEXTS),
            self.department(),
            title,
            status,
            self.day(),
            leave_date,
        )

    def department(self) -> str:
        return self.choice(self.LARGE_DEPARTMENTS * 8 + self.SMALL_DEPARTMENTS)

    def day(self) -> str:
        if self.random() < 0.1:
            return self.choice(INVALID_DATES)
        days_ago = [
            -20,
            0,
            1,
            29,
            30,
            60,
            88,
            89,
            90,
            165,
            166,
            179,
            180,
            181,
            365,
            900,
        ]
        return (date(2026, 9, 1) - timedelta(days=self.choice(days_ago))).isoformat()

    def instant(self) -> datetime:
        # The day offsets cover both quarter boundaries, two-week gaps and a daylight saving transition.
        return QUARTER_START + timedelta(
            days=self.choice([-1, 0, 1, 14, 15, 47, 61, 75, 90, 91]),
            minutes=self.choice([0, 0, 0, 5, 10, 40, 70, 130, 270, 300]),
            microseconds=self.choice([0, 0, 0, 0, 1, -1]),
        )

    def maybe(self, value, null_probability: float = 0.03):
        return None if self.random() < null_probability else value
