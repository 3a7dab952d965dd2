"""Brute-force reference implementations of the mining algorithms, using Python sets."""

from collections import Counter, defaultdict
from typing import NamedTuple

from tests.support import as_tuples, run_sql


class Person(NamedTuple):
    employee_id: int
    department: str
    job_title: str
    names: frozenset[str]


def read_active_people(input_dir: str) -> list[Person]:
    sql = """
        SELECT employee_id, department, job_title, list(entitlement_name)
        FROM employees
        LEFT JOIN access_assignments USING (employee_id)
        LEFT JOIN entitlements USING (entitlement_id)
        WHERE status = 'active'
        GROUP BY ALL
    """
    return [
        Person(*row[:3], frozenset(row[3]) - {None})
        for row in as_tuples(run_sql(input_dir, sql))
    ]


def group_people(people, key) -> dict:
    groups = defaultdict(list)
    for person in people:
        groups[key(person)].append(person)
    return groups


def role_of(members: list[Person]) -> frozenset[str]:
    holder_counts = Counter(name for person in members for name in person.names)
    return frozenset(
        name for name, count in holder_counts.items() if 10 * count >= 7 * len(members)
    )


def frequent_entitlement_sets(people: list[Person]) -> list[tuple]:
    closed_sets = set()
    for names in {person.names for person in people}:
        closed_sets |= {names} | {names & other for other in closed_sets}
    support_counts = (
        (names, sum(names <= person.names for person in people))
        for names in closed_sets
    )
    return [
        (tuple(sorted(names)), len(names), support)
        for names, support in support_counts
        if len(names) > 1 and support >= 5 and 100 * support >= len(people)
    ]


def jointly_held_roles(people: list[Person]) -> list[tuple]:
    rows = []
    for department, members in group_people(
        people, lambda person: person.department
    ).items():
        role, holders = [], members
        while candidate_counts := Counter(
            name for person in holders for name in person.names - set(role)
        ):
            name = min(
                candidate_counts,
                key=lambda candidate: (-candidate_counts[candidate], candidate),
            )
            if 10 * candidate_counts[name] < 7 * len(members):
                break
            role.append(name)
            holders = [person for person in holders if name in person.names]
            rows.append((department, len(role), name, len(holders), len(members)))
    return rows


def greedy_role_cover(people: list[Person]) -> list[tuple]:
    groups = [
        *group_people(people, lambda person: person.department).values(),
        *group_people(
            people, lambda person: (person.department, person.job_title)
        ).values(),
    ]
    pairs_by_role = {
        role: {
            (person.employee_id, name)
            for person in people
            if role <= person.names
            for name in role
        }
        for role in map(role_of, groups)
    }
    rows, covered = [], set()
    while len(rows) < 20 and any(pairs - covered for pairs in pairs_by_role.values()):
        best_role = min(
            pairs_by_role,
            key=lambda role: (
                -len(pairs_by_role[role] - covered),
                len(role),
                sorted(role),
            ),
        )
        pairs = pairs_by_role[best_role]
        rows.append(
            (
                len(rows) + 1,
                tuple(sorted(best_role)),
                len(pairs) // len(best_role),
                len(pairs - covered),
            )
        )
        covered |= pairs
    return rows


def refined_role_groups(people: list[Person], max_passes: int = 10) -> list[tuple]:
    group_by_person, nearest = {person: person.department for person in people}, {}
    for _ in range(max_passes):
        roles = {
            name: role_of(members)
            for name, members in group_people(people, group_by_person.get).items()
        }
        nearest = {
            person: min(
                (len(person.names ^ roles[name]), name != group_by_person[person], name)
                for name in roles
            )
            for person in people
        }
        group_by_person = {person: name for person, (_, _, name) in nearest.items()}
        if not any(moved for _, moved, _ in nearest.values()):
            break
    return [
        (*person[:2], name, distance) for person, (distance, _, name) in nearest.items()
    ]


def access_profile_families(people: list[Person]) -> list[tuple]:
    rows, unvisited = [], {person for person in people if person.names}
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {
                other
                for other in unvisited
                if other.department == member.department
                and len(other.names ^ member.names) <= 1
            }
            unvisited -= neighbours
            component.extend(neighbours)
        rows += [
            (*member[:2], min(component).employee_id, len(component))
            for member in component
        ]
    return rows
