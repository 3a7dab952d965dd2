"""Reference SQL definitions of job outputs.

Each job whose result can be specified exactly has a ``<job>.sql`` file in the ``sql`` directory next to
its code. The queries target DuckDB and favour readability over scalability; the tests check job output
against them. They may reference the relations defined in ``common_relations.sql``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definitions() -> dict[str, str]:
    """Return a self-contained query over the raw tables for each job with a SQL definition, keyed by job name."""
    common_sql = (_PACKAGE_DIR / "common_relations.sql").read_text(encoding="utf-8")
    return {
        path.stem: f"{common_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(_PACKAGE_DIR.glob("**/sql/*.sql"))
    }
