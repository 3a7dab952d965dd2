"""Detection of inconsistent department spellings.

Audits use exact string matching, so ``it ops`` counts as a separate department: it gets its own role, and
its applications are not exempt for movers. This report lists the values to correct at the source.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.distributed.joins import union_by_name
from grantlens.sources.snapshot import Snapshot


def department_misspellings(snapshot: Snapshot) -> DataFrame:
    """Find spellings that differ from a more common one only in case, surrounding spaces or Unicode form."""
    department_references = [
        snapshot.employees.select("department", "employee_id"),
        snapshot.applications.select(
            F.col("owner_department").alias("department"), "app_id"
        ),
    ]
    spelling_counts = (
        union_by_name(department_references)
        .groupBy("department")
        .agg(
            F.count("employee_id").alias("employees"),
            F.count("app_id").alias("applications"),
        )
    )
    collated_window = Window.partitionBy(F.collate(F.trim("department"), "UNICODE_CI"))
    frequency_window = collated_window.orderBy(
        (F.col("employees") + F.col("applications")).desc(), "department"
    )
    canonical_spelling = (
        F.first("department").over(frequency_window).alias("usual_spelling")
    )
    return spelling_counts.select(
        "department", canonical_spelling, "employees", "applications"
    ).filter(F.col("department") != F.col("usual_spelling"))
