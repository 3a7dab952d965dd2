"""Set containment join between profiles and roles that avoids a cross join.

Each role is indexed by its *anchor*, its least frequent entitlement name. Any profile that contains the
role also contains the anchor, so an equi-join on the anchor finds every match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.functions.sets import contains_all, collect_sorted_set
from grantlens.operators.roles.profiles import meets_role_threshold


def build_anchored_roles(
    holder_counts: DataFrame, group_columns: Sequence[str], threshold: float
) -> DataFrame:
    """Derive each group's `role` and `anchor` from its holder counts, omitting groups with no role."""
    frequency = F.sum("holders").over(Window.partitionBy("entitlement_name"))
    rarest_name = F.min_by(
        "entitlement_name", F.struct("popularity", "entitlement_name")
    )
    return (
        holder_counts.filter(meets_role_threshold(threshold))
        .withColumn("popularity", frequency)
        .groupBy(*group_columns)
        .agg(
            collect_sorted_set("entitlement_name").alias("role"),
            rarest_name.alias("anchor"),
        )
    )


def match_profiles_to_roles(profiles: DataFrame, roles: DataFrame) -> DataFrame:
    """Join each profile to every anchored role that it fully contains."""
    exploded_profiles = profiles.withColumn("anchor", F.explode("names"))
    return lookup(exploded_profiles, roles, "anchor").filter(
        contains_all("names", "role")
    )
