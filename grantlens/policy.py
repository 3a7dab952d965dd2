"""Source system codes and configurable access review rules."""

from dataclasses import dataclass
from datetime import date, timedelta

# Source system codes. Comparisons are case- and whitespace-sensitive.
ACTIVE = "active"
LEAVER = "leaver"
MOVER = "mover"
RETIRED = "retired"
GRANT, REVOKE, KEEP = "grant", "revoke", "keep"
SUCCESS, DENIED = "success", "denied"


@dataclass(frozen=True)
class Policy:
    """Configuration for audit findings and role mining.

    Attributes:
        as_of: The review date, used as the reference for age calculations.
        dormant_days: Access unused for at least this many days is dormant.
        exempt_owners: Departments that own company-wide applications, to which movers may retain access.
        role_threshold: Minimum fraction of a group that must hold an entitlement name to include it in the role.
    """

    as_of: date = date(2026, 9, 1)
    dormant_days: int = 180
    exempt_owners: tuple[str, ...] = ("IT Ops",)
    role_threshold: float = 0.70

    def __post_init__(self) -> None:
        if self.dormant_days < 0:
            raise ValueError(
                f"dormant_days must not be negative, got {self.dormant_days}"
            )
        if not 0 <= self.role_threshold <= 1:
            raise ValueError(
                f"role_threshold must lie between 0 and 1, got {self.role_threshold}"
            )
        if isinstance(self.exempt_owners, str):
            raise TypeError(
                "exempt_owners must be a sequence of departments, not one string"
            )

    @property
    def dormant_cutoff(self) -> date:
        """The latest last-used date that counts as dormant."""
        return self.as_of - timedelta(days=self.dormant_days)


CURRENT_REVIEW_POLICY = Policy()
NEXT_REVIEW_POLICY = Policy(as_of=date(2026, 12, 1))
