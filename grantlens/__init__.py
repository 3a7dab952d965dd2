"""Access reviews and role mining on Apache Spark."""

from grantlens.policy import Policy
from grantlens.session import build_session
from grantlens.sources.snapshot import Snapshot, read_extract, read_snapshot

__all__ = ["Policy", "Snapshot", "build_session", "read_extract", "read_snapshot"]
