"""Identify access that should be revoked and summarize it for those responsible for remediation."""
