"""Reconstruct post-snapshot history from the access and employee change feeds."""
