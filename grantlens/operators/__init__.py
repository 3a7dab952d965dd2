"""Analyses implemented as DataFrame transformations, independent of storage paths."""
