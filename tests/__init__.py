"""Tests for the grantlens library."""
