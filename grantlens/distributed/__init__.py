"""Utilities that keep work balanced across tasks, even on heavily skewed data."""
