"""Models trained on access, usage and review decisions."""
