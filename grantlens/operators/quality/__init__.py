"""Data quality validation and cleaning for constraints that source files cannot enforce."""
