"""Streaming jobs that incrementally update tables from the feeds.

Records and their duplicates can arrive arbitrarily late, and an audit must account for both, so no
job uses a watermark to drop late data. State is stored in Parquet tables sorted by time or employee,
and each micro-batch reads only the ranges it needs.

Every job takes an output directory for its tables and checkpoint. Restarting with the same directory
resumes from that checkpoint. Results are independent of arrival order, batch boundaries and restarts.
Use a new output directory for each new snapshot.
"""
