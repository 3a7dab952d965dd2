-- Applications without an active holder.
SELECT * FROM unused_application
