"""End-to-end jobs.  Each takes a session and the folder holding the resale tables
and returns the job's result DataFrame (writing its outputs first where the job's
purpose is to produce a table)."""
