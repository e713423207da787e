"""Structured Streaming jobs.

Each job takes input streams, output locations and a checkpoint directory (``progress``), and returns the started query.
Restarting with the same directory resumes without data loss or duplicates. If ``every`` is set, the job keeps running
at that trigger interval; otherwise it processes the available data and stops.
"""
