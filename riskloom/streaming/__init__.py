"""Structured Streaming jobs that incrementally update stored tables from the delivery feed.

Each module exposes ``start``, which takes the streaming feed and an output directory, and ``read``. Results are
independent of arrival order and micro-batch boundaries. Late data is always accepted, so there are no
watermarks. A job restarted with the same output directory resumes without data loss or duplicates.
"""
