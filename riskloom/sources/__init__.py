"""Readers and writers. Paths are passed as arguments and may be on any Hadoop-compatible file system."""
