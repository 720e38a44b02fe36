"""Detect and redact credentials in pure Spark SQL, using known patterns and statistical randomness tests."""

from riskloom.llm.secrets.scan import PATTERN_KINDS, find_secrets, redact_secrets

__all__ = ["PATTERN_KINDS", "find_secrets", "redact_secrets"]
