"""Quality filtering in pure Spark SQL: fixed rules, then robust outlier detection per language and source."""

from riskloom.llm.quality.rules import assess_quality

__all__ = ["assess_quality"]
