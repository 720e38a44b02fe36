"""Row-level SQL expression builders.

These functions take and return Spark SQL strings for use with ``selectExpr``, ``where``, ``F.expr`` or
``spark.sql``. A table with hundreds of derived columns then needs one JVM call per column instead of several
per arithmetic operator, which saves seconds of planning time on every job.
"""
