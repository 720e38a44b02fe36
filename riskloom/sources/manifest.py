"""Change detection for job inputs, avoiding a data scan where possible.

Jobs include the ``fingerprint`` of their input in their settings, so a stale result is never reused after the input
changes. A DataFrame that is a simple view over files is identified by their paths, sizes and modification times.
Any other DataFrame has to be scanned.
"""

import hashlib
import re
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame

from riskloom.functions.sql import ident

_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
_REPARTITION_NODES = ("Repartition", "RepartitionByExpression")
_ROW_WISE_NODES = ("Project", "Filter", "Union")
_MAX_PLAN_STRING_FIELDS = 2**31 - 1


def build_manifest(df: DataFrame) -> DataFrame:
    """Return the current ``path``, ``length`` and ``modificationTime`` of each input file without opening it."""
    paths = [
        _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", unquote(uri)) for uri in df.inputFiles()
    ]
    return (
        df.sparkSession.read.format("binaryFile")
        .load(paths)
        .select("path", "length", "modificationTime")
    )


def fingerprint(df: DataFrame) -> str:
    """Return a hash that identifies the schema and contents of ``df``, independent of row order.

    Touched or copied files count as changed, which at worst causes an unnecessary recomputation.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    lineage = (
        _extract_file_lineage(plan.canonicalized()) if plan.deterministic() else None
    )
    return _digest(
        df.dtypes,
        (
            _row_checksum(df)
            if lineage is None
            else (lineage, _row_checksum(build_manifest(df)))
        ),
    )


def _extract_file_lineage(plan: Any) -> list | None:
    """Return the plan's lineage, or ``None`` unless it only scans, unions, filters, projects or repartitions files."""
    node_name = plan.nodeName()
    children = plan.children()
    if node_name == "LogicalRelation":
        relation = plan.relation()
        if relation.getClass().getSimpleName() != "HadoopFsRelation":
            return None
        return [
            relation.toString(),
            relation.schema().json(),
            sorted(relation.options().mkString("\0").split("\0")),
        ]
    if node_name in _REPARTITION_NODES:
        return _extract_file_lineage(children.apply(0))
    # The plan string does not include a UDF's code, which may have changed.
    if node_name not in _ROW_WISE_NODES or "UDF" in (
        node_desc := plan.simpleString(_MAX_PLAN_STRING_FIELDS)
    ):
        return None
    child_lineages = [
        _extract_file_lineage(children.apply(index)) for index in range(children.size())
    ]
    return None if None in child_lineages else [node_desc, *child_lineages]


def _row_checksum(df: DataFrame) -> tuple:
    """Return the row count and the sum of the row hashes, in a single scan without shuffling the rows."""
    # xxhash64 skips nulls, so hash a null flag per column to distinguish which columns are null.
    row_hash = f"xxhash64({', '.join(f'{ident(name)}, isnull({ident(name)})' for name in df.columns)})"
    return tuple(
        df.selectExpr("count(*)", f"sum(CAST({row_hash} AS decimal(28)))").first()
    )


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()
