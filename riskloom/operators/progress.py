"""Row count logging via observed metrics, collected during a job's own writes to avoid an extra scan."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from riskloom.functions.sql import Sql
from riskloom.operators.columns import log_shape


def observed(df: DataFrame, **metrics: Sql) -> tuple[DataFrame, Observation]:
    """Return ``df`` with its rows unchanged, and an ``Observation`` that collects ``metrics`` on its first action."""
    observation = Observation()
    return (
        df.observe(
            observation, *(expr(sql).alias(name) for name, sql in metrics.items())
        ),
        observation,
    )


@dataclass
class StageRowCounter:
    """Tracks row counts at several steps of a query plan to expose joins that drop or duplicate rows."""

    _stages: dict[str, tuple[DataFrame, Observation]] = field(default_factory=dict)

    def after(self, step: str, df: DataFrame, **metrics: Sql) -> DataFrame:
        """Register ``df`` as the output of ``step``, observing its row count as ``n_rows`` plus any extra ``metrics``."""
        self._stages[step] = observed(df, n_rows="count(*)", **metrics)
        return self._stages[step][0]

    def report(self) -> dict[str, dict[str, int]]:
        """Log each step's shape and return its metrics. Blocks until the plan has been executed."""
        metrics_by_step = {
            step: observation.get for step, (_, observation) in self._stages.items()
        }
        for step, (df, _) in self._stages.items():
            log_shape(metrics_by_step[step]["n_rows"], step, df)
        return metrics_by_step
