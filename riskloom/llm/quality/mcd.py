"""Minimum covariance determinant (MCD) estimates for many cohorts at once, in Spark SQL.

The MCD of a cohort is the mean and covariance of the fixed fraction of its rows whose covariance has the smallest
determinant. It is approximated by concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): select the rows
nearest to the current estimate and re-estimate. Two deterministic initializations run in parallel, the sample moments
and a diagonal covariance centered on the medians, and the fit with the smaller determinant is selected. A variance
floor keeps the matrix nonsingular when most rows are equal, as in the regularized MCD of Boudt et al. (2020).

Each step is one partial aggregation, so no cohort is ever sorted or loaded into a single task. Moments are summed over
narrow distance buckets (shells), and the bucket at the support cutoff is weighted fractionally, which also handles ties.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame

from riskloom.functions.sql import Sql, literal, sum_preceding, over_clause
from riskloom.llm.quality import chi_squared
from riskloom.operators import joins
from riskloom.operators.columns import aggregate, with_columns
from riskloom.operators.ranking import deduplicate_by_key
from riskloom.runtime import stage

SHELLS_PER_DOUBLING = 16
_FIT_KEY = ("cohort", "start")
_ESTIMATE_COLS = ("centre", "precision", "log_det", "scatter", "n_rows")


@dataclass(frozen=True)
class MinCovDet:
    """MCD estimator for rows with a ``cohort`` ID and a ``point`` array of ``len(floors)`` doubles.

    ``floors`` holds the minimum standard deviation of each coordinate, and ``support`` is the fraction of a cohort
    used for its estimate. A fit has converged once a step reduces its log determinant by less than
    ``tolerance``.
    """

    floors: Sequence[float]
    support: float = 0.75
    tolerance: float = 1e-3

    def fit(self, points: DataFrame) -> joins.LookupTable:
        """Return ``n_rows``, the ``centre`` and the row-major covariance matrix ``scatter`` for each ``cohort``.

        Also includes the covariance's inverse (``precision``) and log determinant (``log_det``).
        """
        active_fits = stage(self._starts(points))
        n_fits = active_fits.count()
        row_bytes = 16 * (len(self.floors) + 2) ** 2
        can_broadcast = (
            n_fits <= joins.BROADCAST_ROWS
            and n_fits * row_bytes <= joins.BROADCAST_BYTES
        )
        converged_fits = []
        while not converged_fits or not active_fits.isEmpty():
            fits = stage(
                self._concentrate(
                    joins.LookupTable(active_fits, can_broadcast).attach(
                        points, ["cohort"], "inner"
                    )
                )
            )
            converged_fits.append(fits.where("settled"))
            active_fits = fits.where("NOT settled")
        best_fits = deduplicate_by_key(
            reduce(DataFrame.union, converged_fits), ["cohort"], ["log_det", "start"]
        )
        return joins.LookupTable(
            best_fits.select("cohort", *_ESTIMATE_COLS), can_broadcast
        )

    def fit_nested(
        self, points: DataFrame, depth: int, prior_rows: float
    ) -> joins.LookupTable:
        """Return the ``centre`` and ``precision`` of each leaf ``cohort``, shrunk toward its ancestors.

        The ``circles`` column lists a row's ``depth`` cohorts from root to leaf. Every cohort is fitted regardless of
        size, then pooled with ``prior_rows`` pseudo-observations that follow its parent's estimate. The weight of a
        cohort's own data therefore grows smoothly with its row count, with no minimum size cutoff.
        """
        fits = self.fit(points.selectExpr("explode(circles) AS cohort", "point"))
        unpooled = joins.LookupTable(
            stage(fits.table.select("cohort", "n_rows", "centre", "scatter")),
            fits.small,
        )
        n_dims = len(self.floors)
        weight = f"(n_rows / (n_rows + {literal(float(prior_rows))}))"
        delta_product = " * ".join(
            f"(centre[{index}] - wider.centre[{index}])"
            for index in (f"int(at div {n_dims})", f"at % {n_dims}")
        )
        pooled_exprs = {
            "centre": f"transform(centre, (x, at) -> {weight} * x + (1 - {weight}) * wider.centre[at])",
            "scatter": f"transform(scatter, (x, at) -> {weight} * x"
            f" + (1 - {weight}) * (wider.scatter[at] + {weight} * {delta_product}))",
        }
        estimates = unpooled.attach(
            points.select("circles").distinct(), {"cohort": "circles[0]"}
        )
        for level in range(1, depth):
            parent_estimates = estimates.selectExpr(
                "circles", "struct(centre, scatter) AS wider"
            )
            estimates = with_columns(
                unpooled.attach(parent_estimates, {"cohort": f"circles[{level}]"}),
                pooled_exprs,
            )
        leaf_estimates = self._inverted(estimates).selectExpr(
            f"circles[{depth - 1}] AS cohort", "centre", "precision"
        )
        return joins.LookupTable(stage(leaf_estimates), fits.small)

    @property
    def squared_distance(self) -> Sql:
        """SQL for the squared Mahalanobis distance of ``point``, for rows joined to an estimate."""
        terms = (
            f"{1 + (i != j)} * precision[{i * len(self.floors) + j}]"
            f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
            for i, j in combinations_with_replacement(self._axes, 2)
        )
        return f"abs({' + '.join(terms)})"

    @property
    def _axes(self) -> range:
        return range(len(self.floors))

    @property
    def _moments(self) -> dict[str, Sql]:
        products = {
            f"m{i}_{j}": f"point[{i}] * point[{j}]"
            for i, j in combinations_with_replacement(self._axes, 2)
        }
        return {f"m{i}": f"point[{i}]" for i in self._axes} | products

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build the initial estimates. Medians use quantized values to bound the size of the aggregation buffer."""
        grid_steps = [literal(floor / 8) for floor in self.floors]
        medians = ", ".join(
            f"median(rint(point[{i}] / {step})) * {step}"
            for i, step in enumerate(grid_steps)
        )
        means = {name: f"avg({moment})" for name, moment in self._moments.items()}
        initial_estimates = f"stack(2, 0, {self._mean()}, {self._scatter(1.0)}, 1, medians, {self._scatter(0.0)})"
        summary = aggregate(
            points, ["cohort"], means | {"medians": f"array({medians})"}
        )
        estimates = summary.selectExpr(
            "cohort", f"{initial_estimates} AS (start, centre, scatter)"
        )
        return self._inverted(estimates).selectExpr(
            *_FIT_KEY, "centre", "precision", "double('inf') AS log_det"
        )

    def _concentrate(self, points: DataFrame) -> DataFrame:
        bucket = f"floor({SHELLS_PER_DOUBLING} * log2({self.squared_distance} + 0.01D))"
        sums = {name: f"sum({moment})" for name, moment in self._moments.items()}
        buckets = aggregate(
            points.selectExpr(
                *_FIT_KEY, "log_det AS before", "point", f"{bucket} AS shell"
            ),
            [*_FIT_KEY, "before", "shell"],
            sums | {"n": "count(*)"},
        )
        remaining_support = f"{literal(self.support)} * sum(n) {over_clause(_FIT_KEY)} - {sum_preceding('n', _FIT_KEY, 'shell')}"
        weighted = buckets.selectExpr(
            "*", f"greatest(0D, least(1D, ({remaining_support}) / n)) AS weight"
        )
        means = {
            name: f"sum(weight * {name}) / sum(weight * n)" for name in self._moments
        }
        estimates = aggregate(
            weighted, [*_FIT_KEY, "before"], means | {"n_rows": "sum(n)"}
        ).selectExpr(
            *_FIT_KEY,
            "before",
            "n_rows",
            f"{self._mean()} AS centre",
            f"{self._scatter(self._consistency())} AS scatter",
        )
        has_converged = f"NOT log_det < before - {literal(self.tolerance)} AS settled"
        return self._inverted(estimates).selectExpr(
            *_FIT_KEY, *_ESTIMATE_COLS, has_converged
        )

    def _consistency(self) -> float:
        """Return the consistency factor, which corrects for trimming understating the covariance of normal data."""
        n_dims = len(self.floors)
        return self.support / chi_squared.cdf(
            chi_squared.quantile(self.support, n_dims), n_dims + 2
        )

    def _mean(self) -> Sql:
        return f"array({', '.join(f'm{i}' for i in self._axes)})"

    def _scatter(self, scale: float) -> Sql:
        cells = (
            f"{literal(scale)} * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {literal(self.floors[i] ** 2 * (i == j))}"
            for i, j in product(self._axes, self._axes)
        )
        return f"array({', '.join(cells)})"

    def _inverted(self, estimates: DataFrame) -> DataFrame:
        """Add the ``precision`` and ``log_det`` of ``scatter``, using Gauss-Jordan elimination with diagonal pivots."""
        n_dims = len(self.floors)
        row = f"int(at div {n_dims})"
        column = f"(at % {n_dims})"
        pivot = f"state.cells[k * {n_dims + 1}]"
        updated_cell = (
            f"CASE WHEN {row} = k AND {column} = k THEN 1 / {pivot} WHEN {row} = k THEN cell / {pivot}"
            f" WHEN {column} = k THEN -cell / {pivot}"
            f" ELSE cell - state.cells[{row} * {n_dims} + k] * state.cells[k * {n_dims} + {column}] / {pivot} END"
        )
        step = f"transform(state.cells, (cell, at) -> {updated_cell}) AS cells, state.log_det + ln({pivot}) AS log_det"
        initial_state = "struct(scatter AS cells, 0D AS log_det)"
        final_state = f"aggregate(sequence(0, {n_dims - 1}), {initial_state}, (state, k) -> struct({step}))"
        return estimates.selectExpr(
            "*", f"inline(array({final_state})) AS (precision, log_det)"
        )
