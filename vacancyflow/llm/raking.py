"""Sampling rates for a table of any size by iterative proportional fitting (IPF; Deming and Stephan, 1940).

A cell's rate is a product of one factor per axis, capped at 1. One axis may have unbounded cardinality, such as the
sources of a web crawl. The table is stored with a row per level of that wide axis and a column per combination of
the other axes' levels. Each iteration is then a single pass with no shuffle of cells: every row is scaled to its
target, and the resulting column totals update the factors of the other axes.

Capped rates make plain IPF converge slowly. Each pass therefore also evaluates factors extrapolated from recent
iterations (Anderson acceleration; Anderson, 1965) and continues from the candidate with the lowest error.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyflow.operators.skew import join_lookup
from vacancyflow.storage import materialize_iteration

TOLERANCE = 1e-7
MAX_COLUMNS = 100_000

_MAX_ITERATIONS = 300
# Early stopping for conflicting targets: stop once this many iterations have reduced the error by less than 1%.
_PATIENCE = 5
_HISTORY_SIZE = 8
_MAX_ABS_LOG_FACTOR = 20.0


class RakingResult(NamedTuple):
    """The sampling `rate` per `cell`, and for each axis the fraction of the budget allocated off target."""

    rates: DataFrame
    misses: list[float]


def _goals(cells: DataFrame, axis: int, budget: float) -> DataFrame:
    """Return each `level` with its `available` tokens and weighted `goal`, redistributing shortfalls to the others."""
    by_level = cells.groupBy(F.col("cell")[axis].alias("level"))
    level_totals = by_level.agg(
        F.sum("tokens").alias("available"),
        F.max(F.col("weights")[axis]).alias("weight"),
    )
    levels = materialize_iteration(level_totals, "levels")
    scale = 0.0
    prev_n_exhausted = -1
    while True:
        is_exhausted = F.col("available") <= F.col("weight") * scale
        n_exhausted, allocated_tokens, remaining_weight = levels.agg(
            F.count_if(is_exhausted),
            F.sum(F.when(is_exhausted, F.col("available")).otherwise(0)),
            F.sum(F.when(~is_exhausted, F.col("weight"))),
        ).first()
        if n_exhausted == prev_n_exhausted or not remaining_weight:
            return levels.select(
                "level",
                "available",
                F.least("available", F.col("weight") * scale).alias("goal"),
            )
        scale = max(scale, (budget - allocated_tokens) / remaining_weight)
        prev_n_exhausted = n_exhausted


def _fit_row_rates(
    batch: pa.RecordBatch, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Scale each row to its target and return every cell's row index, column index, token count and rate."""
    row_idx = np.arange(len(batch)).repeat(batch["columns"].value_lengths().to_numpy())
    col_idx, tokens = (
        batch[name].flatten().to_numpy() for name in ("columns", "tokens")
    )
    targets = batch["goal"].to_numpy()
    is_capped = np.zeros(len(row_idx), bool)
    while True:
        shortfall = np.maximum(targets - np.bincount(row_idx, tokens * is_capped), 0)
        uncapped_totals = np.bincount(row_idx, tokens * factors[col_idx] * ~is_capped)
        rates = (
            np.divide(
                shortfall,
                uncapped_totals,
                out=np.full(len(batch), np.inf),
                where=uncapped_totals > 0,
            )[row_idx]
            * factors[col_idx]
        )
        if not (rates[~is_capped] >= 1).any():
            return row_idx, col_idx, tokens, np.where(is_capped, 1, rates)
        is_capped |= rates >= 1


def _compute_column_totals(table: DataFrame, candidates: np.ndarray) -> np.ndarray:
    """Compute the expected sampled tokens per column for each row of column factors in `candidates`."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(candidates.shape)
        for batch in batches:
            for total, factors in zip(totals, candidates):
                _, col_idx, tokens, rates = _fit_row_rates(batch, factors)
                total += np.bincount(col_idx, tokens * rates, len(factors))
        yield pa.record_batch(
            {"place": np.arange(totals.size), "tokens": totals.ravel()}
        )

    totals = (
        table.drop("level")
        .mapInArrow(sum_partition, "place long, tokens double")
        .groupBy("place")
        .sum("tokens")
    )
    return np.reshape(
        [tokens for _, tokens in sorted(totals.collect())], candidates.shape
    )


class _NarrowAxes:
    """The consecutively indexed levels of all axes except the wide one, with their targets."""

    def __init__(
        self, targets: Mapping[int, DataFrame], columns: Sequence[Sequence[str | None]]
    ):
        levels = [
            (axis, *row)
            for axis, table in targets.items()
            for row in table.sort("level").collect()
        ]
        level_indices = {
            (axis, level): index for index, (axis, level, _, _) in enumerate(levels)
        }
        self._goals = np.array([target for *_, target in levels])
        self._of_columns = np.array(
            [
                [level_indices[axis, column[axis]] for axis in targets]
                for column in columns
            ],
            int,
        ).T
        # Start fully sampled levels at the maximum factor; otherwise their rates would converge to 1 slowly.
        self.start = np.array(
            [
                _MAX_ABS_LOG_FACTOR * (target >= available)
                for *_, available, target in levels
            ]
        )

    def column_factors(self, log_factors: np.ndarray) -> np.ndarray:
        return np.exp(log_factors[self._of_columns].sum(axis=0))

    def misses(self, totals: np.ndarray) -> list[float]:
        errors = (
            np.abs(np.bincount(levels, totals, len(self._goals)) - self._goals)
            for levels in self._of_columns
        )
        return [
            float(error[np.unique(levels)].sum() / 2)
            for error, levels in zip(errors, self._of_columns)
        ]

    def corrections(self, totals: np.ndarray) -> np.ndarray:
        """Return the log-factor updates from scaling each axis to its targets in turn."""
        updates = np.zeros(len(self._goals))
        for levels in self._of_columns:
            marginals = np.bincount(levels, totals, len(self._goals))
            ratios = np.divide(
                self._goals, marginals, out=np.ones(len(marginals)), where=marginals > 0
            )
            updates = updates + np.log(ratios)
            totals = totals * ratios[levels]
        return updates


def _fit_column_factors(
    table: DataFrame, narrow_axes: _NarrowAxes, tolerance: float
) -> tuple[np.ndarray, list[float]]:
    """Fit the column factors and return them with each narrow axis's remaining error, in tokens."""
    candidates, iterates, updates, errors = [narrow_axes.start], [], [], []
    for _ in range(_MAX_ITERATIONS):
        results = zip(
            candidates,
            _compute_column_totals(
                table,
                np.array(
                    [narrow_axes.column_factors(candidate) for candidate in candidates]
                ),
            ),
        )
        log_factors, totals = min(
            results, key=lambda result: sum(narrow_axes.misses(result[1]))
        )
        errors.append(sum(narrow_axes.misses(totals)))
        if (
            errors[-1] < tolerance
            or len(errors) > _PATIENCE
            and errors[-1] > 0.99 * errors[-1 - _PATIENCE]
        ):
            break
        updates = [*updates[-_HISTORY_SIZE:], narrow_axes.corrections(totals)]
        iterates = [*iterates[-_HISTORY_SIZE:], log_factors + updates[-1]]
        anderson_step = -np.linalg.lstsq(
            np.diff(updates, axis=0).T, updates[-1], rcond=1e-9
        )[0] @ np.diff(iterates, axis=0)
        candidates = np.clip(
            iterates[-1] + np.outer([0, 0.1, 0.3, 1], anderson_step),
            -_MAX_ABS_LOG_FACTOR,
            _MAX_ABS_LOG_FACTOR,
        )
    return narrow_axes.column_factors(log_factors), narrow_axes.misses(totals)


def _build_wide_table(
    cells: DataFrame, wide_axis: int, targets: DataFrame
) -> tuple[DataFrame, list[list[str | None]]]:
    """Return a table of `goal`, `columns` and `tokens` per wide-axis `level`, and each column's narrow-axis levels."""
    other_levels = F.transform(
        "cell", lambda level, axis: F.when(axis != wide_axis, level)
    )
    split_cells = cells.select(
        F.col("cell")[wide_axis].alias("level"), other_levels.alias("others"), "tokens"
    )
    columns = [
        row.others
        for row in split_cells.select("others")
        .distinct()
        .sort("others")
        .limit(MAX_COLUMNS + 1)
        .collect()
    ]
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"beside the widest axis there are more than {MAX_COLUMNS} combinations of levels"
        )
    column_lookup = pa.table(
        {
            "others": pa.array(columns, pa.list_(pa.string())),
            "column": np.arange(len(columns)),
        }
    )
    indexed_cells = join_lookup(
        split_cells, cells.sparkSession.createDataFrame(column_lookup), ["others"]
    )
    rows = indexed_cells.groupBy("level").agg(
        F.sort_array(F.collect_list(F.struct("column", "tokens"))).alias("cells")
    )
    with_targets = rows.join(
        targets.selectExpr("level AS aimed", "goal"),
        F.col("level").eqNullSafe(F.col("aimed")),
    )
    return (
        materialize_iteration(
            with_targets.selectExpr(
                "level", "goal", "cells.column AS columns", "cells.tokens"
            ),
            "raking",
        ),
        columns,
    )


def rake(cells: DataFrame, n_axes: int, fraction: float) -> RakingResult:
    """Compute sampling rates that keep `fraction` of the tokens, split on each axis in proportion to level weights.

    `cells` has a row per `cell` (an array of one level per axis) with its `tokens` and those levels' `weights`.
    Cells with a zero weight are excluded. A level with too few tokens is fully sampled, and its shortfall is
    redistributed to the other levels. If targets conflict, the highest-cardinality axis takes priority. The
    remaining axes may have at most `MAX_COLUMNS` level combinations.
    """
    total_tokens = cells.agg(F.sum("tokens")).first()[0] or 0
    cells = materialize_iteration(cells.where(F.array_min("weights") > 0), "cells")
    cardinalities = (
        F.approx_count_distinct(F.col("cell")[axis]) for axis in range(n_axes)
    )
    eligible_tokens, *cardinalities = cells.agg(F.sum("tokens"), *cardinalities).first()
    if not eligible_tokens:
        return RakingResult(
            cells.select("cell", F.lit(float(fraction)).alias("rate")), [0.0] * n_axes
        )
    budget = min(fraction * total_tokens, eligible_tokens)
    wide_axis = int(np.argmax(cardinalities))
    table, columns = _build_wide_table(
        cells, wide_axis, _goals(cells, wide_axis, budget)
    )
    narrow_axes = _NarrowAxes(
        {
            axis: _goals(cells, axis, budget)
            for axis in range(n_axes)
            if axis != wide_axis
        },
        columns,
    )
    factors, errors = _fit_column_factors(table, narrow_axes, TOLERANCE * budget)
    errors.insert(wide_axis, 0.0)

    def compute_cell_rates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        other_levels = pa.array(columns, pa.list_(pa.string()))
        for batch in batches:
            row_idx, col_idx, _, rates = _fit_row_rates(batch, factors)
            yield pa.record_batch(
                {
                    "level": batch["level"].take(row_idx),
                    "others": other_levels.take(col_idx),
                    "rate": rates,
                }
            )

    cell = F.transform(
        "others",
        lambda level, axis: F.when(axis == wide_axis, F.col("level")).otherwise(level),
    )
    rates = table.mapInArrow(
        compute_cell_rates, "level string, others array<string>, rate double"
    )
    return RakingResult(
        rates.select(cell.alias("cell"), "rate"), [error / budget for error in errors]
    )
