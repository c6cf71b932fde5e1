"""A level, additive trend and 12-month seasonality model, fitted to many monthly series at once.

The fit uses weighted least squares, with lower weights for older months. Trend and seasonality are
then each shrunk by the fraction attributable to noise (James-Stein shrinkage): a noise-free series
is extrapolated exactly, and a noisy one falls back to its level.

All series share one calendar, so the matrices are precomputed once from the months alone. Fitting
then reduces to a few weighted sums per series, which is an ordinary aggregation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from rxbeat.functions.arithmetic import ratio, sum_or_zero
from rxbeat.functions.dates import month_number
from rxbeat.sources.periods import Months

# The weight of a month relative to the one after it.
MONTHLY_DISCOUNT = 0.95

# Design matrix columns for the trend and seasonal terms. Column 0 is the level.
_TERMS = (range(1, 2), range(2, 13))


def _build_design_matrix(offsets: np.ndarray) -> np.ndarray:
    """Build a design matrix with one row per month offset, relative to the last observed month."""
    return np.column_stack(
        [np.ones(len(offsets)), offsets / 12, np.eye(12)[offsets % 12, 1:]]
    )


def _literal_at(values: np.ndarray, index: Column) -> Column:
    """Return the literal at a zero-based index, or null if the index is out of bounds."""
    return F.get(F.expr(f"array({', '.join(f'{value}D' for value in values)})"), index)


class SeasonalTrend:
    """Seasonal trend model for series observed over ``history`` and forecast ``horizon`` months ahead.

    Trend and seasonal terms are omitted when the history is too short to distinguish them from
    noise. With no history, the forecast is 0.
    """

    def __init__(self, history: Months, horizon: int):
        self.history, self.horizon = history, horizon
        month_ordinals = np.array(
            [month // 100 * 12 + month % 100 for month in history or (0,)]
        )
        self._weights = MONTHLY_DISCOUNT ** (month_ordinals[-1] - month_ordinals)
        sqrt_weights = np.sqrt(self._weights)[:, None]
        design = (
            _build_design_matrix(month_ordinals - month_ordinals[-1]) * sqrt_weights
        )
        self._terms = [
            term
            for term in _TERMS
            if np.linalg.matrix_rank(design[:, : term.stop]) == term.stop < len(history)
        ]
        num_features = 1 + sum(map(len, self._terms))

        # An orthonormal basis lets each term be fitted and shrunk independently.
        basis, r_factor = np.linalg.qr(design[:, :num_features])
        self._loadings = basis * sqrt_weights
        self._onwards = _build_design_matrix(np.arange(1, horizon + 1))[
            :, :num_features
        ] @ np.linalg.inv(r_factor)
        self._noise_shares = self._weights @ basis**2

    def summarise(self, value_col: str) -> Column:
        """Build the aggregate used by ``predict``. Expects at most one row per series and month; gaps count as 0."""
        index = month_number(self.history) - 1
        observed = F.col(value_col).cast("double")
        scores = [
            sum_or_zero(observed * _literal_at(loadings, index))
            for loadings in self._loadings.T
        ]
        sum_of_squares = sum_or_zero(
            observed * observed * _literal_at(self._weights, index)
        )
        return F.struct(
            F.array(*scores).alias("scores"), sum_of_squares.alias("energy")
        )

    def predict(self, summary: Column, months_ahead: Column) -> Column:
        """Return the non-negative forecast for a summarised series, 1 to ``horizon`` months ahead."""
        step = months_ahead - 1
        scores = [summary.scores[i] for i in range(self._onwards.shape[1])]
        squares = [score * score for score in scores]
        components = [
            score * _literal_at(basis, step)
            for score, basis in zip(scores, self._onwards.T, strict=True)
        ]
        residual_sum_of_squares = F.greatest(summary.energy - sum(squares), F.lit(0.0))
        noise_variance = ratio(
            residual_sum_of_squares,
            float(self._weights.sum() - self._noise_shares.sum()),
        )

        forecast = components[0]
        for term in self._terms:
            shrinkage = ratio(
                noise_variance * float(self._noise_shares[term].sum()),
                sum(squares[i] for i in term),
            )
            forecast += F.greatest(1 - shrinkage, F.lit(0.0)) * sum(
                components[i] for i in term
            )
        return F.greatest(forecast, F.lit(0.0))
