"""Regression of one region's daily revenue on trend, day of week and annual seasonality."""

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DAYS_PER_YEAR = 365.25
_HARMONICS = np.arange(1, 4)

# Prior standard deviation of each effect on log revenue. Sparse series shrink towards a flat curve.
_TREND_PRIOR = 0.3
_WEEKDAY_PRIOR = 0.5
_SEASON_PRIOR = 0.15

# A few orders separated from the rest by a gap this long are probably misdated. After the same
# period of inactivity, a region is assumed to have a 50% probability of having closed.
_LONG_SILENCE_DAYS, _STRAY_SHARE = 120, 0.02

_CLIP_SCORE = 3.0
_ITERATIONS = 20


def find_trading_range(days: np.ndarray, order_counts: np.ndarray) -> range:
    """Return the range of the sorted ``days``, excluding outlying dates at either end."""
    cumulative_share = np.cumsum(order_counts)[:-1] / order_counts.sum()
    is_long_gap = np.diff(days) > _LONG_SILENCE_DAYS
    first_day = max(
        [days[0], *days[1:][is_long_gap & (cumulative_share < _STRAY_SHARE)]]
    )
    last_day = min(
        [days[-1], *days[:-1][is_long_gap & (cumulative_share > 1 - _STRAY_SHARE)]]
    )
    return range(first_day, last_day + 1)


def to_dense_series(
    day_range: range, days: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return one value per day in ``day_range``, filling missing days with 0."""
    in_range = (days >= day_range.start) & (days < day_range.stop)
    dense = np.zeros(len(day_range), values.dtype)
    dense[days[in_range] - day_range.start] = values[in_range]
    return dense


def _build_design_matrix(days: np.ndarray, trading_range: range) -> np.ndarray:
    """Build the intercept, trend, day-of-week and Fourier terms.

    The trend is clipped one year outside the trading range.
    """
    years = (days - trading_range.stop) / _DAYS_PER_YEAR
    angles = 2 * np.pi * np.outer(years, _HARMONICS)
    trend = np.clip(years, -len(trading_range) / _DAYS_PER_YEAR - 1, 1)
    weekdays = days[:, None] % 7 == np.arange(7)
    return np.column_stack(
        [np.ones(len(days)), trend, weekdays, np.sin(angles), np.cos(angles)]
    )


def _estimate_active_probability(days: np.ndarray, trading_range: range) -> np.ndarray:
    return 1 / (1 + (np.maximum(days - trading_range[-1], 0) / _LONG_SILENCE_DAYS) ** 4)


@dataclass(frozen=True)
class Curve:
    """Fitted daily revenue model. A day's variance is ``dispersion`` times its expected revenue."""

    trading: range
    weights: np.ndarray
    level: float
    dispersion: float

    @classmethod
    def fit(
        cls, day_range: range, revenue: np.ndarray, trading_range: range
    ) -> "Curve":
        """Fit a ridge quasi-Poisson regression to all of ``day_range``, regardless of its length.

        Outliers are clipped to the expected range and down-weighted the further they fall below it,
        so that outages do not bias the fit. Days before ``trading_range`` share a total weight of
        1, and days after it are weighted by the probability that the region is still active.
        """
        days = np.arange(day_range.start, day_range.stop)
        design = _build_design_matrix(days, trading_range)
        coefficients = np.zeros(design.shape[1])
        if not (revenue > 0).any():
            return cls(trading_range, coefficients, 0.0, 1.0)

        base_weights = _estimate_active_probability(days, trading_range)
        base_weights[days < trading_range.start] = 1 / max(
            trading_range.start - day_range.start, 1
        )
        season_priors = np.tile(_SEASON_PRIOR / _HARMONICS, 2)
        priors = [np.inf, _TREND_PRIOR, *[_WEEKDAY_PRIOR] * 7, *season_priors]
        penalty = np.diag(1 / np.square(priors))
        clipped = np.minimum(
            revenue, np.quantile(revenue[revenue > 0], 0.9, method="lower")
        )
        level = np.average(clipped, weights=base_weights)
        robust_weights = base_weights
        for _ in range(_ITERATIONS):
            expected = level * np.exp(design @ coefficients)
            raw_dispersion = np.average(
                (clipped - expected) ** 2 / expected, weights=robust_weights
            )
            dispersion = max(raw_dispersion, level * 1e-4)
            half_width = _CLIP_SCORE * np.sqrt(dispersion) / 2
            sqrt_expected = np.sqrt(expected)
            clipped = (
                np.clip(
                    np.sqrt(revenue),
                    sqrt_expected - half_width,
                    sqrt_expected + half_width,
                )
                ** 2
            )
            robust_weights = (
                base_weights
                * (
                    half_width
                    / np.maximum(sqrt_expected - np.sqrt(revenue), half_width)
                )
                ** 2
            )
            gradient = (
                design.T @ (robust_weights * (clipped - expected)) / dispersion
                - penalty @ coefficients
            )
            hessian = (
                design.T * (robust_weights * expected)
            ) @ design / dispersion + penalty
            coefficients = coefficients + np.clip(
                np.linalg.solve(hessian, gradient), -1, 1
            )
        return cls(trading_range, coefficients, level, dispersion)

    def expected(self, days: np.ndarray) -> np.ndarray:
        """Predict mean revenue, which decays with the length of inactivity after the last order."""
        mean_if_active = self.level * np.exp(
            _build_design_matrix(days, self.trading) @ self.weights
        )
        return mean_if_active * _estimate_active_probability(days, self.trading)

    def typical(self, days: np.ndarray) -> np.ndarray:
        """Predict median revenue using the Wilson-Hilferty approximation of a gamma distribution."""
        mean = self.expected(days)
        return mean * (1 - self.dispersion / np.maximum(9 * mean, self.dispersion)) ** 3

    def score(self, days: np.ndarray, revenue: np.ndarray) -> np.ndarray:
        """Return the residuals in standard deviations, on the square-root scale."""
        return (
            2
            * (np.sqrt(revenue) - np.sqrt(self.expected(days)))
            / np.sqrt(self.dispersion)
        )
