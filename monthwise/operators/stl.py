"""NumPy kernel for seasonal decomposition of a matrix of equal-length series within one task.

Implements additive, robust STL with a periodic seasonal component, following Cleveland, Cleveland, McRae and
Terpenning, "STL: A Seasonal-Trend Decomposition Procedure Based on Loess", Journal of Official Statistics, 1990.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

ROBUST_PASSES = 15

_POINTS_PER_BLOCK = 32
# Residuals this small relative to a series' range are floating-point noise and are treated as zero.
_NOISE_TOLERANCE = 1e-12


class _LoessSmoother:
    """Locally linear loess evaluated at every point of a regular grid.

    The weighted sums are products with a banded matrix that depends only on the grid. The band is precomputed
    in blocks, so time and memory grow linearly with series length.
    """

    def __init__(self, length: int, window: int):
        self._least_variance = (0.001 * (length - 1)) ** 2
        self._blocks = []
        for start in range(0, length, _POINTS_PER_BLOCK):
            positions = np.arange(start, min(start + _POINTS_PER_BLOCK, length))
            left = np.clip(positions - window // 2, 0, max(0, length - window))
            right = np.minimum(left + window, length) - 1
            bandwidth = (
                np.maximum(positions - left, right - positions)
                + max(0, window - length) // 2
            )
            offset = np.arange(left[0], right[-1] + 1)[:, None] - positions
            tricube = np.clip(1 - (np.abs(offset) / bandwidth) ** 3, 0, None) ** 3
            moments = np.hstack([tricube, tricube * offset, tricube * offset**2])
            self._blocks.append((slice(left[0], right[-1] + 1), moments))

    def fit(self, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the smoothed values. A point whose neighbourhood has zero total weight is left unchanged."""
        terms = np.stack([weights, weights * values], axis=1)
        sums = [
            (terms[:, :, span] @ moments).reshape(len(values), 6, -1)
            for span, moments in self._blocks
        ]
        total_weight, *weighted_sums = np.concatenate(sums, axis=2).transpose(1, 0, 2)
        divisor = np.where(total_weight > 0, total_weight, 1)
        mean_x, mean_xx, mean_y, mean_xy = (
            moment / divisor for moment in weighted_sums[:4]
        )
        variance = mean_xx - mean_x**2
        slope = (mean_xy - mean_x * mean_y) / np.where(
            variance > self._least_variance, variance, np.inf
        )
        return np.where(total_weight > 0, mean_y - slope * mean_x, values)


def _phase_sums(values: np.ndarray, period: int) -> np.ndarray:
    padding = np.zeros((len(values), -values.shape[1] % period))
    return np.hstack([values, padding]).reshape(len(values), -1, period).sum(axis=1)


def _estimate_seasonal(
    detrended: np.ndarray, weights: np.ndarray, is_unobserved: np.ndarray
) -> np.ndarray:
    """Estimate the seasonal component as each phase's weighted mean minus the low-pass filter output.

    A phase whose observations all have zero weight keeps its detrended values. A phase with no observations is
    imputed with the average of the phase means.
    """
    length = detrended.shape[1]
    period = is_unobserved.shape[1]
    total_weight = _phase_sums(weights, period)
    mean = _phase_sums(weights * detrended, period) / np.where(
        total_weight > 0, total_weight, 1
    )
    mean = np.where(
        is_unobserved, mean.mean(axis=1, keepdims=True, where=total_weight > 0), mean
    )
    has_mean = (total_weight > 0) | is_unobserved
    # Pad by one cycle at each end, which the filter's three moving averages consume.
    padded_indices = np.r_[0:period, 0:length, length - period : length]
    cycle = np.where(
        has_mean[:, padded_indices % period],
        mean[:, padded_indices % period],
        detrended[:, padded_indices],
    )
    kernel = np.convolve(np.convolve(np.ones(period), np.ones(period)), np.ones(3)) / (
        3 * period**2
    )
    low_pass = sliding_window_view(cycle, len(kernel), axis=1) @ kernel
    # The moving averages reduce an exactly periodic cycle to a constant, which the loess step would not change.
    if (is_aperiodic := ~has_mean.all(axis=1)).any():
        low_pass[is_aperiodic] = _LoessSmoother(length, period | 1).fit(
            low_pass[is_aperiodic], np.ones_like(low_pass[is_aperiodic])
        )
    return cycle[:, period:-period] - low_pass


def _robustness_weights(
    residuals: np.ndarray, is_observed: np.ndarray, tolerance: np.ndarray
) -> np.ndarray:
    """Return bisquare weights that reach zero at six times the median residual.

    If that median is within `tolerance` of zero, every observed point gets a weight of 1.
    """
    sorted_residuals = np.sort(np.where(is_observed, residuals, np.inf), axis=1)
    count = is_observed.sum(axis=1, keepdims=True)
    median = np.take_along_axis(
        sorted_residuals, np.hstack([(count - 1) // 2, count // 2]), axis=1
    ).mean(axis=1, keepdims=True)
    ratio = residuals / np.where(median > tolerance, 6 * median, np.inf)
    return np.where(is_observed & (ratio <= 0.999), (1 - ratio**2) ** 2, 0)


def fit(
    series: np.ndarray, period: int, trend_window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's season and trend. NaN points are fitted with zero weight; period 1 means no seasonality."""
    is_observed = ~np.isnan(series)
    grid = np.arange(series.shape[1])
    values = np.array(
        [
            np.interp(grid, grid[mask], row[mask])
            for row, mask in zip(series, is_observed, strict=True)
        ]
    )
    # Subtract the first value so that the trend of a constant series equals the series exactly.
    origin = values[:, :1]
    values = values - origin
    tolerance = _NOISE_TOLERANCE * np.abs(values).max(axis=1, keepdims=True)

    trend_smoother = _LoessSmoother(len(grid), trend_window)
    is_unobserved = _phase_sums(is_observed, period) == 0
    season = np.zeros_like(values)
    trend = np.zeros_like(values)
    weights = is_observed.astype(float)
    for _ in range(1 + ROBUST_PASSES):
        if period > 1:
            season = _estimate_seasonal(values - trend, weights, is_unobserved)
        trend = trend_smoother.fit(values - season, weights)
        weights = _robustness_weights(
            np.abs(values - season - trend), is_observed, tolerance
        )

    phase_means = _phase_sums(season, period) / np.bincount(grid % period)
    return phase_means[:, grid % period], trend + origin
