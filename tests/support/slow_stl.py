"""Pointwise reference implementation of STL (Cleveland et al., 1990), used to validate the vectorised fit."""

from statistics import fmean, median


def _local_fit(values, weights, position, window, linear):
    n = len(values)
    neighbours = sorted(range(n), key=lambda i: abs(i - position))[:window]
    bandwidth = max(abs(i - position) for i in neighbours) + max(0, window - n) // 2
    neighbour_weights = [
        (i, weights[i] * (1 - (abs(i - position) / bandwidth) ** 3) ** 3)
        for i in neighbours
    ]
    total_weight = sum(weight for _, weight in neighbour_weights)
    if total_weight <= 0:
        return None
    y_mean = sum(weight * values[i] for i, weight in neighbour_weights) / total_weight
    x_mean = sum(weight * i for i, weight in neighbour_weights) / total_weight
    variance = (
        sum(weight * (i - x_mean) ** 2 for i, weight in neighbour_weights)
        / total_weight
    )
    if not linear or variance**0.5 <= 0.001 * (n - 1):
        return y_mean
    slope = (
        sum(weight * (i - x_mean) * values[i] for i, weight in neighbour_weights)
        / total_weight
        / variance
    )
    return y_mean + slope * (position - x_mean)


def _coalesce(fit, fallback):
    return fallback if fit is None else fit


def _loess(values, weights, window, linear=True):
    return [
        _coalesce(_local_fit(values, weights, position, window, linear), value)
        for position, value in enumerate(values)
    ]


def _moving_average(values, width):
    return [
        fmean(values[start : start + width]) for start in range(len(values) - width + 1)
    ]


def _bisquare(ratio):
    return 1.0 if ratio <= 0.001 else (1 - ratio**2) ** 2 if ratio <= 0.999 else 0.0


def reference_stl(values, period=12, trend_window=61, robust_passes=15):
    """Return the seasonal and trend components of a single series with no missing values."""
    n = len(values)
    trend, weights = [0.0] * n, [1.0] * n
    for _ in range(robust_passes + 1):
        cycle = [0.0] * (n + 2 * period)
        for phase in range(period):
            subseries = [values[i] - trend[i] for i in range(phase, n, period)]
            subseries_weights = weights[phase::period]
            window = 10 * n + 1
            smoothed = _loess(subseries, subseries_weights, window, linear=False)
            backcast = _coalesce(
                _local_fit(subseries, subseries_weights, -1, window, False), smoothed[0]
            )
            forecast = _coalesce(
                _local_fit(subseries, subseries_weights, len(subseries), window, False),
                smoothed[-1],
            )
            cycle[phase::period] = [backcast, *smoothed, forecast]
        averaged = _moving_average(
            _moving_average(_moving_average(cycle, period), period), 3
        )
        low_pass = _loess(averaged, [1.0] * n, period | 1)
        seasonal = [cycle[i + period] - low_pass[i] for i in range(n)]
        trend = _loess(
            [values[i] - seasonal[i] for i in range(n)], weights, trend_window
        )
        residuals = [abs(values[i] - seasonal[i] - trend[i]) for i in range(n)]
        cutoff = 6 * median(residuals)
        weights = [
            _bisquare(residual / cutoff) if cutoff > 0 else 1.0
            for residual in residuals
        ]
    return [fmean(seasonal[i % period :: period]) for i in range(n)], trend
