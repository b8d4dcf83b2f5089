"""The regression that fits daily series inside a task.

The model is that of Taylor and Letham, "Forecasting at Scale" (2018): a piecewise-linear trend
with a Laplace prior on its slope changes, combined with weekly, yearly and holiday effects. The
most probable coefficients are found by iteratively reweighted ridge regression.
"""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

YEAR_DAYS = 365.25
YEARLY_HARMONICS = 10
INTERVAL_COVERAGE = 0.8

# From each changepoint, in days since the first, the trend runs from a level along a slope. The
# weekly effects start on Monday, and the yearly one is a sum of cosine waves.
COEFFICIENTS_SCHEMA = """
    changepoints array<int>, levels array<double>, slopes array<double>,
    weekly array<double>, amplitudes array<double>, phases array<double>,
    holiday_effects map<string, double>,
    noise_floor double, lower_margin double, upper_margin double, drift double
"""

# At most 25 changepoints, spread over the first 80% of the history.
_MAX_CHANGEPOINTS = 25
_CHANGEPOINT_RANGE = 0.8
_DAYS_PER_CHANGEPOINT = 14
# Candidates, as multiples of a series' mean size.
_NOISE_FLOORS = np.array([0.05, 0.5, 2, 100])
# Fitting ends once a step moves the fitted values by less than this fraction of the noise.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_STEPS = 30


class _DesignMatrix(NamedTuple):
    """The regression's columns for a set of days, the trend's first, and their prior deviations."""

    days: np.ndarray
    changepoints: np.ndarray
    holidays: list[str]
    terms: np.ndarray
    gram: np.ndarray
    trend_prior: np.ndarray
    effect_prior: np.ndarray
    effect_freedom: float


def fit_series(
    histories: Iterable[tuple[np.ndarray, np.ndarray]],
    holiday_days: Mapping[str, np.ndarray],
    multiplicative: bool,
    changepoint_prior_scale: float,
) -> Iterator[dict]:
    """The fields of `COEFFICIENTS_SCHEMA` for each pair of ascending days since 1970 and values.

    Consecutive series on the same days share their design, which is half the work.
    """
    design = None
    for days, values in histories:
        if design is None or not np.array_equal(days, design.days):
            design = _build_design_matrix(days, holiday_days, changepoint_prior_scale)
        yield _fit_coefficients(design, values, multiplicative)


def _build_design_matrix(
    days: np.ndarray, holiday_days: Mapping[str, np.ndarray], prior_scale: float
) -> _DesignMatrix:
    elapsed = days - days[0]
    span = elapsed[-1] + 1
    last = int((len(days) - 1) * _CHANGEPOINT_RANGE)
    changes = min(_MAX_CHANGEPOINTS, last // _DAYS_PER_CHANGEPOINT)
    # The first changepoint, day 0, carries the initial slope.
    changepoints = elapsed[np.linspace(0, last, changes + 1).round().astype(int)]
    hinges = np.maximum(elapsed - changepoints[:, None], 0) / span
    # A few days of history say little about that slope, so its prior widens with the span.
    trend_prior = np.array(
        [100, 5 * min(span / YEAR_DAYS, 1), *[prior_scale] * changes]
    )

    harmonics = np.arange(1, YEARLY_HARMONICS + 1)
    angles = np.outer(harmonics * 2 * np.pi / YEAR_DAYS, days)
    weekdays = np.eye(7)[:, (days + 3) % 7] - 1 / 7
    flags = [(days == dates[:, None]).any(axis=0) for dates in holiday_days.values()]
    weekly = _seasonal_prior_fraction(span / 7)
    yearly = _seasonal_prior_fraction(span / YEAR_DAYS)
    leeway = np.r_[
        [weekly] * 7, [yearly] * (2 * YEARLY_HARMONICS), [flag.any() for flag in flags]
    ]
    effect_prior = (
        leeway
        * np.r_[np.ones(7), 0.5 / harmonics, 0.5 / harmonics, np.ones(len(flags))]
    )

    level = np.ones(len(days))
    terms = np.vstack([level, hinges, weekdays, np.sin(angles), np.cos(angles), *flags])
    priors = trend_prior, effect_prior, leeway.sum()
    return _DesignMatrix(
        days, changepoints, list(holiday_days), terms, terms @ terms.T, *priors
    )


def _seasonal_prior_fraction(cycles: float) -> float:
    """The share of its full prior deviation that a seasonal effect gets after so many cycles.

    Part of a cycle looks like trend, so the prior opens gradually. No effect is ever left out.
    """
    return cycles**2 / (1 + cycles**2)


def _fit_coefficients(
    design: _DesignMatrix, values: np.ndarray, multiplicative: bool
) -> dict:
    unit = np.abs(values).max() or 1.0
    y = values / unit
    trend, effects, fitted, optimism = _solve(design, y, multiplicative)

    span = design.days[-1] - design.days[0] + 1
    slopes = np.cumsum(trend[1:]) * unit / span
    boundaries = [7, 7 + YEARLY_HARMONICS, 7 + 2 * YEARLY_HARMONICS]
    effects = effects if multiplicative else effects * unit
    weekly, sines, cosines, holidays = np.split(effects, boundaries)
    floor = _estimate_noise_floor(y, fitted)
    errors = np.sort(optimism * (y - fitted) / (np.abs(fitted) + floor))
    tail = int(len(y) * (1 - INTERVAL_COVERAGE) / 2)
    # Future slope changes are taken to be as frequent and as large as the past ones. The variance
    # of the trend then grows by `drift` times the cube of the days ahead.
    drift = (
        2 * np.abs(np.diff(slopes)).sum() ** 2 / (3 * span * max(len(slopes) - 1, 1))
    )
    return {
        "changepoints": design.changepoints.astype(np.int32),
        "levels": np.cumsum(
            np.r_[trend[0] * unit, slopes[:-1] * np.diff(design.changepoints)]
        ),
        "slopes": slopes,
        "weekly": weekly - weekly.mean(),
        "amplitudes": np.hypot(sines, cosines),
        "phases": np.arctan2(sines, cosines),
        "holiday_effects": dict(zip(design.holidays, holidays)),
        "noise_floor": floor * unit,
        "lower_margin": max(-errors[tail], 0.0),
        "upper_margin": max(errors[-1 - tail], 0.0),
        "drift": drift,
    }


def _estimate_noise_floor(y: np.ndarray, fitted: np.ndarray) -> float:
    """Errors are taken to grow with the fitted value plus a floor. Find the likeliest floor.

    A low one means noise in proportion to the level, and a high one the same noise on all days.
    """
    floors = _NOISE_FLOORS * (np.abs(y).mean() or 1)
    sizes = np.abs(fitted) + floors[:, None]
    spreads = (np.abs(y - fitted) / sizes).mean(axis=1) * np.exp(
        np.log(sizes).mean(axis=1)
    )
    return floors[spreads.argmin()]


def _solve(
    design: _DesignMatrix, y: np.ndarray, multiplicative: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Trend and effect coefficients, fitted values, and how much larger unseen errors will be."""
    split = len(design.trend_prior)
    trend_terms = design.terms[:split]
    effect_terms = design.terms[split:]
    effect_size = 1 if multiplicative else np.abs(y).mean()
    prior = np.concatenate([design.trend_prior, design.effect_prior * effect_size])
    spare_days = max(len(y) - design.effect_freedom, 1)
    variance, identity = y.var(), np.eye(len(prior))

    def evaluate(coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        trend = coefficients[:split] @ trend_terms
        effect = coefficients[split:] @ effect_terms
        return trend, effect, trend + (effect * trend if multiplicative else effect)

    def loss(coefficients: np.ndarray) -> float:
        surprise = coefficients[prior > 0] / prior[prior > 0]
        return _sum_of_squares(y - evaluate(coefficients)[2]) + noise * _sum_of_squares(
            surprise
        )

    best = identity[0] * y.mean()
    trend, effect, fitted = evaluate(best)
    gram, moments = design.gram, design.terms @ y
    for _ in range(_MAX_STEPS):
        if multiplicative:
            # The product of trend and effects, linearised around the previous step's values.
            terms = np.vstack([trend_terms * (1 + effect), effect_terms * trend])
            gram = terms @ terms.T
            moments = terms @ (y + trend * effect)
        noise = (_sum_of_squares(y - fitted) + variance) / spare_days + 1e-9
        system = gram * prior * prior[:, None] + noise * identity
        proposal = prior * np.linalg.solve(system, prior * moments)
        if multiplicative:
            # Far from the solution the linearisation overshoots, and part of the step is better.
            proposal = min(
                (best + part * (proposal - best) for part in (1, 0.5, 0.1, 0)), key=loss
            )
        best, before = proposal, fitted
        trend, effect, fitted = evaluate(best)
        if (
            _sum_of_squares(fitted - before)
            < len(y) * _CONVERGENCE_TOLERANCE**2 * noise
        ):
            break
        # A normal prior of this width has the Laplace prior's pull at the current estimate.
        prior[2:split] = np.sqrt(design.trend_prior[2:] * np.abs(best[2:split]))
    used_freedom = len(prior) - noise * np.trace(np.linalg.inv(system))
    optimism = np.sqrt((len(y) + used_freedom) / max(len(y) - used_freedom, 1))
    return best[:split], best[split:], fitted, optimism


def _sum_of_squares(values: np.ndarray) -> float:
    return values @ values
