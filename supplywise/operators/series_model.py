"""The demand model, fitted to many series at once inside Python tasks.

A piecewise-linear trend with changepoints, weekly Fourier terms, optional
yearly Fourier terms and holiday indicators, after the model family of Taylor
and Letham, "Forecasting at Scale" (2018).  Fitting is penalised least squares
in NumPy: Gaussian priors become ridge penalties and the Laplace prior on trend
changes is approximated by iteratively reweighted ridge.  Seasonal series are
multiplicative (trend x (1 + seasonality)), fitted by alternating the trend and
seasonal parts.  The band comes from empirical residual quantiles, with no
sampling, so a fit is deterministic.

The series of a call lie on one grid of days, integers since 1970-01-01, on
which each may lack any days.  Seasonal features belong to the grid, trend
features to a series' own days.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Name and days of each holiday.
Holidays = tuple[tuple[str, tuple[int, ...]], ...]
# A changepoint that no day reaches, in spans of a series.
OUT_OF_REACH = 1e9


@dataclass(frozen=True)
class ModelSettings:
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior_scale: float = 0.05
    seasonality_prior_scale: float = 10.0
    holiday_prior_scale: float = 10.0
    weekly_order: int = 3
    yearly_order: int = 10
    interval_width: float = 0.80
    reweight_steps: int = 4


class Fits(NamedTuple):
    """Per series: predictions for all days of the grid, and the distance of both ends of the band from them."""

    yhat: np.ndarray
    below: np.ndarray
    above: np.ndarray


def fit_all(days: np.ndarray, y: np.ndarray, seasonal: bool, settings: ModelSettings, holidays: Holidays = ()) -> Fits:
    """Fit each row of ``y``, NaN where its value for the day of ``days`` is unknown or to be predicted.

    Every row needs two known values at least.
    """
    known = ~np.isnan(y)
    scale = np.nanmax(np.abs(y), axis=1, keepdims=True)
    scale[scale == 0] = 1.0
    ys = np.where(known, y / scale, 0.0)
    trend, season = Trend(days, known, settings), Season(_season_x(days, settings, seasonal, holidays))
    prior = _season_prior(settings, seasonal, len(holidays))
    fitted = (_multiplicative if seasonal else _additive)(trend, season, ys, known, prior, settings) * scale
    resid = np.sort(np.where(known, y - fitted, np.nan), axis=1)
    tail = (1.0 - settings.interval_width) / 2.0
    last = known.sum(axis=1) - 1
    return Fits(fitted, np.minimum(_sorted_at(resid, tail * last), 0.0), np.maximum(_sorted_at(resid, (1.0 - tail) * last), 0.0))


def _sorted_at(values: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Value of each sorted row at a fractional place, by linear interpolation."""
    row, low = np.arange(len(values)), np.floor(place).astype(int)
    start, end = values[row, low], values[row, np.ceil(place).astype(int)]
    return start + (end - start) * (place - low)


class Trend:
    """Level, slope and a hinge at every changepoint, for series with different changepoints.

    Between two changepoints a trend is a straight line, so sums over a
    series' days reduce to sums over those stretches.
    """

    def __init__(self, days: np.ndarray, known: np.ndarray, settings: ModelSettings):
        n = settings.n_changepoints + 1
        # The slope is a hinge at 0; a short series has fewer changepoints, the others are out of its reach.
        self.hinges = np.full((len(known), n), OUT_OF_REACH)
        self.hinges[:, 0] = 0.0
        self.t = np.empty(known.shape)
        self.stretch = np.empty(known.shape, dtype=np.int64)
        for k, mine in enumerate(known):
            at = days[mine]
            span = max(float(at[-1] - at[0]), 1.0)
            self.t[k] = (days - at[0]) / span
            n_hist = int(np.floor(len(at) * settings.changepoint_range))
            n_cp = max(min(n - 1, n_hist - 1), 0)
            changes = at[np.linspace(0, n_hist - 1, n_cp + 1).round().astype(int)[1:]] if n_cp else at[:0]
            self.hinges[k, 1:n_cp + 1] = (changes - at[0]) / span
            self.stretch[k] = np.repeat(np.arange(n_cp + 1), np.diff(np.searchsorted(days, changes), prepend=0, append=len(days)))
        self._bins = (self.stretch + n * np.arange(len(known))[:, None]).ravel()
        self._later = np.maximum.outer(np.arange(n), np.arange(n))

    def _from_hinge_on(self, values: np.ndarray) -> np.ndarray:
        """Sums of each series' values from every hinge to the end."""
        sums = np.bincount(self._bins, values.ravel(), self.hinges.size).reshape(self.hinges.shape)
        return sums[:, ::-1].cumsum(axis=1)[:, ::-1]

    def gram(self, weight: np.ndarray) -> np.ndarray:
        """Products of all pairs of features, summed over days with these weights."""
        c, first = self.hinges, weight * self.t
        s0, s1, s2 = (self._from_hinge_on(v) for v in (weight, first, first * self.t))
        gram = np.empty((len(c), c.shape[1] + 1, c.shape[1] + 1))
        gram[:, 0, 0] = s0[:, 0]
        gram[:, 0, 1:] = gram[:, 1:, 0] = s1 - c * s0
        one, other, later = c[:, :, None], c[:, None, :], self._later
        gram[:, 1:, 1:] = s2[:, later] - (one + other) * s1[:, later] + one * other * s0[:, later]
        return gram

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Each feature times the values, summed over days."""
        s0, s1 = self._from_hinge_on(values), self._from_hinge_on(values * self.t)
        return np.hstack([s0[:, :1], s1 - self.hinges * s0])

    def at_days(self, w: np.ndarray) -> np.ndarray:
        """The trend with feature weights ``w`` on all days."""
        slope, level = w[:, 1:].cumsum(axis=1), w[:, :1] - (w[:, 1:] * self.hinges).cumsum(axis=1)
        return np.take_along_axis(level, self.stretch, 1) + np.take_along_axis(slope, self.stretch, 1) * self.t

    def features(self, k: int) -> np.ndarray:
        """The features of one series, a column each."""
        return np.column_stack([np.ones(self.t.shape[1]), np.maximum(self.t[k][:, None] - self.hinges[k], 0.0)])


class Season:
    """Seasonal features of the days, and the sums of their products for many series."""

    def __init__(self, x: np.ndarray):
        self.x = x
        self._upper = np.triu_indices(x.shape[1])
        self._products = x[:, self._upper[0]] * x[:, self._upper[1]]

    def gram(self, weight: np.ndarray) -> np.ndarray:
        """Products of all pairs of features, summed over days with these weights."""
        i, j = self._upper
        gram = np.empty((len(weight), self.x.shape[1], self.x.shape[1]))
        gram[:, i, j] = gram[:, j, i] = weight @ self._products
        return gram


def _season_x(days: np.ndarray, settings: ModelSettings, yearly: bool, holidays: Holidays) -> np.ndarray:
    cols = [_fourier(days.astype(float), 7.0, settings.weekly_order)]
    if yearly:
        cols.append(_fourier(days.astype(float), 365.25, settings.yearly_order))
    return np.column_stack([*cols, *[np.isin(days, dates).astype(float) for _, dates in holidays]])


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    k = np.arange(1, order + 1)
    angle = 2.0 * np.pi * days[:, None] * k[None, :] / period
    return np.column_stack([np.sin(angle), np.cos(angle)])


def _season_prior(settings: ModelSettings, yearly: bool, n_holidays: int) -> np.ndarray:
    n_fourier = 2 * settings.weekly_order + (2 * settings.yearly_order if yearly else 0)
    return np.concatenate([np.full(n_fourier, settings.seasonality_prior_scale), np.full(n_holidays, settings.holiday_prior_scale)])


def _trend_penalty(variance: np.ndarray, delta: np.ndarray | None, settings: ModelSettings) -> np.ndarray:
    """Penalties on level, slope and changes of each series; ``delta`` are the changes of the step before."""
    tau = settings.changepoint_prior_scale
    weight = np.full((1, settings.n_changepoints), 1.0 / tau**2) if delta is None else 1.0 / (tau * (np.abs(delta) + 1e-4))
    return variance[:, None] * np.hstack([np.full((len(weight), 2), 1.0 / 25.0), weight])


def _variance(resid: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Mean square of the known residuals of each series, at least 1e-6."""
    return np.maximum(np.where(known, resid**2, 0.0).sum(axis=1) / known.sum(axis=1), 1e-6)


def _start_variance(ys: np.ndarray, known: np.ndarray) -> np.ndarray:
    return _variance(ys - ys.sum(axis=1, keepdims=True) / known.sum(axis=1, keepdims=True), known)


def _additive(trend: Trend, season: Season, ys: np.ndarray, known: np.ndarray, prior: np.ndarray, settings: ModelSettings) -> np.ndarray:
    n = trend.hinges.shape[1] + 1
    gram = np.empty((len(ys), n + len(prior), n + len(prior)))
    gram[:, :n, :n], gram[:, n:, n:] = trend.gram(known.astype(float)), season.gram(known.astype(float))
    # Many series have the same days.
    across: dict[bytes, np.ndarray] = {}
    for k, mine in enumerate(known):
        key = mine.tobytes()
        if key not in across:
            across[key] = trend.features(k)[mine].T @ season.x[mine]
        gram[k, :n, n:], gram[k, n:, :n] = across[key], across[key].T
    target = np.hstack([trend.sums(ys), ys @ season.x])
    variance, delta = _start_variance(ys, known), None
    for _ in range(settings.reweight_steps):
        w = _solve(gram, target, np.hstack([_trend_penalty(variance, delta, settings), variance[:, None] / prior**2]))
        fitted = trend.at_days(w[:, :n]) + w[:, n:] @ season.x.T
        delta, variance = w[:, 2:n], _variance(ys - fitted, known)
    return fitted


def _multiplicative(trend: Trend, season: Season, ys: np.ndarray, known: np.ndarray, prior: np.ndarray, settings: ModelSettings) -> np.ndarray:
    variance, delta, swing = _start_variance(ys, known), None, np.zeros(ys.shape)
    for _ in range(settings.reweight_steps):
        factor = 1.0 + swing
        factor = np.where(np.abs(factor) < 1e-3, 1e-3, factor) * known
        # Trend on the deseasonalised series, weighted by the factor so errors stay on the data scale.
        w = _solve(trend.gram(factor**2), trend.sums(factor * ys), _trend_penalty(variance, delta, settings))
        level = trend.at_days(w)
        seen = level * known
        swing = _solve(season.gram(seen**2), (seen * (ys - level)) @ season.x, variance[:, None] / prior**2) @ season.x.T
        fitted = level * (1.0 + swing)
        delta, variance = w[:, 2:], _variance(ys - fitted, known)
    return fitted


def _solve(gram: np.ndarray, target: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """argmin ||y - x w||^2 + sum penalty_j w_j^2 of each series, from its normal equations."""
    gram, at = gram.copy(), np.arange(gram.shape[-1])
    gram[:, at, at] += np.maximum(penalty, 0.0) + 1e-10
    try:
        return np.linalg.solve(gram, target[..., None])[..., 0]
    except np.linalg.LinAlgError:
        return np.stack([np.linalg.lstsq(g, t, rcond=None)[0] for g, t in zip(gram, target)])
