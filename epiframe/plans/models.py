"""Curve fits and forecasts over aggregated daily series.

Spark reduces the observations to one row per day (world) or per country
and day first; only those aggregates, bounded by the calendar rather than by
the row count, go to the pandas functions below, one group per task.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions import report_day
from epiframe.plans.generate import daily_world_cases

WAVE_FIT_SCHEMA = ("component string, centre double, width double, height double, "
                   "rmse double, n_days long")


def _curve(t: np.ndarray, p: np.ndarray) -> np.ndarray:
    out = p[-1] * np.sin(2 * np.pi * t / 365.0)
    for i in range(4):
        c, w, h = p[3 * i: 3 * i + 3]
        out = out + h * np.exp(-((t - c) ** 2) / w)
    return out


def _jacobian(t: np.ndarray, p: np.ndarray) -> np.ndarray:
    cols = []
    for i in range(4):
        c, w, h = p[3 * i: 3 * i + 3]
        e = np.exp(-((t - c) ** 2) / w)
        cols += [h * e * 2 * (t - c) / w, h * e * (t - c) ** 2 / w**2, e]
    cols.append(np.sin(2 * np.pi * t / 365.0))
    return np.stack(cols, axis=1)


def _season(t: np.ndarray) -> np.ndarray:
    return np.sin(2 * np.pi * t / 365.0)


def _heights(t: np.ndarray, y: np.ndarray, shapes: list[tuple[float, float]]) -> np.ndarray:
    """Least-squares heights of fixed wave shapes plus the season amplitude; waves kept non-negative."""
    basis = [np.exp(-((t - c) ** 2) / w) for c, w in shapes] + [_season(t)]
    a = np.stack(basis, axis=1)
    coef = np.linalg.lstsq(a, y, rcond=None)[0]
    active = list(range(len(shapes)))
    while any(coef[i] < 0 for i in active):
        active = [i for i in active if coef[i] > 0]
        cols = active + [len(shapes)]
        sub = np.linalg.lstsq(a[:, cols], y, rcond=None)[0]
        coef = np.zeros(len(shapes) + 1)
        coef[cols] = sub
    return coef


def _greedy_shapes(t: np.ndarray, y: np.ndarray, waves: int) -> list[tuple[float, float]]:
    """Pick wave centres and widths one at a time from a grid, refitting heights after each pick."""
    lo, hi = float(t.min()), float(t.max())
    centres = np.linspace(lo, hi, max(int((hi - lo) / 10), 2))
    widths = np.array([500.0, 1000.0, 2000.0, 5000.0, 10000.0, 20000.0, 50000.0])
    shapes: list[tuple[float, float]] = []
    for _ in range(waves):
        coef = _heights(t, y, shapes)
        basis = [np.exp(-((t - c) ** 2) / w) for c, w in shapes] + [_season(t)]
        residual = y - np.stack(basis, axis=1) @ coef
        best, best_gain = None, -1.0
        for w in widths:
            g = np.exp(-((t[None, :] - centres[:, None]) ** 2) / w)
            dot = g @ residual
            gain = np.where(dot > 0, dot**2 / np.maximum((g * g).sum(axis=1), 1e-12), 0.0)
            i = int(np.argmax(gain))
            if gain[i] > best_gain:
                best, best_gain = (float(centres[i]), float(w)), float(gain[i])
        shapes.append(best)
    return shapes


def fit_waves(t: np.ndarray, y: np.ndarray, waves: int = 4, iterations: int = 200) -> np.ndarray:
    """Least squares for ``waves`` Gaussian waves plus a yearly season.

    A greedy grid search gives robust starting shapes (heights solved
    exactly, waves non-negative); Levenberg-Marquardt then refines all
    parameters within the observed day range, and its result is kept only
    when it lowers the squared error.
    """
    shapes = _greedy_shapes(t, y, waves)
    coef = _heights(t, y, shapes)
    p = np.array([v for (c, w), h in zip(shapes, coef[:-1]) for v in (c, w, h)] + [coef[-1]], dtype=float)
    best, best_err = p.copy(), np.sum((_curve(t, p) - y) ** 2)
    lam, err = 1e-3, best_err
    lo, hi = float(t.min()), float(t.max())
    for _ in range(iterations):
        jac = _jacobian(t, p)
        jtj = jac.T @ jac
        step = np.linalg.solve(jtj + lam * np.diag(np.diag(jtj) + 1e-12), jac.T @ (y - _curve(t, p)))
        trial = p + step
        trial[0:12:3] = np.clip(trial[0:12:3], lo, hi)
        trial[1:12:3] = np.clip(trial[1:12:3], 50.0, 1e6)
        trial[2:12:3] = np.maximum(trial[2:12:3], 0.0)
        trial_err = np.sum((_curve(t, trial) - y) ** 2)
        if trial_err < err:
            done = (err - trial_err) <= 1e-10 * err
            p, err, lam = trial, trial_err, max(lam / 3, 1e-9)
            if done:
                break
        else:
            lam = min(lam * 4, 1e9)
    return p if err < best_err else best


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.dropna().sort_values("t")
    t, y = pdf["t"].to_numpy(float), pdf["cases"].to_numpy(float)
    p = fit_waves(t, y) if len(y) >= 13 else np.full(13, np.nan)
    rmse = float(np.sqrt(np.mean((_curve(t, p) - y) ** 2))) if len(y) else float("nan")
    rows = [(f"wave_{i + 1}", p[3 * i], p[3 * i + 1], p[3 * i + 2]) for i in range(4)]
    rows.append(("season", float("nan"), float("nan"), p[-1]))
    out = pd.DataFrame(rows, columns=["component", "centre", "width", "height"])
    out["rmse"] = rmse
    out["n_days"] = len(y)
    return out


def fit_wave_curve(obs: DataFrame) -> DataFrame:
    """Fit centre, width and height of four waves and a season amplitude to world daily cases.

    Days count from the calendar start. Waves are listed in the order the
    fit found them, largest contribution first.
    """
    daily = daily_world_cases(obs).withColumn("_all", F.lit(0))
    return daily.groupBy("_all").applyInPandas(
        lambda pdf: _fit_group(pdf[["t", "cases"]]), WAVE_FIT_SCHEMA)


FORECAST_SCHEMA = "country string, date date, horizon int, forecast_cases double"


def damped_holt(values: np.ndarray, horizon: int, alpha: float = 0.5, beta: float = 0.1,
                phi: float = 0.9) -> np.ndarray:
    """Holt's linear smoothing with a damped trend; forecasts for 1..horizon steps, floored at 0."""
    level, trend = values[0], (values[1] - values[0]) if len(values) > 1 else 0.0
    for v in values[1:]:
        prev = level
        level = alpha * v + (1 - alpha) * (level + phi * trend)
        trend = beta * (level - prev) + (1 - beta) * phi * trend
    damp = np.cumsum(phi ** np.arange(1, horizon + 1))
    return np.maximum(level + damp * trend, 0.0)


def forecast_country_cases(obs: DataFrame, horizon: int = 14) -> DataFrame:
    """Forecast each country's daily cases for the ``horizon`` days after its last reported day.

    A report covers the days since the one before, so a country that reports
    once a week gets a seventh of each report per day. Reports set apart by a
    gap of over a year, as mistyped dates are, don't count.
    """
    day = report_day(obs)
    daily = (obs.where(F.col("country").isNotNull() & day.isNotNull())
                .groupBy("country", day.alias("date"))
                .agg(F.coalesce(F.sum("new_cases"), F.lit(0)).cast("double").alias("cases")))

    def per_country(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        days = np.array([d.toordinal() for d in pdf["date"]])
        run = np.cumsum(np.diff(days, prepend=days[0]) > 366)
        longest = run == np.bincount(run).argmax()
        days, cases = days[longest], pdf["cases"].to_numpy(float)[longest]
        covered = np.diff(days, prepend=days[0] - 1)
        fc = damped_holt(np.repeat(cases / covered, covered), horizon)
        future = [date.fromordinal(min(int(days[-1]) + h, date.max.toordinal())) for h in range(1, horizon + 1)]
        return pd.DataFrame({"country": pdf["country"].iloc[0], "date": future,
                             "horizon": np.arange(1, horizon + 1, dtype="int32"), "forecast_cases": fc})

    return daily.groupBy("country").applyInPandas(per_country, FORECAST_SCHEMA)
