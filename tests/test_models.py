"""Curve fitting recovers known waves; forecasts follow a known trend and beat a flat guess."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from epiframe.plans import generate, models
from epiframe.sources.tables import read_table


def test_fit_recovers_generated_waves(spark, sf001):
    table = generate.generate_flows(spark, read_table(spark, sf001, "geography"), n=200_000, seed=3)
    fit = {r.component: r for r in models.fit_wave_curve(table).collect()}
    centres = sorted(r.centre for name, r in fit.items() if name.startswith("wave"))
    assert all(abs(got - want) < 25 for got, (want, _, _) in zip(centres, sorted(generate.WAVES)))


def test_damped_holt_follows_a_linear_trend():
    values = np.arange(100, dtype=float) * 3 + 50
    forecast = models.damped_holt(values, 5, alpha=0.8, beta=0.5, phi=1.0)
    assert np.allclose(forecast, [350 + 3 * h for h in range(1, 6)], rtol=0.02)


def test_forecast_shape_and_held_out_accuracy(spark):
    start = dt.date(2021, 1, 1)
    rows = [("Up", start + dt.timedelta(days=d), 100 + 5 * d) for d in range(120)]
    rows += [("Flat", start + dt.timedelta(days=d), 400 + (d % 7)) for d in range(120)]
    obs = spark.createDataFrame(rows, "country string, d date, new_cases long").select(
        F.date_format("d", "yyyy-MM-dd").alias("date"), "country", "new_cases")
    history = obs.where(F.col("date") < "2021-04-17")
    got = models.forecast_country_cases(history, horizon=14).collect()
    assert len(got) == 28 and all(r.forecast_cases >= 0 for r in got)
    actual = {(r.country, dt.date.fromisoformat(r.date)): r.new_cases for r in obs.collect()}
    for country in ("Up", "Flat"):
        mine = [abs(r.forecast_cases - actual[(country, r.date)]) for r in got if r.country == country]
        last = max(v for (c, d), v in actual.items() if c == country and d < dt.date(2021, 4, 17))
        flat = [abs(last - actual[(country, r.date)]) for r in got if r.country == country]
        assert np.mean(mine) <= np.mean(flat) + 5
