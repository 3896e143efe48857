"""The named analyses, runnable jobs over a folder of stored tables, the warehouse layout, suites
that store many results, the synthetic generator, curve fits and forecasts."""
