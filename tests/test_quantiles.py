"""Exact distributed quantiles equal numpy's linear interpolation, whatever the partitioning."""

from __future__ import annotations

import numpy as np
import pytest

from epiframe.operators import stats
from epiframe.session import session_conf


def test_small_textbook_case(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,)], "x long")
    got = {r.q: r.value for r in stats.exact_quantiles(df, ["x"], [0.25, 0.5, 0.75]).collect()}
    assert got == {0.25: 1.75, 0.5: 3.0, 0.75: 5.5}


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_matches_numpy_with_skew_and_nulls(spark, partitions):
    rng = np.random.default_rng(11)
    a = rng.integers(-50, 5000, 20_000).tolist()
    b = [7] * 15_000 + rng.integers(0, 10, 5_000).tolist()  # one value holds most rows
    rows = [(x, y if i % 17 else None, None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a long, b long, c long")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    with session_conf(spark, spark__sql__shuffle__partitions=partitions,
                      spark__sql__adaptive__coalescePartitions__enabled="false"):
        got = {(r.column_name, r.q): r.value for r in stats.exact_quantiles(df, ["a", "b", "c"], probs).collect()}
    for name, values in (("a", a), ("b", [y for i, y in enumerate(b) if i % 17])):
        for q in probs:
            assert got[(name, q)] == pytest.approx(float(np.quantile(values, q)), abs=1e-9), (name, q)
    assert not any(name == "c" for name, _ in got)
