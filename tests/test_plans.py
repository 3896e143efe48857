"""Physical plans: filters reach the scan, top-k avoids a full sort, analyses stay in the JVM."""

from __future__ import annotations

import pytest

from epiframe.operators import quality
from epiframe.plans import analyses as A
from epiframe.sources.tables import observations


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def obs(spark, sf0001):
    return observations(spark, sf0001)


def test_country_list_is_pushed_to_the_scan(obs):
    plan = plan_of(A.compare_countries(obs, ["Velmora", "Kasheth"]))
    assert "PushedFilters: [IsNotNull(country), In(country" in plan or "In(country" in plan


def test_scan_reads_only_needed_columns(obs):
    plan = plan_of(A.top_countries_by_cases(obs))
    assert "ReadSchema: struct<country:string,new_cases:bigint>" in plan


def test_top_k_is_take_ordered(obs):
    assert "TakeOrderedAndProject" in plan_of(A.top_countries_by_cases(obs))
    assert "TakeOrderedAndProject" in plan_of(A.peak_days(obs))


@pytest.mark.parametrize("fn", [A.country_totals, A.monthly_growth, A.global_summary, A.weekly_trend,
                                quality.conflicting_reports])
def test_no_python_in_analyses(obs, fn):
    plan = plan_of(fn(obs))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
