"""Lookups, parameterised reports and layouts: SQL restatements on both the
regular and the odd tables, option checks, and the plans the layouts exist
for."""

from __future__ import annotations

import os
import re

import pytest

from quarry.plans import layout, lookups, reports
from tests.compare import assert_matches_sql


def _jobs(module):
    src = open(module.__file__).read()
    names = re.findall(r"^def ([a-z][a-z_]+)\(spark: SparkSession, root: str", src, re.M)
    return [(getattr(module, n), getattr(module, f"{n.upper()}_SQL")) for n in names]


JOBS = _jobs(lookups) + _jobs(reports) + _jobs(layout)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_dir, scale, job, sql):
    root = os.path.join(data_dir, scale)
    assert_matches_sql(job(spark, root), sql, root)


def test_record_count_refuses_other_tables(spark, sf):
    with pytest.raises(ValueError):
        reports.fact_record_count(spark, sf, "dim_mine")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_date_filter_reaches_the_scan(spark, sf, tmp_path):
    plan = _plan(layout.period_by_stored_date(spark, sf, store_path=str(tmp_path)))
    assert re.search(r"PushedFilters: \[[^\]]*production_date", plan)


def test_alarm_extract_reads_only_the_period(spark, sf, tmp_path):
    plan = _plan(layout.period_alarms_extract(spark, sf, store_path=str(tmp_path)))
    assert re.search(r"PartitionFilters: \[[^\]]*date_id", plan)


def test_machine_lookup_pushes_both_filters(spark, sf, tmp_path):
    plan = _plan(layout.machine_period_lookup(spark, sf, store_path=str(tmp_path)))
    pushed = plan.split("PushedFilters: [", 1)[1].split(", ReadSchema", 1)[0]
    assert "EqualTo(equipment_id,1)" in pushed and "date_id" in pushed


@pytest.mark.parametrize("job", [lookups.event_log, lookups.machines_with_alarms, reports.production_filtered,
                                 reports.mine_machine_daily, reports.stops_with_machine_totals],
                         ids=lambda j: j.__name__)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan
