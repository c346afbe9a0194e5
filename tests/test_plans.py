"""Plan checks: reports never pair every row with every row or call Python per row, and scans
read only the columns they need."""

from __future__ import annotations

import os

import pytest

from carepulse.plans import jobs
from carepulse.sql import reference_sql

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("extended")
    return capsys.readouterr().out


# Reports without a SQL statement; tests/test_reports_by_hand.py has their expected rows.
BY_HAND = {"upcoming_appointments", "clinic_utilization", "clinic_utilization_local_days", "top_prescribers"}


@pytest.mark.parametrize("report", sorted(BY_HAND | set(reference_sql())))
def test_report_plan(spark, data_root, report, capsys):
    plan = _plan(getattr(jobs, report)(spark, os.path.join(data_root, "sf0.01")), capsys)
    for op in FORBIDDEN:
        assert op not in plan, f"{report} plans a {op}"


def test_flagship_scan_is_pruned_and_filtered(spark, data_root, capsys):
    plan = _plan(jobs.revenue_by_service_type(spark, os.path.join(data_root, "sf0.01")), capsys)
    visit_scan = next(line for line in plan.splitlines()
                      if "FileScan parquet" in line and "appointment.parquet" in line)
    assert "PushedFilters: [Not(In(status, [cancelled,no_show]))" in visit_scan
    assert "notes" not in visit_scan and "telehealth_url" not in visit_scan
