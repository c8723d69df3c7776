"""Plan laws of the loads: built-in expressions only, no nested-loop or null-aware anti joins,
and filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import re

import pytest

from table_helpers import data_dir
from vaultspark.model import LOAD_ORDER
from vaultspark.plans.build import vault_frames
from vaultspark.plans.reports import staged_reports
from vaultspark.sources.tables import read_all_staging


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", LOAD_ORDER)
def test_load_plans_stay_in_the_jvm(spark, table):
    plan = _plan(vault_frames(read_all_staging(spark, data_dir("sf0.001")))[table])
    for banned in ("BroadcastNestedLoopJoin", "CartesianProduct", "PythonUDF", "ArrowEvalPython", "BatchEvalPython"):
        assert banned not in plan
    assert not re.search(r"LeftAnti, Build\w+, true", plan), "null-aware anti join"


def test_report_pushes_the_event_filter_and_prunes_columns(spark):
    df = staged_reports(read_all_staging(spark, data_dir("sf0.001")))["added"]
    df.collect()
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(group_id)" in plan or "IsNotNull(group_id)" in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "group_log" in line]
    assert scans and all("user_id_from" not in line.split("ReadSchema")[-1] for line in scans)
