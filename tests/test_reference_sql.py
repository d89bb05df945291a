"""Queries against their reference SQL, run by DuckDB over the same tables.
"""

from __future__ import annotations

import os

import pytest

from oracle import assert_matches
from wagerlake.operators import tenancy
from wagerlake.operators.experiments import registry
from wagerlake.plans import experiments as experiment_plans
from wagerlake.plans import lake as lake_plans

CASES = {
    "tenant_rows": (lake_plans.tenant_rows, tenancy.TENANT_ROWS_SQL),
    "experiment_snapshot": (experiment_plans.experiment_snapshot, registry.EXPERIMENT_SNAPSHOT_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    plan, sql = CASES[name]
    assert_matches(plan(spark, folder), folder, sql)
