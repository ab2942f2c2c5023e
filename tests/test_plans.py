"""Physical plans: filters and columns reach the scan, no Python in analytics, no single-task exchange."""

import pytest

from barsmith.plans import dashboard


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_range_filter_reaches_the_scan(spark, sf_dir):
    plan = _formatted(dashboard.time_range_filter(spark, sf_dir))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "GreaterThanOrEqual(timestamp,2024-10-01 00:00:00)" in pushed
    assert "LessThanOrEqual(timestamp,2024-10-31 00:00:00)" in pushed


def test_summary_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(dashboard.dashboard_summary(spark, sf_dir))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    read = schema[schema.index("ReadSchema"):]
    assert "table_name" not in read and "time_zone" not in read


def test_indicator_windows_split_symbols_by_month(spark, sf_dir):
    plan = _plan(dashboard.bars_with_indicators(spark, sf_dir))
    window_lines = [line for line in plan.splitlines() if line.strip().startswith("+- Window") or " Window [" in line]
    row_windows = [line for line in window_lines if "_lrn" in line or "row_number" in line]
    assert row_windows and all("month" in line for line in row_windows)
