"""Physical plans of the main jobs: no Python UDFs, no Cartesian products,
no window over a whole fact table without a partition key, and filters
reaching the Parquet scan."""

import pytest

from pitwall.plans import jobs

JOBS = ["post_qualifying_dataset", "session_laps", "lap_weather_asof", "pre_event_features",
        "session_lap_stats", "fastest_laps", "driver_standings", "weather_fill_both_ways"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df):
    """The plan as it ran, after all adaptive changes."""
    df.collect()
    return _plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_udf_cartesian_or_unsplit_window(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = _final_plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["session_laps", "weather_fill_both_ways", "lap_weather_summary", "lap_weather_asof"])
def test_weather_jobs_read_whole_laps_once(spark, data_dir, name):
    plan = _final_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    whole = [line for line in plan.splitlines() if "FileScan parquet" in line and "deleted_reason" in line]
    assert len(whole) == 1


def test_session_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(jobs.session_preview(spark, f"{data_dir}/sf0.001", ("Corvane Formula Cup", 2024, 1, "Q")))
    assert "PushedFilters: [IsNotNull(series), IsNotNull(season)" in plan or "EqualTo(session,Q)" in plan


def test_qualifying_scan_prunes_columns(spark, data_dir):
    plan = _plan(jobs.fastest_laps(spark, f"{data_dir}/sf0.001"))
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l][0]
    assert "deleted_reason" not in scan and "sector1_ms" not in scan
