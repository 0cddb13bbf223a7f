"""Physical-plan checks: no Python in the hot path, no all-pairs joins, filters reach the scan."""

import pytest

import lumbung.jobs as jobs

FACT_JOBS = [
    jobs.load_fact_enrollment,
    jobs.load_fact_class_change,
    jobs.load_fact_approval,
    jobs.load_fact_cancellation,
    jobs.section_daily_actions,
    jobs.consecutive_action_keys,
    jobs.first_action_per_form_section,
    jobs.latest_log_per_form,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", FACT_JOBS, ids=[j.__name__ for j in FACT_JOBS])
def test_fact_plans_stay_in_the_jvm_without_all_pairs_joins(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_mark_filter_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(jobs.logs_after_mark(spark, sf0001))
    assert "PushedFilters: [IsNotNull(tanggal), GreaterThanOrEqual(tanggal," in plan


def test_projection_is_pruned_at_the_scan(spark, sf0001):
    plan = _plan(jobs.section_daily_actions(spark, sf0001))
    assert "ReadSchema: struct<kelas_id:bigint,action:string,tanggal:date>" in plan


def test_numbering_rows_needs_no_single_task_window(spark, sf0001):
    plan = _plan(jobs.consecutive_action_keys(spark, sf0001))
    assert "Window [" not in plan and "SinglePartition" not in plan
