"""Large joins and groupings get tasks by rows, with the same results as small ones.

All students, courses and dates are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

import lumbung.operators.lookups as lookups
from lumbung.plans import reports, rosters
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def sources(spark):
    forms, actions = spark.range(60), spark.range(900)
    return {
        "frs": forms.selectExpr(
            "id", "concat('S', id % 25) nrp", "cast(20231 + id % 2 as int) semester", "date '2024-08-01' tanggal_disetujui"
        ),
        "detail_frs": actions.selectExpr(
            "id % 60 frs_id", "id % 7 kelas_id", "if(id % 5 = 0, 'DROP', 'ADD') action",
            "date_add(date '2024-08-01', cast(id % 11 as int)) tanggal",
        ),
        "kelas": spark.range(7).selectExpr("id", "concat('MK', id % 4) kode_mata_kuliah", "'A' nama_kelas", "20 kapasitas"),
        "mata_kuliah": spark.range(4).selectExpr("concat('MK', id) kode_mata_kuliah", "cast(id as int) sks"),
    }


PLANS = [
    reports.add_credits_per_form,
    reports.add_drop_counts,
    reports.approx_distinct_students_per_course,
    reports.section_demand_vs_capacity,
    reports.student_semester_credits,
    rosters.exam_clash_pairs,
    rosters.seats,
    rosters.section_fill_dates,
]


@pytest.mark.parametrize("plan", PLANS, ids=lambda plan: plan.__name__)
def test_large_tables_are_dealt_by_rows(sources, monkeypatch, capsys, plan):
    small = plan(sources)
    monkeypatch.setattr(lookups, "TASK_ROWS", 50)
    large = plan(sources)
    shown = []
    for df in (small, large):
        df.explain()
        shown.append("REPARTITION_BY_NUM" in capsys.readouterr().out)
    assert shown == [False, True]
    assert small.count() > 0
    assert_same_rows(large.collect(), small.collect())


def test_course_lists_of_students_are_dealt_by_rows(sources, monkeypatch, capsys):
    monkeypatch.setattr(lookups, "TASK_ROWS", 50)
    rosters.exam_clash_pairs(sources).explain()
    dealt = [line for line in capsys.readouterr().out.splitlines() if "REPARTITION_BY_NUM" in line]
    assert any("hashpartitioning(semester#" in line and "nrp#" in line for line in dealt)


def test_a_task_gets_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(lookups, "TASK_ROWS", 1_000)
    per_task = lookups.dealt_by(spark.range(40_000), "id").groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) == 40
    assert max(row["count"] for row in per_task) < 1_300
