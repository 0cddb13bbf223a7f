"""Hand-worked fact loads over two versions of a course; all rows are made up for the tests."""

import datetime as dt
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

import lumbung.operators.lookups as lookups
from lumbung.plans import facts, reports
from lumbung.sources.schemas import SOURCE_SCHEMAS
from lumbung.sources.shared import saved

D1, D2, D9, D20 = (dt.date(2024, 8, n) for n in (1, 2, 9, 20))


def noon(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(12))


@pytest.fixture(scope="module")
def sources(spark):
    tables = {
        "mahasiswa": [("A", "ani", "a@x", 1, 7), ("B", "budi", "b@x", 1, None)],
        "kelas": [(1, "MK1", "A", None, 9), (2, "MK2", "A", None, 9), (3, "NONE", "A", None, 9)],
        "frs": [(10, "A", 20242, D1), (11, "B", 20242, D1), (12, "A", 20251, None), (13, "Z", 20242, D2)],
        "detail_frs": [
            (10, 1, "ADD", D1), (10, 1, "DROP", D2), (10, 2, "ADD", D1), (11, 3, "ADD", D1), (12, 1, "ADD", D1), (13, 1, "add", D2),
        ],
        "log_frs": [(10, "diajukan", noon(D1)), (10, "DISETUJUI", noon(D2)), (11, "ditolak", noon(D1)), (13, "DISETUJUI", noon(D9))],
        "pembayaran": [("A", 20242, D1), ("A", 20242, D2)],
        "pembatalan_frs": [(10, D20), (10, D20), (11, None), (12, D1), (13, D1)],
        "nilai_mahasiswa": [("A", 20241, 3.0), ("A", 20241, None), ("A", 20242, 2.0)],
    }
    return {name: spark.createDataFrame(rows, SOURCE_SCHEMAS[name]) for name, rows in tables.items()}


@pytest.fixture(scope="module")
def dims(spark):
    return facts.Dimensions(
        student=spark.createDataFrame([(1, "A"), (2, "B")], "mahasiswa_id long, nrp string"),
        course=spark.createDataFrame(
            [(1, "MK1", 3, "Expired"), (2, "MK1", 3, "Current"), (3, "MK2", 2, "Current")],
            "mata_kuliah_id long, kode_mata_kuliah string, sks int, current_row_flag string",
        ),
        calendar=spark.createDataFrame([(1, D1), (2, D2), (3, D20)], "waktu_id long, tanggal date"),
        change_status=spark.createDataFrame([(1, "Add"), (2, "Drop")], "status_perubahan_kelas_id long, status string"),
    )


def loaded(df):
    """The rows in the order of their keys, which must be 1, 2, ..."""
    rows = sorted(map(tuple, df.collect()))
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    return [r[1:] for r in rows]


def test_enrollment_matches_every_version_and_payment(sources, dims):
    # A's grade of 20241 counts for five rows of 20242 and two of 20251, that of 20242 for two: 25 / 9.
    twice = [(1, 1, 1, 3, 2.78, 1, 0), (1, 1, 1, 3, 2.78, 1, 1), (1, 2, 1, 3, 2.78, 1, 0), (1, 2, 1, 3, 2.78, 1, 1), (1, 3, 1, 2, 2.78, 1, 0)]
    unknown = [(2, None, 1, None, 0.0, 0, 0), (None, 1, 2, 3, 0.0, 0, 0), (None, 2, 2, 3, 0.0, 0, 0)]
    assert loaded(facts.load_fact_enrollment(sources, dims)) == [r for r in twice for _ in (1, 2)] + unknown


def test_class_changes_count_actions_per_version_and_semester(sources, dims):
    assert loaded(facts.load_fact_class_change(sources, dims)) == [
        (1, 1, 1, 1, 0, 1, 3), (1, 1, 1, 1, 1, 1, 3), (1, None, 1, 2, 0, 0, 0),
        (2, 1, 1, 1, 0, 1, 3), (2, 1, 1, 1, 1, 1, 3), (2, None, 1, 2, 0, 0, 0),
        (3, 1, 1, 1, 0, 1, 2), (None, 2, 1, 1, 0, 0, 0),
    ]


def test_approvals_take_the_latest_log_and_the_credits_of_all_versions(sources, dims):
    assert loaded(facts.load_fact_approval(sources, dims)) == [(1, 7, 2, 1, 8), (2, None, 1, 0, 0)]


def test_cancellations_need_both_days(sources, dims):
    assert loaded(facts.load_fact_cancellation(sources, dims)) == [(1, 3, 1, 3.0, -19)] * 2 + [(None, 1, 2, 0.0, 1)]
    audit = {r.stage: r.rows for r in facts.cancellation_row_audit(sources, dims).collect()}
    assert audit == {"input": 5, "missing_date": 2, "missing_calendar_key": 0, "loaded": 3}


def test_a_later_drop_is_loaded_only_by_action(sources, dims):
    early = {**sources, "detail_frs": sources["detail_frs"].where("action <> 'DROP'")}
    prior = facts.load_fact_enrollment(early, dims)
    assert facts.refresh_fact_enrollment(prior, sources, dims)[0].count() == 0
    added = facts.refresh_fact_enrollment(prior, sources, dims, by_action=True)[0]
    assert added.where("is_drop = 1").count() == added.count() == 4


def test_fact_rows_are_counted_per_key_before_dimensions_are_joined(spark, dims, capsys):
    # Student 9 and calendar day 99 are in no dimension; the other facts have no rows.
    names = {table: ", ".join(f"{c} long" for c, _ in columns) for table, columns in reports.FACT_KEY_COLUMNS.items()}
    rows = {table: spark.createDataFrame([], schema) for table, schema in names.items()}
    rows["fact_persetujuan_frs"] = spark.createDataFrame([(1, 99), (9, None), (9, 99), (None, None)], names["fact_persetujuan_frs"])
    coverage = reports.fact_key_coverage(rows, dims)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in coverage.collect()}
    assert found.pop(("fact_persetujuan_frs", "mahasiswa_id")) == (4, 1, 2)
    assert found.pop(("fact_persetujuan_frs", "waktu_persetujuan_id")) == (4, 2, 2)
    assert len(found) == 10 and set(found.values()) == {(0, 0, 0)}
    coverage.explain()
    assert "HashAggregate(keys=[key_column#" in capsys.readouterr().out


def test_class_changes_are_dealt_by_rows(sources, dims, monkeypatch, capsys):
    few = facts.class_change_candidates(sources, dims).collect()
    monkeypatch.setattr(lookups, "TASK_ROWS", 0.5)
    many = facts.class_change_candidates(sources, dims)
    many.explain()
    dealt = [line for line in capsys.readouterr().out.splitlines() if "REPARTITION_BY_NUM" in line]
    assert any("__code#" in line and "semester#" in line for line in dealt)
    assert sorted(map(str, many.collect())) == sorted(map(str, few))


def test_class_changes_are_refreshed_with_one_shuffle_for_all_versions(sources, dims, monkeypatch, capsys):
    whole = loaded(facts.load_fact_class_change(sources, dims))
    monkeypatch.setattr(facts, "STUDENTS_PER_TASK", 1)
    monkeypatch.setattr(lookups, "TASK_ROWS", 0.5)
    # Dimensions may be any object that has the tables.
    assert loaded(facts.load_fact_class_change(sources, SimpleNamespace(**vars(dims)))) == whole
    earlier = facts.load_fact_class_change(sources, dims).where("mata_kuliah_id = 2 or mahasiswa_id is null")
    plans, number = [], facts.assign_keys_in_stretches
    monkeypatch.setattr(facts, "assign_keys_in_stretches", lambda df, *a: (plans.append(df), number(df, *a))[1])
    dims = replace(dims, change_status=saved(dims.change_status, "status"))
    added, state = facts.refresh_fact_class_change(earlier, sources, dims)
    keys = {tuple(r) for r in earlier.select(*facts.FACT_KEY).collect()}
    expected = [r for r in whole if (r[1], r[0], r[3]) not in keys]
    first = earlier.agg(F.max("perubahan_kelas_id")).first()[0] + 1
    assert sorted(map(tuple, added.collect())) == [(first + i, *r) for i, r in enumerate(expected)] and expected
    assert state.count() == earlier.count() + len(expected)
    plans[0].explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(" in line]
    # The loaded keys and the actions are dealt together, and nothing is shuffled again for the versions.
    assert sum("__students#" in line for line in exchanges) == 1


def test_enrollments_are_multiplied_after_their_shuffle(sources, dims, monkeypatch, capsys):
    whole = loaded(facts.load_fact_enrollment(sources, dims))
    monkeypatch.setattr(facts, "STUDENTS_PER_RANGE", 1)
    monkeypatch.setattr(lookups, "TASK_ROWS", 0.5)
    assert loaded(facts.load_fact_enrollment(sources, dims)) == whole
    earlier = facts.load_fact_enrollment(sources, dims).where("mata_kuliah_id = 2 or mahasiswa_id = 2")
    plans, number = [], facts.assign_keys_in_stretches
    monkeypatch.setattr(facts, "assign_keys_in_stretches", lambda df, *a: (plans.append(df), number(df, *a))[1])
    added, state = facts.refresh_fact_enrollment(earlier, sources, dims)
    keys = {tuple(r) for r in earlier.select(*facts.FACT_KEY).collect()}
    expected = [r for r in whole if r[:3] not in keys]
    first = earlier.agg(F.max("pengambilan_kelas_id")).first()[0] + 1
    assert sorted(map(tuple, added.collect())) == [(first + i, *r) for i, r in enumerate(expected)] and expected
    assert state.count() == earlier.count() + len(expected)
    plans[0].explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(" in line]
    assert sum("__students#" in line for line in exchanges) == 1
