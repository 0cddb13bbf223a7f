"""Hand-worked cases of class lists, exam clashes, occupancy, milestones and retention.

All students, courses and dates are made up for the tests.
"""

import datetime as dt
import random
from collections import Counter

import pyarrow as pa
import pytest

from lumbung.plans import rosters, students
from lumbung.sources.schemas import SOURCE_SCHEMAS


def day(n: int) -> dt.date:
    return dt.date(2024, 8, n)


def at(n: int, hour: int) -> dt.datetime:
    return dt.datetime(2024, 8, n, hour)


@pytest.fixture(scope="module")
def sources(spark):
    tables = {
        "jurusan": [(1, "informatika")],
        "dosen_wali": [],
        "mahasiswa": [("A", "ani", "a@x", 1, None), ("B", "budi", "b@x", 1, None), ("C", "no mail", None, 1, None)],
        "kelas": [(1, "mk1 ", "A", None, 2), (2, " MK2", "A", None, None), (3, "MK1", "B", None, 5), (4, None, "A", None, 1)],
        "frs": [
            (10, "A", 20241, day(1)), (11, "B", 20241, day(1)), (12, "C", 20241, day(1)),
            (13, "A", 20242, None), (14, None, 20241, day(1)), (15, "B", 20251, day(1)),
        ],
        "detail_frs": [
            # A adds section 1, drops and adds it again on one day: the drop decides.
            (10, 1, "ADD", day(2)), (10, 1, "Drop ", day(5)), (10, 1, "add", day(5)),
            (10, 2, "ADD", day(3)), (10, 2, "ADD", day(3)), (10, 3, "ADD", day(3)),
            # B drops section 1 and returns at an unknown time.
            (11, 1, " add", day(2)), (11, 1, "DROP", day(4)), (11, 1, "ADD", None), (11, 2, "ADD", day(4)),
            (12, 1, "ADD", day(3)), (12, 2, "ADD", day(4)), (12, 4, "ADD", day(4)), (12, 9, "ADD", day(6)),
            # Neither action, unapproved form, no student, no section.
            (12, 3, "SWAP", day(2)), (13, 1, "ADD", day(2)), (14, 1, "ADD", day(2)), (10, None, "ADD", day(2)),
        ],
        "log_frs": [
            (10, "diajukan", at(1, 9)), (10, "Disetujui", at(3, 8)), (10, "ditolak", at(4, 8)), (10, "ditolak", at(4, 8)),
            (11, "disetujui", at(2, 7)), (11, None, at(1, 7)), (12, "DISETUJUI ", None),
        ],
        "pembayaran": [("A", 20241, day(9)), ("A", 20241, day(7)), ("B", 20241, None)],
        "pembatalan_frs": [(11, day(20)), (11, day(18)), (12, None)],
    }
    return {name: spark.createDataFrame(rows, SOURCE_SCHEMAS[name]) for name, rows in tables.items()}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_the_latest_action_decides_who_is_enrolled(sources):
    assert rows(rosters.class_roster(sources)) == sorted(
        [
            (1, 20241, "B", "Budi", None), (1, 20241, "C", None, day(3)), (2, 20241, "A", "Ani", day(3)),
            (2, 20241, "B", "Budi", day(4)), (2, 20241, "C", None, day(4)), (3, 20241, "A", "Ani", day(3)),
            (4, 20241, "C", None, day(4)), (9, 20241, "C", None, day(6)),
        ],
        key=repr,
    )


def test_pairs_count_students_of_both_courses(sources):
    assert rows(rosters.exam_clash_pairs(sources)) == [(20241, "MK1", "MK2", 3)]


def test_courses_with_common_students_get_different_slots(sources):
    assert rows(rosters.exam_timetable(sources)) == [(20241, "MK1", 1, 3), (20241, "MK2", 2, 3)]


def test_timetable_has_no_clash_and_no_avoidable_slot(spark, sources):
    # Made-up choices of 60 students among 12 courses, in two semesters; a few take one course only.
    draw = random.Random(4)
    forms = [(i, f"S{i % 60}", 20241 + i // 60, day(1)) for i in range(120)]
    chosen = {f[0]: draw.sample(range(12), draw.choice([1, 2, 2, 3])) for f in forms}
    tables = sources | {
        "kelas": spark.createDataFrame([(c, f"C{c:02}", "A", None, 9) for c in range(12)], SOURCE_SCHEMAS["kelas"]),
        "frs": spark.createDataFrame(forms, SOURCE_SCHEMAS["frs"]),
        "detail_frs": spark.createDataFrame(
            [(i, c, "ADD", day(2)) for i, cs in chosen.items() for c in cs], SOURCE_SCHEMAS["detail_frs"]
        ),
    }
    found = {(r.semester, r.course): r for r in rosters.exam_timetable(tables).collect()}
    clashes = {key: set() for key in found}
    takers = Counter()
    for i, _, semester, _ in forms:
        keys = [(semester, f"C{c:02}") for c in chosen[i]]
        takers.update(keys)
        for key in keys:
            clashes[key] |= {found[k].slot for k in keys if k != key}
    assert {key: r.students for key, r in found.items()} == takers
    for key, r in found.items():
        assert r.slot not in clashes[key] and set(range(1, r.slot)) <= clashes[key]


# Outlives the arrays that the test allocates in it.
POOL = pa.proxy_memory_pool(pa.default_memory_pool())


def test_timetable_does_not_copy_the_lists_of_clashes():
    names = [f"C{i:03}" for i in range(300)]
    columns = {"course": names, "students": [i % 7 for i in range(300)], "others": [names[:i] + names[i + 1 :] for i in range(300)]}
    semester = pa.table({"semester": pa.array([20241] * 300, pa.int32()), **columns})
    usual = pa.default_memory_pool()
    pa.set_memory_pool(POOL)
    try:
        slots = rosters._first_free_slots(semester)["slot"].to_pylist()
    finally:
        pa.set_memory_pool(usual)
    assert slots == list(range(1, 301))
    assert POOL.max_memory() < semester["others"].nbytes / 4


def test_occupancy_by_day(sources):
    found = {r.kelas_id: tuple(r)[2:] for r in rosters.section_fill_dates(sources).collect()}
    # Section 1: A and B on day 2, C too on day 3, then B and A leave.
    assert found[1] == (2, 3, day(3), day(2))
    assert found[2] == (None, 3, day(4), None)
    assert found[3] == (5, 1, day(3), None)
    assert found[4] == (1, 1, day(4), day(4))
    assert found[9] == (None, 1, day(6), None)


def test_milestones_of_forms(sources):
    found = {r.frs_id: tuple(r)[3:] for r in students.form_lifecycle(sources).collect()}
    assert len(found) == 6
    # Approved a day and 23 hours after the first entry, and rejected later.
    assert found[10] == (at(1, 9), at(3, 8), 0, 1, day(2), day(7), None)
    assert found[11] == (at(1, 7), at(2, 7), 1, 1, day(2), None, day(18))
    assert found[12] == (None, None, 0, None, day(2), None, None)
    assert found[15] == (None,) * 2 + (0,) + (None,) * 4


def test_retention_has_a_row_for_every_later_semester(sources):
    assert rows(students.intake_retention(sources)) == sorted(
        [
            ("Informatika", 20241, 20241, 2, 2, 1.0), ("Informatika", 20241, 20242, 2, 1, 0.5),
            ("Informatika", 20241, 20251, 2, 1, 0.5), (None, 20241, 20241, 1, 1, 1.0),
            (None, 20241, 20242, 1, 0, 0.0), (None, 20241, 20251, 1, 0, 0.0),
        ],
        key=repr,
    )


def test_forecast_learns_from_earlier_semesters_only(spark, sources):
    # Made-up students: every intake of 50 stays for three semesters; one in ten leaves after the first.
    semesters = [20201, 20202, 20211, 20212, 20221, 20222]
    forms = [
        (0, f"S{begin}-{i}", semesters[begin + term], None)
        for begin in range(6) for i in range(50) for term in range(3)
        if begin + term < 6 and not (term and i % 10 == 0)
    ]
    forms += [(0, None, 20201, None), (0, "odd", None, None), *forms[:5]]

    grades = spark.createDataFrame([("S4-1", 20221, 3.0)], SOURCE_SCHEMAS["nilai_mahasiswa"])

    def forecast(until):
        kept = spark.createDataFrame([f for f in forms if f[2] is None or f[2] <= until], SOURCE_SCHEMAS["frs"])
        found = students.forecast_returning_students(sources | {"frs": kept, "nilai_mahasiswa": grades}).collect()
        assert len(found) == len({(r.semester, r.nrp) for r in found})
        return {(r.semester, r.nrp): r.return_probability for r in found}

    found = forecast(20222)
    assert {s for s, _ in found} == {20221, 20222} and all(0 <= p <= 1 for p in found.values())
    assert found[20221, "S4-1"] > 0.6 > 0.4 > found[20221, "S2-1"]
    earlier = {k: p for k, p in forecast(20221).items() if k[0] == 20221}
    assert earlier == pytest.approx({k: p for k, p in found.items() if k[0] == 20221})
    assert set(forecast(20201).values()) == {0.5} and forecast(20001) == {}
