"""Dimension maintenance rules on small hand-built tables.

The names, e-mail addresses and course codes in these tests are made up for them.
"""

import datetime as dt


from lumbung.operators.lookups import anti_join_null_safe
from lumbung.operators.scd import delete_by_key, update_by_key
from lumbung.plans import dimensions as D
from lumbung.sources.schemas import SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS

STUDENT = WAREHOUSE_SCHEMAS["dim_mahasiswa"]
COURSE = WAREHOUSE_SCHEMAS["dim_mata_kuliah"]


def test_update_by_key_writes_nulls_and_leaves_other_rows(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, None, "z")], "k int, v string, w string")
    updates = spark.createDataFrame([(1, None), (3, "c"), (9, "q")], "k int, v string")
    out = sorted(tuple(r) for r in update_by_key(target, updates, ["k"], ["v"]).collect())
    assert out == [(1, None, "x"), (2, "b", "y"), (3, "c", "z")]


def test_delete_by_key_never_deletes_null(spark):
    target = spark.createDataFrame([(1, "a@x"), (2, None), (3, "b@x")], "k int, email string")
    doomed = spark.createDataFrame([("a@x",), (None,)], "email string")
    assert sorted(r.k for r in delete_by_key(target, doomed, "email").collect()) == [2, 3]


def test_null_safe_anti_join_matches_null_to_null(spark):
    cand = spark.createDataFrame([(None, 5, 9), (1, 5, 9), (None, 5, 8)], "a int, b int, c int")
    loaded = spark.createDataFrame([(None, 5, 9)], "a int, b int, c int")
    out = sorted((tuple(r) for r in anti_join_null_safe(cand, loaded, ["a", "b", "c"]).collect()), key=str)
    assert out == sorted([(None, 5, 8), (1, 5, 9)], key=str)


def test_type1_refresh_does_not_insert_unknown_students(spark):
    dim = spark.createDataFrame([(1, "001", "Ani", "a@x", "Ti", None)], STUDENT)
    incoming = spark.createDataFrame(
        [("001", "Ani B", "a@x", "Ti", None), ("002", "Budi", "b@x", None, None)],
        "nrp string, nama string, email string, nama_jurusan string, nama_dosen_wali string",
    )
    out = [tuple(r) for r in D.refresh_dim_student(dim, incoming).collect()]
    assert out == [(1, "001", "Ani B", "a@x", "Ti", None)]
    inserted = sorted(tuple(r) for r in D.refresh_dim_student(dim, incoming, insert_new=True).collect())
    assert inserted[1] == (2, "002", "Budi", "b@x", None, None)


def test_advisor_refresh_replaces_a_renamed_advisor_under_a_reused_key(spark):
    dim = spark.createDataFrame([(1, "Ani, ST.", "ani@x"), (2, "Budi", "budi@x")], WAREHOUSE_SCHEMAS["dim_dosen_wali"])
    source = spark.createDataFrame(
        [(10, "ani, s.t.", "ani@x"), (11, "budi santoso", " BUDI@x "), (12, "citra", "citra@x")],
        SOURCE_SCHEMAS["dosen_wali"],
    )
    out = sorted(tuple(r) for r in D.refresh_dim_advisor(dim, source).collect())
    # Ani is unchanged once both sides are cleaned again; Budi is deleted and re-added with
    # key 2 (the highest key left is 1); Citra is new.
    assert out == [(1, "Ani, ST.", "ani@x"), (2, "Budi Santoso", "budi@x"), (3, "Citra", "citra@x")]


def _course_row(key, code, sks, kelas, dosen, kap, flag="Current", eff=dt.date(2024, 1, 1), exp=dt.date(9999, 12, 31)):
    return (key, code, "Kuliah", sks, kelas, dosen, kap, eff, exp, flag)


def test_type2_refresh_expires_changed_rows_and_appends_new_keys_first(spark):
    dim = spark.createDataFrame(
        [_course_row(1, "AA000001", 3, "A", "Dosen A", 30), _course_row(2, "BB000001", 2, "A", "Dosen B", 40)], COURSE
    )
    mk = spark.createDataFrame(
        [("AA000001", "kuliah", 3), ("BB000001", "kuliah", 4), ("CC000001", "kuliah", 1)], SOURCE_SCHEMAS["mata_kuliah"]
    )
    kelas = spark.createDataFrame(
        [(5, "AA000001", "a", "dosen a", 35), (6, "BB000001", "a", "dosen b", 40), (7, "CC000001", "a", "dosen c", 20)],
        SOURCE_SCHEMAS["kelas"],
    )
    as_of = dt.date(2024, 7, 1)
    out = {r.mata_kuliah_id: r for r in D.refresh_dim_course(dim, mk, kelas, as_of).collect()}
    assert out[1].current_row_flag == "Expired" and out[1].row_expiration_date == as_of
    assert out[2].current_row_flag == "Current" and out[2].sks == 2
    assert out[3].kode_mata_kuliah == "CC000001" and out[3].row_effective_date == as_of
    assert out[4].kode_mata_kuliah == "AA000001" and out[4].kapasitas == 35
    assert len(out) == 4


def test_course_versions_as_of_is_half_open(spark):
    dim = spark.createDataFrame(
        [
            _course_row(1, "AA", 3, "A", "X", 30, "Expired", dt.date(2024, 1, 1), dt.date(2024, 7, 1)),
            _course_row(2, "AA", 3, "A", "Y", 30, "Current", dt.date(2024, 7, 1)),
        ],
        COURSE,
    )
    out = D.course_versions_as_of(dim, [dt.date(2024, 3, 1), dt.date(2024, 7, 1)])
    assert sorted((r.as_of_date, r.mata_kuliah_id) for r in out.collect()) == [
        (dt.date(2024, 3, 1), 1),
        (dt.date(2024, 7, 1), 2),
    ]


def test_student_changes_report_null_safe_differences(spark):
    old = spark.createDataFrame([(1, "001", "Ani", None, "Ti", "X"), (2, "002", "Budi", "b@x", None, None)], STUDENT)
    new = spark.createDataFrame([(9, "001", "Ani", "a@x", "Ti", "X"), (8, "002", "Budi", "b@x", None, None)], STUDENT)
    out = [tuple(r) for r in D.student_changes(old, new).collect()]
    assert out == [("001", "email", None, "a@x")]


def test_calendar_refresh_continues_keys_for_unseen_dates(spark):
    from lumbung.sources.tables import Sources

    def table(name, rows):
        return spark.createDataFrame(rows, SOURCE_SCHEMAS[name])

    s = Sources(
        spark,
        None,
        {
            "frs": table("frs", [(1, "n", 20231, dt.date(2023, 8, 1)), (2, "n", 20232, dt.date(1899, 12, 31))]),
            "pembayaran": table("pembayaran", [("n", 20231, dt.date(2023, 7, 30))]),
            "detail_frs": table("detail_frs", [(1, 1, "ADD", dt.date(2023, 8, 2)), (1, 1, "ADD", None)]),
            "pembatalan_frs": table("pembatalan_frs", [(1, dt.date(2023, 8, 1))]),
        },
    )
    prior = spark.createDataFrame(
        [(1, dt.date(2023, 8, 1), "Tuesday", "August", 2023, "Ganjil")], WAREHOUSE_SCHEMAS["dim_waktu"]
    )
    out = sorted((r.waktu_id, r.tanggal) for r in D.refresh_dim_date(prior, s).collect())
    assert out == [(1, dt.date(2023, 8, 1)), (2, dt.date(2023, 7, 30)), (3, dt.date(2023, 8, 2))]
    initial = sorted((r.waktu_id, r.tanggal) for r in D.load_dim_date(s).collect())
    assert initial[0] == (1, dt.date(1899, 12, 31))
