"""The approximate jobs against exact answers computed by brute force in DuckDB."""

import math

import lumbung.jobs as jobs
import lumbung.plans.sql as warehouse_sql
from lumbung.plans.sql_text import strip
from tests.conftest import duck


def test_distinct_student_estimates_are_within_tolerance(spark, sf001):
    exact = dict(
        ((code, sem), n)
        for code, sem, n in duck(sf001)
        .sql(
            f"""
            select upper({strip('k.kode_mata_kuliah')}), f.semester, count(distinct f.nrp)
            from detail_frs d join kelas k on d.kelas_id = k.id join frs f on d.frs_id = f.id
            where upper({strip('d.action')}) = 'ADD'
            group by 1, 2
            """
        )
        .fetchall()
    )
    got = {(r.kode_mata_kuliah, r.semester): r.students_estimate for r in jobs.approx_distinct_students_per_course(spark, sf001).collect()}
    assert set(got) == set(exact)
    close = sum(1 for k, n in exact.items() if abs(got[k] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)
    assert all(abs(got[k] - n) <= 0.10 * n + 2 for k, n in exact.items())


def test_day_quantiles_are_values_of_the_right_rank(spark, sf001):
    con = duck(sf001)
    rows = con.sql(
        f"""
        with {warehouse_sql.DIMENSION_CTES}, fact as ({warehouse_sql.FACT_PEMBATALAN_FRS})
        select w.tahun, w.semester_akademik, list(f.lama_verifikasi_pembatalan order by f.lama_verifikasi_pembatalan)
        from fact f join dim_waktu w on f.waktu_pengajuan_id = w.waktu_id
        group by 1, 2
        """
    ).fetchall()
    values = {(t, s): v for t, s, v in rows}
    got = {(r.tahun, r.semester_akademik): r for r in jobs.approx_verification_days_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for key, ordered in values.items():
        n = len(ordered)
        assert got[key].requests == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, got[key].p50_days), (0.9, got[key].p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks and any(abs(r - target) <= slack for r in ranks), (key, q, value)
