import numpy as np
from pyspark.sql import functions as F

from lumbung.operators.measures import prior_gpa_per_semester, prior_gpa_per_student
from tests.conftest import duck


def test_gpa_weights_every_earlier_grade_by_later_rows(spark):
    grades = spark.createDataFrame([("n1", 1, 4.0), ("n1", 2, 2.0), ("n1", 2, None)], "nrp string, semester int, nilai double")
    driving = spark.createDataFrame([("n1", 1), ("n1", 2), ("n1", 3), ("n2", 2)], "nrp string, semester int")
    per_student = dict(prior_gpa_per_student(driving, grades).collect())
    assert per_student == {"n1": 3.33, "n2": 0.0}
    per_sem = {(r.nrp, r.semester): (r.ipk, r.grades) for r in prior_gpa_per_semester(driving, grades).collect()}
    assert per_sem == {("n1", 1): (0.0, 0), ("n1", 2): (4.0, 1), ("n1", 3): (3.0, 2), ("n2", 2): (0.0, 0)}


def test_gpa_rounds_like_numpy_on_the_nearest_double_of_the_exact_mean(spark):
    # The exact mean is 2.215; NumPy rounds its nearest double, scaled by 100, half to even.
    grades = spark.createDataFrame([("n", 1, 2.21), ("n", 1, 2.22), ("m", 1, 3.33), ("m", 1, 3.34)], "nrp string, semester int, nilai double")
    driving = spark.createDataFrame([("n", 2), ("m", 2)], "nrp string, semester int")
    got = dict(prior_gpa_per_student(driving, grades).collect())
    assert got == {"n": float(np.round(2.215, 2)), "m": float(np.round(3.335, 2))}


def test_gpa_keeps_all_digits_of_the_grades(spark):
    # Cut to six decimals, both grades would average to the tie 2.125, which rounds to 2.12.
    grades = spark.createDataFrame([("n", 1, 2.1250000004), ("n", 1, 2.1250000002)], "nrp string, semester int, nilai double")
    driving = spark.createDataFrame([("n", 2)], "nrp string, semester int")
    assert prior_gpa_per_student(driving, grades).first().ipk == 2.13
    assert prior_gpa_per_semester(driving, grades).first().ipk == 2.13


def test_pre_aggregated_gpa_equals_the_naive_pairing(spark, sf001):
    forms = spark.read.parquet(f"{sf001}/frs.parquet").where(F.col("nrp").isNotNull()).select("nrp", "semester")
    grades = spark.read.parquet(f"{sf001}/nilai_mahasiswa.parquet")
    mine = prior_gpa_per_student(forms, grades)
    naive = duck(sf001).sql(
        """
        with f as (select nrp, semester from frs where nrp is not null)
        select f.nrp, coalesce(round_even(avg(g.nilai) * 100, 0) / 100, 0.0)
        from f left join nilai_mahasiswa g on f.nrp = g.nrp and g.semester < f.semester
        group by f.nrp
        """
    ).fetchall()
    got = dict(mine.collect())
    differing = [n for n, v in naive if abs(got[n] - v) > 1e-9]
    # Plain float averages may land on either side of an exact x.xx5 tie; nothing else differs.
    assert len(got) == len(naive)
    assert len(differing) <= len(naive) // 50
