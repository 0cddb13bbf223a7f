import pytest

import lumbung.jobs as jobs
from tests.conftest import assert_same_rows, data_dirs, duck

# Credits and adds of every student and semester, each add counted once.
STUDENT_SEMESTER_CREDITS = r"""
with adds as (
  select frs_id, kelas_id from detail_frs where upper(regexp_replace(action, '^\s+|\s+$', '', 'g')) = 'ADD'
)
select f.nrp, f.semester,
       coalesce(sum((select max(m.sks) from mata_kuliah m join kelas k using (kode_mata_kuliah) where k.id = a.kelas_id)), 0)::bigint,
       count(a.frs_id)
from frs f left join adds a on a.frs_id = f.id
where f.nrp is not null
group by all
"""


@pytest.mark.parametrize("source_dir", data_dirs())
def test_student_semester_credits(spark, source_dir):
    actual = jobs.student_semester_credits(spark, source_dir).collect()
    assert_same_rows(actual, duck(source_dir).execute(STUDENT_SEMESTER_CREDITS).fetchall())
