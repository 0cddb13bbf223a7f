"""What the reports and column jobs compute, stated as DuckDB SQL over the source tables.

Each constant is a complete SELECT over views named after the source tables; the warehouse
dimensions come from ``lumbung.plans.sql``. Tests compare them with the Spark jobs.
"""

from __future__ import annotations

from lumbung.plans.sql import (
    CANCELLATION_ROWS,
    DIM_DOSEN_WALI,
    DIM_MAHASISWA,
    DIM_MATA_KULIAH,
    DIM_STATUS,
    DIM_STATUS_PERUBAHAN_KELAS,
    DIM_WAKTU,
    DIMENSION_CTES,
    ENROLLMENT_ROWS,
    FACT_PEMBATALAN_FRS,
    FACT_PENGAMBILAN_KELAS,
    FACT_PERSETUJUAN_FRS,
    FACT_PERUBAHAN_KELAS,
    LATEST_LOG,
)
from lumbung.plans.sql_text import capitalize, compact, email, in_range, label, punctuate, strip, title
from lumbung.sources.schemas import SOURCE_SCHEMAS

ENROLLMENT_CREDITS_BY_DEPARTMENT_SEMESTER = f"""
with {DIMENSION_CTES}, fact as ({FACT_PENGAMBILAN_KELAS})
select s.nama_jurusan, w.tahun, w.semester_akademik, count(*)::bigint as enrollment_rows,
       coalesce(sum(f.sks_diambil) filter (where f.is_drop = 0), 0)::bigint as added_sks,
       count(*) filter (where f.is_drop = 1)::bigint as drop_rows
from fact f
left join dim_mahasiswa s on f.mahasiswa_id = s.mahasiswa_id
join dim_waktu w on f.waktu_id = w.waktu_id
group by s.nama_jurusan, w.tahun, w.semester_akademik
"""

DROP_RATE_BY_COURSE = f"""
with {DIMENSION_CTES}, fact as ({FACT_PERUBAHAN_KELAS})
select c.kode_mata_kuliah, sum(f.jumlah_add)::bigint as adds, sum(f.jumlah_drop)::bigint as drops,
       case when sum(f.jumlah_add) <> 0
            then sum(f.jumlah_drop)::double / sum(f.jumlah_add)::double end as drop_rate
from fact f left join dim_mata_kuliah c on f.mata_kuliah_id = c.mata_kuliah_id
group by c.kode_mata_kuliah
"""

SECTION_DEMAND_VS_CAPACITY = f"""
select d.kelas_id, f.semester, count(distinct f.nrp)::bigint as students, max(k.kapasitas) as kapasitas,
       case when max(k.kapasitas) is not null and count(distinct f.nrp) > max(k.kapasitas)
            then 1 else 0 end as over_capacity
from detail_frs d join frs f on d.frs_id = f.id join kelas k on d.kelas_id = k.id
where upper({strip('d.action')}) = 'ADD'
group by d.kelas_id, f.semester
"""

ADVISOR_APPROVAL_RATES = f"""
with {DIMENSION_CTES}, fact as ({FACT_PERSETUJUAN_FRS})
select f.dosen_wali_id, any_value(d.nama) as nama, count(*)::bigint as forms,
       count(*) filter (where f.is_frs_disetujui = 1)::bigint as approved,
       (count(*) filter (where f.is_frs_disetujui = 1))::double / count(*)::double as approval_rate
from fact f left join dosen_wali d on f.dosen_wali_id = d.id
group by f.dosen_wali_id
"""

CANCELLATION_LATENCY_BY_SEMESTER = f"""
with {DIMENSION_CTES}, fact as ({FACT_PEMBATALAN_FRS})
select w.tahun, w.semester_akademik, count(*)::bigint as requests,
       avg(f.lama_verifikasi_pembatalan::double) as mean_days,
       count(*) filter (where f.lama_verifikasi_pembatalan < 0)::bigint as negative_requests,
       avg(f.ipk_terakhir) as mean_ipk
from fact f join dim_waktu w on f.waktu_pengajuan_id = w.waktu_id
group by w.tahun, w.semester_akademik
"""

UNPAID_APPROVED_FORMS = f"""
with {LATEST_LOG}
select f.id as frs_id, f.nrp, f.semester, l.tanggal as approved_at
from frs f join latest l on f.id = l.frs_id
where f.nrp is not null and upper(l.status) = 'DISETUJUI'
  and not exists (select 1 from pembayaran p where p.nrp = f.nrp and p.semester = f.semester)
"""

SECTION_DAILY_ACTIONS = f"""
select kelas_id, tanggal,
       count(*) filter (where upper({strip('action')}) = 'ADD')::bigint as adds,
       count(*) filter (where upper({strip('action')}) = 'DROP')::bigint as drops,
       count(*)::bigint as action_rows
from detail_frs group by kelas_id, tanggal
"""

GPA_BY_DEPARTMENT_SEMESTER = f"""
with dim_mahasiswa as ({DIM_MAHASISWA})
select s.nama_jurusan, g.semester, count(*)::bigint as graded_rows,
       count(distinct g.nrp)::bigint as students, avg(g.nilai) as mean_nilai
from nilai_mahasiswa g left join dim_mahasiswa s on g.nrp = s.nrp
where g.nilai is not null
group by s.nama_jurusan, g.semester
"""

TOP_SECTIONS_BY_ADDS = f"""
select semester, rank_in_semester::int as rank_in_semester, kelas_id, add_rows from (
  select f.semester, d.kelas_id, count(*)::bigint as add_rows,
         row_number() over (partition by f.semester order by count(*) desc, d.kelas_id) as rank_in_semester
  from detail_frs d join frs f on d.frs_id = f.id
  where d.kelas_id is not null and upper({strip('d.action')}) = 'ADD'
  group by f.semester, d.kelas_id)
where rank_in_semester <= 10
"""

STACKED_DATES = """
stacked as (
  select 'frs' as table_name, 'tanggal_disetujui' as column_name, tanggal_disetujui as tanggal from frs
  union all select 'pembayaran', 'tanggal_bayar', tanggal_bayar from pembayaran
  union all select 'detail_frs', 'tanggal', tanggal from detail_frs
  union all select 'pembatalan_frs', 'tanggal_pengajuan', tanggal_pengajuan from pembatalan_frs
)
"""

OBSERVED_DATES = f"""
with {STACKED_DATES}
select tanggal, count(*)::bigint as occurrences, count(distinct column_name)::int as columns_seen
from stacked where tanggal is not null group by tanggal
"""

LOG_DAY_CALENDAR = f"""
with dim_waktu as ({DIM_WAKTU}),
days as (select cast(tanggal as date) as d, count(*)::bigint as log_rows
         from log_frs where tanggal is not null group by 1)
select d as tanggal, strftime(d, '%Y-%m-%d') as day_text, strftime(d, '%A') as hari,
       strftime(d, '%B') as bulan, year(d)::int as tahun,
       case when month(d) <= 6 then 'Genap' else 'Ganjil' end as semester_akademik,
       case when w.tanggal is not null then 1 else 0 end as in_calendar, log_rows
from days left join dim_waktu w on days.d = w.tanggal
"""

OUT_OF_RANGE_DATES = f"""
with {STACKED_DATES},
all_dates as (
  select * from stacked
  union all select 'log_frs', 'tanggal', cast(tanggal as date) from log_frs
)
select table_name, column_name, tanggal, count(*)::bigint as rows
from all_dates
where tanggal < DATE '1900-01-01' or tanggal > DATE '2262-04-11'
group by table_name, column_name, tanggal
"""

VERIFICATION_DAYS = """
select p.frs_id, p.tanggal_pengajuan, f.tanggal_disetujui,
       (f.tanggal_disetujui - p.tanggal_pengajuan)::bigint as days
from pembatalan_frs p join frs f on p.frs_id = f.id
"""

FIRST_ACTION_PER_FORM_SECTION = """
select frs_id, kelas_id, action, tanggal from (
  select *, row_number() over (partition by frs_id, kelas_id
                               order by tanggal nulls last, action nulls last) as rn
  from detail_frs)
where rn = 1
"""

LATEST_LOG_PER_FORM = f"""
with {LATEST_LOG}
select frs_id, status, tanggal from latest
"""

CONSECUTIVE_ACTION_KEYS = """
select row_number() over (order by frs_id nulls last, kelas_id nulls last, tanggal nulls last,
                                   action nulls last)::bigint as row_key,
       frs_id, kelas_id, action, tanggal
from detail_frs
"""

_GPA = "round_even(sum(round(g.nilai * 1000000)::hugeint)::double / (count(g.nilai) * 1000000)::double * 100, 0) / 100"

PRIOR_SEMESTER_GPA = f"""
with forms as (select nrp, semester from frs where nrp is not null),
gpa as (
  select f.nrp, {_GPA} as ipk
  from forms f join nilai_mahasiswa g on f.nrp = g.nrp and g.semester < f.semester
  group by f.nrp
)
select distinct forms.nrp, coalesce(gpa.ipk, 0.0) as ipk
from forms left join gpa on forms.nrp = gpa.nrp
"""

GPA_PER_STUDENT_SEMESTER = f"""
with forms as (select distinct nrp, semester from frs where nrp is not null)
select f.nrp, f.semester, coalesce({_GPA}, 0.0) as ipk, count(g.nilai)::bigint as grades
from forms f left join nilai_mahasiswa g on f.nrp = g.nrp and g.semester < f.semester
group by f.nrp, f.semester
"""

SECTION_COURSE_LOOKUP = """
select k.id, k.kode_mata_kuliah, k.nama_kelas, m.nama, m.sks
from kelas k left join mata_kuliah m on k.kode_mata_kuliah = m.kode_mata_kuliah
"""

ADD_CREDITS_PER_FORM = """
with adds as (select * from detail_frs where action = 'ADD'),
credits as (
  select a.frs_id, sum(m.sks) as s
  from adds a join kelas k on a.kelas_id = k.id join mata_kuliah m on k.kode_mata_kuliah = m.kode_mata_kuliah
  group by a.frs_id
),
counts as (select frs_id, count(*) as n from adds group by frs_id)
select f.id as frs_id, coalesce(c.s, 0)::bigint as jumlah_sks, coalesce(n.n, 0)::bigint as add_rows
from frs f left join credits c on f.id = c.frs_id left join counts n on f.id = n.frs_id
"""

ADD_DROP_COUNTS = f"""
select f.nrp, {strip('k.kode_mata_kuliah')} as kode_mata_kuliah, f.semester,
       count(*) filter (where upper({strip('d.action')}) = 'ADD')::bigint as jumlah_add,
       count(*) filter (where upper({strip('d.action')}) = 'DROP')::bigint as jumlah_drop
from detail_frs d left join kelas k on d.kelas_id = k.id left join frs f on d.frs_id = f.id
group by 1, 2, 3
"""

PAID_FLAG_PER_FORM = """
select f.id as frs_id, f.nrp, f.semester, case when p.nrp is null then 0 else 1 end as sudah_bayar_flag
from frs f left join pembayaran p on f.nrp = p.nrp and f.semester = p.semester
"""

LOGS_AFTER_MARK = """
select frs_id, status, tanggal from log_frs where tanggal >= TIMESTAMP '2022-01-02 00:00:00'
"""

COURSE_CLEANING_AUDIT = f"""
with s as (
  select mk.nama, k.nama_kelas, k.dosen
  from kelas k left join mata_kuliah mk on k.kode_mata_kuliah = mk.kode_mata_kuliah
),
pairs as (
  select 'nama' as column_name, nama as original, {label('nama')} as cleaned from s
  union all select 'nama_kelas', nama_kelas, {label('nama_kelas')} from s
  union all select 'dosen', dosen, {label('dosen')} from s
)
select distinct * from pairs where original is not null and original <> cleaned
"""

ENROLLMENT_UNMATCHED_DATES = f"""
with {DIMENSION_CTES}, {ENROLLMENT_ROWS}
select r.tanggal_disetujui, count(*)::bigint as rows_lost
from pre r left join dim_waktu w on r.tanggal_disetujui = w.tanggal
where w.waktu_id is null
group by r.tanggal_disetujui
"""

CANCELLATION_ROW_AUDIT = f"""
with {DIMENSION_CTES}, {CANCELLATION_ROWS},
counts as (
  select (select count(*) from r) as input,
         (select count(*) from r where tp is null or td is null) as missing_date,
         (select count(*) from fin) as loaded
)
select 'input' as stage, input::bigint as rows from counts
union all select 'missing_date', missing_date::bigint from counts
union all select 'missing_calendar_key', (input - missing_date - loaded)::bigint from counts
union all select 'loaded', loaded::bigint from counts
"""

APPROVAL_DATE_COVERAGE = f"""
with {LATEST_LOG}, dim_waktu as ({DIM_WAKTU}),
ld as (select cast(tanggal as date) as d from latest where tanggal is not null),
cd as (select tanggal as d from dim_waktu),
miss as (select d from ld where d not in (select d from cd))
select 'latest_log' as side, count(distinct d)::bigint as distinct_days, min(d) as first_day, max(d) as last_day from ld
union all select 'calendar', count(distinct d)::bigint, min(d), max(d) from cd
union all select 'latest_log_not_in_calendar', count(distinct d)::bigint, min(d), max(d) from miss
"""

APPROVAL_LOG_TIES = """
with top as (
  select frs_id, tanggal from (
    select frs_id, tanggal,
           row_number() over (partition by frs_id order by tanggal desc nulls first) as rn
    from log_frs)
  where rn = 1
)
select t.frs_id, t.tanggal, count(*)::bigint as tied_rows,
       count(distinct coalesce(l.status, chr(0) || 'null'))::bigint as statuses,
       max(l.status) as chosen_status
from top t join log_frs l on l.frs_id = t.frs_id and l.tanggal is not distinct from t.tanggal
group by t.frs_id, t.tanggal
having count(distinct coalesce(l.status, chr(0) || 'null')) >= 2
"""

REPEATED_PAYMENTS = """
select nrp, semester, count(*)::bigint as payments, count(distinct tanggal_bayar)::bigint as distinct_dates,
       min(tanggal_bayar) as first_paid, max(tanggal_bayar) as last_paid
from pembayaran group by nrp, semester having count(*) >= 2
"""


def _orphans(table: str, column: str, target: str, key: str) -> str:
    return f"""
select '{table}' as table_name, '{column}' as column_name, count(*)::bigint as rows,
       count(*) filter (where r.{column} is null)::bigint as null_rows,
       count(*) filter (where r.{column} is not null
                        and not exists (select 1 from {target} t where t.{key} = r.{column}))::bigint
         as orphan_rows
from {table} r"""


ORPHAN_REFERENCES = " union all ".join(
    _orphans(*ref)
    for ref in (
        ("mahasiswa", "jurusan_id", "jurusan", "jurusan_id"),
        ("mahasiswa", "dosen_wali_id", "dosen_wali", "id"),
        ("kelas", "kode_mata_kuliah", "mata_kuliah", "kode_mata_kuliah"),
        ("frs", "nrp", "mahasiswa", "nrp"),
        ("pembayaran", "nrp", "mahasiswa", "nrp"),
        ("nilai_mahasiswa", "nrp", "mahasiswa", "nrp"),
        ("detail_frs", "frs_id", "frs", "id"),
        ("log_frs", "frs_id", "frs", "id"),
        ("pembatalan_frs", "frs_id", "frs", "id"),
        ("detail_frs", "kelas_id", "kelas", "id"),
    )
)

REPEATED_STUDENT_NUMBERS = f"""
select nrp, count(*)::bigint as rows,
       count(*) filter (where coalesce(contains({email('email')}, '@'), false))::bigint as valid_email_rows,
       count(distinct {title(strip('nama'))})::bigint as distinct_names
from mahasiswa group by nrp having count(*) >= 2
"""

STATUS_LABEL_COLLISIONS = f"""
with s as (
  select 'status' as dimension, {title(strip('status'))} as label, status as raw
  from log_frs where status is not null
  union all
  select 'status_perubahan_kelas', {capitalize(strip('action'))}, action
  from detail_frs where action is not null
)
select dimension, label, count(distinct raw)::bigint as raw_values, count(*)::bigint as source_rows
from s group by dimension, label having count(distinct raw) >= 2
"""

STRIP_STUDENT_NAMES = f"select nrp, {strip('nama')} as nama from mahasiswa"
NORMALIZE_ADVISOR_EMAILS = f"select id, {email('email')} as email from dosen_wali"
TITLE_CASE_STUDENT_NAMES = f"select nrp, {title(strip('nama'))} as nama from mahasiswa"
CAPITALIZE_ACTIONS = f"""
select action as raw_action, {capitalize(strip('action'))} as label, count(*)::bigint as action_rows
from detail_frs where action is not null group by action
"""
CLEAN_COURSE_NAMES = f"select kode_mata_kuliah, {label('nama')} as nama from mata_kuliah"
COMPACT_ADVISOR_DEGREES = f"select id, {compact('nama')} as nama from dosen_wali"
PUNCTUATE_ADVISOR_NAMES = f"select id, {punctuate('nama')} as nama from dosen_wali"
VALID_STUDENT_EMAILS = f"""
select nrp, {email('email')} as email, jurusan_id, dosen_wali_id from mahasiswa
where coalesce(contains({email('email')}, '@'), false)
"""
APPROVAL_FLAG_PER_LOG = """
select frs_id, status, tanggal, case when upper(status) = 'DISETUJUI' then 1 else 0 end as is_disetujui
from log_frs
"""
ACTION_STATUS_LOOKUP = f"""
with st as ({DIM_STATUS_PERUBAHAN_KELAS})
select d.frs_id, d.kelas_id, d.action, d.tanggal, st.status_perubahan_kelas_id
from detail_frs d left join st on upper({strip('st.status')}) = upper({strip('d.action')})
"""

_FACT_ORDER = """
select row_number() over (
         order by mahasiswa_id nulls last, mata_kuliah_id nulls last, waktu_id nulls last,
                  sks_diambil nulls last, ipk_terakhir nulls last, sudah_bayar_flag, is_drop)::bigint
         as pengambilan_kelas_id, *
from fin
"""

LOAD_FACT_ENROLLMENT_DISTINCT_PAYMENTS = f"""
with {DIMENSION_CTES}, {ENROLLMENT_ROWS.replace("left join pembayaran p on", "left join (select distinct nrp, semester from pembayaran) p on")},
fin as (
  select r.mahasiswa_id, r.mata_kuliah_id, w.waktu_id, r.sks_diambil, r.ipk_terakhir,
         r.sudah_bayar_flag, r.is_drop
  from pre r join dim_waktu w on r.tanggal_disetujui = w.tanggal
)
{_FACT_ORDER}
"""

LOAD_FACT_ENROLLMENT_GPA_PER_SEMESTER = f"""
with {DIMENSION_CTES},
drv as (
  select f.nrp, f.semester, f.tanggal_disetujui, s.mahasiswa_id, c.mata_kuliah_id,
         c.sks as sks_diambil, case when upper(d.action) = 'DROP' then 1 else 0 end as is_drop
  from detail_frs d
  left join kelas k on d.kelas_id = k.id
  left join dim_mata_kuliah c on k.kode_mata_kuliah = c.kode_mata_kuliah
  join frs f on d.frs_id = f.id
  left join dim_mahasiswa s on f.nrp = s.nrp
),
keys as (select distinct nrp, semester from drv where nrp is not null),
gpa as (
  select k.nrp, k.semester, {_GPA} as ipk
  from keys k join nilai_mahasiswa g on k.nrp = g.nrp and g.semester < k.semester
  group by k.nrp, k.semester
),
pre as (
  select drv.*, coalesce(gpa.ipk, 0.0) as ipk_terakhir,
         case when p.nrp is not null then 1 else 0 end as sudah_bayar_flag
  from drv
  left join gpa on drv.nrp = gpa.nrp and drv.semester = gpa.semester
  left join pembayaran p on drv.nrp = p.nrp and drv.semester = p.semester
),
fin as (
  select r.mahasiswa_id, r.mata_kuliah_id, w.waktu_id, r.sks_diambil, r.ipk_terakhir,
         r.sudah_bayar_flag, r.is_drop
  from pre r join dim_waktu w on r.tanggal_disetujui = w.tanggal
)
{_FACT_ORDER}
"""

LOAD_FACT_ENROLLMENT_BY_SECTION = f"""
with {DIMENSION_CTES},
{ENROLLMENT_ROWS.replace(
    "left join dim_mata_kuliah c on k.kode_mata_kuliah = c.kode_mata_kuliah",
    "left join dim_mata_kuliah c on c.current_row_flag = 'Current' and "
    + strip("k.kode_mata_kuliah") + " = c.kode_mata_kuliah and upper(" + label("k.nama_kelas")
    + ") = c.nama_kelas",
)},
fin as (
  select r.mahasiswa_id, r.mata_kuliah_id, w.waktu_id, r.sks_diambil, r.ipk_terakhir,
         r.sudah_bayar_flag, r.is_drop
  from pre r join dim_waktu w on r.tanggal_disetujui = w.tanggal
)
{_FACT_ORDER}
"""

BUILD_WAREHOUSE = " union all ".join(
    f"select '{name}' as table_name, (select count(*) from ({sql}))::bigint as row_count"
    for name, sql in (
        ("dim_dosen_wali", DIM_DOSEN_WALI),
        ("dim_mahasiswa", DIM_MAHASISWA),
        ("dim_mata_kuliah", DIM_MATA_KULIAH),
        ("dim_status", DIM_STATUS),
        ("dim_status_perubahan_kelas", DIM_STATUS_PERUBAHAN_KELAS),
        ("dim_waktu", DIM_WAKTU),
        ("fact_pengambilan_kelas", FACT_PENGAMBILAN_KELAS),
        ("fact_perubahan_kelas", FACT_PERUBAHAN_KELAS),
        ("fact_persetujuan_frs", FACT_PERSETUJUAN_FRS),
        ("fact_pembatalan_frs", FACT_PEMBATALAN_FRS),
    )
)


def _coverage(table: str, fact_sql: str, column: str, dim_sql: str, dim_key: str) -> str:
    return f"""
select '{table}' as fact_table, '{column}' as key_column, count(*)::bigint as rows,
       count(*) filter (where f.{column} is null)::bigint as null_keys,
       count(*) filter (where f.{column} is not null
                        and f.{column} not in (select {dim_key} from ({dim_sql})))::bigint as dangling_keys
from ({fact_sql}) f"""


_DIMS = {
    "student": (DIM_MAHASISWA, "mahasiswa_id"),
    "course": (DIM_MATA_KULIAH, "mata_kuliah_id"),
    "calendar": (DIM_WAKTU, "waktu_id"),
    "change_status": (DIM_STATUS_PERUBAHAN_KELAS, "status_perubahan_kelas_id"),
}
_FACT_SQL = {
    "fact_pengambilan_kelas": FACT_PENGAMBILAN_KELAS,
    "fact_perubahan_kelas": FACT_PERUBAHAN_KELAS,
    "fact_persetujuan_frs": FACT_PERSETUJUAN_FRS,
    "fact_pembatalan_frs": FACT_PEMBATALAN_FRS,
}
_FACT_KEYS = (
    ("fact_pengambilan_kelas", "mahasiswa_id", "student"),
    ("fact_pengambilan_kelas", "mata_kuliah_id", "course"),
    ("fact_pengambilan_kelas", "waktu_id", "calendar"),
    ("fact_perubahan_kelas", "mata_kuliah_id", "course"),
    ("fact_perubahan_kelas", "mahasiswa_id", "student"),
    ("fact_perubahan_kelas", "status_perubahan_kelas_id", "change_status"),
    ("fact_perubahan_kelas", "waktu_id", "calendar"),
    ("fact_persetujuan_frs", "mahasiswa_id", "student"),
    ("fact_persetujuan_frs", "waktu_persetujuan_id", "calendar"),
    ("fact_pembatalan_frs", "mahasiswa_id", "student"),
    ("fact_pembatalan_frs", "waktu_pengajuan_id", "calendar"),
    ("fact_pembatalan_frs", "waktu_verifikasi_id", "calendar"),
)

FACT_KEY_COVERAGE = " union all ".join(
    _coverage(t, _FACT_SQL[t], c, *_DIMS[d]) for t, c, d in _FACT_KEYS
)


def _profile(table: str, schema) -> str:
    cols = ", ".join(f.name for f in schema.fields)
    return " union all ".join(
        f"""select '{table}' as table_name, '{f.name}' as column_name,
       '{f.dataType.simpleString()}' as data_type, count(*)::bigint as row_count,
       (count(*) - count({f.name}))::bigint as null_count,
       count(distinct {f.name})::bigint as distinct_count,
       (count(*) - (select count(*) from (select distinct {cols} from {table})))::bigint as duplicate_rows
from {table}"""
        for f in schema.fields
    )


VALIDATE_SOURCE_TABLES = " union all ".join(_profile(t, s) for t, s in SOURCE_SCHEMAS.items())


# ---------------------------------------------------------------- planning

_SEAT_ACTIONS = f"""
acts as (
  select d.kelas_id, f.semester, f.nrp, d.tanggal, upper({strip('d.action')}) = 'DROP' as gone
  from detail_frs d join frs f on d.frs_id = f.id
  where d.kelas_id is not null and f.nrp is not null and f.tanggal_disetujui is not null
    and upper({strip('d.action')}) in ('ADD', 'DROP')
)
"""

_SEATS = f"""
{_SEAT_ACTIONS},
seats as (
  select kelas_id, semester, nrp, tanggal from (
    select *, row_number() over (partition by kelas_id, semester, nrp
                                 order by tanggal desc nulls first, gone desc) as rn
    from acts)
  where rn = 1 and not gone
)
"""

CLASS_ROSTER = f"""
with {_SEATS}, students as ({DIM_MAHASISWA})
select s.kelas_id, s.semester, s.nrp, m.nama, s.tanggal from seats s left join students m on s.nrp = m.nrp
"""

EXAM_CLASH_PAIRS = f"""
with {_SEATS},
taken as (
  select distinct s.semester, s.nrp, upper({strip('k.kode_mata_kuliah')}) as course
  from seats s join kelas k on s.kelas_id = k.id where k.kode_mata_kuliah is not null
)
select a.semester, a.course as course_a, b.course as course_b, count(*)::bigint as students
from taken a join taken b on a.semester = b.semester and a.nrp = b.nrp and a.course < b.course
group by all
"""

# A student holds a seat at the end of a day if the last action up to it is an add.
SECTION_FILL_DATES = f"""
with {_SEAT_ACTIONS},
days as (select distinct kelas_id, semester, tanggal as day from acts where tanggal is not null),
state as (
  select d.kelas_id, d.semester, d.day, a.nrp, arg_max(not a.gone, a.tanggal::varchar || a.gone::int) as seated
  from days d join acts a on d.kelas_id = a.kelas_id and d.semester = a.semester and a.tanggal <= d.day
  group by all
),
held as (select kelas_id, semester, day, count(*) filter (where seated) as n from state group by all)
select h.kelas_id, h.semester, k.kapasitas, max(n)::bigint as peak_students,
       min(day) filter (where n = top) as peak_date, min(day) filter (where n >= k.kapasitas) as full_date
from (select *, max(n) over (partition by kelas_id, semester) as top from held) h
left join kelas k on h.kelas_id = k.id
group by h.kelas_id, h.semester, k.kapasitas
"""

FORM_LIFECYCLE = f"""
with {LATEST_LOG}
select *, floor(epoch_us(approved_at - first_logged_at) / 86400000000)::bigint as days_to_approval
from (
  select f.id as frs_id, f.nrp, f.semester,
         (select min(tanggal) from log_frs l where l.frs_id = f.id) as first_logged_at,
         (select min(tanggal) from log_frs l where l.frs_id = f.id and upper(status) = 'DISETUJUI') as approved_at,
         coalesce((select case when upper(l.status) = 'DISETUJUI' then 1 else 0 end from latest l where l.frs_id = f.id), 0)
           as is_frs_disetujui,
         (select min(tanggal) from detail_frs d where d.frs_id = f.id) as first_action_date,
         (select min(tanggal_bayar) from pembayaran p where p.nrp = f.nrp and p.semester = f.semester) as paid_date,
         (select min(tanggal_pengajuan) from pembatalan_frs b where b.frs_id = f.id) as cancel_requested_date
  from frs f)
"""
FORM_LIFECYCLE = f"""
select frs_id, nrp, semester, first_logged_at, approved_at, is_frs_disetujui, days_to_approval,
       first_action_date, paid_date, cancel_requested_date
from ({FORM_LIFECYCLE})
"""

INTAKE_RETENTION = f"""
with students as ({DIM_MAHASISWA}),
seen as (select distinct nrp, semester from frs where nrp is not null),
began as (
  select s.nrp, m.nama_jurusan, min(s.semester) as intake
  from seen s left join students m on s.nrp = m.nrp group by all
)
select b.nama_jurusan, b.intake, t.semester, count(*)::bigint as intake_students,
       count(s.nrp)::bigint as registered_students, count(s.nrp) / count(*) as retention
from began b join (select distinct semester from frs) t on t.semester >= b.intake
left join seen s on s.nrp = b.nrp and s.semester = t.semester
group by b.nama_jurusan, b.intake, t.semester
"""

QUARANTINE_UNLOADED_ROWS = f"""
with {LATEST_LOG}, days as ({DIM_WAKTU}),
r as (
  select 'detail_frs' as table_name, d.frs_id, f.id is null as missing, f.tanggal_disetujui as a, f.tanggal_disetujui as b
  from detail_frs d left join frs f on d.frs_id = f.id
  union all
  select 'frs', f.id, l.frs_id is null, l.tanggal::date, l.tanggal::date from frs f left join latest l on l.frs_id = f.id
  union all
  select 'pembatalan_frs', p.frs_id, f.id is null, p.tanggal_pengajuan, f.tanggal_disetujui
  from pembatalan_frs p left join frs f on p.frs_id = f.id
),
reasons as (
  select table_name, frs_id, case
    when missing then if(table_name = 'frs', 'no log', 'no form')
    when {in_range('a')} is null or {in_range('b')} is null then 'no date'
    when a not in (select tanggal from days) or b not in (select tanggal from days) then 'no calendar day'
  end as reason
  from r
)
select table_name, frs_id, reason, count(*)::bigint as rows from reasons where reason is not null group by all
"""
